"""An exact Jaccard self-join, computed as a blocked product of the document-by-shingle matrix with its transpose.

Two documents can be linked only if their overlap is at least the threshold times either document's size. That bound
is used to prune the matrix before multiplying (Bayardo, Ma and Srikant, 2007):

1. Identical texts are deduplicated into one row.
2. A row is dropped if too many of its shingles occur in no other row.
3. Rows that are very similar to the same leader are all linked to each other, because the Jaccard distance is a
   metric. Such a clique is never self-joined, so a large cluster of near-duplicates costs one comparison per row.
4. Rows are partitioned into blocks that keep similar rows together. Two rows can be linked only if their sizes are
   close (length filter) and they share one of their rarest shingles (prefix filter), so a row is sent only to the
   block pairs where it has such a candidate.
5. Each block pair is multiplied in one task, which returns link counts and a spanning forest. A large cluster of less
   similar rows is thus spread over many tasks without ever materializing its full list of pairs.
"""

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.numbers import integer_divide
from haulhouse.llm.columns import (
    limit_arrow_batch_size,
    digest,
    get_shuffle_partitions,
    unique_column_name,
    text_bytes,
    text_udf,
    with_struct_fields,
)
from haulhouse.llm.overlaps import overlap_counts
from haulhouse.llm.ragged import (
    run_start_mask,
    unique_per_segment,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from haulhouse.llm.texts import (
    WHITESPACE,
    Texts,
    range_hashes,
    split_batches,
    word_hashes,
)
from haulhouse.operators.graphs import connected_components
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import compute_running_totals
from haulhouse.sources.scratch import (
    ScratchSpace,
    checkpoint_df,
    scratch_space,
    shuffles_released,
)

_MULTIPLE_ROWS_SENTINEL = -1
_BYTES_PER_TALLY = 4 << 20
# A row with more shingles than this counts as several rows toward the block size.
_SHINGLES_PER_PLACE = 1024
_BLOCKS_PER_PAGE = 64


class SimilarityConfig(NamedTuple):
    """Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def shingles(self, column: pa.Array) -> pa.ListArray:
        """Return each text's sorted, distinct 64-bit shingle hashes. A nonempty text shorter than a shingle has one."""
        words = Texts.of(column).lower().words(WHITESPACE)
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, self.words), shingle_counts)
        hashes = range_hashes(word_hashes(words.values), starts, ends)
        return to_list_array(
            *unique_per_segment(hashes, lengths_to_offsets(shingle_counts))
        )

    def sizes(self, column: pa.Array) -> pa.Array:
        """Return the number of distinct shingles in each text."""
        return pa.array(list_lengths(self.shingles(column)))

    def reaches(
        self, part: Column | np.ndarray, whole: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether the ratio of ``part`` to ``whole`` meets the threshold."""
        return part * 100 >= whole * self.percent

    def halved(self) -> Self:
        """Return a config with half the maximum Jaccard distance.

        Two texts within that distance of a third are linked to each other at the original threshold.
        """
        return self._replace(percent=ceil((100 + self.percent) / 2))


def _count_singleton_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles that are unique to each ``row``, as ``lone``. Rows without any are omitted."""
    num_partitions = get_shuffle_partitions(texts)

    def preaggregate_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Map each batch's distinct shingles to their row, or a sentinel if shared, in one record per partition."""
        for batch in split_batches(batches, "data", _BYTES_PER_TALLY):
            shingle_sets = similarity.shingles(batch["data"])
            encoded = shingle_sets.flatten().dictionary_encode()
            shingles, shingle_ids = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy(),
            )
            rows = np.empty(len(shingles), np.int64)
            rows[shingle_ids] = np.repeat(
                batch["row"].to_numpy(), list_lengths(shingle_sets)
            )
            rows[np.bincount(shingle_ids) > 1] = _MULTIPLE_ROWS_SENTINEL

            partition_ids = ((shingles >> 16) % num_partitions).astype(
                np.min_scalar_type(num_partitions)
            )
            order = np.argsort(partition_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(partition_ids[order]))
            offsets = np.append(starts, len(order))
            list_columns = [
                to_list_array(column[order], offsets) for column in (shingles, rows)
            ]
            yield pa.record_batch(
                [partition_ids[order[starts]].astype(np.int32), *list_columns],
                ["route", "shingles", "rows"],
            )

    return (
        texts.select("row", "data")
        .mapInArrow(
            preaggregate_shingles, "route int, shingles array<long>, rows array<long>"
        )
        .repartitionById(num_partitions, "route")
        .select("route", "rows", F.posexplode("shingles").alias("place", "shingle"))
        .groupBy("route", "shingle")
        .agg(F.count("*").alias("batches"), F.min(F.get("rows", "place")).alias("row"))
        .filter((F.col("batches") == 1) & (F.col("row") != _MULTIPLE_ROWS_SENTINEL))
        .groupBy("row")
        .agg(F.count("*").alias("lone"))
    )


def _build_candidate_sets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows that share enough shingles to possibly meet the threshold, each with its ``shingles``."""
    size = F.col("size")
    counts_df = texts.select("row", "size").join(
        _count_singleton_shingles(texts, similarity), "row", "left"
    )
    candidates_df = scratch.write(
        counts_df.filter(
            (size > 0) & similarity.reaches(size - F.zeroifnull("lone"), size)
        )
    ).rows
    shingles = text_udf(similarity.shingles, "array<long>")("data")
    return texts.join(candidates_df, "row", "left_semi").select(
        "row", "size", "copies", shingles.alias("shingles")
    )


def _filter_shared_shingles(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep only the ``shingles`` that occur in multiple rows, and add each row's ``rarest`` for prefix filtering.

    A row's most frequent shingles cannot link it on their own if there are fewer of them than the required overlap.
    The rarest shingle that two linked rows share is therefore among the remaining shingles of both.
    """
    postings_df = sets_df.select(
        "row", "size", "copies", F.explode("shingles").alias("shingle")
    )
    shared_df = lookup(
        postings_df,
        postings_df.groupBy("shingle").count().filter("count > 1"),
        "shingle",
    )
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )["shingle"]
    rarest = F.filter(
        "shingles", lambda _, i: similarity.reaches(i.cast("long") + 1, F.col("size"))
    )
    grouped_df = (
        shared_df.repartition("row")
        .groupBy("row", "size", "copies")
        .agg(most_frequent_first.alias("shingles"))
    )
    return grouped_df.withColumn("rarest", rarest)


def _assign_leaders(
    sets_df: DataFrame, leader_similarity: SimilarityConfig
) -> DataFrame:
    """Assign each row a ``leader`` and an ``order``, the sort key for block assignment.

    One row is sampled per ``rarest`` shingle, and each row is compared with the sample for its most frequent such
    shingle. The sampled row becomes its leader if the two meet ``leader_similarity``; otherwise it is its own leader.
    """
    postings_df = sets_df.select("row", F.explode("rarest").alias("shingle"))
    samples_df = postings_df.groupBy("shingle").agg(
        F.struct(F.count("*"), F.min_by("row", F.xxhash64("row")).alias("drawn"))
    )
    candidates_df = lookup(postings_df, samples_df.toDF("shingle", "draw"), "shingle")
    selected_df = candidates_df.groupBy("row").agg(
        F.max("draw")["drawn"].alias("drawn")
    )
    other_sets_df = sets_df.select("row", F.struct("row", "size", "shingles")).toDF(
        "drawn", "other"
    )
    pairs_df = lookup(sets_df.join(selected_df, "row"), other_sets_df, "drawn")

    overlap = F.size(F.array_intersect("shingles", "other.shingles")).cast("long")
    is_similar = leader_similarity.reaches(
        overlap, F.col("size") + F.col("other.size") - overlap
    )
    # Two sets share a MinHash with probability equal to their similarity, so this order keeps most links within a block.
    own_sort_key, other_sort_key = (
        F.array(F.array_min(f"{prefix}shingles"), f"{prefix}size", f"{prefix}row")
        for prefix in ("", "other.")
    )
    keyed_df = pairs_df.withColumn(
        "order", F.when(is_similar, other_sort_key).otherwise(own_sort_key)
    )
    return keyed_df.select(
        "row",
        "size",
        "copies",
        "rarest",
        "order",
        F.element_at("order", -1).alias("leader"),
    )


def _assign_blocks(leaders_df: DataFrame, block_rows: int) -> DataFrame:
    """Add each row's ``block`` and the document count of its leader's ``clique``. Every block but the last is full."""
    row_weight = F.ceil(F.col("size") / _SHINGLES_PER_PLACE)
    cumulative_df = compute_running_totals(
        leaders_df, ["order", "row"], {"place": row_weight}
    ).rows
    blocked_df = cumulative_df.withColumn(
        "block", integer_divide(F.col("place") - row_weight, block_rows)
    ).drop("order", "place")
    return lookup(
        blocked_df,
        leaders_df.groupBy("leader").agg(F.sum("copies").alias("clique")),
        "leader",
    )


def _find_candidate_blocks(
    blocked_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``row`` with every block (``other``), including its own, that may hold a match outside its clique."""
    size = F.col("size")
    row_cols = blocked_df.drop("rarest").columns
    postings_df = blocked_df.select(*row_cols, F.explode("rarest").alias("shingle"))
    largest_cliques_df = postings_df.groupBy("shingle").agg(
        F.max(F.struct("clique", "leader"))["leader"].alias("main")
    )
    postings_df = lookup(postings_df, largest_cliques_df, "shingle").withColumn(
        "in_main", F.col("leader") == F.col("main")
    )
    # The blocks that contain a shingle are mostly adjacent, so rows are joined to one bitmap per page of blocks.
    block_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        (F.col("block") % _BLOCKS_PER_PAGE).cast("int"),
    )
    bitmaps_df = postings_df.groupBy(
        "shingle", "in_main", integer_divide("block", _BLOCKS_PER_PAGE).alias("page")
    ).agg(
        F.bit_or(block_bit).alias("bits"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
    )

    # Rows in a shingle's largest clique probe only the rows outside it, which avoids a self-join of that clique.
    probe_keys = F.when(F.col("in_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    joined_df = lookup(
        postings_df.withColumn("in_main", F.explode(probe_keys)),
        bitmaps_df,
        ["shingle", "in_main"],
    )
    passes_length_filter = similarity.reaches(
        size, F.col("smallest")
    ) & similarity.reaches(F.col("largest"), size)
    pages_df = (
        joined_df.filter(passes_length_filter)
        .groupBy(*row_cols, "page")
        .agg(F.bit_or("bits").alias("bits"))
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_BLOCKS_PER_PAGE - 1)),
        lambda bit: F.getbit("bits", bit) == 1,
    )
    other_block = F.col("page") * _BLOCKS_PER_PAGE + F.col("bit")
    return pages_df.withColumn("bit", F.explode(set_bits)).select(
        *row_cols, other_block.alias("other")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def _compute_block_links(
    sets_df: DataFrame, candidate_blocks_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the link count and component ``root`` for each block pair where a ``row`` has links outside its clique."""

    def compare_block_pair(tile: pa.Table) -> pa.Table:
        row, size, copies, block = (
            tile[name].to_numpy() for name in ("row", "size", "copies", "block")
        )
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        shingles = tile["shingles"].combine_chunks()
        leader = tile["leader"].to_numpy()
        overlaps = overlap_counts(shingles.take(left), shingles.take(right))

        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = similarity.reaches(
            overlaps, size[left, None] + size[right] - overlaps
        )
        adjacency = (adjacency | adjacency.T) & (leader != leader[:, None])
        link_counts = adjacency @ copies
        return pa.table(
            {
                "row": row,
                "links": link_counts,
                "root": row[_find_component_roots(adjacency)],
            }
        ).filter(link_counts > 0)

    return (
        lookup(candidate_blocks_df, sets_df.select("row", "shingles"), "row")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(compare_block_pair, "row long, links long, root long")
    )


def _compute_links(
    texts: DataFrame,
    similarity: SimilarityConfig,
    leader_similarity: SimilarityConfig,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (row, links, root) records: partial link counts to sum per row, and edges that span each component."""
    candidates_df = scratch.write(
        _build_candidate_sets(texts, similarity, scratch)
    ).rows
    sets_df = scratch.write(_filter_shared_shingles(candidates_df, similarity)).rows
    leaders_df = scratch.write(_assign_leaders(sets_df, leader_similarity)).rows
    blocked_df = scratch.write(_assign_blocks(leaders_df, block_rows)).rows
    clique_links_df = blocked_df.select(
        "row", F.col("clique") - F.col("copies"), "leader"
    )
    return _compute_block_links(
        sets_df, _find_candidate_blocks(blocked_df, similarity), similarity
    ).union(clique_links_df)


def _cluster_texts(
    documents: DataFrame,
    similarity: SimilarityConfig,
    leader_similarity: SimilarityConfig,
    key: str,
    text: str,
    block_rows: int,
) -> DataFrame:
    """Return each distinct text's ``digest``, ``size``, ``links`` and ``first``, its cluster's smallest (key, digest).

    ``leader_similarity`` is the threshold for assigning a row to a leader. The clusters are exact if it is at least
    ``similarity``, and the link counts are exact if it is at least ``similarity.halved()``.
    """
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be from 1 to 100 percent"
        )
    limit_arrow_batch_size(documents)
    spark = documents.sparkSession
    texts = (
        documents.select(F.col(key).alias("key"), text_bytes(text).alias("data"))
        .groupBy(digest("data").alias("digest"))
        .agg(
            F.first("data").alias("data"),
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
        )
        .withColumns(
            {
                "size": text_udf(similarity.sizes, "long")("data"),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    with scratch_space(spark) as scratch, shuffles_released(spark):
        texts = scratch.write(texts).rows
        links_df = scratch.write(
            _compute_links(texts, similarity, leader_similarity, block_rows, scratch)
        ).rows
        components_df = connected_components(
            links_df.select("row", "root").toDF("a", "b")
        ).toDF("row", "group")

        duplicate_links = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        members_df = (
            texts.join(components_df, "row", "left")
            .join(
                links_df.groupBy("row").agg(F.sum("links").alias("links")),
                "row",
                "left",
            )
            .withColumns(
                {
                    "group": F.coalesce("group", "row"),
                    "links": F.zeroifnull("links") + duplicate_links,
                }
            )
        )
        members_df = scratch.write(
            members_df.select("digest", "key", "size", "links", "group")
        ).rows
        representatives_df = members_df.groupBy("group").agg(
            F.min(F.struct(F.isnull("key"), "key", "digest")).alias("first")
        )
        return checkpoint_df(
            lookup(members_df, representatives_df, "group").select(
                "digest", "size", "links", "first"
            )
        )


def cluster_similar_documents(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (the number of similar rows) and ``component_id`` (the cluster's smallest key).

    Texts are split on ASCII whitespace, with A to Z lowercased. A text that is null or has no words has no shingles
    and no links. Duplicate rows are linked like any other identical texts. Null keys sort last, so one is used only if
    its cluster has no other key. Existing columns with these three names are replaced; all rows and other columns are
    preserved. ``block_rows`` bounds the memory per task without affecting the result.
    """
    digest_col = unique_column_name(documents, "digest")
    cluster_col = unique_column_name(documents, "group")
    clusters_df = _cluster_texts(
        documents, similarity, similarity.halved(), key, text, block_rows
    )
    df = documents.withColumn(digest_col, digest(text_bytes(text)))
    df = lookup(
        df,
        clusters_df.select("digest", F.struct("*")).toDF(digest_col, cluster_col),
        digest_col,
        "left",
    )

    cluster = F.col(cluster_col)
    component_id = F.when(cluster["size"] > 0, cluster["first"]["key"]).otherwise(
        F.col(key)
    )
    output_fields = F.struct(
        cluster["size"].alias("n_shingles"),
        cluster["links"].alias("n_links"),
        component_id.alias("component_id"),
    )
    return with_struct_fields(df, output_fields).drop(digest_col, cluster_col)


def remove_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = 256,
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each cluster that ``cluster_similar_documents`` finds.

    Texts without words belong to no cluster and are all kept. Rows with the same key and text are deduplicated to
    one arbitrary row.
    """
    clusters_df = _cluster_texts(
        documents, similarity, similarity, key, text, block_rows
    )
    dedup_key = unique_column_name(documents, "identity")
    df = documents.withColumn(
        dedup_key,
        F.struct(F.col(key).alias("key"), digest(text_bytes(text)).alias("digest")),
    )

    is_representative = F.col("key").eqNullSafe(F.col("first.key")) & (
        F.col("digest") == F.col("first.digest")
    )
    retained_df = lookup(
        df.select(f"{dedup_key}.*").distinct(), clusters_df, "digest"
    ).filter(is_representative | (F.col("size") == 0))
    retained_df = retained_df.select(F.struct("key", "digest").alias(dedup_key))
    return (
        df.dropDuplicates([dedup_key])
        .join(retained_df, dedup_key, "left_semi")
        .drop(dedup_key)
    )

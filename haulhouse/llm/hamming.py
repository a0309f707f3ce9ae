"""Exact nearest neighbors of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments and indexed by each. Two codes that differ in fewer than m * (r + 1) bits differ in at
most r bits of some segment. The search therefore probes all segments at radius 0, 1, 2 and so on, verifies the
candidates, and finishes a query as soon as its k-th smallest distance is below that bound.
"""

from itertools import pairwise
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName, item_at
from haulhouse.operators.joins import lookup
from haulhouse.sources.scratch import checkpoint_df, scratch_space, shuffles_released

# A probe costs a shuffled row while a candidate costs only a comparison, so buckets are sized to hold several codes.
_CODES_PER_BUCKET = 16
_NARROWEST_SEGMENT, _WIDEST_SEGMENT = 4, 32

Segments = list[tuple[int, int]]


def sign_code(vector: ColumnOrName) -> Column:
    """Quantize a vector to one bit per element, set if it is positive, packed into bytes most significant bit first.

    A null or NaN element gives 0. A null or empty vector has a null code.
    """

    def encode_hex_byte(offset: Column) -> Column:
        bits = (
            F.when(
                F.nanvl(F.get(vector, offset + bit), F.lit(0)) > 0, 128 >> bit
            ).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    offsets = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), "")),
    )


def _plan_segments(num_bits: int, num_codes: int) -> Segments:
    """Split the bits into ranges of roughly equal width, which grows with the logarithm of the number of codes."""
    width = min(
        max(log2(max(num_codes, 1) / _CODES_PER_BUCKET), _NARROWEST_SEGMENT),
        _WIDEST_SEGMENT,
    )
    num_segments = ceil(num_bits / width)
    return list(pairwise(num_bits * i // num_segments for i in range(num_segments + 1)))


def _segment_values(code_col: str, segments: Segments) -> Column:
    hex_digits = F.rpad(F.hex(code_col), segments[-1][1] // 4, "0")

    def extract_bits(start: int, end: int) -> Column:
        nibbles = F.conv(
            F.substring(hex_digits, start // 4 + 1, ceil(end / 4) - start // 4), 16, 10
        ).cast("long")
        return F.shiftright(nibbles, -end % 4).bitwiseAND((1 << (end - start)) - 1)

    return F.array(*(extract_bits(*segment) for segment in segments))


def _generate_probes(
    queries_df: DataFrame, segments: Segments, radius: int
) -> DataFrame:
    """Generate every value that differs from a query segment in exactly ``radius`` bits."""
    probes_df = queries_df.select(
        "*", F.posexplode("wanted").alias("segment", "value"), F.lit(-1).alias("bit")
    )
    # Prune using a lower bound on the distance of any code first found in this segment.
    probes_df = probes_df.filter(
        F.col("segment") + radius * len(segments) <= F.col("bound")
    )
    last_bit = item_at([end - start - 1 for start, end in segments], "segment")
    flipped = F.col("value").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    )
    for _ in range(radius):
        next_bits = F.when(
            F.col("bit") < last_bit, F.sequence(F.col("bit") + 1, last_bit)
        )
        probes_df = probes_df.withColumn("bit", F.explode(next_bits)).withColumn(
            "value", flipped
        )
    return probes_df


def _verify_candidates(
    probes_df: DataFrame, index_df: DataFrame, segments: Segments, radius: int
) -> DataFrame:
    """Return candidates within each query's distance bound. Only the first matching probe counts, to avoid duplicates."""
    segment_distances = [
        F.bit_count(F.col("wanted")[i].bitwiseXOR(F.col("parts")[i]))
        for i in range(len(segments))
    ]
    matches_df = (
        index_df.join(probes_df, ["segment", "value"])
        .withColumn("distance", sum(segment_distances))
        .filter("distance <= bound")
    )
    for i, segment_distance in enumerate(segment_distances):
        matches_df = matches_df.filter(
            segment_distance >= radius + (F.col("segment") > i).cast("int")
        )
    return matches_df.select("query", "neighbor_id", "distance")


def _top_k_per_group(
    df: DataFrame, k: int, group_col: str, *order_cols: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled whole to one task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def find_nearest_neighbors(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    *,
    key: str = "vec_id",
    code: str = "code"
) -> DataFrame:
    """Return each query's ``k`` nearest rows by Hamming distance: ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    Both inputs need a key and a binary code; other columns are ignored. Ties are broken by the smaller key. A query
    that is in the corpus matches itself, and all rows are returned if there are fewer than ``k``. Rows with a null key
    or code are dropped from both inputs, duplicate rows count once, and shorter codes are padded with zero bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus_df.sparkSession
    corpus_df = (
        corpus_df.select(key, code).toDF("neighbor_id", "code").dropna().distinct()
    )
    queries_df = (
        queries_df.select(key, code).toDF("query_id", "query").dropna().distinct()
    )

    with scratch_space(spark) as scratch, shuffles_released(spark):
        # Among rows with the same code, only the k smallest keys can appear in any result.
        corpus_df, corpus_metrics = scratch.write(
            _top_k_per_group(corpus_df, k, "code", "neighbor_id"),
            codes=F.count("*"),
            bytes=F.max(F.length("code")),
        )
        queries_df, query_metrics = scratch.write(
            queries_df, bytes=F.max(F.length("query"))
        )
        num_codes = corpus_metrics["codes"] or 0
        num_bits = 8 * max(corpus_metrics["bytes"] or 1, query_metrics["bytes"] or 1)
        segments = _plan_segments(num_bits, num_codes)
        index_df = corpus_df.select(
            "neighbor_id", _segment_values("code", segments).alias("parts")
        )
        index_df = scratch.write(index_df).rows.select(
            "*", F.posexplode("parts").alias("segment", "value")
        )

        distinct_queries_df = (
            queries_df.select("query")
            .distinct()
            .withColumn("wanted", _segment_values("query", segments))
        )
        active_df, top_k_df = (
            distinct_queries_df.withColumn("bound", F.lit(num_bits)),
            None,
        )
        for radius in range(max(end - start for start, end in segments) + 1):
            matches_df = _verify_candidates(
                _generate_probes(active_df, segments, radius),
                index_df,
                segments,
                radius,
            )
            matches_df = (
                matches_df.unionByName(top_k_df.drop("rank")) if radius else matches_df
            )
            top_k_df = scratch.write(
                _top_k_per_group(matches_df, k, "query", "distance", "neighbor_id")
            ).rows

            kth_neighbor_df = top_k_df.filter(F.col("rank") == min(k, num_codes))
            bounded_df = active_df.join(kth_neighbor_df, "query", "left").withColumn(
                "bound", F.least("bound", "distance")
            )
            remaining_df = bounded_df.filter(
                F.col("bound") >= len(segments) * (radius + 1)
            ).select(active_df.columns)
            active_df, active_metrics = scratch.write(
                remaining_df, queries=F.count("*")
            )
            if not (active_metrics["queries"] and num_codes):
                break
        return checkpoint_df(
            lookup(queries_df, top_k_df, "query").select(
                "query_id", "rank", "neighbor_id", "distance"
            )
        )

"""Benchmark decontamination: find and remove passages in training texts that overlap with benchmark items.

The items are hash-partitioned, and a separate task builds a suffix automaton for each partition. Every executor
memory-maps the automata from one file, and the texts are scanned against them in a single pass without a shuffle.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.automaton import UNKNOWN_WORD, SuffixAutomaton, WindowIndex
from haulhouse.llm.columns import (
    limit_arrow_batch_size,
    text_bytes,
    text_udf,
    with_struct_fields,
)
from haulhouse.llm.mapped import (
    MAX_MAPPED_BYTES,
    SERIALIZED_BATCH_SCHEMA,
    MappedFile,
    publish_batches,
    serialize_batch,
)
from haulhouse.llm.ragged import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from haulhouse.llm.texts import NOT_ALPHANUMERIC, SPANS_TYPE, Spans, Texts, Words

_RESULT_SCHEMA = f"n_words long, n_hit long, longest_match long, hits {SPANS_TYPE}, item_ids array<string>, kept binary"

# Each index partition is stored as one row, with a list column per array.
_ARRAY_TYPES = dict.fromkeys(
    [*SuffixAutomaton._fields, *WindowIndex._fields, "sizes"], pa.int32()
) | {
    "moves": pa.int64(),
    "windows": pa.int64(),
    "words": pa.large_binary(),
    "item_ids": pa.string(),
}
_INDEX_PARTITION_SCHEMA = pa.schema(
    {name: pa.list_(dtype) for name, dtype in _ARRAY_TYPES.items()}
)


def _normalized_words(column: pa.Array) -> Words:
    return Texts.of(column).lower().words(NOT_ALPHANUMERIC)


def _publish_benchmark_index(
    benchmark: DataFrame, window: int, part_bytes: int, max_bytes: int
) -> MappedFile:
    def build_partition_index(partition: pa.Table) -> pa.Table:
        words = _normalized_words(partition["data"].combine_chunks())
        encoded = words.values.dictionary_encode()
        automaton = SuffixAutomaton.of(
            to_list_array(encoded.indices, words.offsets).to_pylist()
        )
        index = WindowIndex.of(
            automaton, encoded.indices.to_numpy(), words.offsets, window
        )
        arrays = (
            automaton._asdict() | index._asdict() | {"sizes": np.unique(index.sizes())}
        )
        arrays |= {
            "words": encoded.dictionary,
            "item_ids": partition["item_id"].combine_chunks(),
        }
        batch = pa.record_batch(
            {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in arrays.items()
            }
        )
        return pa.table(serialize_batch(batch, _INDEX_PARTITION_SCHEMA))

    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes("text").alias("data")
    ).distinct()
    num_partitions = ceil(
        (items_df.agg(F.sum(F.length("data") + 1)).first()[0] or 1) / part_bytes
    )
    partitioned_df = items_df.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "data"), num_partitions)
    ).repartition(num_partitions, "part")
    return publish_batches(
        partitioned_df.groupBy("part").applyInArrow(
            build_partition_index, SERIALIZED_BATCH_SCHEMA
        ),
        _INDEX_PARTITION_SCHEMA,
        max_bytes,
    )


class _PartitionMatches(NamedTuple):
    """Matches from one index partition. The rows of ``windows`` hold text indices, starts, ends and match lengths."""

    windows: np.ndarray
    item_rows: np.ndarray
    item_ids: pa.Array


_NO_MATCHES = _PartitionMatches(
    np.empty((4, 0), np.int64), np.empty(0, np.int64), pa.array([], pa.string())
)


def _find_known_word_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the positions in each run of at least ``min_length`` known words within a text, with -1 after each run.

    Only these runs can contain a match.
    """
    is_run_start = run_start_mask(word_ids == UNKNOWN_WORD)
    is_run_start[offsets[offsets < len(word_ids)]] = True
    starts, lengths = find_runs(is_run_start)
    is_candidate = (word_ids[starts] != UNKNOWN_WORD) & (lengths >= min_length)
    return np.insert(
        concat_ranges(starts[is_candidate], lengths[is_candidate]),
        lengths_to_offsets(lengths[is_candidate])[1:],
        -1,
    )


def _scan(
    partition: pa.RecordBatch, words: pa.DictionaryArray, offsets: np.ndarray
) -> _PartitionMatches:
    arrays = {name: partition[name].flatten() for name in _INDEX_PARTITION_SCHEMA.names}
    if not len(arrays["sizes"]):
        return _NO_MATCHES
    automaton = SuffixAutomaton(
        *(arrays[name].to_numpy() for name in SuffixAutomaton._fields)
    )
    index = WindowIndex(*(arrays[name].to_numpy() for name in WindowIndex._fields))
    min_window_size = arrays["sizes"][0].as_py()

    word_ids = (
        pc.index_in(words.dictionary, arrays["words"])
        .fill_null(UNKNOWN_WORD)
        .take(words.indices)
        .to_numpy()
    )
    positions = _find_known_word_runs(word_ids, offsets, min_window_size)
    matches = index.find(
        automaton, np.append(word_ids, UNKNOWN_WORD)[positions], min_window_size
    )
    ends = positions[matches.lasts] + 1
    rows = np.searchsorted(offsets, ends) - 1

    window_rows, windows = np.unique([rows, matches.windows], axis=1)
    pair_indices, items = index.items(windows)
    window_matches = np.array(
        [rows, ends - index.sizes(matches.windows), ends, matches.matched]
    )
    item_rows, items = np.unique([window_rows[pair_indices], items], axis=1)
    return _PartitionMatches(window_matches, item_rows, arrays["item_ids"].take(items))


def _collect_sorted_ids(
    rows: np.ndarray, ids: pa.Array, num_texts: int
) -> pa.ListArray:
    pairs = (
        pa.table({"row": rows, "id": ids})
        .drop_null()
        .group_by(["row", "id"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by([("row", "ascending"), ("id", "ascending")])
    return to_list_array(
        pairs["id"].combine_chunks(),
        np.searchsorted(pairs["row"].to_numpy(), np.arange(num_texts + 1)),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    coverage_percent: int = 5,
    text: str = "text",
    part_bytes: int = 2 << 20,
    max_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Find and remove the passages in each text that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is an n-gram of
    ``window`` words from an item, or the whole item if it is shorter. Every word inside an occurrence of a window
    counts as matched. All rows and other columns are preserved, and these columns are added or replaced:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``hits``: the spans of matched words, as ``start`` and exclusive ``end``;
    - ``longest_match``: the word count of the longest match with a single item that ends in a window, or 0 if none;
    - ``item_ids``: the IDs of the items with a matching window, as sorted distinct strings;
    - ``kept``: the text with the matched spans removed;
    - ``contaminated``: whether at least one word, and at least ``coverage_percent`` percent of the words, matched.

    Null texts are treated as empty, and duplicate rows are processed independently. An item without words matches
    nothing, and one with a null ID still matches but is omitted from ``item_ids``. Each automaton indexes about
    ``part_bytes`` of items, which bounds the memory needed to build it without affecting the result. The full index
    takes about twelve times the items' size on each executor's disk, and is limited to ``max_bytes``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    index_file = _publish_benchmark_index(benchmark, window, part_bytes, max_bytes)

    def decontaminate_batch(column: pa.Array) -> pa.Array:
        words = _normalized_words(column)
        encoded = words.values.dictionary_encode()
        windows, item_rows, item_ids = zip(
            _NO_MATCHES,
            *(
                _scan(partition, encoded, words.offsets)
                for partition in index_file.batches()
            ),
        )
        rows, starts, ends, match_lengths = np.hstack(windows)
        spans = Spans.union(rows, starts, ends)
        longest_match = np.zeros(len(column), np.int64)
        np.maximum.at(longest_match, rows, match_lengths)
        byte_spans = Spans(
            spans.rows, words.starts[spans.starts], words.ends[spans.ends - 1]
        )
        return to_struct_array(
            n_words=np.diff(words.offsets),
            n_hit=spans.covered(len(column)),
            longest_match=longest_match,
            hits=spans.to_arrow(words.offsets),
            item_ids=_collect_sorted_ids(
                np.concatenate(item_rows), pa.concat_arrays(item_ids), len(column)
            ),
            kept=byte_spans.cut_from(Texts.of(column)).to_arrow(),
        )

    limit_arrow_batch_size(documents)
    annotated_df = with_struct_fields(
        documents, text_udf(decontaminate_batch, _RESULT_SCHEMA)(text_bytes(text))
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.col("n_hit") * 100 >= F.col("n_words") * coverage_percent
    )
    return annotated_df.withColumns(
        {"kept": F.col("kept").cast("string"), "contaminated": is_contaminated}
    )

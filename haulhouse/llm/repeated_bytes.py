"""Suffix-array deduplication: remove every long byte string that occurs more than once (Lee et al., 2022).

Merging the suffix arrays of all shards pairwise would be quadratic in the corpus size. The text is therefore
partitioned by minimiser first, so a window can appear in two shards only if they are adjacent within one task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.columns import (
    unique_column_name,
    text_bytes,
    text_udf,
    with_struct_fields,
)
from haulhouse.llm.minimisers import WindowConfig, with_repeated_spans
from haulhouse.llm.ragged import run_start_mask, chunks, concat_ranges, to_struct_array
from haulhouse.llm.suffix_arrays import (
    MAX_INPUT_BYTES,
    SuffixComparator,
    build_lcp_array,
    build_suffix_array,
)
from haulhouse.llm.texts import SPANS_TYPE, Spans, Texts

_MINIMISER_BYTES = 40
_MAX_UTF8_CHAR_BYTES = 4


def first_equal_windows(
    stretches: Texts, minimisers: np.ndarray, length: int, shard_bytes: int
) -> np.ndarray:
    """Map each ``length``-byte window in the segments to a canonical position shared by all identical windows.

    Identical windows are adjacent in a shard's suffix array, with a common prefix of ``length`` bytes. When a
    minimiser's segments cross a shard boundary, the shard's distinct windows are merged into those of earlier shards
    by binary search.
    """
    data, offsets = stretches
    window_starts = concat_ranges(offsets[:-1], stretches.lengths - length + 1)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[window_starts] = True
    minimiser_at = np.repeat(minimisers, stretches.lengths)
    comparator = SuffixComparator(data, length)

    canonical_positions = np.empty(len(data), np.int64)
    merged = np.empty(0, np.int64)
    for shard in chunks(stretches.lengths, shard_bytes):
        start = offsets[shard.start]
        end = offsets[shard.stop]
        suffix_array = build_suffix_array(data[start:end])
        group_ids = np.cumsum(
            build_lcp_array(data[start:end], suffix_array, length) < length
        )
        window_ranks = np.flatnonzero(is_window_start[start + suffix_array])
        sorted_starts = start + suffix_array[window_ranks]
        is_group_start = run_start_mask(group_ids[window_ranks])
        distinct = sorted_starts[is_group_start]

        first_minimiser, last_minimiser = minimisers[shard][[0, -1]]
        merged = merged[minimiser_at[merged] == first_minimiser]
        boundary_indices = np.flatnonzero(
            np.isin(minimiser_at[distinct], [first_minimiser, last_minimiser])
        )
        insertion_points, is_match = comparator.search(
            merged, distinct[boundary_indices]
        )
        distinct[boundary_indices[is_match]] = merged[insertion_points[is_match]]
        merged = np.insert(
            merged, insertion_points[~is_match], distinct[boundary_indices[~is_match]]
        )

        canonical_positions[sorted_starts] = distinct[np.cumsum(is_group_start) - 1]
    return canonical_positions[window_starts]


def _align_to_char_boundaries(spans: Spans, texts: Texts) -> Spans:
    """Shrink spans so that they do not split a UTF-8 character."""
    is_continuation_byte = np.append(texts.data >> 6 == 0b10, False)
    is_continuation_byte[texts.offsets] = False
    rows, starts, ends = spans
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        starts, ends = (
            starts + is_continuation_byte[starts],
            ends - is_continuation_byte[ends],
        )
    return Spans(*(column[starts < ends] for column in (rows, starts, ends)))


def remove_repeated_bytes(
    df: DataFrame,
    length: int = 200,
    *,
    text: str = "text",
    whole_characters: bool = False,
    shard_bytes: int = 1 << 18,
    bucket_rows: int = 1000,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Adds ``kept`` (the remaining UTF-8 bytes) and ``removed`` (the maximal removed spans, as ``start`` and exclusive
    ``end``). Existing columns with those names are replaced; all others are preserved. All occurrences are removed,
    including the first. Occurrences may overlap or be in the same text, but never cross text boundaries. Duplicate
    rows count as separate occurrences, null is treated as empty, and texts shorter than ``length`` are unchanged.

    With ``whole_characters``, partially covered characters are retained, so ``kept`` remains valid UTF-8.
    ``shard_bytes`` and ``bucket_rows`` limit per-task memory and do not affect the result.
    """
    if shard_bytes + 2 * length > MAX_INPUT_BYTES:
        raise ValueError(
            f"shard_bytes and two windows must fit in {MAX_INPUT_BYTES} bytes"
        )

    def remove_spans(column: pa.Array, repeats: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        spans = Spans.of(repeats, texts.offsets)
        if whole_characters:
            spans = _align_to_char_boundaries(spans, texts)
        return to_struct_array(
            kept=spans.cut_from(texts).to_arrow(), removed=spans.to_arrow(texts.offsets)
        )

    classify = partial(first_equal_windows, length=length, shard_bytes=shard_bytes)
    config = WindowConfig(
        length, None, min(_MINIMISER_BYTES, (length + 1) // 2), classify, bucket_rows
    )
    repeats_col = unique_column_name(df, "repeats")
    with_spans_df = with_repeated_spans(df, text, F.lit(0), config, repeats_col)
    result = text_udf(remove_spans, f"kept binary, removed {SPANS_TYPE}")(
        text_bytes(text), repeats_col
    )
    return with_struct_fields(with_spans_df, result).drop(repeats_col)

"""Substring deduplication: keep a long word sequence in the first document containing it and remove it from later ones.

Windows are shuffled to their buckets as super-k-mers (Deorowicz et al., 2015), then counted by sorting.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.columns import (
    unique_column_name,
    text_bytes,
    text_udf,
    with_struct_fields,
)
from haulhouse.llm.minimisers import WindowConfig, with_repeated_spans
from haulhouse.llm.ragged import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from haulhouse.llm.texts import SPANS_TYPE, WHITESPACE, Spans, Texts

_MINIMISER_WORDS = 8
_MAX_ID_SENTINEL = (1 << 63) - 1


def sorted_window_ranks(
    stretches: Texts, _minimisers: np.ndarray, length: int
) -> np.ndarray:
    """Return the dense rank of each ``length``-word window in the segments.

    Words are dictionary-encoded, and windows are sorted as fixed-width byte strings of word ids.
    """
    words = stretches.words(WHITESPACE)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts = concat_ranges(words.offsets[:-1], np.diff(words.offsets) - length + 1)
    windows = (
        sliding_window_view(word_ids, length)[starts]
        .view(f"S{length * word_ids.itemsize}")
        .ravel()
    )
    order = np.argsort(windows)
    ranks = np.empty(len(windows), np.int64)
    ranks[order] = np.cumsum(run_start_mask(windows[order])) - 1
    return ranks


def _drop_words(column: pa.Array, repeats: pa.Array) -> pa.Array:
    words = Texts.of(column).words(WHITESPACE)
    spans = Spans.of(repeats, words.offsets)
    word_counts = np.diff(words.offsets)
    remaining = words.values.filter(spans.outside(len(words.values)))
    words_by_text = to_list_array(
        remaining, lengths_to_offsets(word_counts - spans.covered(len(word_counts)))
    )
    deduplicated = pc.binary_join(words_by_text, pa.scalar(b" ", remaining.type))
    return to_struct_array(
        n_words=word_counts, kept=deduplicated, removed=spans.to_arrow(words.offsets)
    )


def remove_repeated_words(
    df: DataFrame,
    length: int = 50,
    *,
    key: str = "doc_id",
    text: str = "text",
    bucket_rows: int = 1000,
) -> DataFrame:
    """Remove every word covered by a ``length``-word sequence that also occurs in a document with a smaller key.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``kept`` (the remaining
    words, joined by single spaces) and ``removed`` (spans of word indices, as ``start`` and exclusive ``end``).
    Existing columns with those names are replaced; all others are preserved.

    The key is an integer, and nulls sort last. Rows with the same key, including duplicate rows, are not deduplicated
    against each other. A null text has no words. ``bucket_rows`` limits per-task memory and does not affect the
    result.
    """
    ngram_size = min(_MINIMISER_WORDS, (length + 1) // 2)
    config = WindowConfig(
        length,
        WHITESPACE,
        ngram_size,
        partial(sorted_window_ranks, length=length),
        bucket_rows,
    )
    doc_key = F.coalesce(F.col(key).cast("long"), F.lit(_MAX_ID_SENTINEL))
    repeats_col = unique_column_name(df, "repeats")
    with_spans_df = with_repeated_spans(df, text, doc_key, config, repeats_col)

    seen_spans = F.filter(repeats_col, lambda span: span["owner"] < doc_key)
    result = text_udf(_drop_words, f"n_words long, kept binary, removed {SPANS_TYPE}")(
        text_bytes(text), seen_spans
    )
    return (
        with_struct_fields(with_spans_df, result)
        .withColumn("kept", F.col("kept").cast("string"))
        .drop(repeats_col)
    )

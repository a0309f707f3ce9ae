"""Co-locate identical byte or word windows without shuffling each window individually.

A window's minimiser is the minimum hash of its short n-grams, so identical windows have the same minimiser (Roberts
et al., 2004). Consecutive windows usually share a minimiser. Each such run is shuffled to its minimiser's bucket as
one string, called a segment here (a super-k-mer in genomics) and identified by the ``stretch`` column. Hashes only
determine the bucket: within a bucket, a caller-supplied function compares the actual windows.

Three optimizations limit bucket size and skew:

- A segment whose minimiser occurs only once in the corpus contains no repeats, so its text is never shuffled.
- Identical segments are aggregated before the shuffle, so a group of duplicates adds only one row per bucket.
- If a minimiser has too many distinct segments, e.g. around a common line, they are searched recursively as separate
  texts with longer n-grams. Recursion ends at the latest when the n-gram is the whole window, which removes the skew.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.columns import (
    limit_arrow_batch_size,
    digest,
    unique_column_name,
    text_bytes,
)
from haulhouse.llm.ragged import (
    run_start_mask,
    list_lengths,
    segment_ids,
    concat_ranges,
    find_runs,
)
from haulhouse.llm.texts import Texts, range_hashes, split_batches, word_hashes
from haulhouse.operators.joins import lookup
from haulhouse.sources.scratch import (
    ScratchSpace,
    checkpoint_df,
    scratch_space,
    shuffles_released,
)

_WINDOWS_PER_PASS = 1 << 15
# Each recursion level reduces the number of n-grams per window by roughly this factor.
_NARROWING = 6


class WindowConfig(NamedTuple):
    """Configuration for the repeated-window search.

    A window is ``length`` consecutive words delimited by ``separators``, or bytes if no separators are given.
    ``gram`` is the minimiser's n-gram length. ``classify`` takes segments sorted by minimiser, along with those
    minimisers, and assigns each window a small integer id shared only by identical windows. It receives at most
    ``bucket_rows`` segments per minimiser.
    """

    length: int
    separators: bytes | None
    gram: int
    classify: Callable[[Texts, np.ndarray], np.ndarray]
    bucket_rows: int


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _compute_minimisers(
    tokens: np.ndarray, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimiser and whether the window's last n-gram has that hash."""
    num_windows = max(len(tokens) - length + 1, 0)
    minimisers = np.empty(num_windows, np.int64)
    ends_with_minimiser = np.empty(num_windows, bool)
    for start in range(0, num_windows, _WINDOWS_PER_PASS):
        chunk = slice(start, start + _WINDOWS_PER_PASS)
        values = tokens[start : chunk.stop + length - 1]
        ngram_hashes = range_hashes(
            values, slice(len(values) - ngram_size + 1), slice(ngram_size, None)
        )
        minimisers[chunk] = _sliding_minimum(ngram_hashes, length - ngram_size + 1)
        ends_with_minimiser[chunk] = (
            ngram_hashes[length - ngram_size :] == minimisers[chunk]
        )
    return minimisers, ends_with_minimiser


def _find_segments(batch: pa.RecordBatch, config: WindowConfig) -> pa.RecordBatch:
    """Locate the segments in each text. Every window belongs to exactly one segment."""
    texts = Texts.of(batch["data"])
    words = texts.words(config.separators) if config.separators else None
    tokens, offsets = (word_hashes(words.values), words.offsets) if words else texts
    minimisers, ends_with_minimiser = _compute_minimisers(
        tokens, config.length, config.gram
    )

    is_run_start = run_start_mask(minimisers)
    # Two windows in the same run can be identical only if the minimiser recurs within that run.
    recurrences = np.flatnonzero(ends_with_minimiser & ~is_run_start)
    is_run_start[offsets[offsets < len(minimisers)]] = True
    starts, counts = find_runs(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    counts = np.clip(offsets[rows + 1] - config.length + 1 - starts, 0, counts)

    # Split long runs, since periodic text has the same minimiser throughout.
    segments_per_run = -(-counts // config.length)
    run_ids = segment_ids(segments_per_run)
    shifts = concat_ranges(0, segments_per_run) * config.length
    rows = rows[run_ids]
    starts = starts[run_ids] + shifts
    counts = np.minimum(counts[run_ids] - shifts, config.length)

    last_tokens = starts + counts + config.length - 2
    byte_starts, byte_ends = (
        (words.starts[starts], words.ends[last_tokens])
        if words
        else (starts, last_tokens + 1)
    )
    is_periodic = np.searchsorted(recurrences, starts) < np.searchsorted(
        recurrences, starts + counts
    )
    return pa.record_batch(
        {
            "source": batch["source"].take(rows),
            "minimiser": minimisers[starts],
            "start": starts - offsets[rows],
            "low": byte_starts - texts.offsets[rows],
            "size": byte_ends - byte_starts,
            "sightings": batch["copies"].to_numpy()[rows] + is_periodic,
        }
    )


def _extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode the segment bounds in ``marks`` into one row per segment, including its bytes."""
    texts = Texts.of(batch["data"])
    bounds = batch["marks"].flatten()
    rows = segment_ids(list_lengths(batch["marks"]))
    data = texts.data.tobytes()
    starts = bounds.field("low").to_numpy() + texts.offsets[rows]
    ends = starts + bounds.field("size").to_numpy()
    segments = pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )
    columns = {name: batch[name].take(rows) for name in ("source", "copies", "owner")}
    return pa.record_batch(
        columns
        | {name: bounds.field(name) for name in ("minimiser", "start")}
        | {"data": segments}
    )


def _find_shared_segments(
    texts_df: DataFrame, config: WindowConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments whose minimiser occurs more than once."""

    def find_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_segments(batch, config) for batch in split_batches(batches, "data")
        )

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_extract_segments, split_batches(batches, "data"))

    bounds_df = scratch.write(
        texts_df.mapInArrow(
            find_bounds,
            "source binary, minimiser long, start long, low long, size long, sightings long",
        )
    ).rows
    shared_df = (
        bounds_df.groupBy("minimiser")
        .agg(F.sum("sightings").alias("sightings"))
        .filter("sightings > 1")
    )
    candidates_df = (
        lookup(bounds_df, shared_df, "minimiser", "left_semi")
        .groupBy("source")
        .agg(
            F.collect_set(F.struct("minimiser", "start", "low", "size")).alias("marks")
        )
    )
    return lookup(texts_df, candidates_df, "source").mapInArrow(
        extract_segments,
        "source binary, copies long, owner long, minimiser long, start long, data binary",
    )


def _rebatch_by_minimiser(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches, splitting only at minimiser boundaries."""
    pending = []
    for batch in split_batches(batches, "data"):
        minimisers = batch["minimiser"].to_numpy()
        last_bucket_start = np.searchsorted(minimisers, minimisers[-1])
        if last_bucket_start:
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_repeats_in_bucket(
    bucket: pa.RecordBatch, config: WindowConfig
) -> pa.RecordBatch:
    """Find the runs of repeated windows in each segment that share the same minimum owner."""
    segments = Texts.of(bucket["data"])
    token_counts = (
        np.diff(segments.words(config.separators).offsets)
        if config.separators
        else segments.lengths
    )
    window_counts = token_counts - config.length + 1
    rows = segment_ids(window_counts)
    positions = concat_ranges(0, window_counts)

    class_ids = config.classify(segments, bucket["minimiser"].to_numpy())
    occurrences = np.bincount(class_ids, bucket["copies"].to_numpy()[rows])
    min_owners = np.full(len(occurrences), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, class_ids, bucket["owner"].to_numpy()[rows])

    is_repeated = occurrences[class_ids] > 1
    owners = min_owners[class_ids]
    run_starts, run_lengths = find_runs(run_start_mask(rows, is_repeated, owners))
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        run_lengths[is_repeated[run_starts]],
    )
    return pa.record_batch(
        {
            "source": bucket["source"].take(rows[run_starts]),
            "start": positions[run_starts],
            "end": positions[run_starts] + run_lengths + config.length - 1,
            "owner": owners[run_starts],
        }
    )


def _find_repeated_spans(
    texts_df: DataFrame, config: WindowConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the spans (source, start, end, owner) of repeated windows in texts (source, data, copies, owner)."""

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_bucket(bucket, config)
            for bucket in _rebatch_by_minimiser(batches)
        )

    shared_df = scratch.write(
        _find_shared_segments(texts_df, config, scratch).withColumn(
            "stretch", digest("data")
        )
    ).rows
    segments_df = scratch.write(
        shared_df.groupBy("minimiser", F.col("stretch").alias("source"), "data").agg(
            F.sum("copies").alias("copies"), F.min("owner").alias("owner")
        )
    ).rows
    slack = config.length - config.gram
    is_skewed = (F.col("count") > config.bucket_rows) & F.lit(slack > 0)
    skewed_df, stats = scratch.write(
        segments_df.groupBy("minimiser").count().filter(is_skewed), buckets=F.count("*")
    )

    spans_df = (
        lookup(segments_df, skewed_df, "minimiser", "left_anti")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(find_repeats, "source binary, start long, end long, owner long")
    )
    if stats["buckets"]:
        next_config = config._replace(gram=config.length - slack // _NARROWING)
        overflow_df = lookup(segments_df, skewed_df, "minimiser", "left_semi").drop(
            "minimiser"
        )
        spans_df = spans_df.unionByName(
            _find_repeated_spans(overflow_df, next_config, scratch)
        )

    shared_df = shared_df.select(
        "source", "stretch", F.col("start").alias("shift")
    ).distinct()
    bounds = ((F.col(name) + F.col("shift")).alias(name) for name in ("start", "end"))
    return lookup(
        shared_df, spans_df.withColumnRenamed("source", "stretch"), "stretch"
    ).select("source", *bounds, "owner")


def with_repeated_spans(
    df: DataFrame, text: str, owner: Column, config: WindowConfig, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the spans of windows that occur more than once across all rows, or null if none do.

    Each span has a ``start`` and an exclusive ``end``, in words or bytes, and the minimum ``owner`` of the rows
    containing its windows. Spans may overlap. ``owner`` must not be null.
    """
    if not 0 < config.gram <= config.length:
        raise ValueError(
            "the window must not be empty, and the minimiser must be a part of it"
        )
    limit_arrow_batch_size(df)
    spark = df.sparkSession
    data = text_bytes(text)
    join_key = unique_column_name(df, "source")
    texts_df = df.select(digest(data), data, F.lit(1).cast("long"), owner.cast("long"))
    with scratch_space(spark) as scratch, shuffles_released(spark):
        spans_df = _find_repeated_spans(
            texts_df.toDF("source", "data", "copies", "owner"), config, scratch
        )
        grouped_spans_df = spans_df.groupBy("source").agg(
            F.collect_list(F.struct("start", "end", "owner"))
        )
        grouped_spans_df = checkpoint_df(grouped_spans_df.toDF(join_key, output_col))
    return lookup(
        df.withColumn(join_key, digest(data)), grouped_spans_df, join_key, "left"
    ).drop(join_key)

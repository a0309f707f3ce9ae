"""Flat byte array representation of a task's texts, with tokenization, hashing and span utilities."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haulhouse.llm.ragged import (
    run_start_mask,
    chunks,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    to_struct_array,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_CHUNK_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes, to bound memory use regardless of Spark's batch size."""
    return chunks(pc.binary_length(column).fill_null(0).to_numpy(), chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``chunk_bytes`` bytes in the given text column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_chunks(batch[column], chunk_bytes)
    )


class Words(NamedTuple):
    """Tokenized texts: word bytes, word positions in the flat buffer, and the index of each text's first word."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


class Texts(NamedTuple):
    """Byte strings stored as one contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, separators: bytes) -> Words:
        """Split the texts into maximal runs of non-separator bytes. Words never cross text boundaries."""
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = np.frombuffer(
            self.data.tobytes().translate(None, separators), np.uint8
        )
        values = Texts(word_bytes, lengths_to_offsets(ends - starts)).to_arrow()
        return Words(values, starts, ends, np.searchsorted(starts, self.offsets))


def tokenize_words(column: pa.Array) -> Words:
    """Tokenize a string column into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    return Texts.of(normalized).words(NOT_ALPHANUMERIC)


def range_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each range of values. Equal ranges hash equally regardless of position."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    # Reversing and rescaling the powers gives the inverse powers, which shift a range to position zero.
    inverse_powers = powers[::-1] * np.uint64(
        pow(_INVERSE_HASH_BASE, len(values), 1 << 64)
    )
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


class Spans(NamedTuple):
    """Sorted, non-overlapping ranges of flat positions, each with the row index of its text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def union(cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Merge overlapping or adjacent ranges within each text."""
        order = np.argsort(starts)
        rows = rows[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_first = run_start_mask(rows)
        is_first[1:] |= starts[1:] > max_ends[:-1]
        return cls(rows[is_first], starts[is_first], max_ends[np.roll(is_first, -1)])

    @classmethod
    def of(cls, column: pa.ListArray, offsets: np.ndarray) -> "Spans":
        """Build merged spans from per-text span lists, for texts starting at ``offsets``."""
        rows = segment_ids(list_lengths(column))
        spans = column.flatten()
        return cls.union(
            rows,
            *(
                spans.field(bound).to_numpy() + offsets[rows]
                for bound in ("start", "end")
            )
        )

    def to_arrow(self, offsets: np.ndarray) -> pa.ListArray:
        """Return a list of spans per text, with positions relative to the start of that text."""
        spans = to_struct_array(
            start=self.starts - offsets[self.rows], end=self.ends - offsets[self.rows]
        )
        return to_list_array(spans, np.searchsorted(self.rows, np.arange(len(offsets))))

    def covered(self, num_texts: int) -> np.ndarray:
        """Count the positions covered by spans in each text."""
        return np.bincount(self.rows, self.ends - self.starts, num_texts).astype(
            np.int64
        )

    def outside(self, size: int) -> np.ndarray:
        """Return a mask of length ``size`` that is true at positions not covered by any span."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        return np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=size),
        )

    def cut_from(self, texts: Texts) -> Texts:
        """Return the texts with these byte spans removed."""
        lengths = texts.lengths
        return Texts(
            texts.data[self.outside(len(texts.data))],
            lengths_to_offsets(lengths - self.covered(len(lengths))),
        )

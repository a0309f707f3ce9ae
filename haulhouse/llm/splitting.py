"""Pre-tokenization: split texts into the words that a byte-level BPE tokenizer encodes independently."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from haulhouse.llm.ragged import run_start_mask, to_list_array
from haulhouse.llm.texts import Texts

# Default pattern: contractions, then runs of letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _WHITE_SPACE = range(4)

Splitter = Callable[[pa.Array], pa.ListArray]


def _build_char_class_table() -> np.ndarray:
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(characters), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_WHITE_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _split_default_pattern(kind_of: np.ndarray, column: pa.Array) -> pa.ListArray:
    """Find all ``SPLIT_PATTERN`` matches. Match starts depend only on nearby characters, which allows vectorization."""
    data, offsets = Texts.of(column)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, offsets)] = True

    char_classes = kind_of.take(code_points)
    is_start = np.append(run_start_mask(char_classes), True) | is_text_boundary
    # Split off the last whitespace character before non-whitespace. A plain space becomes part of the next word.
    is_last_space = (
        (char_classes[:-1] == _WHITE_SPACE)
        & (char_classes[1:] != _WHITE_SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        hits = apostrophes
        for step, letter in enumerate(suffix, 1):
            hits = hits[
                ~is_text_boundary[hits + step]
                & (code_points.take(hits + step, mode="clip") == ord(letter))
            ]
        is_start[hits + 1], is_start[hits + 1 + len(suffix)] = False, True

    starts = char_offsets[np.flatnonzero(is_start)]
    return to_list_array(
        Texts(data, starts).to_arrow(), np.searchsorted(starts, offsets)
    )


def make_splitter(pattern: str) -> Splitter:
    """Build a function that returns the pattern's matches in each text as bytes. Texts must be valid UTF-8."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_default_pattern, _build_char_class_table())
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("the split pattern must not have capturing groups")
    return lambda column: pa.array(
        map(compiled.findall, column.to_pylist()), pa.list_(pa.large_binary())
    )

"""Vocabulary loading and word encoding for a byte-level BPE tokenizer."""

import os
from base64 import b64decode
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

from haulhouse.llm.splitting import SPLIT_PATTERN

# The tokenizer is shipped to every executor, so its size is capped.
MAX_TOKENIZER_BYTES = 64 << 20


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{file} is larger than the {MAX_TOKENIZER_BYTES} bytes that a tokenizer may have"
        )
    return file.read_bytes()


class Vocabulary(NamedTuple):
    """Token ranks, which serve as both token ids and merge priorities, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain.

        A heap of candidate merges keeps the running time near-linear for very long words.
        """
        get_rank, size = self.ranks.get, len(word)
        if (rank := get_rank(word)) is not None:
            return [rank]

        # Segments are indexed by start offset. An end of -1 marks a segment that was merged into its predecessor.
        ends = [*range(1, size + 1), -1]
        prev_starts = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(merges)
        while merges:
            _, start, end = heappop(merges)
            middle = ends[start]
            if ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merges, (rank, start, ends[end]))
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(merges, (rank, prev_starts[start], end))

        token_ids, start = [], 0
        while start < size:
            token_ids.append(get_rank(word[start : ends[start]]))
            start = ends[start]
        return token_ids


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in read_tokenizer_file(path).splitlines() if line
    )
    ranks = {b64decode(token): int(rank) for token, _, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it cannot encode every text"
        )
    return Vocabulary(ranks, pattern)

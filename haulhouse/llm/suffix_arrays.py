"""Suffix array and LCP array construction for a shard of bytes, plus binary search over sorted windows."""

import numpy as np

from haulhouse.llm.ragged import run_start_mask

# Two ranks and a position must fit in a single 63-bit sort key.
MAX_INPUT_BYTES = (1 << 21) - 1

_LANE_LENGTH = 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes are first grouped by as many leading symbols as fit in a sort key. Each pass then
    sorts only the groups that still contain ties, by the rank of the suffix starting ``depth`` bytes later.
    """
    size = len(data)
    if size > MAX_INPUT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_INPUT_BYTES} bytes")
    bits = size.bit_length()
    symbols = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(symbols[-1]).bit_length(), 1)
    depth = (63 - bits) // symbol_bits
    padded = np.concatenate([symbols[data], np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    # A group's rank is its first index plus one, which reserves 0 for the empty suffix.
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size)
    while len(indices):
        packed = np.sort(keys << bits | suffixes)
        suffix_array[indices] = suffixes = packed & ((1 << bits) - 1)
        is_first = run_start_mask(packed >> bits)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(indices * is_first) + 1
        unsorted = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << bits | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


class SuffixComparator:
    """Vectorized comparison of suffix pairs, eight bytes at a time and up to ``limit`` bytes."""

    def __init__(self, data: np.ndarray, limit: int) -> None:
        self.size, self.limit = len(data), limit
        self._bytes = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_from = np.ndarray(self.size + 1, "<u8", self._bytes, strides=1)

    def common(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length, assuming the first ``known_lcp`` bytes match."""
        max_lcp = np.minimum(self.limit, self.size - np.maximum(left, right))
        lcp = np.minimum(known_lcp, max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            matched = lcp[active]
            diff_bits = (
                self._eight_from[left[active] + matched]
                ^ self._eight_from[right[active] + matched]
            )
            matched += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lcp[active] = matched
            active = active[(diff_bits == 0) & (matched < max_lcp[active])]
        return np.minimum(lcp, max_lcp)

    def search(
        self, sorted_windows: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search sorted, distinct windows. Return each query's insertion index and whether it was found."""
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(sorted_windows))
        is_found = np.zeros(len(queries), bool)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            probe = sorted_windows[middle]
            query = queries[active]
            lcp = self.common(probe, query)
            is_found[active] = is_equal = lcp == self.limit
            is_greater = ~is_equal & (
                self._bytes[probe + lcp] < self._bytes[query + lcp]
            )
            low[active] = np.where(
                is_equal | is_greater, middle + is_greater, low[active]
            )
            high[active] = np.where(is_greater, high[active], middle)
        return low, is_found


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``limit`` (Kasai et al., 2001).

    In text order, the LCP drops by at most one from each suffix to the next, so the bytes known to match are not
    compared again. The text is split into short lanes to vectorize the scan.
    """
    comparator = SuffixComparator(data, limit)
    predecessors = np.full(len(data), len(data))
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(len(data), np.int64)
    for step in range(_LANE_LENGTH):
        positions = np.arange(step, len(data), _LANE_LENGTH)
        known_lcp = np.maximum(lcp[positions - 1] - 1, 0) if step else 0
        lcp[positions] = comparator.common(
            positions, predecessors[positions], known_lcp
        )
    return lcp[suffix_array]

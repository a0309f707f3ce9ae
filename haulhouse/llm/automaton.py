"""A generalized suffix automaton over the words of multiple test items (Blumer et al., 1987).

It accepts every word n-gram of any item and has at most two states per word. Scanning a text yields the longest match
against any item ending at each position, in amortized constant time per word. Each state represents the n-grams that
share the same set of end positions. ``longest`` is the length of the state's longest n-gram, and ``shorter`` is its
suffix link: the state of that n-gram's longest suffix with a larger set of end positions.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np

from haulhouse.llm.ragged import (
    run_start_mask,
    to_list_array,
    segment_ids,
    concat_ranges,
)

UNKNOWN_WORD = -1

_LANE_WORDS = 32


def _pack_sort_keys(states: np.ndarray | int, values: np.ndarray | int) -> np.ndarray:
    """Pack each state and its word ID or length into a single 64-bit sort key."""
    return np.left_shift(states, 32, dtype=np.int64) | values


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally, one word at a time."""

    def __init__(self, items: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.longest, self.shorter = [0], [-1]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.shorter.append(suffix_link)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.shorter[target], dict(self.moves[target])
        )
        self.shorter[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.shorter[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._new_state(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new_state] = self._exact_successor(state, word)
        return new_state


class SuffixAutomaton(NamedTuple):
    """A suffix automaton as flat arrays. ``moves`` holds sorted (state, word) keys, ``targets`` their next states."""

    moves: np.ndarray
    targets: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, items: Iterable[Sequence[int]]) -> Self:
        """Build the automaton from sequences of word IDs."""
        builder = _AutomatonBuilder(items)
        states = segment_ids(np.fromiter(map(len, builder.moves), np.int64))
        words = np.fromiter(
            (word for transitions in builder.moves for word in transitions), np.int64
        )
        targets = np.fromiter(
            (
                target
                for transitions in builder.moves
                for target in transitions.values()
            ),
            np.int32,
        )
        transitions = _pack_sort_keys(states, words)
        order = np.argsort(transitions)
        return cls(
            transitions[order],
            targets[order],
            np.array(builder.longest),
            np.maximum(builder.shorter, 0),
        )

    def _step(
        self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Advance each match by one word, following suffix links on a mismatch. Return the new states and lengths."""
        result = np.zeros((2, len(words)), np.int32)
        lanes = np.flatnonzero(words != UNKNOWN_WORD)
        states, lengths = states[lanes], lengths[lanes]
        while len(lanes):
            lookup_keys = _pack_sort_keys(states, words[lanes])
            indices = self.moves.searchsorted(lookup_keys)
            has_transition = self.moves.take(indices, mode="clip") == lookup_keys
            result[:, lanes[has_transition]] = (
                self.targets[indices[has_transition]],
                lengths[has_transition] + 1,
            )
            lanes = lanes[~has_transition]
            states = self.shorter[states[~has_transition]]
            lengths = self.longest[states]
        return result

    def matches(
        self, words: np.ndarray, lane_words: int = _LANE_WORDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        Words that occur in no item must be passed as ``UNKNOWN_WORD``. The scan is vectorized over short lanes, each
        starting from the root state. A match that reaches the end of its lane is then extended into the next lane
        while it is longer than the match that lane found independently.
        """
        padded = np.append(
            words, np.full(lane_words - len(words) % lane_words, UNKNOWN_WORD)
        )
        states, lengths = np.zeros((2, len(padded)), np.int32)

        def advance(indices: np.ndarray) -> None:
            states[indices], lengths[indices] = self._step(
                states[indices - 1], lengths[indices - 1], padded[indices]
            )

        lane_starts = np.arange(0, len(padded), lane_words)
        for offset in range(lane_words):
            advance(lane_starts + offset)

        # A match spanning a whole lane may have started earlier, so the previous lane's scan continues through it.
        needs_rescan = (lengths[lane_words - 1 :: lane_words] == lane_words) & (
            lane_starts > 0
        )
        positions = lane_starts[1:][~needs_rescan[:-1]]
        while len(positions):
            local_lengths = lengths[positions]
            advance(positions)
            positions = (
                positions[
                    (lengths[positions] > local_lengths)
                    | needs_rescan[positions // lane_words]
                ]
                + 1
            )
        return states[: len(words)], lengths[: len(words)]


class WindowMatches(NamedTuple):
    """Window occurrences as parallel arrays: last word position, longest match length at that position, window ID."""

    lasts: np.ndarray
    matched: np.ndarray
    windows: np.ndarray


class WindowIndex(NamedTuple):
    """An inverted index from windows to items. A window is ``size`` consecutive words, or an entire shorter item.

    A (state, length) pair identifies one n-gram, and ``windows`` holds these pairs in sorted order. ``holders`` holds
    the concatenated posting lists of item IDs, and ``first_holders`` holds each window's offset into it. ``trimmed``
    maps each state to the state reached by the last ``size`` words of its n-grams.
    """

    trimmed: np.ndarray
    windows: np.ndarray
    first_holders: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls,
        automaton: SuffixAutomaton,
        words: np.ndarray,
        offsets: np.ndarray,
        size: int,
    ) -> Self:
        """Build the index from the items' concatenated ``words``, delimited by ``offsets``."""
        is_trimmed = automaton.longest[automaton.shorter] < size
        trimmed_states = np.where(
            is_trimmed, np.arange(len(is_trimmed)), automaton.shorter
        )
        while not is_trimmed[trimmed_states].all():
            trimmed_states = trimmed_states[trimmed_states]

        states, lengths = automaton.matches(np.insert(words, offsets[1:], UNKNOWN_WORD))
        item_ids = segment_ids(np.diff(offsets) + 1)
        sizes = np.clip(np.diff(offsets), 1, size)[item_ids]
        window_items = np.column_stack(
            [_pack_sort_keys(trimmed_states[states], sizes), item_ids]
        )[lengths >= sizes]
        window_keys, postings = np.unique(window_items, axis=0).T
        posting_starts = np.flatnonzero(run_start_mask(window_keys))
        return cls(
            trimmed_states,
            window_keys[posting_starts],
            np.append(posting_starts, len(postings)),
            postings,
        )

    def sizes(self, window_ids: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the number of words in each window."""
        return self.windows[window_ids] & 0xFFFFFFFF

    def items(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each index into ``window_ids`` with every item that contains that window."""
        postings = to_list_array(self.holders, self.first_holders).take(window_ids)
        return postings.value_parent_indices().to_numpy(), postings.flatten().to_numpy()

    def find(
        self, automaton: SuffixAutomaton, words: np.ndarray, min_length: int = 1
    ) -> WindowMatches:
        """Find all window occurrences in ``words``. Every indexed window must have at least ``min_length`` words."""
        states, lengths = automaton.matches(words)
        positions = np.flatnonzero(lengths >= min_length)
        states = self.trimmed[states[positions]]
        matches = [np.empty((2, 0), np.int64)]
        while len(positions):
            starts = self.windows.searchsorted(_pack_sort_keys(states, 0))
            counts = (
                self.windows.searchsorted(
                    _pack_sort_keys(states, lengths[positions]), "right"
                )
                - starts
            )
            matches.append(
                [np.repeat(positions, counts), concat_ranges(starts, counts)]
            )
            states = automaton.shorter[states]
            meets_min_length = automaton.longest[states] >= min_length
            positions = positions[meets_min_length]
            states = states[meets_min_length]
        end_positions, window_ids = np.hstack(matches)
        return WindowMatches(end_positions, lengths[end_positions], window_ids)

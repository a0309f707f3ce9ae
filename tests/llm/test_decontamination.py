"""Tests for the suffix automaton and decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import jobs
from haulhouse.llm.automaton import UNKNOWN_WORD, SuffixAutomaton, WindowIndex
from haulhouse.llm.decontamination import decontaminate
from haulhouse.llm.equivalent_sql import CONTAMINATION_SQL
from haulhouse.llm.ragged import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    sort_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan

SEQUENCES = st.lists(st.integers(0, 2), max_size=14).map(bytes)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def find_ngram_matches(items, words, window):
    """Yield (start, end, item index) for every occurrence of a benchmark n-gram in ``words``."""
    for item_index, item in enumerate(items):
        size = min(len(item), window)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1) if item
        }
        yield from (
            (i, i + size, item_index)
            for i in range(len(words) - size + 1)
            if words[i : i + size] in ngrams
        )


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(SEQUENCES, max_size=6), SEQUENCES, st.integers(1, 5), st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_ngrams(
    items, words, window, lane_words
):
    all_words, words = b"".join(items), words + b"".join(items[:1])
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if any(words[end - size : end] in item for item in [b"", *items])
        )
        for end in range(1, len(words) + 1)
    ]
    automaton = SuffixAutomaton.of(items)
    word_ids = np.array(
        [word if word in all_words else UNKNOWN_WORD for word in words], int
    )
    assert automaton.matches(word_ids, lane_words)[1].tolist() == expected_lengths

    index = WindowIndex.of(
        automaton,
        np.array(list(all_words), int),
        lengths_to_offsets(list(map(len, items))),
        window,
    )
    last_positions, _, windows = index.find(automaton, word_ids)
    match_indices, item_indices = index.items(windows)
    ends = last_positions[match_indices] + 1
    assert sorted(
        zip(ends - index.sizes(windows[match_indices]), ends, item_indices)
    ) == sorted(find_ngram_matches(items, words, window))


def test_decontaminate_matches_known_example(spark):
    benchmark_df = make_benchmark_df(
        spark, [(10, "What is two plus two?"), (9, "Paris"), (3, "...")]
    )
    corpus = [
        (1, "Ask: WHAT is-two plus three in Paris."),
        (2, "paris " + "x " * 19),
        (3, "paris " + "x " * 20),
    ]
    result_df = decontaminate(make_documents_df(spark, corpus), benchmark_df, window=3)
    assert verify_and_collect(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        "longest_match",
        "item_ids",
        "contaminated",
    ) == [
        (1, 8, 5, 4, ["10", "9"], True),
        (2, 20, 1, 1, ["9"], True),
        (3, 21, 1, 1, ["9"], False),
    ]
    assert result_df.filter("doc_id = 1").first().kept == "Ask:  three in ."
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "part_bytes", [30, 1 << 20], ids=["many automata", "one automaton"]
)
def test_edge_case_rows_and_items_match_brute_force(spark, part_bytes):
    rng = random.Random(1)
    items = [
        (key, generate_random_text(rng, rng.randrange(3, 12), 4)) for key in range(20)
    ]
    items += [
        items[0],
        (0, "another text"),
        (None, "without a key"),
        (77, None),
        (78, ""),
        (79, "ñ 語"),
    ]
    corpus = [
        (key, generate_random_text(rng, rng.randrange(60), 5)) for key in range(50)
    ] + EDGE_CASE_ROWS
    corpus.append((99, "filler " * 200_000 + "Another, text"))

    expected = []
    for key, text in corpus:
        matches = list(
            find_ngram_matches(
                [tokenize_words(item) for _, item in items], tokenize_words(text), 5
            )
        )
        matched_positions = {
            position for start, end, _ in matches for position in range(start, end)
        }
        item_ids = {items[item_index][0] for *_, item_index in matches} - {None}
        expected.append(
            (
                key,
                len(tokenize_words(text)),
                len(matched_positions),
                sorted(map(str, item_ids)),
            )
        )
    result_df = decontaminate(
        make_documents_df(spark, corpus),
        make_benchmark_df(spark, items),
        window=5,
        part_bytes=part_bytes,
    )
    assert verify_and_collect(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(expected)


def test_long_match_stops_at_document_boundary(spark):
    words = generate_random_text(random.Random(1), 3000).split()
    corpus_df = make_documents_df(
        spark, [(1, " ".join(words[:2000])), (2, " ".join(words[2000:]))], partitions=1
    )
    result_df = decontaminate(
        corpus_df, make_benchmark_df(spark, [(1, " ".join(words))])
    )
    assert verify_and_collect(
        result_df, "doc_id", "n_hit", "longest_match", "kept"
    ) == [(1, 2000, 2000, ""), (2, 1000, 1000, "")]


def test_handles_empty_corpus_or_benchmark(spark):
    result_df = decontaminate(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert verify_and_collect(result_df, "kept", "contaminated") == [("a b", False)]
    assert decontaminate(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_benchmark_contamination_job_matches_sql(spark, medium):
    result_df = jobs.benchmark_contamination(spark, medium)
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(result_df, CONTAMINATION_SQL, medium)

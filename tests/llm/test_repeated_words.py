"""Test word n-gram deduplication against a brute-force index of all n-grams."""

import math
import random

import pytest

from haulhouse.llm import jobs
from haulhouse.llm.equivalent_sql import REPEATED_WORDS_SQL
from haulhouse.llm.repeated_words import remove_repeated_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    sort_rows,
    generate_overlapping_texts,
    generate_random_text,
    mask_to_spans,
)
from tests.support import assert_matches_sql


def brute_force_deduplicate_ngrams(corpus, length):
    tokenized_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in corpus
    ]
    first_doc_by_ngram = {}
    for _, sort_key, words in sorted(tokenized_docs, key=lambda doc: doc[1]):
        for start in range(len(words) - length + 1):
            first_doc_by_ngram.setdefault(
                b" ".join(words[start : start + length]), sort_key
            )
    for doc_id, sort_key, words in tokenized_docs:
        is_removed = [False] * len(words)
        for start in range(len(words) - length + 1):
            if first_doc_by_ngram[b" ".join(words[start : start + length])] < sort_key:
                is_removed[start : start + length] = [True] * length
        remaining = b" ".join(
            word for word, removed in zip(words, is_removed) if not removed
        )
        yield doc_id, len(words), remaining.decode(), mask_to_spans(is_removed)


def assert_matches_brute_force(spark, corpus, length, **options):
    deduplicated_df = remove_repeated_words(
        make_documents_df(spark, corpus), length, **options
    )
    actual = [
        (*row, list(map(tuple, spans)))
        for *row, spans in verify_and_collect(
            deduplicated_df, "doc_id", "n_words", "kept", "removed"
        )
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_deduplicate_ngrams(corpus, length)
    )


def test_removes_ngrams_seen_in_earlier_documents(spark):
    corpus = [
        (2, "x a\tb  c y"),
        (1, "a b c a b c"),
        (3, "A b c"),
        (None, "a b c z"),
        (-5, "b c"),
        (4, "a\xa0b c y"),
    ]
    actual = dict(
        verify_and_collect(
            remove_repeated_words(make_documents_df(spark, corpus), 3), "doc_id", "kept"
        )
    )
    assert actual == {
        -5: "b c",
        1: "a b c a b c",
        2: "x y",
        3: "A b c",
        4: "a\xa0b c y",
        None: "z",
    }


@pytest.mark.parametrize(("length", "bucket_rows"), [(1, 1000), (5, 1000), (16, 2)])
def test_edge_cases_and_overlapping_texts_match_brute_force(
    cluster_like, length, bucket_rows
):
    periodic_docs = [(800, "la " * 100), (801, "so " + "la " * 40 + "ti")]
    assert_matches_brute_force(
        cluster_like,
        generate_overlapping_texts(3, 60, 30) + periodic_docs + EDGE_CASE_ROWS,
        length,
        bucket_rows=bucket_rows,
    )


def test_long_text_and_skewed_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    long_text = generate_random_text(rng, 250_000, 10_000)
    duplicate_text = generate_random_text(rng, 70)
    corpus = [(0, long_text[-400:]), (1, long_text)]
    corpus += [
        (doc_id, generate_random_text(rng, 60) if doc_id % 3 else duplicate_text)
        for doc_id in range(2, 600)
    ]
    assert_matches_brute_force(spark, corpus, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(make_documents_df(spark, [])).isEmpty()


def test_repeated_word_removal_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.repeated_word_removal(spark, small), REPEATED_WORDS_SQL, small
    )

"""Test suffix arrays against naive sorting, and byte deduplication against brute-force window counting."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import jobs
from haulhouse.llm.repeated_bytes import first_equal_windows, remove_repeated_bytes
from haulhouse.llm.suffix_arrays import build_lcp_array, build_suffix_array
from haulhouse.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    sort_rows,
    generate_overlapping_texts,
    generate_random_text,
    mask_to_spans,
    read_source_rows,
)
from tests.support import rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), max_size=60
).map(b"".join)


def brute_force_deduplicate_bytes(texts, length):
    """Yield the remaining bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        is_removed = [False] * len(text)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_removed[start : start + length] = [True] * length
        yield bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        ), mask_to_spans(is_removed)


def assert_matches_brute_force(spark, corpus, length, **options):
    actual = verify_and_collect(
        remove_repeated_bytes(make_documents_df(spark, corpus), length, **options),
        "doc_id",
        "kept",
        "removed",
    )
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            corpus, brute_force_deduplicate_bytes([text for _, text in corpus], length)
        )
    ]
    assert sort_rows(
        (doc_id, remaining, list(map(tuple, spans)))
        for doc_id, remaining, spans in actual
    ) == sort_rows(expected)


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(max_size=300), st.integers(1, 50))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start : start + limit] for start in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(
        REPETITIVE_BYTES.filter(lambda text: len(text) >= 4), min_size=1, max_size=8
    ),
    st.integers(1, 200),
)
def test_equal_windows_map_to_same_offset_across_shards(segments, shard_bytes):
    first_offsets = first_equal_windows(
        Texts.of(pa.array(segments)), np.zeros(len(segments), np.int64), 4, shard_bytes
    )
    windows = [
        text[start : start + 4] for text in segments for start in range(len(text) - 3)
    ]
    assert [
        b"".join(segments)[offset : offset + 4] for offset in first_offsets
    ] == windows
    assert len(set(first_offsets)) == len(set(windows))


def test_removes_all_occurrences_of_repeated_substrings(spark):
    corpus = list(
        enumerate(
            ["xxABCDEyy", "ABCDE", "zBCDE", "PQ", "RS", "PQRS", "ooooo", "kkkk"], 1
        )
    )
    actual = verify_and_collect(
        remove_repeated_bytes(make_documents_df(spark, corpus), 4), "doc_id", "kept"
    )
    assert actual == [
        (1, b"xxyy"),
        (2, b""),
        (3, b"z"),
        (4, b"PQ"),
        (5, b"RS"),
        (6, b"PQRS"),
        (7, b""),
        (8, b"kkkk"),
    ]


@pytest.mark.parametrize(
    "options",
    [{"shard_bytes": 300}, {"bucket_rows": 2}],
    ids=["many shards", "crowded buckets"],
)
def test_edge_cases_and_overlapping_texts_match_brute_force(cluster_like, options):
    periodic_docs = [
        (800, "ab" * 13),
        (801, "xyz" * 200),
        (802, "c" * 25),
        (803, "d" * 24),
    ]
    assert_matches_brute_force(
        cluster_like,
        generate_overlapping_texts(1, 60, 14) + periodic_docs + EDGE_CASE_ROWS,
        24,
        **options,
    )


def test_finds_duplicates_at_end_of_long_text(spark):
    long_text = generate_random_text(random.Random(2), 250_000, 10_000)
    assert_matches_brute_force(
        spark,
        [(1, long_text + "-" * 50_000), (2, long_text[-230:]), (3, long_text[:199])],
        200,
    )


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    # The letters é and è share their first byte, and é and ĩ their second.
    documents_df = make_documents_df(spark, [(1, "éshared é"), (2, "ĩshared è")])
    actual = verify_and_collect(
        remove_repeated_bytes(documents_df, 6, whole_characters=True), "doc_id", "kept"
    )
    assert actual == [(1, "éé".encode()), (2, "ĩè".encode())]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).isEmpty()


def test_repeated_byte_removal_job_matches_brute_force(spark, small):
    doc_ids, texts = zip(*read_source_rows(small, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, text, (remaining, spans) in zip(
            doc_ids, texts, brute_force_deduplicate_bytes(texts, 200)
        )
    ]
    assert any(removed_bytes for _, _, removed_bytes, _, _ in expected)
    assert rows(jobs.repeated_byte_removal(spark, small)) == sorted(expected)

"""Tests for multi-index Hamming search against brute-force k-nearest neighbors."""

import random

import pytest

from haulhouse.llm import jobs
from haulhouse.llm.equivalent_sql import NEAREST_EMBEDDINGS_SQL
from haulhouse.llm.hamming import find_nearest_neighbors, sign_code
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, rows


def table(spark, codes):
    return with_conflicting_columns(
        spark.createDataFrame(codes, "vec_id long, code binary")
    )


def brute_force_knn(codes, queries, k):
    return [
        (query_id, rank, key, distance)
        for query_id, query in queries
        for rank, (distance, key) in enumerate(
            sorted(
                ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), key)
                for key, code in codes
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(("size", "k"), [(2, 5), (9, 10)])
def test_skewed_codes_match_brute_force(cluster_like, size, k):
    rng = random.Random(size)
    duplicate_code = rng.randbytes(size)
    codes = [
        (key, rng.randbytes(size) if key % 3 else duplicate_code) for key in range(1500)
    ]
    queries = [*codes[::50], (9000, rng.randbytes(size))]
    neighbors_df = find_nearest_neighbors(
        table(cluster_like, codes), table(cluster_like, queries), k
    )
    assert rows(neighbors_df) == brute_force_knn(codes, queries, k)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    codes = [
        (1, b"\x00\x00"),
        (1, b"\x00\x00"),
        (2, b"\xff\xff"),
        (3, b"\x01"),
        (4, None),
        (None, b"\x00\x00"),
    ]
    neighbors_df = find_nearest_neighbors(
        table(spark, codes), table(spark, [(7, b""), (7, b""), (8, None)]), 5
    )
    assert rows(neighbors_df) == [(7, 1, 1, 0), (7, 2, 3, 1), (7, 3, 2, 16)]


def test_handles_empty_codes_or_queries(spark):
    single_row_df = table(spark, [(1, b"a")])
    empty_df = table(spark, [])
    assert (
        find_nearest_neighbors(single_row_df, empty_df).isEmpty()
        and find_nearest_neighbors(empty_df, single_row_df).isEmpty()
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.0, 0.1, 5.0], [], None]
    df = spark.createDataFrame(enumerate(vectors), "n int, vector array<float>")
    assert rows(df.select("n", sign_code("vector"))) == [
        (0, bytes([0b10000101, 0b10000000])),
        (1, None),
        (2, None),
    ]


def test_nearest_embeddings_job_matches_sql(spark, medium):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, medium), NEAREST_EMBEDDINGS_SQL, medium
    )

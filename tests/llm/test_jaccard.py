"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from haulhouse.llm import jaccard, jobs
from haulhouse.llm.jaccard import (
    SimilarityConfig,
    remove_near_duplicates,
    cluster_similar_documents,
)
from haulhouse.llm.overlaps import overlap_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    sort_rows,
    generate_random_text,
    read_source_rows,
)
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(corpus, shingle_size, threshold_pct):
    word_lists = [(text or "").encode().lower().split() for _, text in corpus]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    components = [{row} for row in range(len(corpus))]
    degrees = [0] * len(corpus)
    for a, b in combinations(range(len(corpus)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    component_ids = [
        min({corpus[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip((key for key, _ in corpus), map(len, shingle_sets), component_ids, degrees)
    )


def generate_near_duplicates(seed, num_docs):
    """Generate random texts and lightly edited copies, forming chains and pairs on both sides of a threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(num_docs):
        is_copy = texts and rng.random() < 0.8
        words = (
            rng.choice(texts)
            if is_copy
            else "the same start " + generate_random_text(rng, 60)
        ).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], [words[pos].upper()], [generate_random_text(rng, 1)]]
            )
        texts.append(rng.choice(" \n").join(words))
    return list(enumerate(texts))


def test_overlap_counts_handles_sparse_and_dense_columns():
    rng = random.Random(1)
    left, right = (
        [
            sorted(
                {int(rng.paretovariate(0.3)) % 10**9 for _ in range(rng.randrange(300))}
            )
            for _ in range(count)
        ]
        for count in (70, 45)
    )
    expected = [[len(set(a) & set(b)) for b in right] for a in left]
    assert overlap_counts(pa.array(left), pa.array(right)).tolist() == expected


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    corpus = [
        (5, "a b c d e f g h i"),
        (7, "A B C D E F G H I J"),
        (3, "b c d e f g h i j"),
        (1, "c d e f g h i j"),
    ]
    actual = verify_and_collect(
        cluster_similar_documents(
            make_documents_df(spark, corpus), SimilarityConfig(1, 90)
        ),
        *RESULT_COLUMNS,
    )
    assert actual == [(1, 8, 1, 0), (3, 9, 3, 1), (5, 9, 3, 1), (7, 10, 3, 2)]


@pytest.mark.parametrize(
    ("size", "percent", "block_rows"),
    [(3, 90, 7), (5, 80, 256), (1, 30, 16), (2, 85, 1)],
)
def test_edge_case_rows_and_near_duplicates_match_brute_force(
    cluster_like, size, percent, block_rows
):
    corpus = generate_near_duplicates(2, 150) + [
        (800, "Two words"),
        (801, "two  WORDS"),
        (802, "É"),
        (803, "é"),
        *EDGE_CASE_ROWS,
    ]
    clustered_df = cluster_similar_documents(
        make_documents_df(cluster_like, corpus),
        SimilarityConfig(size, percent),
        block_rows=block_rows,
    )
    assert verify_and_collect(clustered_df, *RESULT_COLUMNS) == brute_force_components(
        corpus, size, percent
    )


def test_near_identical_documents_are_linked_without_matrix_multiplication(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "overlap_counts", None)
    base_text = generate_random_text(random.Random(5), 200)
    corpus_df = make_documents_df(
        spark, [(key, f"{base_text} visitor{key}") for key in range(3000)]
    )
    assert rows(
        cluster_similar_documents(corpus_df).groupBy("component_id", "n_links").count()
    ) == [(0, 2999, 3000)]


def test_long_documents_are_compared_without_truncation(spark):
    rng = random.Random(3)
    prefix = generate_random_text(rng, 150_000)
    suffix = generate_random_text(rng, 50_000)
    corpus = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {suffix} and more"),
        (3, f"{prefix} {generate_random_text(rng, 50_000)}"),
    ]
    assert verify_and_collect(
        cluster_similar_documents(make_documents_df(spark, corpus)), *RESULT_COLUMNS
    ) == brute_force_components(corpus, 5, 80)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_random_text(random.Random(4), 50)
    corpus = [
        (8, text),
        (4, f"{text} more"),
        (None, text),
        (9, "other words"),
        (907, ""),
        *EDGE_CASE_ROWS,
    ]
    near_duplicates = {
        1000 + key: text for key, text in generate_near_duplicates(6, 150)
    }
    representatives = {
        (min_id, near_duplicates[min_id])
        for _, _, min_id, _ in brute_force_components(
            list(near_duplicates.items()), 5, 80
        )
    }
    deduped_df = remove_near_duplicates(
        make_documents_df(spark, [*corpus, *near_duplicates.items()]), block_rows=16
    )
    assert verify_and_collect(deduped_df, "doc_id", "text") == sort_rows(
        set(corpus) - {(8, text), (None, text)} | representatives
    )


def test_handles_empty_input(spark):
    assert cluster_similar_documents(make_documents_df(spark, [])).isEmpty()


def test_similar_documents_job_matches_brute_force(spark, small):
    expected = brute_force_components(
        read_source_rows(small, "documents", "doc_id", "text"), 3, 90
    )
    assert any(n_links for *_, n_links in expected)
    assert rows(jobs.similar_documents(spark, small)) == sorted(expected)

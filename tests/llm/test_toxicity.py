"""Test the factorization machine against its definition, and toxicity models on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulhouse.llm import jobs
from haulhouse.llm.factorization import (
    SparseExamples,
    FactorizationMachine,
    TrainingConfig,
)
from haulhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import rows


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def generate_labeled_comments(seed, count):
    """Generate synthetic comments with XOR labels: two of four word pairs are toxic, so no single word is predictive."""
    rng = random.Random(seed)
    labeled_pairs = [
        ("filthy martians", 1),
        ("filthy dishes", 0),
        ("welcome martians", 0),
        ("welcome dishes", 1),
    ]
    samples = [rng.choice(labeled_pairs) for _ in range(count)]
    texts = [
        (doc_id, f"{generate_random_text(rng, 12, 200)} {pair}")
        for doc_id, (pair, _) in enumerate(samples)
    ]
    return texts, [(doc_id, label) for doc_id, (_, label) in enumerate(samples)]


def test_factorization_machine_sums_each_pairwise_interaction_once():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    feature_sets = [[0, 2, 5], [], [4], [1, 2, 3, 4]]
    expected = [
        0.3
        + model.weights[features].sum()
        + sum(a @ b for a, b in combinations(model.factors.T[features], 2))
        for features in feature_sets
    ]
    log_odds, _ = model.evaluate(
        SparseExamples(
            np.array(sum(feature_sets, [])),
            np.array([len(features) for features in feature_sets]),
        )
    )
    assert log_odds == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rank", "least", "most"),
    [(8, 0.98, 1), (0, 0, 0.8)],
    ids=["with factors", "weights alone"],
)
def test_learning_word_interactions_requires_latent_factors(spark, rank, least, most):
    (train_texts, train_labels), (test_texts, test_labels) = generate_labeled_comments(
        1, 800
    ), generate_labeled_comments(2, 300)
    model = train_toxicity(
        make_documents_df(spark, train_texts),
        make_labels_df(spark, train_labels),
        training=TrainingConfig(rank=rank),
    )
    scores = dict(
        verify_and_collect(
            score_toxicity(make_documents_df(spark, test_texts), model),
            "doc_id",
            "toxicity",
        )
    )
    assert (
        least
        <= np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in test_labels])
        <= most
    )


def test_model_trained_on_capped_sample_handles_edge_cases_and_flags_insult_at_end_of_long_text(
    spark,
):
    rng = random.Random(3)
    corpus = [
        (
            doc_id,
            generate_random_text(rng, 20) + (" numbskull" if doc_id % 5 == 0 else ""),
        )
        for doc_id in range(600)
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (None, 1),
        (901, 0),
        (905, None),
        (906, 0),
    ]
    model = train_toxicity(
        make_documents_df(spark, corpus),
        make_labels_df(spark, labels),
        max_examples=200,
        max_bytes=60_000,
    )

    long_text = generate_random_text(rng, 300_000)
    test_df = make_documents_df(
        spark, [(1, long_text), (2, f"{long_text} “NUMBSKULLS”"), *EDGE_CASE_ROWS]
    )
    scores = verify_and_collect(score_toxicity(test_df, model), "doc_id", "toxicity")
    assert len(scores) == 2 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [2]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    (score,) = set(
        verify_and_collect(
            score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model), "toxicity"
        )
    )
    assert score < (0.5,)
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_toxicity_job_flags_held_out_toxic_documents(spark, large):
    scored_df = jobs.toxicity_scores(spark, large).join(
        jobs.read_corpus_table(spark, large, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        rows(scored_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = jobs.read_corpus_table(spark, small, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_corpus_table(spark, small).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(jobs.toxicity_scores(spark, str(tmp_path))) == rows(
        jobs.toxicity_scores(spark, small)
    )

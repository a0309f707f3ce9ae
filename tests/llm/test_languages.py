"""Tests for language identification on synthetic languages and held-out documents."""

import random

import pytest

from haulhouse.llm import jobs
from haulhouse.llm.languages import identify_languages, train_language_dictionaries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import rows

SYLLABLES = {
    "north": "ka ru shi mo te na yo".split(),
    "south": "bel orn dra ich ung vel öst".split(),
}


def generate_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_labeled_df(spark, texts):
    return with_conflicting_columns(
        spark.createDataFrame(texts, "lang string, text string")
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    texts = [
        (language, generate_language_text(rng, language, 60))
        for language in ["south", "north", "south"] * 60
    ]
    return train_language_dictionaries(
        make_labeled_df(
            spark, [*texts, (None, "no label"), ("digits", "123"), ("nothing", None)]
        )
    )


def test_training_skips_invalid_rows_and_orders_languages_by_frequency(dictionaries):
    assert list(dictionaries) == ["south", "north"]


def test_classifies_unambiguous_documents_using_full_text(spark, dictionaries):
    rng = random.Random(2)
    mostly_south = f"{generate_language_text(rng, 'north', 20_000)} {generate_language_text(rng, 'south', 150_000)}"
    corpus = [
        (1, generate_language_text(rng, "north", 8)),
        (2, generate_language_text(rng, "south", 30).upper()),
        (3, mostly_south),
    ]
    actual = verify_and_collect(
        identify_languages(make_documents_df(spark, corpus), dictionaries),
        "doc_id",
        "language",
        "rejected",
    )
    assert actual == [(1, "north", False), (2, "south", False), (3, "south", False)]


def test_rejects_unknown_script_and_marks_non_alphabetic_text_undetermined(
    spark, dictionaries
):
    corpus = [
        (1, "Это совсем другой язык, которого никто не учил."),
        (2, "12 + 34!"),
        *EDGE_CASE_ROWS,
    ]
    predictions_df = identify_languages(make_documents_df(spark, corpus), dictionaries)
    actual = verify_and_collect(
        predictions_df, "doc_id", "language", "margin", "rejected"
    )
    assert len(actual) == len(corpus) and all(
        0 <= margin <= 1 for _, _, margin, _ in actual
    )
    assert actual[0] == (1, "south", 0, True)
    assert [row for row in actual if row[1] == "und"] == [
        (key, "und", 0, True) for key in (2, 901, 902, 903, None)
    ]


def test_training_bounds_model_size_and_deduplicates_excerpts(spark):
    rng = random.Random(3)
    train_df = make_labeled_df(
        spark,
        [("north", generate_language_text(rng, "north", 200)) for _ in range(50)]
        + [("south", "Bel orn")] * 50,
    )
    model = train_language_dictionaries(train_df, excerpts=4)
    assert len(model["north"]) <= 4 * 258 and model["south"] == b" bel orn "
    assert model == train_language_dictionaries(train_df.repartition(5), excerpts=4)
    with pytest.raises(ValueError, match="max_languages"):
        train_language_dictionaries(train_df, max_languages=1)


def test_handles_empty_training_set_or_corpus(spark, dictionaries):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "words")]),
        train_language_dictionaries(make_labeled_df(spark, [])),
    )
    assert verify_and_collect(predictions_df, "language", "margin", "rejected") == [
        ("und", 0, True)
    ]
    assert identify_languages(make_documents_df(spark, []), dictionaries).isEmpty()


def test_document_languages_job_is_accurate_on_held_out_documents(spark, medium):
    predictions_df = jobs.document_languages(spark, medium).join(
        jobs.read_corpus_table(spark, medium), "doc_id"
    )
    ((accuracy, rejection_rate),) = rows(
        predictions_df.filter("held_out"),
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.01

"""End-to-end pipeline tests with injected documents, and per-stage tests on edge-case and empty input."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    read_source_rows,
    with_conflicting_columns,
)
from tests.support import rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def planted(small):
    """Build synthetic documents from the source vocabulary, each exercising one pipeline rule."""
    rng = random.Random(1)
    words = [
        word
        for text, lang in read_source_rows(small, "documents", "text", "lang")
        if lang == "en"
        for word in text.split()
    ]

    def sample_text(num_words):
        return " ".join(rng.choices(words, k=num_words))

    benchmark_texts = [
        " ".join(text.split()[:14])
        for (text,) in read_source_rows(small, "benchmark", "text")
    ]
    original = sample_text(300)
    passage = sample_text(70)
    return (
        {
            1001: original,
            1002: original,
            1003: f"{original} {sample_text(5)}",
            1004: f"{sample_text(200)} é{passage} é",
            1005: f"ĩ{passage} è {sample_text(200)}",
            1006: f"{sample_text(100)} {benchmark_texts[0]}",
            1007: f"{sample_text(1000)} {benchmark_texts[1]}",
            1008: "0123 456 789",
            1009: "short and clean enough for the test",
        },
        passage,
        benchmark_texts[1],
    )


@pytest.fixture(scope="module")
def finished(spark, small, planted, tmp_path_factory):
    """Run the full pipeline once and return its source and output directories."""
    source_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("corpus", "stages")
    )
    injected_rows = [
        (key, text, None, text and len(text) or 0)
        for key, text in [*planted[0].items(), *EDGE_CASE_ROWS]
    ]
    corpus = (
        read_source_rows(small, "documents", "doc_id", "text", "lang", "n_chars")
        + injected_rows
    )
    with_conflicting_columns(spark.createDataFrame(corpus, CORPUS_SCHEMA)).selectExpr(
        "*", "'mine' AS kept", "'mine' AS rejected", "'mine' AS n_hit"
    ).write.parquet(f"{source_dir}/documents.parquet")
    spark.read.parquet(f"{small}/benchmark.parquet").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, source_dir, output_dir)
    return source_dir, output_dir


def test_each_stage_removes_expected_content(spark, planted, finished):
    texts, passage, leaked_text = planted
    stage_dfs = [
        spark.read.parquet(f"{finished[1]}/{name}").filter("doc_id > 1000")
        for name in STAGE_NAMES
    ]
    filtered, doc_deduped, span_deduped, decontaminated, decoded = (
        dict(rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert filtered == {key: text for key, text in texts.items() if key != 1008}
    assert doc_deduped == {
        key: text for key, text in filtered.items() if key not in (1002, 1003)
    }
    assert span_deduped == {
        key: text.replace(f"{passage} ", "") for key, text in doc_deduped.items()
    }
    assert (
        set(span_deduped) - set(decontaminated) == {1006}
        and leaked_text not in decontaminated[1007]
    )
    assert {
        key for key, text in decontaminated.items() if text != span_deduped[key]
    } == {1007}
    assert decoded == decontaminated


def test_stages_preserve_input_columns(spark, finished):
    source_dir, output_dir = finished
    for name in STAGE_NAMES[:-1]:
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{source_dir}/documents.parquet").dtypes
        )
        passthrough_checks = [
            f"`{column}` = '{column}'" for column in CONFLICTING_COLUMN_NAMES
        ]
        checks = [
            "n_chars = char_length(text)",
            "kept = 'mine'",
            "rejected = 'mine'",
            "n_hit = 'mine'",
            *passthrough_checks,
        ]
        assert stage_df.filter(f"({' AND '.join(checks)}) IS NOT TRUE").isEmpty()


def test_rerun_reuses_persisted_stage_outputs(spark, finished, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    result_df = corpus_pipeline.run(spark, *finished)
    assert rows(
        result_df, "min(n_tokens) > 0", "bool_and(n_tokens = size(token_ids))"
    ) == [(True, True)]


@pytest.mark.parametrize(("name", "count"), list(zip(STAGE_NAMES, [0, 9, 10, 10, 10])))
def test_stage_handles_edge_case_rows_and_empty_input(spark, small, name, count):
    stage = dict(corpus_pipeline.STAGES)[name]
    unlabeled_df = spark.createDataFrame(
        [(key, text, None, None) for key, text in EDGE_CASE_ROWS], CORPUS_SCHEMA
    )
    assert len(stage(spark, unlabeled_df, small).collect()) == count
    assert stage(spark, spark.createDataFrame([], CORPUS_SCHEMA), small).collect() == []

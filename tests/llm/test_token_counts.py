"""Test token counts against the tokenizer libraries, and caching across runs."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulhouse.llm import jobs
from haulhouse.llm.token_counts import TOKEN_COUNTS_TABLE, count_tokens, read_tokenizer
from haulhouse.sources.tables import StoredTable
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    sort_rows,
    generate_random_text,
    read_source_rows,
)
from tests.support import rows

# Synthetic fragments that put special tokens and assorted whitespace next to word boundaries.
TEXT_FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "\xa0",
    "é",
    "'s",
    "!",
    "12",
    "<|endoftext|>",
    "</s>",
    "語",
]


def make_reference_token_counter(tokenizer_file):
    if tokenizer_file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer_file.content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_tokenizer(cluster_like, name):
    rng = random.Random(1)
    tokenizer_file = read_tokenizer(name)
    corpus = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for doc_id in range(800)
    ]
    corpus += [(800, generate_random_text(rng, 100_000)), *EDGE_CASE_ROWS]
    count_reference_tokens = make_reference_token_counter(tokenizer_file)
    actual = verify_and_collect(
        count_tokens(make_documents_df(cluster_like, corpus), tokenizer_file),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert actual == sort_rows(
        (doc_id, len((text or "").encode()), count_reference_tokens(text or ""))
        for doc_id, text in corpus
    )


def test_caches_only_distinct_misses_per_tokenizer_version(spark, output):
    tokenizer_file = read_tokenizer("byte_bpe_50k.json")
    cache = StoredTable(spark, output, TOKEN_COUNTS_TABLE)

    def count_with_cache(texts, tokenizer=tokenizer_file):
        counts_df = count_tokens(
            make_documents_df(spark, list(enumerate(texts))), tokenizer, output
        )
        return [
            n_tokens
            for _, n_tokens in verify_and_collect(counts_df, "doc_id", "n_tokens")
        ]

    assert count_with_cache(["one two", "one two", None, ""]) == [2, 2, 0, 0]
    assert count_with_cache(["one two", "one two three"]) == [2, 3]
    assert count_with_cache(["one two three"]) == [3]
    assert count_with_cache(
        ["one two"], tokenizer_file._replace(content=tokenizer_file.content + b"\n")
    ) == [2]
    assert [cache.read_batch(batch).count() for batch in cache.batches()] == [2, 1, 1]


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(
        make_documents_df(spark, []), read_tokenizer("byte_bpe_50k.json")
    ).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        read_tokenizer(jobs.RANK_FILE)


def test_token_counts_job_matches_reference_tokenizer(spark, small):
    count_reference_tokens = make_reference_token_counter(
        read_tokenizer("byte_bpe_50k.json")
    )
    corpus = read_source_rows(small, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            count_reference_tokens(text),
            count_reference_tokens(text) > 512,
        )
        for doc_id, text in corpus
    ]
    assert rows(jobs.token_counts(spark, small)) == sorted(expected)

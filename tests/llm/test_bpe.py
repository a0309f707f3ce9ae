"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import bpe, jobs
from haulhouse.llm.packing import (
    pack_integers,
    pack_texts,
    unpack_integers,
    unpack_texts,
)
from haulhouse.llm.splitting import SPLIT_PATTERN, make_splitter
from haulhouse.llm.texts import Texts
from haulhouse.llm.vocabulary import Vocabulary, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    verify_and_collect,
    make_documents_df,
    sort_rows,
    generate_random_text,
    read_source_rows,
    with_conflicting_columns,
)
from tests.support import rows

# Synthetic texts that cover every branch of the split pattern.
EDGE_CASE_TEXTS = [
    "It's  they'LL we've\r\n\n  x \x1c\x85\xa0\u2028 end  ",
    "<|endoftext|> 12.5e3 ١٢٣ ½ e\u0301 👨‍👩‍👧 日本語のテキスト",
    "a" * 30_000 + " " * 3_000 + "ab" * 5_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(jobs.RANK_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**31 - 1) | st.integers(250, 260)),
    st.lists(st.binary(max_size=300)),
)
def test_packing_round_trips(integers, texts):
    assert (
        unpack_integers(pack_integers(np.array(integers, np.int64))).tolist()
        == integers
    )
    assert (
        unpack_texts(pack_texts(Texts.of(pa.array(texts, pa.binary()))))
        .to_arrow()
        .to_pylist()
        == texts
    )


@pytest.fixture(scope="module")
def splitters():
    """Return the default splitter and one with an equivalent pattern that forces the regex fallback."""
    return make_splitter(SPLIT_PATTERN), make_splitter(f"(?:{SPLIT_PATTERN})")


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.text("'''   \n\xa0sstrevmlld1½.é語😀", max_size=12) | st.text(max_size=5),
        max_size=6,
    )
)
def test_default_splitter_matches_regex_splitter(splitters, texts):
    actual, expected = (
        split(pa.array(texts, pa.string())).to_pylist() for split in splitters
    )
    assert actual == expected


@settings(deadline=None, database=None, max_examples=300)
@given(word=st.text("aaeenthñ語", min_size=1, max_size=40))
def test_encode_word_matches_tiktoken(vocabulary, library, word):
    assert vocabulary.encode_word(word.encode()) == library.encode_ordinary(word)


@pytest.mark.parametrize("block_bytes", [50, 1 << 24])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    cluster_like, vocabulary, library, block_bytes
):
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, generate_random_text(random.Random(1), 300_000)]),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = bpe.encode(
        make_documents_df(cluster_like, corpus), vocabulary, block_bytes=block_bytes
    )
    actual = verify_and_collect(
        bpe.decode(with_conflicting_columns(encoded_df), vocabulary),
        "doc_id",
        "token_ids",
        "decoded",
    )
    assert actual == sort_rows(
        (key, library.encode_ordinary(text or ""), (text or "").encode())
        for key, text in corpus
    )


def test_each_distinct_word_is_encoded_once(spark, vocabulary):
    call_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def encode_word(self, word):
            call_count.add(1)
            return Vocabulary.encode_word(self, word)

    corpus_df = make_documents_df(
        spark, [(key, " red green blue red") for key in range(30)]
    )
    assert (
        len(
            bpe.encode(
                corpus_df, CountingVocabulary(*vocabulary), block_bytes=40
            ).collect()
        )
        == 30
    )
    assert call_count.value == 3


def test_decode_handles_missing_and_invalid_token_ids(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    tokens_df = spark.createDataFrame(
        enumerate([[valid_id], [], None, [valid_id, -1], [None]]),
        "n int, token_ids array<int>",
    )
    assert rows(bpe.decode(tokens_df, vocabulary), "n", "decoded") == list(
        enumerate([b"a", b"", b"", None, None])
    )


def test_handles_invalid_utf8_and_empty_input(spark, vocabulary, library):
    invalid_utf8_df = spark.sql(
        "SELECT 'key' AS doc_id, CAST(X'61FF' AS string) AS text"
    )
    assert bpe.encode(invalid_utf8_df, vocabulary).first()[:2] == (
        "key",
        library.encode_ordinary("a\ufffd"),
    )
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_bpe_round_trip_job_matches_tiktoken(spark, small, library):
    expected = []
    for key, text in read_source_rows(small, "documents", "doc_id", "text"):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((key, len(token_ids), *digests))
    assert rows(jobs.bpe_round_trip(spark, small)) == sorted(expected)

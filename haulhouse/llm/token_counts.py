"""Token counting with a cache keyed by digest, so each distinct text is encoded once per tokenizer version."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from importlib.metadata import version
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulhouse.llm.columns import (
    limit_arrow_batch_size,
    digest,
    unique_column_name,
    sanitize_utf8,
)
from haulhouse.llm.ragged import lengths_to_offsets
from haulhouse.llm.texts import Texts, split_batches
from haulhouse.llm.vocabulary import read_tokenizer_file
from haulhouse.operators.joins import lookup
from haulhouse.schemas import Table
from haulhouse.sources.scratch import (
    resolve_output_dir,
    scratch_space,
    shuffles_released,
)
from haulhouse.sources.tables import StoredTable

TOKEN_COUNTS_TABLE = Table(
    "token_counts",
    tokenizer_digest="binary",
    content_digest="binary",
    n_tokens="bigint",
)

_LIBRARIES = {"json": "tokenizers", "model": "sentencepiece"}
_WORD_CACHE_SIZE = 1 << 19

TokenCounter = Callable[[pa.Array], np.ndarray]


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file and the library that loads it."""

    library: str
    content: bytes

    @property
    def digest(self) -> bytes:
        """A fingerprint of the tokenizer that changes with the file contents or the library version."""
        return sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).digest()[:16]


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
    library = _LIBRARIES.get(path.rpartition(".")[2])
    if not library:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return TokenizerFile(library, read_tokenizer_file(path))


def _splits_before_spaces(config: dict) -> bool:
    """Return whether a token boundary is guaranteed between a visible character and a following space."""
    pretok = config["pre_tokenizer"] or {}
    is_standard = (
        pretok.get("type") == "ByteLevel"
        and pretok.get("use_regex", True)
        and not pretok["add_prefix_space"]
    )
    consumes_spaces = any(
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    )
    return is_standard and not consumes_spaces and not config["normalizer"]


def _with_word_cache(counter: TokenCounter) -> TokenCounter:
    """Wrap a counter to sum per-word token counts for each text, calling the tokenizer only on cache misses."""
    word_cache = {}

    def count_with_cache(column: pa.Array) -> np.ndarray:
        data, offsets = Texts.of(column)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = Texts(data, boundaries).to_arrow().dictionary_encode()
        words = encoded.dictionary.to_numpy(False)

        if len(word_cache) > _WORD_CACHE_SIZE:
            word_cache.clear()
        new_words = [word for word in words if word not in word_cache]
        word_cache.update(
            zip(new_words, counter(pa.array(new_words, pa.large_string())).tolist())
        )
        counts = np.fromiter(map(word_cache.__getitem__, words), np.int64)[
            encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])

    return count_with_cache


def _make_token_counter(file: TokenizerFile) -> TokenCounter:
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        return lambda texts: np.fromiter(
            map(len, processor.encode(texts.to_pylist(), num_threads=1)), np.int64
        )

    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A task gets one core, but the library would start a thread per machine core. Each thread also keeps a word
    # cache that outlives its tokenizer, so worker memory would grow with every task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)

    def count(texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(
                len,
                tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                ),
            ),
            np.int64,
        )

    return (
        _with_word_cache(count)
        if _splits_before_spaces(json.loads(file.content))
        else count
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str | None = None,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (untruncated, excluding BOS, EOS and padding) for each text.

    Counts are cached in ``cache_dir``, keyed by content digest and tokenizer digest. Only distinct texts missing
    from the cache are encoded, and their counts are appended atomically as one batch. If no directory is given, a
    new cache is created in the shared directory.

    Normalization never affects a count: nulls become empty strings, and invalid UTF-8 becomes the replacement
    character. Existing ``n_bytes`` and ``n_tokens`` columns are replaced; all rows and other columns are preserved.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _make_token_counter(tokenizer)
        for batch in split_batches(batches, "content"):
            yield pa.record_batch(
                {
                    "content_digest": batch["content_digest"],
                    "n_tokens": counter(batch["content"]),
                }
            )

    def read_cached_counts() -> DataFrame:
        return (
            table.read()
            .filter(F.col("tokenizer_digest") == tokenizer_digest)
            .drop("tokenizer_digest")
        )

    limit_arrow_batch_size(documents)
    spark = documents.sparkSession
    content = sanitize_utf8(text)
    tokenizer_digest = F.lit(tokenizer.digest)
    table = StoredTable(spark, resolve_output_dir(spark, cache_dir), TOKEN_COUNTS_TABLE)
    contents = documents.select(
        digest(content).alias("content_digest"), content.alias("content")
    )
    new_digests = (
        contents.select("content_digest")
        .distinct()
        .join(read_cached_counts(), "content_digest", "left_anti")
    )
    with scratch_space(spark) as scratch, shuffles_released(spark):
        new_digests, metrics = scratch.write(new_digests, texts=F.count("*"))
        if metrics["texts"]:
            # Spark has size statistics for the materialized digests. If there are few, only their texts are shuffled.
            misses = contents.dropDuplicates(["content_digest"]).join(
                new_digests, "content_digest", "left_semi"
            )
            new_counts = misses.mapInArrow(
                count_partition, "content_digest binary, n_tokens long"
            )
            table.append(new_counts.withColumn("tokenizer_digest", tokenizer_digest))

    join_key = unique_column_name(documents, "content_digest")
    count_col = unique_column_name(documents, "stored_count")
    keyed = documents.withColumns(
        {join_key: digest(content), "n_bytes": F.octet_length(content).cast("long")}
    )
    joined = lookup(
        keyed, read_cached_counts().toDF(join_key, count_col), join_key, "left"
    )
    return joined.withColumn("n_tokens", F.col(count_col)).drop(join_key, count_col)

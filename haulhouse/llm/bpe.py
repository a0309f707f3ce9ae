"""Byte-level BPE that shuffles distinct words so each word is encoded once across the corpus.

1. Split texts into words, one block of texts at a time, and dictionary-encode each block. Each distinct word is
   emitted once per block regardless of its frequency, and positions are excluded from the word shuffle.
2. Hash-partition the words, in one packet per block and partition, and encode them in the target partition.
3. Join the token IDs back to their blocks and reassemble them in the original word order.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.numbers import integer_divide
from haulhouse.llm.columns import (
    limit_arrow_batch_size,
    get_shuffle_partitions,
    unique_column_name,
    sanitize_utf8,
)
from haulhouse.llm.packing import (
    pack_integers,
    pack_texts,
    unpack_integers,
    unpack_texts,
)
from haulhouse.llm.ragged import (
    run_start_mask,
    chunks,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    find_runs,
)
from haulhouse.llm.splitting import Splitter, make_splitter
from haulhouse.llm.texts import Texts, split_batches, iter_text_chunks, word_hashes
from haulhouse.llm.vocabulary import Vocabulary
from haulhouse.sources.scratch import checkpoint_df

# Per-partition LRU cache size, in distinct words. Evicted words are re-encoded if they appear again.
_WORD_CACHE_SIZE = 1 << 19
_WORDS_PER_BATCH = 1 << 18
_IDS_PER_TASK = 1 << 33


class _BlockBuilder:
    """Accumulates texts into a block of dictionary-encoded words."""

    def __init__(self) -> None:
        self.bytes = 0
        self._keys = []
        self._word_counts = []
        self._words = []

    def add(self, batch: pa.RecordBatch, words: pa.ListArray) -> None:
        self.bytes += batch.nbytes
        self._keys.append(pa.concat_arrays([batch["key"]]))
        self._word_counts.append(list_lengths(words))
        self._words.append(words.flatten().dictionary_encode())

    def to_row(self, num_partitions: int) -> pa.RecordBatch:
        """Reindex words by descending frequency for better compression, and group them into per-partition packets."""
        encoded = pa.chunked_array(self._words).unify_dictionaries()
        self._words.clear()
        words = encoded.chunk(0).dictionary
        word_ids = [chunk.indices.to_numpy() for chunk in encoded.chunks]
        partition_ids = np.empty(len(words), np.int32)
        for chunk in iter_text_chunks(words):
            partition_ids[chunk] = word_hashes(words[chunk]) % num_partitions
        by_frequency = np.lexsort(
            [
                partition_ids,
                -sum(np.bincount(chunk, minlength=len(words)) for chunk in word_ids),
            ]
        )
        partition_ids = partition_ids[by_frequency]
        word_ranks = np.argsort(by_frequency).astype(np.int32)
        by_partition = np.argsort(partition_ids, kind="stable")
        sorted_words = words.take(by_frequency[by_partition])
        sorted_partition_ids = partition_ids[by_partition]
        packets = [
            {
                "route": sorted_partition_ids[start],
                "words": pack_texts(Texts.of(sorted_words.slice(start, length))),
            }
            for start, length in zip(*find_runs(run_start_mask(sorted_partition_ids)))
        ]
        keys = pa.concat_arrays(self._keys)
        return pa.record_batch(
            {
                "keys": to_list_array(keys, np.array([0, len(keys)])),
                "word_counts": [pack_integers(np.concatenate(self._word_counts))],
                "positions": [
                    pack_integers(
                        np.concatenate([word_ranks[chunk] for chunk in word_ids])
                    )
                ],
                "routes": [pack_integers(partition_ids)],
                "packets": pa.array(
                    [packets],
                    pa.list_(pa.struct({"route": pa.int32(), "words": pa.binary()})),
                ),
            }
        )


def _split_into_blocks(
    texts: DataFrame, splitter: Splitter, block_bytes: int, num_partitions: int
) -> DataFrame:
    def split_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _BlockBuilder()
        for batch in split_batches(batches, "text", min(block_bytes, 1 << 20)):
            builder.add(batch, splitter(batch["text"]))
            if builder.bytes >= block_bytes:
                yield builder.to_row(num_partitions)
                builder = _BlockBuilder()
        if builder.bytes:
            yield builder.to_row(num_partitions)

    blocks = texts.mapInArrow(
        split_words,
        f"keys array<{texts.schema['key'].dataType.simpleString()}>, word_counts binary, positions binary, "
        "routes binary, packets array<struct<route: int, words: binary>>",
    )
    blocks = checkpoint_df(blocks.withColumn("block", F.monotonically_increasing_id()))
    # Hash-partitioning a few large blocks would cause skew. Number them round-robin across tasks to balance partitions.
    partition_id = integer_divide("block", _IDS_PER_TASK)
    block_index = F.col("block") % _IDS_PER_TASK
    return blocks.withColumn(
        "block",
        (block_index * blocks.rdd.getNumPartitions() + partition_id).cast("int"),
    )


def _encode_packets(packets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(_WORD_CACHE_SIZE)
        def encode_cached(word: bytes) -> bytes:
            return array("i", vocabulary.encode_word(word)).tobytes()

        for batch in split_batches(batches, "words"):
            sizes, ids = [], []
            for packet in batch["words"].to_pylist():
                encoded = list(
                    map(
                        encode_cached,
                        unpack_texts(packet).to_arrow().to_numpy(zero_copy_only=False),
                    )
                )
                sizes.append(
                    pack_integers(np.fromiter(map(len, encoded), np.int64) // 4)
                )
                ids.append(pack_integers(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "route": batch["route"],
                    "sizes": sizes,
                    "ids": ids,
                }
            )

    return packets.mapInArrow(
        encode_words, "block int, route int, sizes binary, ids binary"
    )


def _reassemble_token_ids(block: pa.StructScalar) -> Iterator[pa.RecordBatch]:
    """Reassemble the token IDs of each text in a block from its word positions and encoded packets."""
    encoded_packets = sorted(
        block["replies"].as_py() or [], key=lambda packet: packet["route"]
    )
    sizes, ids = (
        np.concatenate(
            [
                np.empty(0, np.int32),
                *(unpack_integers(packet[field]) for packet in encoded_packets),
            ]
        )
        for field in ("sizes", "ids")
    )
    word_counts, word_ids, partition_ids = (
        unpack_integers(block[field].as_py())
        for field in ("word_counts", "positions", "routes")
    )
    ids_by_word = to_list_array(ids, lengths_to_offsets(sizes)).take(
        np.argsort(np.argsort(partition_ids, kind="stable"))
    )

    word_offsets = lengths_to_offsets(word_counts)
    for chunk in chunks(word_counts + 1, _WORDS_PER_BATCH):
        ids_by_position = ids_by_word.take(
            word_ids[word_offsets[chunk.start] : word_offsets[chunk.stop]]
        )
        tokens = ids_by_position.flatten().to_numpy()
        offsets = ids_by_position.offsets.to_numpy()[
            lengths_to_offsets(word_counts[chunk])
        ].astype(np.int64)
        packed = Texts(tokens.astype("<u4").view(np.uint8), 4 * offsets).to_arrow()
        yield pa.record_batch(
            {
                "key": block["keys"].values[chunk],
                "ids": to_list_array(tokens, offsets),
                "packed": packed,
            }
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 24 << 20,
) -> DataFrame:
    """Pre-tokenize each text with the vocabulary's pattern and BPE-encode each match, without special tokens.

    Returns one row per input row, including duplicates and null keys, with the key, ``token_ids`` and ``packed_ids``
    (the same IDs as little-endian 32-bit integers for training data loaders). Null and empty texts produce no tokens,
    and invalid UTF-8 is encoded as the replacement character. Other columns are dropped. ``block_bytes`` bounds
    per-task memory and does not affect the result.
    """

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from _reassemble_token_ids(block)

    limit_arrow_batch_size(documents)
    texts = documents.select(F.col(key).alias("key"), sanitize_utf8(text).alias("text"))
    num_partitions = get_shuffle_partitions(texts)
    blocks = _split_into_blocks(
        texts, make_splitter(vocabulary.pattern), block_bytes, num_partitions
    )
    packets = blocks.select("block", F.inline("packets")).repartitionById(
        num_partitions, "route"
    )
    encoded_packets = (
        _encode_packets(packets, vocabulary)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("route", "sizes", "ids")).alias("replies"))
    )
    return (
        blocks.drop("packets")
        .repartitionById(num_partitions, "block")
        .join(encoded_packets, "block", "left")
        .mapInArrow(
            reassemble,
            f"key {texts.schema['key'].dataType.simpleString()}, ids array<int>, packed binary",
        )
        .toDF(key, "token_ids", "packed_ids")
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into a binary ``decoded`` column, replacing any existing column of that name.

    Uses a map-side lookup. The table of token bytes is only as large as the vocabulary, so every task receives it as
    an array indexed by token ID. This avoids an explode and a shuffle, and a task that also encodes does not need a
    second Python worker.

    Null or empty lists decode to empty bytes; lists with an unknown or null ID decode to null. Other columns are kept.
    """
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    token_bytes = pa.table(
        {"bytes": [[token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]]}
    )
    # array_join only accepts strings, and casting to string preserves the underlying bytes.
    token_lookup = (
        df.sparkSession.createDataFrame(token_bytes)
        .select(F.col("bytes").cast("array<string>"))
        .scalar()
    )

    lookup_col = unique_column_name(df, "token_bytes")
    tokens = F.col("decoded")
    lookup_expr = F.transform(
        F.coalesce(ids, F.array()), lambda token_id: F.get(lookup_col, token_id)
    )
    token_df = (
        df.withColumn(lookup_col, token_lookup)
        .withColumn("decoded", lookup_expr)
        .drop(lookup_col)
    )
    return token_df.withColumn(
        "decoded",
        F.when(F.forall(tokens, F.isnotnull), F.array_join(tokens, "").cast("binary")),
    )

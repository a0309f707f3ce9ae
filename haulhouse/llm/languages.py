"""Compression-based language identification (Benedetto, Caglioti and Loreto, 2002).

Each language has a raw-content Zstandard dictionary built from sample text. A text is assigned the language whose
dictionary compresses it best, and the prediction is rejected if the margin over the runner-up is too small.
"""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.columns import (
    limit_arrow_batch_size,
    text_udf,
    sanitize_utf8,
    with_struct_fields,
)
from haulhouse.llm.ragged import (
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from haulhouse.llm.texts import Texts, tokenize_words

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 256
# Compress in chunks of about this size. Otherwise a long text would match against itself instead of the dictionary.
_PIECE_BYTES = 1024
_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 4
# Very short chunks are stored uncompressed regardless of the dictionary. Appending this padding forces compression.
_PADDING = bytes(64)

Dictionaries = dict[str, bytes]


def _normalize_texts(column: pa.Array) -> Texts:
    """Normalize texts to lowercase words surrounded by spaces. Case and punctuation are weak language signals."""
    words = tokenize_words(column)
    empty, space = pa.array([b"", b" "], words.values.type)
    joined = pc.binary_join(to_list_array(words.values, words.offsets), space)
    return Texts.of(pc.binary_join_element_wise(empty, joined, empty, space))


def train_language_dictionaries(
    df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    excerpts: int = 256,
    max_languages: int = 512,
) -> Dictionaries:
    """Build a compression dictionary for each language, ordered from most to least common.

    Each dictionary is a deterministic sample of at most ``excerpts`` distinct 256-character excerpts, taken at
    hash-derived offsets, which bounds the model size. More than ``max_languages`` labels raise a ``ValueError``. Rows
    with a null language or no letters are ignored, and duplicate texts contribute a single excerpt.
    """
    labeled_df = df.select(
        F.col(language).cast("string").alias("language"),
        sanitize_utf8(text).alias("text"),
    )
    labeled_df = labeled_df.filter(
        F.col("language").isNotNull() & F.col("text").rlike(_LETTER)
    )
    text_hash = F.col("draw")
    start = (
        F.pmod(
            F.hash(text_hash),
            F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0)) + 1,
        )
        + 1
    )
    samples_df = (
        labeled_df.withColumn("draw", F.xxhash64("text"))
        .select(
            "language",
            text_hash,
            F.substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt"),
        )
        .groupBy("language", F.pmod(text_hash, excerpts).alias("slot"))
        .agg(
            F.min_by("excerpt", text_hash).alias("excerpt"), F.count("*").alias("texts")
        )
    )

    samples = defaultdict(list)
    text_counts = Counter()
    for row in sorted(samples_df.take(max_languages * excerpts + 1)):
        samples[row.language].append(row.excerpt)
        text_counts[row.language] += row.texts
    if len(samples) > max_languages:
        raise ValueError(
            f"column {language} has more different values than max_languages allows"
        )
    return {
        name: _normalize_texts(pa.array(samples[name])).data.tobytes()
        for name, _ in text_counts.most_common()
    }


def _compressed_sizes(texts: Texts, dictionaries: list[bytes]) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per dictionary and one column per text."""
    chunk_counts = np.maximum(texts.lengths // _PIECE_BYTES, 1)
    rows = segment_ids(chunk_counts)
    chunk_offsets = np.append(
        texts.offsets[rows] + concat_ranges(0, chunk_counts) * _PIECE_BYTES,
        len(texts.data),
    )
    chunks = [
        chunk + _PADDING
        for chunk in Texts(texts.data, chunk_offsets).to_arrow().to_pylist()
    ]

    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=max(map(len, dictionaries)),
        min_match=_MIN_MATCH_LENGTH,
    )
    sizes = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        sizes.append(
            np.bincount(
                rows, [len(compress(chunk)) for chunk in chunks], len(chunk_counts)
            )
        )
    return np.array(sizes)


def identify_languages(
    df: DataFrame,
    dictionaries: Dictionaries,
    *,
    text: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Predict the language of each full text, adding ``language``, ``margin`` and ``rejected`` columns.

    The margin (0 to 1) is the fraction of bytes saved relative to the runner-up, which is either another language or
    the no-dictionary baseline. A text below ``min_margin`` is rejected but still gets its best language. Ties go to
    the more common language. Null texts and texts without letters are rejected as ``und`` with margin 0, as are all
    texts if ``dictionaries`` is empty. Only the text column is read. Existing columns with the output names are
    replaced; all rows and other columns are preserved.
    """
    dictionaries = dictionaries or {UNDETERMINED: b""}

    def predict_languages(column: pa.Array, has_letter: pa.Array) -> pa.Array:
        sizes = _compressed_sizes(
            _normalize_texts(column), [*dictionaries.values(), b""]
        )
        rows = np.arange(len(column))
        best_indices = sizes[:-1].argmin(axis=0)
        best_sizes = sizes[best_indices, rows]
        sizes[best_indices, rows] = np.inf
        margin = np.maximum(1 - best_sizes / sizes.min(axis=0), 0) * has_letter
        languages = np.where(
            has_letter, np.array(list(dictionaries), object)[best_indices], UNDETERMINED
        )
        is_rejected = (margin < min_margin) | (languages == UNDETERMINED)
        return to_struct_array(
            language=pa.array(languages, pa.string()),
            margin=margin,
            rejected=is_rejected,
        )

    limit_arrow_batch_size(df)
    predict_udf = text_udf(
        predict_languages, "language string, margin double, rejected boolean"
    )
    return with_struct_fields(
        df, predict_udf(sanitize_utf8(text), sanitize_utf8(text).rlike(_LETTER))
    )

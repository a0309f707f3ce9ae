"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions in addition to per-term weights. An insult combined with the name of a
group can therefore score high even if each term is harmless alone, which a linear model cannot express.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.columns import limit_arrow_batch_size, text_udf, sanitize_utf8
from haulhouse.llm.factorization import (
    SparseExamples,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
    sigmoid,
)
from haulhouse.llm.ragged import (
    unique_per_segment,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
)
from haulhouse.llm.texts import tokenize_words, word_hashes
from haulhouse.operators.frames import union_all
from haulhouse.sources.scratch import scratch_space

_PREFIX_LENGTHS = range(4, 8)


def _hashed_terms(column: pa.Array) -> pa.ListArray:
    """Return the distinct hashes of each text's words and word prefixes. The prefixes approximate stemming."""
    words = tokenize_words(column)
    encoded = words.values.dictionary_encode()
    prefix_hashes = (
        ~word_hashes(pc.binary_slice(encoded.dictionary, 0, length))
        for length in _PREFIX_LENGTHS
    )
    terms_by_word = np.column_stack(
        [word_hashes(encoded.dictionary), *prefix_hashes]
    ).view(np.int64)
    word_ids, offsets = unique_per_segment(encoded.indices.to_numpy(), words.offsets)
    return to_list_array(
        *unique_per_segment(
            terms_by_word[word_ids].ravel(), offsets * terms_by_word.shape[1]
        )
    )


def _as_examples(term_lists: pa.ListArray, terms: np.ndarray) -> SparseExamples:
    """Convert each text's terms to feature indices, dropping out-of-vocabulary terms."""
    indices = pc.index_in(term_lists.flatten(), pa.array(terms))
    offsets = lengths_to_offsets(np.asarray(indices.is_valid()))[
        lengths_to_offsets(list_lengths(term_lists))
    ]
    return SparseExamples(indices.drop_null().to_numpy(), np.diff(offsets))


class ToxicityModel(NamedTuple):
    """A factorization machine and the hashed terms it uses as features."""

    terms: np.ndarray
    machine: FactorizationMachine


def _select_terms(
    term_lists: pa.ListArray, labels: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select up to ``max_terms`` features: half by chi-square score against the label, half by document frequency.

    A frequent term may be uninformative alone but still matter in a pairwise interaction.
    """
    encoded = term_lists.flatten().dictionary_encode()
    doc_freq = np.bincount(encoded.indices.to_numpy())
    toxic_doc_freq = np.bincount(
        encoded.indices.to_numpy(), np.repeat(labels, list_lengths(term_lists))
    )
    doc_fraction = doc_freq / (len(labels) + 1)
    chi_square = np.square(toxic_doc_freq - doc_fraction * labels.sum()) / (
        doc_fraction * (1 - doc_fraction)
    )
    selected = np.union1d(
        *(
            np.argsort(-scores, kind="stable")[: max_terms // 2]
            for scores in (chi_square, doc_freq)
        )
    )
    return encoded.dictionary.to_numpy()[selected[doc_freq[selected] > 1]]


def _balanced_sample(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[pa.Table, dict[bool, int]]:
    """Return a deterministic, class-balanced sample of terms and labels, and the class counts before sampling."""
    key_labels = (
        labels.dropna().groupBy("key").agg(F.bool_or("is_toxic").alias("is_toxic"))
    )
    with scratch_space(texts.sparkSession) as scratch:
        key_labels = scratch.write(
            key_labels.join(texts.select("key").distinct(), "key", "left_semi")
        ).rows
        hashed = key_labels.withColumn("draw", F.xxhash64("key"))
        sampled = union_all(
            hashed.filter(F.col("is_toxic") == label)
            .orderBy("draw")
            .limit(max_examples // 2)
            for label in (False, True)
        )
        # Deduplicate to one text per key.
        deduped = (
            texts.join(F.broadcast(sampled), "key")
            .groupBy("draw", "is_toxic")
            .agg(F.min("text").alias("text"))
        )
        terms = text_udf(_hashed_terms, "array<long>")("text")
        examples = scratch.write(
            deduped.select("draw", "is_toxic", terms.alias("terms"))
        ).rows

        sizes = (
            examples.select("draw", F.size("terms").alias("terms"))
            .toArrow()
            .sort_by("draw")
        )
        within_budget = sizes["draw"].filter(
            8 * np.cumsum(sizes["terms"].to_numpy()) <= max_bytes
        )
        sample = (
            examples.filter(F.col("draw") <= F.lit(pc.max(within_budget).as_py()))
            .toArrow()
            .sort_by("draw")
        )
        return sample, dict(key_labels.groupBy("is_toxic").count().collect())


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 12_000,
    max_bytes: int = 64 << 20,
    max_terms: int = 8192,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (nonzero) or clean (0).

    Training uses a sample of at most ``max_examples`` untruncated texts, up to half per class, whose terms fit in
    ``max_bytes``. The bias is then corrected to match the toxic rate across all labels. The vocabulary is capped at
    ``max_terms`` terms. Null keys and labels are ignored, and a key with conflicting labels counts as toxic. With no
    labels, every text gets the same score, below 0.5.
    """
    texts = documents.select(F.col(key).alias("key"), sanitize_utf8(text).alias("text"))
    labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("boolean").alias("is_toxic")
    )
    sample, class_counts = _balanced_sample(texts, labels, max_examples, max_bytes)
    term_lists = sample["terms"].combine_chunks()
    is_toxic = sample["is_toxic"].to_numpy()

    terms = _select_terms(term_lists, is_toxic, max_terms)
    fm = fit_factorization_machine(
        _as_examples(term_lists, terms), is_toxic, len(terms), training
    )
    clean_rate, toxic_rate = (
        (np.sum(is_toxic == y) + 1) / (class_counts.get(y, 0) + 1)
        for y in (False, True)
    )
    return ToxicityModel(
        terms, fm._replace(bias=fm.bias + np.log(clean_rate / toxic_rate))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, the probability that the text as a whole is toxic.

    Only the text column is used. Null or empty texts are scored on the bias alone. All rows and other columns are
    preserved.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        log_odds, _ = model.machine.evaluate(
            _as_examples(_hashed_terms(column), model.terms)
        )
        return pa.array(sigmoid(log_odds))

    limit_arrow_batch_size(documents)
    return documents.withColumn(
        "toxicity", text_udf(score_batch, "double")(sanitize_utf8(text))
    )

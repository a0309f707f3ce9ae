"""Jobs that run the text operators on the tables in a source directory and return compact, comparable results.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). When an operator produces text or an array, its job
returns the SHA-256 digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.llm import bpe
from haulhouse.llm.columns import text_bytes
from haulhouse.llm.decontamination import decontaminate
from haulhouse.llm.hamming import find_nearest_neighbors, sign_code
from haulhouse.llm.jaccard import SimilarityConfig, cluster_similar_documents
from haulhouse.llm.languages import identify_languages, train_language_dictionaries
from haulhouse.llm.repeated_bytes import remove_repeated_bytes
from haulhouse.llm.repeated_words import remove_repeated_words
from haulhouse.llm.token_counts import count_tokens, read_tokenizer
from haulhouse.llm.toxicity import score_toxicity, train_toxicity
from haulhouse.llm.urls import apply_url_rules, publish_rules
from haulhouse.llm.vocabulary import read_vocabulary
from haulhouse.operators.frames import create_literal_df
from haulhouse.sources.files import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# (verdict, host, path) rules used when no rules table is provided.
DEFAULT_URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the source directory without enforcing a schema."""
    return spark.read.parquet(table_path(source, name))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _byte_length(column: Column | str) -> Column:
    return F.octet_length(column).cast("long")


def nearest_embeddings(
    spark: SparkSession, source: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find each query's exact k nearest neighbors by Hamming distance between embedding sign bits.

    Rows whose id is divisible by ``query_every`` are used as queries against the full table.
    """
    codes_df = read_corpus_table(spark, source, "embeddings").select(
        "vec_id", sign_code("embedding").alias("code")
    )
    return find_nearest_neighbors(
        codes_df, codes_df.filter(F.col("vec_id") % query_every == 0), k
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, ranks: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    vocabulary = read_vocabulary(ranks)
    encoded_df = bpe.encode(read_corpus_table(spark, source), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    return decoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, source: str, *, rules: str | None = None
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed.

    ``rules`` is the path to a Parquet table with verdict, host and path columns.
    """
    verdicts, hosts, paths = zip(*DEFAULT_URL_RULES)
    rule_df = (
        spark.read.parquet(rules)
        if rules
        else create_literal_df(spark, verdict=verdicts, host=hosts, path=paths)
    )
    verdict_df = apply_url_rules(
        read_corpus_table(spark, source, "pages"), publish_rules(rule_df)
    )
    return verdict_df.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity. Labels for one fifth of the documents are held out for evaluation."""
    documents_df = read_corpus_table(spark, source)
    is_held_out = _is_in_fold(0, 5)
    model = train_toxicity(
        documents_df, read_corpus_table(spark, source, "labels").filter(~is_held_out)
    )
    score = F.col("toxicity")
    return score_toxicity(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def repeated_byte_removal(
    spark: SparkSession, source: str, *, length: int = 200
) -> DataFrame:
    """Remove all occurrences of repeated ``length``-byte substrings and return per-document removal statistics."""
    deduplicated_df = remove_repeated_bytes(
        read_corpus_table(spark, source).select("doc_id", "text"), length
    )
    return deduplicated_df.select(
        "doc_id",
        _byte_length(text_bytes("text")).alias("n_bytes"),
        (_byte_length(text_bytes("text")) - _byte_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, source: str, *, window: int = 13
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and flag contaminated documents."""
    benchmark_df = read_corpus_table(spark, source, "benchmark")
    return decontaminate(
        read_corpus_table(spark, source), benchmark_df, window=window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
    output: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens.

    Runs with the same ``output`` share a cache and encode only new texts.
    """
    return count_tokens(
        read_corpus_table(spark, source), read_tokenizer(tokenizer), output
    ).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out for evaluation."""
    documents_df = read_corpus_table(spark, source)
    is_held_out = _is_in_fold(1, 3)
    return identify_languages(
        documents_df, train_language_dictionaries(documents_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("margin").alias("score"),
        "rejected",
    )


def similar_documents(
    spark: SparkSession, source: str, *, words: int = 3, percent: int = 90
) -> DataFrame:
    """Cluster documents whose shingles of ``words`` words have a Jaccard similarity of at least ``percent``."""
    clusters_df = cluster_similar_documents(
        read_corpus_table(spark, source), SimilarityConfig(words, percent)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_word_removal(
    spark: SparkSession, source: str, *, length: int = 50
) -> DataFrame:
    """Keep each ``length``-word sequence only in its first document and return per-document removal statistics."""
    deduplicated_df = remove_repeated_words(
        read_corpus_table(spark, source).select("doc_id", "text"), length
    )
    removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        removed.alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

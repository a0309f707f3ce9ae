"""Preprocess a text corpus: language filtering, document and passage deduplication, decontamination, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's output. All but the last preserve their input columns, updating ``text`` and
``n_chars`` where text was removed; other columns pass through unchanged, regardless of their names.

Empty input produces empty output, and long texts are evaluated without truncation. The first stage drops null and
empty texts, and the second deduplicates rows. Documents are not dropped for having a null ``doc_id`` or ``lang``.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.llm import bpe
from haulhouse.llm.decontamination import decontaminate
from haulhouse.llm.jaccard import remove_near_duplicates
from haulhouse.llm.jobs import RANK_FILE, read_corpus_table
from haulhouse.llm.languages import identify_languages, train_language_dictionaries
from haulhouse.llm.repeated_bytes import remove_repeated_bytes
from haulhouse.llm.vocabulary import read_vocabulary
from haulhouse.session import build_session
from haulhouse.sources.filesystem import FileSystem
from haulhouse.sources.scratch import resolve_output_dir, shuffles_released


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the other columns into the ``rest`` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").withField("text", F.lit("")).alias("rest"))


def _unpack_other_columns(rows: DataFrame, **updates: Column) -> DataFrame:
    """Reverse ``_pack_other_columns``, applying ``updates`` only to columns in the original schema."""
    document = F.col("rest")
    for name, value in ({"text": F.col("text")} | updates).items():
        if name in rows.schema["rest"].dataType.names:
            document = document.withField(name, value)
    return rows.select(document.alias("document")).select("document.*")


def _apply_text_removal(rows: DataFrame, has_removals: Column) -> DataFrame:
    """Replace ``text`` with ``kept`` in modified documents, dropping those left without a letter or digit."""
    remaining_text = F.col("kept").cast("string")
    updates = {"text": F.when(has_removals, remaining_text).otherwise(F.col("text"))}
    if "n_chars" in rows.schema["rest"].dataType.names:
        updates["n_chars"] = F.when(
            has_removals, F.char_length(remaining_text)
        ).otherwise(F.col("rest.n_chars"))
    return _unpack_other_columns(
        rows.filter(~has_removals | remaining_text.rlike(r"[\p{L}\p{N}]")), **updates
    )


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters.

    The language dictionaries are trained on the input's ``lang`` labels. Unlabeled documents are still classified.
    """
    return _unpack_other_columns(
        identify_languages(
            _pack_other_columns(docs), train_language_dictionaries(docs)
        ).filter(~F.col("rejected"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ``doc_id`` per cluster linked by 80% five-word shingle similarity."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 200 bytes. Null and short texts are unchanged."""
    return _apply_text_removal(
        remove_repeated_bytes(_pack_other_columns(docs), whole_characters=True),
        F.size("removed") > 0,
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping text from the rest."""
    flagged_docs = decontaminate(
        _pack_other_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _apply_text_removal(
        flagged_docs.filter(~F.col("contaminated")), F.col("n_hit") > 0
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and decoded ``text``. Null text is treated as empty."""
    vocabulary = read_vocabulary(RANK_FILE)
    return bpe.decode(
        bpe.encode(docs, vocabulary).drop("packed_ids"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes to its own subdirectory of ``output``, which defaults to a new directory under the shared one.
    Rerunning with the same ``output`` resumes an interrupted run after its last completed stage.
    """
    output = resolve_output_dir(spark, output)
    fs = FileSystem(spark, output)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not fs.exists(f"{output}/{name}"):
            with fs.temporary_folder(output) as staging_dir, shuffles_released(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/rows")
                fs.move(f"{staging_dir}/rows", f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)

"""Test helpers for building and checking small synthetic corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Null and empty texts, a null key, a duplicate row, and a duplicate key with different texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "\x00\x00 ñ 語 😀"),
    (None, "a row without a key"),
    (None, None),
    (905, "one row that is stored twice"),
    (905, "one row that is stored twice"),
    (906, "one key"),
    (906, "with two different texts"),
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "source data repeats result digest row key size group block owner identity findings content_digest rest a.b"
).split()


def make_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows, with an extra column for each conflicting name."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def verify_and_collect(df, *columns):
    """Assert that the conflicting columns are unchanged, then return the given columns as sorted tuples."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return sort_rows(tuple(row[column] for column in columns) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=repr)


def generate_random_text(rng, num_words, vocab_size=400):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(seed, num_docs, passage_words):
    """Generate texts that mix random words with slices of a few shared passages."""
    rng = random.Random(seed)
    passages = [generate_random_text(rng, passage_words).split() for _ in range(4)]

    def generate_segment():
        shared_words = rng.choice(passages)[
            rng.randrange(3) : passage_words - rng.randrange(passage_words // 2)
        ]
        return rng.choice(
            [
                " ".join(shared_words),
                generate_random_text(rng, rng.randrange(passage_words)),
                "é\n\tñ",
            ]
        )

    return [
        (doc_id, " ".join(generate_segment() for _ in range(rng.randrange(6))))
        for doc_id in range(num_docs)
    ]


def mask_to_spans(mask):
    """Return the maximal runs of true values as half-open (start, end) spans."""
    padded = [False, *mask, False]
    boundaries = [i for i in range(len(padded) - 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def read_source_rows(source_dir, table, *columns):
    """Read the given columns of a source Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

"""Column expressions that the text operators share, and ways to add results to rows with any other columns."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName
from haulhouse.llm.texts import iter_text_chunks

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(rows: DataFrame) -> None:
    """Have the rows' session hand Python 4 MB at a time from now on, unless it has a limit of its own.

    A batch is held several times outside the heap, and Spark's usual one is 10,000 whole documents. The setting is
    read when a plan runs, so it has to outlast the call that makes the plan.
    """
    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 4 << 20)


def text_bytes(text: str) -> Column:
    """A text column as UTF-8 bytes, with null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def sanitize_utf8(text: str) -> Column:
    """A text column that Python can read: null is empty, and broken UTF-8 becomes the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(text).cast("string")), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """The text with A to Z in lower case and all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def digest(data: ColumnOrName) -> Column:
    """The first 128 bits of the SHA-256 digest, which stand for the data in joins."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The number of partitions that the session gives a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the rows' own columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, in the place of any columns of the same names."""
    holder = unique_column_name(rows, "result")
    rows = rows.withColumn(holder, result)
    return rows.withColumns(
        {name: F.col(holder)[name] for name in rows.schema[holder].dataType.names}
    ).drop(holder)


def text_udf(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """An Arrow UDF whose first argument is text. The function gets about a megabyte of whole texts at a time."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        parts = list(iter_text_chunks(columns[0])) or [slice(0, 0)]
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    in_chunks.__name__ = function.__name__
    # The mark keeps the optimizer from copying the call into a later filter, which would run it twice.
    return F.arrow_udf(in_chunks, returns).asNondeterministic()

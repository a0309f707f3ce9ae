"""Read input tables with their declared schemas. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName
from haulhouse.schemas import INPUT_TABLES, OPERATIONAL_TABLES, Field, Table
from haulhouse.sources.filesystem import FileSystem


def table_path(directory: str, name: str) -> str:
    """Return the path of a table within a directory."""
    return f"{directory}/{name}.parquet"


def has_table(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Return whether a table exists in the source directory."""
    return FileSystem(spark, source_dir).exists(table_path(source_dir, name))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, so no file is opened before the first action."""
    return spark.read.schema(INPUT_TABLES[name].ddl).parquet(
        table_path(source_dir, name)
    )


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, source_dir, name) for name in names]


def read_operational_tables(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Read the six operational tables, keyed by name, with parent tables first."""
    return {name: read_table(spark, source_dir, name) for name in OPERATIONAL_TABLES}


def read_optional_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    return (
        read_table(spark, source_dir, name)
        if has_table(spark, source_dir, name)
        else create_empty_df(spark, INPUT_TABLES[name])
    )


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_TABLES[name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming reader requires a plain path to be a directory, whereas a glob also matches a single file.
    return reader.parquet(table_path(source_dir, f"{{{name}}}"))


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema. The optimizer prunes it from any plan that uses it."""
    columns = (
        f"CAST(NULL AS {field.type}) AS {column}"
        for column, field in table.fields.items()
    )
    return spark.range(0).limit(0).selectExpr(*columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema exactly.

    Missing columns get their defaults, while explicit nulls stay null. Values that cannot be cast, such as
    malformed timestamps or overflowing numbers, become null.
    """
    source_types = dict(df.dtypes)

    def conform_column(column: str, field: Field) -> ColumnOrName:
        if source_types.get(column) == field.type:
            return column
        value = F.col(column) if column in source_types else F.lit(field.default)
        return value.try_cast(field.type).alias(column)

    return df.select(
        *(conform_column(column, field) for column, field in table.fields.items())
    )

"""Self-contained table backups that can be verified and restored from the backup directory alone.

Each restore point is an independent, immutable full copy. It is committed with a single rename and includes a
manifest of each table's schema, row count and checksum.

    <backups>/point=<number>/<table>.parquet
    <backups>/point=<number>/manifest.json
"""

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.frames import run_concurrently, union_all
from haulhouse.sources.files import table_path
from haulhouse.sources.filesystem import FileSystem, write_json
from haulhouse.sources.scratch import write_with_metrics

_RESTORE_POINT_PREFIX = "point="
_MANIFEST = "manifest.json"

# A table's schema, row count and checksum.
Fingerprint = dict[str, str | int]


class CorruptBackupError(OSError):
    """Raised when a restored table does not match the backup manifest."""


def _row_hash(df: DataFrame) -> Column:
    """Hash each row, including a null flag per column because ``xxhash64`` skips nulls."""
    return F.xxhash64(
        *(expr for column in df.columns for expr in (F.isnull(column), F.col(column)))
    )


def _fingerprint_aggregates(df: DataFrame) -> dict[str, Column]:
    """Build row count and checksum aggregates that cover every value and ignore row order and partitioning."""
    return {
        "rows": F.count("*"),
        "checksum": F.sum(_row_hash(df).cast("decimal(28,0)")),
    }


def _build_fingerprint(df: DataFrame, metrics: Mapping[str, int | None]) -> Fingerprint:
    return {"types": df.schema.simpleString()} | {
        name: int(value or 0) for name, value in metrics.items()
    }


class BackupStore:
    """A directory of restore points, numbered from 1."""

    def __init__(self, spark: SparkSession, backup_dir: str) -> None:
        self.spark = spark
        self.folder = backup_dir
        self._files = FileSystem(spark, backup_dir)

    def points(self) -> list[int]:
        """List the committed restore points, oldest first."""
        names = self._files.names_in(self.folder)
        return sorted(
            int(name.removeprefix(_RESTORE_POINT_PREFIX))
            for name in names
            if name.startswith(_RESTORE_POINT_PREFIX)
        )

    def manifest(self, point: int) -> dict[str, Fingerprint]:
        """Read the table fingerprints recorded when the restore point was created."""
        if point not in self.points():
            raise ValueError(f"{self.folder} has no restore point {point}")
        return json.loads(
            self.spark.read.text(f"{self._folder_of(point)}/{_MANIFEST}").first().value
        )

    def take(self, tables: Mapping[str, DataFrame]) -> int:
        """Back up the tables to a new restore point, fingerprinting them in the same pass, and return its number."""

        def back_up_table(name: str, directory: str) -> Fingerprint:
            df = tables[name]
            return _build_fingerprint(
                df,
                write_with_metrics(
                    df, table_path(directory, name), **_fingerprint_aggregates(df)
                ),
            )

        point = max(self.points(), default=0) + 1
        with self._files.temporary_folder(self.folder) as staging_dir:
            fingerprints = run_concurrently(
                self.spark,
                *(
                    partial(back_up_table, name, f"{staging_dir}/point")
                    for name in tables
                ),
            )
            write_json(
                self.spark,
                f"{staging_dir}/point/{_MANIFEST}",
                dict(zip(tables, fingerprints, strict=True)),
            )
            self._files.move(f"{staging_dir}/point", self._folder_of(point))
        return point

    def restore(self, point: int, target_dir: str) -> dict[str, DataFrame]:
        """Restore and return a restore point's tables. None of them may already exist in ``target_dir``.

        Each copy is read back and validated against the manifest. Tables are published only if all of them pass.
        """

        def restore_table(name: str, directory: str) -> None:
            self.spark.read.parquet(
                table_path(self._folder_of(point), name)
            ).write.parquet(table_path(directory, name))
            df = self.spark.read.parquet(table_path(directory, name))
            metrics = df.agg(
                *(
                    expr.alias(metric)
                    for metric, expr in _fingerprint_aggregates(df).items()
                )
            ).first()
            if (actual := _build_fingerprint(df, metrics.asDict())) != manifest[name]:
                raise CorruptBackupError(
                    f"{name} of restore point {point} has {actual} instead of {manifest[name]}"
                )

        manifest = self.manifest(point)
        fs = FileSystem(self.spark, target_dir)
        if existing_tables := [
            name for name in manifest if fs.exists(table_path(target_dir, name))
        ]:
            raise FileExistsError(
                f"{target_dir} already has the tables {existing_tables}"
            )
        with fs.temporary_folder(target_dir) as staging_dir:
            run_concurrently(
                self.spark,
                *(partial(restore_table, name, staging_dir) for name in manifest),
            )
            for name in manifest:
                fs.move(table_path(staging_dir, name), table_path(target_dir, name))
        return {
            name: self.spark.read.parquet(table_path(target_dir, name))
            for name in manifest
        }

    def describe(self, point: int, restored: Mapping[str, DataFrame]) -> DataFrame:
        """Summarize each restored table: content metrics, rows changed since the prior point and verification status."""
        manifest = self.manifest(point)
        has_previous = point - 1 in self.points()
        previous_manifest = self.manifest(point - 1) if has_previous else {}

        def summarize_table(name: str, df: DataFrame) -> DataFrame:
            changed_count = F.count("*")
            if name in previous_manifest:
                changed_count = _count_changed(
                    df,
                    self.spark.read.parquet(
                        table_path(self._folder_of(point - 1), name)
                    ),
                )
            actual = F.struct(
                *(
                    F.zeroifnull(expr).cast("string")
                    for expr in _fingerprint_aggregates(df).values()
                )
            )
            expected = F.struct(
                *(
                    F.lit(str(manifest[name][metric]))
                    for metric in _fingerprint_aggregates(df)
                )
            )
            return df.agg(
                F.lit(point).alias("restore_point"),
                F.lit(name).alias("table_name"),
                *_content_metrics(df),
                changed_count.alias("changed_rows"),
                (actual == expected).alias("verified"),
            )

        return union_all(summarize_table(name, df) for name, df in restored.items())

    def _folder_of(self, point: int) -> str:
        return f"{self.folder}/{_RESTORE_POINT_PREFIX}{point}"


def _count_changed(current_df: DataFrame, previous_df: DataFrame) -> Column:
    """Count the rows inserted or updated since ``previous_df``. Only IDs and row hashes are shuffled."""
    current, previous = (
        df.select(df.columns[0], _row_hash(df)).toDF("id", "hash")
        for df in (current_df, previous_df)
    )
    return (
        current.join(previous, ["id", "hash"], "left_anti").agg(F.count("*")).scalar()
    )


def _content_metrics(df: DataFrame) -> list[Column]:
    def sum_all(exprs: Iterable[Column]) -> Column:
        return sum(
            (F.zeroifnull(F.sum(expr)) for expr in exprs), F.lit(0).cast("bigint")
        )

    lengths = (F.length(column) for column, dtype in df.dtypes if dtype == "string")
    amounts = (
        F.col(column) for column, dtype in df.dtypes if dtype.startswith("decimal")
    )
    return [
        F.count("*").alias("row_count"),
        sum_all(F.isnull(column).cast("int") for column in df.columns).alias(
            "null_values"
        ),
        sum_all(lengths).alias("text_chars"),
        sum_all(amounts).cast("decimal(30,2)").alias("decimal_total"),
    ]

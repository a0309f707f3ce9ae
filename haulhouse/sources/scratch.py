"""Intermediate results that outlive any executor, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulhouse.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

_CODEC = "zstd"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="haulhouse-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir
    default_dir = f"{get_checkpoint_dir(spark)}/haulhouse-{uuid4().hex}"
    logger.info("no output folder was given; writing to %s", default_dir)
    return default_dir


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    # Re-alias the columns so the result can be joined to its input without ambiguous self-join references.
    return rows.toDF(*rows.columns).checkpoint()


def write_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> dict[str, Any]:
    """Write a new Parquet directory and return the named aggregate metrics, collected in the same pass.

    If Spark optimizes away an empty plan, every metric is None.
    """
    if not metrics:
        rows.write.parquet(path, compression=_CODEC)
        return {}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.parquet(path, compression=_CODEC)
    return dict.fromkeys(metrics) | observation.get


class WriteResult(NamedTuple):
    """A scratch table read back from storage, and the metrics collected during the write."""

    rows: DataFrame
    metrics: dict[str, Any]


class ScratchSpace(NamedTuple):
    """A directory for temporary tables scoped to a ``scratch_space`` block."""

    spark: SparkSession
    folder: str

    def write(self, rows: DataFrame, /, **metrics: Column) -> WriteResult:
        """Materialize the rows as Parquet. Unlike a checkpoint, this allows column pruning and accurate size stats."""
        path = f"{self.folder}/{uuid4().hex}"
        metric_values = write_with_metrics(rows, path, **metrics)
        return WriteResult(
            self.spark.read.schema(rows.schema).parquet(path), metric_values
        )

    def write_buckets(
        self, rows: DataFrame, key: str, num_buckets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize the rows bucketed by ``key``, and return them read as plain Parquet and as a bucketed table."""
        name = f"buckets_{uuid4().hex}"
        path = f"{self.folder}/{name}"
        location = FileSystem(self.spark, path).qualified(path)
        rows.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, "parquet", path=location, compression=_CODEC
        )
        try:
            return self.spark.read.schema(rows.schema).parquet(path), self.spark.table(
                name
            )
        finally:
            # The catalog entry is only needed to resolve the bucketed read. The files remain until scratch_space exits.
            self.spark.sql(f"DROP TABLE {name}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space under the checkpoint directory, and delete it and its tables on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as scratch_dir:
        yield ScratchSpace(spark, scratch_dir)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action completes.

    Spark otherwise keeps them until garbage collection. For a job that materializes every step, this limits peak
    shuffle disk usage to that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)

"""Read-only lookup structures, each distributed to the executors as a single memory-mapped file.

Workers on the same machine share the file's pages, which the OS can evict as needed. Unlike a broadcast variable,
the structure uses no heap regardless of its size. New executors fetch the file from the shared directory.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.sources.filesystem import FileSystem
from haulhouse.sources.scratch import scratch_space, get_checkpoint_dir

SERIALIZED_BATCH_SCHEMA = "batch binary"

# Default limit on the disk space a file may use on each executor. Callers can override it.
MAX_MAPPED_BYTES = 16 << 30


def serialize_batch(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Serialize a record batch into the single-row format expected by ``publish_batches``."""
    return pa.record_batch(
        {"batch": [batch.select(schema.names).cast(schema).serialize().to_pybytes()]}
    )


class MappedFile(NamedTuple):
    """Handle to a published file of Arrow record batches."""

    name: str

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the batches as zero-copy views of the file. Call from within a task; pages are loaded on demand."""
        with pa.memory_map(SparkFiles.get(self.name)) as mapped_file:
            yield from pa.ipc.open_stream(mapped_file)


def publish_batches(
    batches_df: DataFrame, schema: pa.Schema, max_bytes: int
) -> MappedFile:
    """Stream ``serialize_batch`` rows to a file, in no guaranteed order, and distribute it to all executors."""
    spark = batches_df.sparkSession
    file_name = f"mapped-{uuid4().hex}.arrows"
    path = f"{get_checkpoint_dir(spark)}/{file_name}"
    with scratch_space(spark) as scratch:
        staged_df, stats = scratch.write(batches_df, bytes=F.sum(F.length("batch")))
        if (stats["bytes"] or 0) > max_bytes:
            raise ValueError(
                f"the file would take {stats['bytes']} bytes on every executor, which is above max_bytes"
            )
        payloads = (row.batch for row in staged_df.toLocalIterator())
        FileSystem(spark, path).write(
            path, chain([schema.serialize().to_pybytes()], payloads)
        )
    spark.sparkContext.addFile(path)
    return MappedFile(file_name)

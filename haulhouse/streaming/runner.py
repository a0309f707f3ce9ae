"""Run streaming queries that write to stored tables with exactly-once semantics.

On restart, Spark replays the last micro-batch with the same id. A batch function therefore reads its tables as of the
previous batch and writes under the current batch id. Tables that already have that batch skip it; the others catch up.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulhouse.sources.tables import KeyedTable, StoredTable

# State grows with the number of deliveries, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable(NamedTuple):
    """A running streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    read: Callable[[], DataFrame] | None = None,
) -> StreamingTable:
    """Start a query that runs ``process_batch`` on the new or updated rows of each micro-batch.

    ``table`` must be the last table that ``process_batch`` writes, so a batch is complete once it is committed there.
    The checkpoint is stored in that table's directory, so the two cannot be separated by accident. If ``every`` is a
    trigger interval such as "30 seconds", the query keeps running; otherwise it stops after processing the available
    data. ``read`` returns the result and defaults to reading ``table``.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # Spark commits its state store only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _with_default_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return StreamingTable(
            writer.start(checkpointLocation=f"{table.path}/_stream"), read or table.read
        )


def increment_totals(
    totals: KeyedTable,
    increments_df: DataFrame,
    batch_id: int,
    where: Column | None = None,
) -> None:
    """Add increments (one row per key) to the stored totals. ``where`` prunes the scan to the affected keys."""
    previous_df = totals.read(
        batch_id - 1, where, among=increments_df.select(totals.key)
    )
    sum_exprs = (F.sum(column).alias(column) for column in totals.values)
    totals.upsert(
        increments_df.unionByName(previous_df).groupBy(totals.key).agg(*sum_exprs),
        batch_id,
    )

"""Tests for stored tables, schema conformance, file layouts and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from haulhouse.schemas import TRIPS, Table
from haulhouse.sources import tables
from haulhouse.sources.files import conform_to_schema, read_table
from haulhouse.sources.scratch import (
    resolve_output_dir,
    scratch_space,
    get_checkpoint_dir,
)
from haulhouse.sources.tables import KeyedTable, StoredTable
from tests.support import rows

PAIRS = Table("pairs", id="bigint", label="string")


@pytest.fixture
def pairs(spark):
    return lambda values, columns="id, label": spark.sql(
        f"VALUES {values} AS t({columns})"
    )


def test_conform_to_schema_applies_defaults_to_missing_columns_only(spark):
    raw_df = spark.sql(
        "SELECT '7' AS trip_id, '2025-01-02 03:04:05' AS departure_datetime, 'soon' AS arrival_datetime"
    )
    (row,) = conform_to_schema(raw_df, TRIPS).collect()
    assert (row.trip_id, row.departure_datetime) == (7, datetime(2025, 1, 2, 3, 4, 5))
    assert (row.arrival_datetime, row.status) == (None, "in_progress")
    assert (
        conform_to_schema(raw_df.selectExpr("*", "NULL AS status"), TRIPS)
        .first()
        .status
        is None
    )


def test_time_travel_reads_earlier_snapshots(spark, output, pairs):
    table = StoredTable(spark, output, PAIRS)
    assert table.is_empty()
    assert table.append(pairs("(1, 'a'), (2, 'b')"), 10) == 2
    table.replace(pairs("(3, 'c')"), 20)
    table.append(pairs("(4, 'd')"))
    assert table.batches() == [10, 20, 21]
    assert [
        [id for id, _ in rows(table.read(batch))] for batch in (9, 19, 20, None)
    ] == [[], [1, 2], [3], [3, 4]]
    assert all("etl_batch_id=10" in file for file in table.read(19).inputFiles())


def test_append_skips_existing_batch_and_rejects_older_batch(spark, output, pairs):
    table = StoredTable(spark, output, PAIRS)
    table.append(pairs("(1, 'a')"), 10)
    assert table.append(pairs("(2, 'b')"), 10) == 0
    with pytest.raises(ValueError, match="older"):
        table.append(pairs("(2, 'b')"), 9)
    assert rows(table.read()) == [(1, "a")]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_commits_no_partial_data(spark, output, pairs, write):
    table = StoredTable(spark, output, PAIRS)
    table.append(pairs("(1, 'a')"))
    failing_df = spark.range(0, 80, numPartitions=8).selectExpr(
        "id", "IF(id = 79, raise_error('lost'), 'x') AS label"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert table.batches() == [0]
    assert rows(table.read()) == [(1, "a")]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = StoredTable(spark, output, PAIRS)
    assert (
        table.append(
            spark.range(0, 60_000, numPartitions=2).mapInArrow(
                fail_first_attempt, "id bigint"
            )
        )
        == 60_000
    )
    assert rows(table.read(), "count(*)", "count(DISTINCT id)") == [(60_000, 60_000)]


def test_append_batches_skips_existing_batches(spark, output, pairs):
    table = StoredTable(
        spark, output, Table("pairs", id="bigint", etl_batch_id="bigint")
    )
    table.append_batches(pairs("(1, 5), (2, 6)", "id, etl_batch_id"))
    table.append_batches(pairs("(9, 6), (3, 7), (4, 7)", "id, etl_batch_id"))
    assert rows(table.read()) == [(1, 5), (2, 6), (3, 7), (4, 7)]
    with pytest.raises(ValueError, match="older"):
        table.append_batches(pairs("(8, 4), (9, 8)", "id, etl_batch_id"))
    assert table.batches() == [5, 6, 7]


def test_keyed_table_upserts_deletes_and_compacts(spark, output, pairs):
    table = KeyedTable(spark, output, PAIRS, ["id"], compact_after=3)
    table.upsert(pairs("(1, 'a'), (2, 'b'), (3, 'c')"))
    table.upsert(
        pairs(
            "(1, NULL, false), (2, NULL, true), (9, NULL, true)",
            "id, label, is_deleted",
        )
    )
    table.upsert(pairs("(2, 'again'), (4, 'd')"))
    assert rows(table.read(where=F.col("id") > 1, among=spark.range(4))) == [
        (2, "again"),
        (3, "c"),
    ]
    table.upsert(pairs("(4, 'e')"))
    assert all("replaced/etl_batch_id=3" in file for file in table.read().inputFiles())
    assert rows(table.read()) == [(1, None), (2, "again"), (3, "c"), (4, "e")]
    assert rows(table.read(as_of=1)) == [(1, None), (3, "c")]


def test_batches_are_compacted_into_sorted_runs(spark, output, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 3)
    table = StoredTable(
        spark,
        output,
        Table("pairs", id="bigint", etl_batch_id="bigint"),
        order_by=["id"],
    )
    for batch in range(13):
        table.append(pairs(f"({-batch})", "id"), batch)

    def list_input_directories(df):
        return sorted({Path(file).parent.name for file in df.inputFiles()})

    assert list_input_directories(table.read()) == ["0-8", "9-11", "etl_batch_id=12"]
    assert list_input_directories(table.read(as_of=6)) == [
        "0-2",
        "3-5",
        "etl_batch_id=6",
    ]
    for as_of in (6, 12):
        assert rows(table.read(as_of), "etl_batch_id", "-id") == [
            (batch, batch) for batch in range(as_of + 1)
        ]
    assert pq.read_table(Path(table.path, "merged", "0-8"))["id"].to_pylist() == list(
        range(-8, 1)
    )
    assert spark.read.parquet(f"{table.path}/merged/*").count() == 3 + 3 + 9 + 3


def test_small_upsert_does_not_rewrite_large_table(spark, output, pairs):
    table = KeyedTable(spark, output, PAIRS, ["id"], compact_after=1)
    table.upsert(spark.range(5_000).selectExpr("id", "md5(string(id)) AS label"))
    table.upsert(pairs("(1, 'changed')"))
    assert [path.name for path in Path(table.path, "replaced").iterdir()] == [
        "etl_batch_id=0"
    ]
    assert rows(table.read(where=F.col("id") == 1)) == [(1, "changed")]


def test_exchange_writes_only_changed_rows(spark, output, pairs):
    table = KeyedTable(spark, output, PAIRS, ["id"])
    table.upsert(pairs("(1, NULL), (2, 'b'), (3, 'c'), (8, 'apart')"))
    assert (
        table.exchange(
            table.read(where=F.col("id") < 8), pairs("(1, NULL), (2, 'new'), (4, 'd')")
        )
        == 3
    )
    assert rows(table.read()) == [(1, None), (2, "new"), (4, "d"), (8, "apart")]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert resolve_output_dir(spark).startswith(checkpoint_dir)
    with scratch_space(spark) as scratch:
        scratch_df, metrics = scratch.write(spark.range(5), total=F.sum("id"))
        files = scratch_df.inputFiles()
        assert metrics == {"total": 10}
        assert files and all(
            checkpoint_dir.removeprefix("file:") in file for file in files
        )
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

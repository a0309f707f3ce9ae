"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import json
import random
from pathlib import Path

import pytest

from haulhouse.sources.files import stream_table
from haulhouse.sources.tables import StoredTable
from haulhouse.streaming import equivalent_sql as sql
from haulhouse.streaming import records
from tests.support import write_table_file, rows, write_source

STAGING_TABLE = "staging_daily_load"


def make_delivery_version(delivery_id, time, **fields):
    record = {
        "delivery_id": delivery_id,
        "updated_at": f"2025-03-01 {time}:00",
        **fields,
    }
    return {"raw_data": json.dumps(record)}


def count_input_directories(df):
    return len({Path(file).parent for file in df.inputFiles()})


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, output):
    source = write_source(
        tmp_path,
        staging_daily_load=[
            make_delivery_version(1, "08:00"),
            {"raw_data": "not json"},
        ],
    )
    stream = records.ingest_records(
        stream_table(spark, source, STAGING_TABLE), output, every="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        write_table_file(
            source,
            STAGING_TABLE,
            [make_delivery_version(1, "08:00"), make_delivery_version(2, "09:00")],
        )
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert rows(stream.read(), "delivery_id") == [(1,), (2,)]
    rejected_df = StoredTable(spark, output, records.REJECTED_RECORDS).read()
    assert rows(rejected_df, "raw_data", "outcome") == [("not json", "malformed")]

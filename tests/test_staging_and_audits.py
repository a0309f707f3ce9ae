"""Tests for the side outputs written by staging jobs and data quality audits."""

import json
from decimal import Decimal
from pathlib import Path

from haulhouse.quality.constrained_store import ConstrainedStore
from haulhouse.quality.jobs import (
    dq_column_constraints,
    load_source_tables,
    summary_json,
)
from haulhouse.quality.profile import SUMMARY_FILE
from haulhouse.schemas import OPERATIONAL_TABLES
from haulhouse.sources.files import read_table
from haulhouse.sources.tables import StoredTable
from haulhouse.staging.jobs import (
    stage_raw_records,
    upsert_staged_deliveries,
    write_conformed,
)
from haulhouse.staging.landing import RAW_RECORDS
from haulhouse.staging.records import REJECTED_RECORDS
from tests.awkward_fleet import MALFORMED_PAYLOADS
from tests.support import make_single_trip_tables, rows, write_source


def make_staging_rows(*payloads):
    return [{"raw_data": payload} for payload in payloads]


def make_json_record(extra_fields=""):
    return f'{{"delivery_id": 1, "updated_at": "2025-01-01T00:00:00"{extra_fields}}}'


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark, tmp_path):
    payloads = [
        make_json_record(', "package_weight_kg": 1.005'),
        make_json_record(
            ', "package_weight_kg": 25e-1, "delivery_status": null, "recipient_signature": null'
        ),
        make_json_record(
            ', "package_weight_kg": 99999999.995, "delivery_status": 7, "recipient_signature": "true"'
        ),
    ]
    result_df = write_conformed(
        spark, write_source(tmp_path, staging_daily_load=make_staging_rows(*payloads))
    )
    assert rows(
        result_df, "package_weight_kg", "delivery_status", "recipient_signature"
    ) == [
        (None, None, None),
        (Decimal("1.01"), "pending", False),
        (Decimal("2.50"), None, None),
    ]


def test_invalid_records_are_quarantined_with_raw_payload(spark, tmp_path):
    source = write_source(
        tmp_path,
        staging_daily_load=make_staging_rows(make_json_record(), *MALFORMED_PAYLOADS),
    )
    for job in (write_conformed, upsert_staged_deliveries):
        output = str(tmp_path / job.__name__)
        assert job(spark, source, output).count() == 1
        rejected = rows(
            StoredTable(spark, output, REJECTED_RECORDS).read(), "raw_data", "outcome"
        )
        assert dict(rejected) == dict.fromkeys(MALFORMED_PAYLOADS[:-1], "malformed") | {
            MALFORMED_PAYLOADS[-1]: "no_id"
        }


def test_landing_table_preserves_unknown_keys_and_malformed_payloads(
    spark, tmp_path, output
):
    # The second payload is intentionally truncated.
    source = write_source(
        tmp_path,
        staging_daily_load=make_staging_rows(
            make_json_record(', "notes": [{"gate": 4}]'), '{"deliv'
        ),
    )
    stage_raw_records(spark, source, output)
    landing_df = StoredTable(spark, output, RAW_RECORDS).read()
    assert rows(
        landing_df, "variant_get(record, '$.notes[0].gate', 'int')", "raw_text"
    ) == [(None, '{"deliv'), (4, None)]


def test_duplicate_json_key_does_not_invalidate_record(spark, tmp_path):
    payload = make_json_record(', "trip_id": 1, "trip_id": 2, "device": {"model": "X"}')
    source = write_source(
        tmp_path,
        staging_daily_load=[
            {"raw_data": payload, "load_timestamp": "2025-01-01 00:00:09.9"}
        ],
    )
    assert rows(write_conformed(spark, source), "trip_id") == [(2,)]
    assert rows(stage_raw_records(spark, source)) == [(20250101, "valid", 1, 1, 9)]


def test_upsert_is_idempotent_and_does_not_modify_input(spark, awkward, output):
    def read_input_files():
        return {
            file: file.read_bytes()
            for file in Path(awkward).rglob("*")
            if file.is_file()
        }

    original_files = read_input_files()
    first_run_rows = rows(upsert_staged_deliveries(spark, awkward, output))
    assert rows(upsert_staged_deliveries(spark, awkward, output)) == first_run_rows
    assert read_input_files() == original_files


def test_constrained_store_contains_each_row_exactly_once_after_rerun(
    spark, awkward, output
):
    assert rows(load_source_tables(spark, awkward, output)) == rows(
        load_source_tables(spark, awkward, output)
    )
    store = ConstrainedStore(spark, output)
    for name in OPERATIONAL_TABLES:
        stored_df = (
            store.accepted[name]
            .read()
            .union(store.rejected[name].read().drop("reason"))
        )
        assert rows(stored_df) == rows(read_table(spark, awkward, name))


def test_duplicate_primary_keys_are_counted(spark, tmp_path):
    source = write_source(tmp_path, **make_single_trip_tables([{"delivery_id": 1}] * 3))
    result_df = dq_column_constraints(spark, source)
    assert result_df.count() == 45
    assert rows(result_df.filter("violations > 0")) == [
        ("deliveries", "delivery_id", "primary_key", 2)
    ]


def test_failing_summary_overwrites_passing_summary(spark, tmp_path, output):
    summary_json(
        spark, write_source(tmp_path / "good", **make_single_trip_tables([{}])), output
    )
    assert (
        json.loads(Path(output, SUMMARY_FILE).read_text())["validations_passed"] is True
    )
    summary_json(
        spark,
        write_source(
            tmp_path / "bad", **make_single_trip_tables([{}, {"tracking_number": ""}])
        ),
        output,
    )
    assert json.loads(Path(output, SUMMARY_FILE).read_text()) == {
        "generation_date": "2026-01-01T00:00:00",
        "total_records": 6,
        "table_counts": {
            "vehicles": 1,
            "drivers": 1,
            "routes": 1,
            "trips": 1,
            "deliveries": 2,
            "maintenance": 0,
        },
        "validations_passed": False,
    }

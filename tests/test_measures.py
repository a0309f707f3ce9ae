"""Tests for business measures against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulhouse.functions.columns import label_sort_key
from haulhouse.functions.measures import BusinessTerms
from haulhouse.functions.numbers import (
    percent_of_total,
    round_half_even,
    round_to_int,
    rounded_ratio,
)
from haulhouse.functions.text import normalize_name, format_padded_code
from haulhouse.functions.times import (
    completed_months,
    hour_start,
    local_timestamp_literal,
    minutes_between,
    format_timestamp,
)
from haulhouse.plans.jobs import transform_deliveries
from haulhouse.reports.jobs import occupancy_distribution
from haulhouse.warehouse.jobs import incremental_load, load_facts, restate_changed_facts
from tests.support import make_single_trip_tables, rows, write_source

TRIP_MEASURES = (
    "deliveries_per_hour",
    "fuel_efficiency_km_per_liter",
    "cost_per_delivery",
)


def values(spark, columns):
    return list(spark.range(1).select(*columns).first())


def test_on_time_threshold_boundaries(spark, tmp_path):
    timestamps = [
        "2025-03-01 09:50",
        "2025-03-01 10:30",
        "2025-03-01 10:30:01",
        "2025-03-01 10:30:00.25",
        None,
    ]
    source = write_source(
        tmp_path,
        **make_single_trip_tables([{"delivered_datetime": ts} for ts in timestamps]),
    )
    result_df = transform_deliveries(spark, source)
    assert rows(
        result_df, "delivery_id", "delivery_time_minutes", "delay_minutes", "is_on_time"
    ) == [
        (1, -10, 0, True),
        (2, 30, 30, True),
        (3, 30.02, 30.02, False),
        (4, 30, 30, True),
        (5, None, 0, True),
    ]


def test_cost_allocation_includes_filtered_out_packages(spark, tmp_path):
    weights = [None, 0, "0.01", "9999.99", 10_000]
    source = write_source(
        tmp_path,
        **make_single_trip_tables(
            [{"package_weight_kg": weight} for weight in weights]
        ),
    )
    actual = rows(
        transform_deliveries(spark, source),
        "revenue_per_delivery",
        "deliveries_in_trip",
        *TRIP_MEASURES,
    )
    assert actual == [(20_005, 5, 1, 10, 52_000), (5_019_995, 5, 1, 10, 52_000)]


@pytest.mark.parametrize(
    ("trip", "expected"),
    [
        ({"fuel_consumed_liters": 0}, (5, 0.2, 0, 60_000)),
        ({"fuel_consumed_liters": None}, (5, 0.2, 0, 60_000)),
        ({"arrival_datetime": "2025-03-01 08:00:10"}, (None, 0, 10, 260_000)),
        ({"arrival_datetime": "2025-03-01 07:00"}, (None, 0, 10, 260_000)),
        ({"arrival_datetime": None}, (None, 0, 10, 260_000)),
    ],
)
def test_undefined_rates_are_zero(spark, tmp_path, trip, expected):
    source = write_source(tmp_path, **make_single_trip_tables([{}], **trip))
    assert rows(
        transform_deliveries(spark, source), "trip_duration_hours", *TRIP_MEASURES
    ) == [expected]


def test_date_and_time_keys(spark, tmp_path):
    timestamps = ["2024-02-29 14:30:59", None]
    source = write_source(
        tmp_path,
        **make_single_trip_tables([{"scheduled_datetime": ts} for ts in timestamps]),
    )
    assert rows(
        transform_deliveries(spark, source), "date_key", "scheduled_time_key"
    ) == [(0, 0), (20240229, 143000)]


@pytest.mark.parametrize(
    "job", [transform_deliveries, load_facts, incremental_load, restate_changed_facts]
)
def test_custom_business_terms_apply_to_every_load_type(spark, tmp_path, job):
    packages = [{"delivered_datetime": "2025-03-01 10:06"}, {"package_weight_kg": 50}]
    terms = BusinessTerms(
        base_fee=100,
        fee_per_kg=Decimal("2.5"),
        fuel_price=1_000,
        tolerance_minutes=5,
        weight_limit_kg=50,
    )
    result_df = job(
        spark, write_source(tmp_path, **make_single_trip_tables(packages)), terms=terms
    )
    assert rows(result_df, "revenue_per_delivery", "cost_per_delivery") == [
        (125, 50_000)
    ]
    if job is not incremental_load:
        assert rows(result_df, "is_on_time") == [(False,)]


def test_occupancy_band_boundaries(spark, tmp_path):
    tables = make_single_trip_tables([])
    weights = ["299.99", 300, 700, "700.01", 950, "950.01", None]
    tables["trips"] = [
        tables["trips"][0] | {"trip_id": n, "total_weight_kg": weight}
        for n, weight in enumerate(weights)
    ]
    result_df = occupancy_distribution(spark, write_source(tmp_path, **tables))
    assert rows(result_df, "band_order", "trip_count", "string(percentage)") == [
        (1, 1, "14.29"),
        *((band, 2, "28.57") for band in (2, 3, 4)),
    ]


def test_round_half_even_matches_numpy(spark):
    rounded = (
        spark.range(-50_000, 50_000)
        .select(round_half_even(F.col("id") / 1000))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert np.array_equal(rounded, np.round(np.arange(-50_000, 50_000) / 1000, 2))
    assert not np.signbit(rounded[rounded == 0]).any()


def test_stored_values_round_half_away_from_zero(spark):
    minutes = [0.5, -0.5, 2.5, 30.49, -0.49, 3e9]
    assert values(spark, [round_to_int(F.lit(value)) for value in minutes]) == [
        1,
        -1,
        3,
        30,
        0,
        None,
    ]
    ratios = [(1, 200), (-1, 200), (49_999_999, 10_000_000_000), (5, 0)]
    actual = values(
        spark,
        [
            rounded_ratio(F.lit(numerator), F.lit(denominator))
            for numerator, denominator in ratios
        ],
    )
    assert actual == [Decimal("0.01"), Decimal("-0.01"), 0, None]
    assert values(spark, [percent_of_total(F.lit(1), F.lit(800))]) == [Decimal("0.13")]


def test_completed_months(spark):
    start_dates = [
        F.lit(start).cast("date")
        for start in ("2025-05-15", "2025-05-16", "2025-07-01", None)
    ]
    assert values(
        spark, [completed_months(start, date(2025, 6, 15)) for start in start_dates]
    ) == [1, 0, 0, None]


def test_local_timestamps_ignore_session_timezone_dst_gap(spark):
    before_gap = local_timestamp_literal(datetime(2024, 9, 7, 23, 30))
    in_gap = local_timestamp_literal(datetime(2024, 9, 8, 0, 30, 0, 500))
    after_gap = local_timestamp_literal(datetime(2024, 9, 8, 1, 30))
    actual = values(
        spark,
        [
            minutes_between(before_gap, after_gap),
            hour_start(in_gap),
            format_timestamp(in_gap),
        ],
    )
    assert actual == [120, datetime(2024, 9, 8), "2024-09-08 00:30:00.000500"]


def test_unknown_labels_sort_last(spark):
    sort_keys = [
        label_sort_key(F.lit(label).cast("string"), ["low", "high"])
        for label in ("high", "low", "other", None)
    ]
    assert values(spark, sort_keys) == [2, 1, 3, 3]


def test_codes_are_padded_but_never_truncated(spark):
    assert values(
        spark, [format_padded_code("R", F.lit(number), 3) for number in (7, 12_345)]
    ) == ["R007", "R12345"]


def test_normalize_name_handles_latin_and_non_latin_scripts(spark):
    names = [" JOSÉ\t\n Ñu ", "Йорк", "한", "ß"]
    normalized_df = spark.createDataFrame(
        list(enumerate(names)), "n int, name string"
    ).select("n", normalize_name("name"))
    assert [name for _, name in rows(normalized_df)] == ["jose nu", "иорк", "한", "ß"]

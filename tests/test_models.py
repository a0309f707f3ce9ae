"""Tests that the models beat their baselines on holdout data, avoid label leakage and handle edge-case input."""

import json
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from haulhouse.models import duration, fuel, jobs, lateness
from haulhouse.models.evaluation import EVALUATION_FILE
from haulhouse.models.features import enrich_trips
from haulhouse.plans.equivalent_sql import (
    FACTS_CTE,
    DELIVERY_MINUTES_EXPR,
    seconds_between_sql,
)
from haulhouse.schemas import INPUT_TABLES
from haulhouse.sources.files import read_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_single_trip_tables,
    rows,
    write_source,
)

HOLDOUT_FILTER = "departure_datetime >= '2025-07-01'"

# Expected output of each job, excluding the prediction column.
SCORED_ROWS_SQL = {
    jobs.predict_trip_duration: f"""
        SELECT trip_id, {seconds_between_sql("departure_datetime", "arrival_datetime")} / 3600 AS actual_hours,
               estimated_duration_hours::DOUBLE AS baseline_hours
        FROM trips JOIN routes USING (route_id)
        WHERE status = 'completed' AND actual_hours > 0 AND baseline_hours > 0 AND {HOLDOUT_FILTER}""",
    jobs.predict_fuel_use: f"""
        WITH usable AS (
            FROM trips JOIN routes USING (route_id) SEMI JOIN vehicles USING (vehicle_id)
            WHERE status = 'completed' AND fuel_consumed_liters > 0 AND distance_km > 0)
        SELECT trip_id, fuel_consumed_liters,
               distance_km * (SELECT sum(fuel_consumed_liters) / sum(distance_km) FROM usable WHERE NOT {HOLDOUT_FILTER})
                   AS baseline_liters
        FROM usable WHERE {HOLDOUT_FILTER} AND EXISTS (FROM usable WHERE NOT {HOLDOUT_FILTER})""",
    jobs.predict_late_delivery: f"""
        SELECT delivery_id, {DELIVERY_MINUTES_EXPR} > 30 AS is_late
        FROM deliveries JOIN trips USING (trip_id) WHERE is_late IS NOT NULL AND {HOLDOUT_FILTER}""",
    jobs.forecast_city_demand: """
        WITH demand AS (
            SELECT destination_city AS city, scheduled_datetime::DATE AS d
            FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)),
        wanted AS (SELECT DISTINCT city, unnest(range(28))::INT AS n FROM demand WHERE d < '2025-12-01')
        SELECT city AS destination_city, DATE '2025-12-01' + n AS full_date,
               (SELECT count(*) FROM demand WHERE city = w.city AND d = DATE '2025-12-01' + n) AS actual_deliveries,
               (SELECT count(*) FROM demand WHERE city = w.city AND d = DATE '2025-11-24' + n % 7)
                   AS baseline_deliveries
        FROM wanted w""",
    jobs.segment_customers: f"""
        WITH {FACTS_CTE}
        SELECT customer_name, count(*) AS deliveries, sum(revenue_per_delivery)::DECIMAL(20,2) AS revenue,
               greatest(DATE '2026-01-01' - max(scheduled_datetime)::DATE, 0)::INT AS recency_days
        FROM facts WHERE scheduled_datetime IS NOT NULL GROUP BY 1""",
}

PREDICTION_CONSTRAINTS = {
    jobs.predict_trip_duration: "predicted_hours > 0 AND predicted_hours < 1e30",
    jobs.predict_fuel_use: "predicted_liters >= 0 AND predicted_liters < 1e30",
    jobs.predict_late_delivery: "late_probability >= 0 AND late_probability <= 1",
    jobs.forecast_city_demand: "forecast_deliveries >= 0 AND forecast_deliveries < 1e30",
    jobs.segment_customers: "segment IN ('Premium', 'Regular', 'Ocasional')",
}


@pytest.fixture(scope="module")
def rewritten_future(medium, tmp_path_factory):
    """Copy the medium dataset with altered holdout outcomes, for detecting label leakage."""
    output_dir = tmp_path_factory.mktemp("rewritten")
    in_holdout = f"trip_id IN (SELECT trip_id FROM trips WHERE {HOLDOUT_FILTER})"
    replace_clauses = {
        "trips": f"""REPLACE (
            if({HOLDOUT_FILTER} AND arrival_datetime > departure_datetime, arrival_datetime + INTERVAL 9 HOUR, arrival_datetime)
                AS arrival_datetime,
            (fuel_consumed_liters * if({HOLDOUT_FILTER}, 3, 1))::DECIMAL(10,2) AS fuel_consumed_liters)""",
        "deliveries": f"""REPLACE (
            if({in_holdout}, delivered_datetime + INTERVAL 2 HOUR, delivered_datetime) AS delivered_datetime,
            if({in_holdout}, 'failed', delivery_status) AS delivery_status)""",
    }
    db = connect_duckdb(medium)
    for name in INPUT_TABLES:
        db.execute(
            f"COPY (SELECT * {replace_clauses.get(name, '')} FROM {name}) TO '{output_dir}/{name}.parquet'"
        )
    return str(output_dir)


def read_evaluation(output_dir):
    return json.loads(Path(output_dir, EVALUATION_FILE).read_text())


def assert_same_predictions(left_df, right_df):
    key_col = left_df.columns[0]
    prediction_col = left_df.columns[-1]
    assert dict(rows(left_df, key_col, prediction_col)) == pytest.approx(
        dict(rows(right_df, key_col, prediction_col)), rel=1e-4
    )


@pytest.mark.parametrize("folder", ["awkward", "empty"])
@pytest.mark.parametrize("job", SCORED_ROWS_SQL)
def test_every_row_gets_a_valid_prediction(spark, request, job, folder):
    source = request.getfixturevalue(folder)
    predictions_df = job(spark, source)
    assert_matches_sql(
        predictions_df.drop(predictions_df.columns[-1]), SCORED_ROWS_SQL[job], source
    )
    assert predictions_df.where(
        f"({PREDICTION_CONSTRAINTS[job]}) IS NOT TRUE"
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "limit"), [(jobs.predict_trip_duration, 0.85), (jobs.predict_fuel_use, 0.5)]
)
def test_trip_models_beat_baseline_without_leakage(
    spark, medium, rewritten_future, output, job, limit
):
    predictions_df = job(spark, medium, output)
    _, actual, baseline, predicted = np.array(rows(predictions_df), float).T
    model_mae = np.abs(predicted - actual).mean()
    baseline_mae = np.abs(baseline - actual).mean()
    assert model_mae <= limit * baseline_mae
    metrics = read_evaluation(output)
    assert (metrics["model_mae"], metrics["baseline_mae"]) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert_same_predictions(predictions_df, job(spark, rewritten_future))


def test_late_deliveries_score_higher_without_leakage(
    spark, medium, rewritten_future, output
):
    predictions_df = jobs.predict_late_delivery(spark, medium, output)
    _, is_late, probability = np.array(rows(predictions_df), float).T
    auc = (probability[is_late == 1][:, None] > probability[is_late == 0]).mean()
    assert auc >= 0.72
    assert abs(probability.mean() - is_late.mean()) <= 0.08
    assert read_evaluation(output)["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert_same_predictions(
        predictions_df, jobs.predict_late_delivery(spark, rewritten_future)
    )


def test_saved_models_score_unlabeled_rows(spark, small, tmp_path):
    deliveries_df, trips_df, routes_df, vehicles_df = read_tables(
        spark, small, "deliveries", "trips", "routes", "vehicles"
    )
    unlabeled_trips_df = enrich_trips(
        trips_df.drop("arrival_datetime", "fuel_consumed_liters", "status"),
        routes_df,
        vehicles_df,
    )
    unlabeled_deliveries_df = deliveries_df.select(
        "delivery_id", "trip_id", "scheduled_datetime"
    )
    scorers = {
        jobs.predict_trip_duration: partial(
            duration.with_predicted_hours, unlabeled_trips_df
        ),
        jobs.predict_fuel_use: partial(fuel.with_predicted_liters, unlabeled_trips_df),
        jobs.predict_late_delivery: partial(
            lateness.with_late_probability, unlabeled_deliveries_df, unlabeled_trips_df
        ),
    }
    for job, score in scorers.items():
        backtest_df = job(spark, small, str(tmp_path / job.__name__))
        columns = backtest_df.columns[0], backtest_df.columns[-1]
        assert set(rows(backtest_df, *columns)) < set(
            rows(score(str(tmp_path / job.__name__ / "model")), *columns)
        )


def test_models_handle_empty_training_set(spark, small):
    cutoff = date(2000, 1, 1)
    durations_df = jobs.predict_trip_duration(spark, small, cutoff=cutoff)
    assert rows(durations_df, "every(predicted_hours = baseline_hours)") == [(True,)]
    assert jobs.predict_fuel_use(spark, small, cutoff=cutoff).isEmpty()
    assert rows(
        jobs.predict_late_delivery(spark, small, cutoff=cutoff),
        "every(late_probability = 0.5)",
    )[0][0]


@pytest.mark.parametrize("job", SCORED_ROWS_SQL)
def test_models_handle_single_training_row(spark, tmp_path, job):
    tables = make_single_trip_tables([{}, {"trip_id": 2}])
    holdout_times = {
        "departure_datetime": "2025-08-01 08:00",
        "arrival_datetime": "2025-08-01 12:00",
    }
    tables["trips"].append(
        tables["trips"][0]
        | {"trip_id": 2, "driver_id": None, "total_weight_kg": None, **holdout_times}
    )
    assert rows(
        job(spark, write_source(tmp_path, **tables)),
        f"every({PREDICTION_CONSTRAINTS[job]})",
    ) == [(True,)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, medium, tmp_path, output
):
    forecast_df = jobs.forecast_city_demand(spark, medium, output)
    actual, baseline, forecast = np.array(
        [row[2:] for row in rows(forecast_df)], float
    ).T
    model_rmse = np.sqrt(np.mean((forecast - actual) ** 2))
    assert model_rmse <= np.sqrt(np.mean((baseline - actual) ** 2))
    assert read_evaluation(output)["model_rmse"] == pytest.approx(model_rmse)
    for table_expr in (
        "deliveries WHERE scheduled_datetime < '2025-12-01'",
        "trips",
        "routes",
        "holidays",
    ):
        connect_duckdb(medium).execute(
            f"COPY (FROM {table_expr}) TO '{tmp_path}/{table_expr.split()[0]}.parquet'"
        )
    assert [
        row[-1] for row in rows(jobs.forecast_city_demand(spark, str(tmp_path)))
    ] == pytest.approx(forecast)


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_segments_are_compact_and_labeled_by_revenue(spark, request, folder):
    customers_pdf = (
        jobs.segment_customers(spark, request.getfixturevalue(folder))
        .toPandas()
        .astype({"revenue": float})
    )
    features = np.log1p(customers_pdf[["deliveries", "revenue", "recency_days"]])
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(customers_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.65 * (scaled**2).to_numpy().sum()
    assert list(
        customers_pdf.groupby("segment").revenue.mean().sort_values().index
    ) == ["Ocasional", "Regular", "Premium"]

"""Helpers for writing small source datasets and comparing results."""

import math
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from haulhouse.schemas import AMOUNT, INPUT_TABLES, LOCAL_TIME, RATE

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    LOCAL_TIME: (pa.timestamp("us"), lambda value: datetime.fromisoformat(str(value))),
    AMOUNT: (pa.decimal128(10, 2), lambda value: Decimal(str(value))),
    RATE: (pa.decimal128(5, 2), lambda value: Decimal(str(value))),
}

# Map DuckDB type names to Spark type names where they differ.
_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": LOCAL_TIME}


def write_table_file(source_dir, table_name, records):
    """Append dict records to a table as one Parquet file. Missing columns are null; dates, timestamps and decimals may be strings."""
    columns = {}
    for column, field in INPUT_TABLES[table_name].fields.items():
        arrow_type, convert = _TYPES[field.type]
        columns[column] = pa.array(
            [
                None if record.get(column) is None else convert(record[column])
                for record in records
            ],
            arrow_type,
        )
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / f"{uuid4().hex}.parquet")


def write_source(source_dir, **tables):
    """Write the given tables to a source directory and return its path. All other input tables are written empty."""
    for table_name in INPUT_TABLES:
        write_table_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def make_single_trip_tables(packages, **trip_overrides):
    """Build tables for one trip carrying ``packages``. Defaults: five hours, 400 km, 40 liters of fuel and a 60,000 toll."""
    default_package = {
        "trip_id": 1,
        "customer_name": "Ana",
        "delivery_address": "Calle 1",
        "package_weight_kg": 10,
        "scheduled_datetime": "2025-03-01 10:00",
        "delivered_datetime": "2025-03-01 10:00",
        "delivery_status": "delivered",
    }
    default_trip = {
        **dict.fromkeys(["trip_id", "vehicle_id", "driver_id", "route_id"], 1),
        "departure_datetime": "2025-03-01 08:00",
        "arrival_datetime": "2025-03-01 13:00",
        "fuel_consumed_liters": 40,
        "total_weight_kg": 500,
        "status": "completed",
    }
    driver = {
        "driver_id": 1,
        "employee_code": "E1",
        "first_name": "Bo",
        "last_name": "Li",
        "license_number": "1",
    }
    route = {
        "route_id": 1,
        "route_code": "R1",
        "origin_city": "A",
        "destination_city": "B",
    }
    return {
        "vehicles": [
            {
                "vehicle_id": 1,
                "license_plate": "AAA100",
                "vehicle_type": "Van",
                "capacity_kg": 1000,
            }
        ],
        "drivers": [driver],
        "routes": [
            route
            | {"distance_km": 400, "estimated_duration_hours": 5, "toll_cost": 60_000}
        ],
        "trips": [default_trip | trip_overrides],
        "deliveries": [
            {
                "delivery_id": delivery_id,
                "tracking_number": f"T{delivery_id}",
                **default_package,
                **package,
            }
            for delivery_id, package in enumerate(packages, 1)
        ],
    }


def connect_duckdb(source_dir=None, **dataframes):
    """Return a DuckDB connection with the source tables and any given DataFrames registered as views."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet") if source_dir else []:
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def _sort_rows(records):
    def to_sort_key(value):
        return (
            (0,)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )

    return sorted(
        map(tuple, records), key=lambda row: [to_sort_key(value) for value in row]
    )


def rows(df, *expressions):
    """Collect a DataFrame as sorted tuples, optionally selecting SQL expressions first."""
    return _sort_rows((df.selectExpr(*expressions) if expressions else df).collect())


def assert_matches_sql(df, sql, source_dir):
    expected = connect_duckdb(source_dir).sql(sql)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    assert df.dtypes == list(
        zip(
            expected.columns,
            (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types),
        )
    )
    actual_rows = rows(df)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_row, expected_row):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            assert (
                math.isclose(actual_value, expected_value, rel_tol=1e-12)
                if both_floats
                else actual_value == expected_value
            ), (actual_row, expected_row)


def get_physical_plan(df):
    """Return the physical plan, with untruncated scan filters and columns, without running the query."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_executed_plan(df):
    """Run the query and return the final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()

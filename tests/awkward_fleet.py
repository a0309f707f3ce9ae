"""A small synthetic fleet dataset covering boundary values, ties, nulls and malformed records."""

import json
import random
from datetime import date, datetime, timedelta

from haulhouse.defaults import HUB

CITIES = [HUB, HUB, "Alba", "alba", "Alba ", "Cima", "Ñandú", "O'Duna"]
NAMES = [
    *[
        "José Paz",
        "José Paz",
        "JOSE  PAZ ",
        "jose\tpaz",
        "Ana",
        "ana",
        "Bo",
        "Cy",
        "Di",
        "Ed",
        "Flo",
    ],
    *["", " ", "́", "￮", "\U0001f4e6", "é" * 200, "n" * 201],
]
AMOUNTS = [None, 0, "0.01", "-5.55", 30, 70, 95, "95.01", 100, "12.35", "99999999.99"]
WEIGHTS = [
    None,
    0,
    "0.01",
    -1,
    "9999.99",
    10_000,
    "99999999.99",
    *["10.5", "3.33", 250] * 5,
]
DATES = [
    None,
    "2020-02-29",
    "2024-09-08",
    "2024-12-01",
    "2025-01-31",
    "2025-12-02",
    "2026-01-01",
    "2026-01-31",
]

# Month and year ends, a leap day, load window boundaries, and DST transitions in the test time zone.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *[
            "2024-02-29 22:00",
            "2024-04-06 23:00",
            "2024-09-07 23:30",
            "2024-11-30 23:30",
            "2024-12-17 23:00",
        ],
        *[
            "2024-12-31 16:00",
            "2025-06-30 23:00",
            "2025-11-30 00:00",
            "2025-12-02 00:00",
            "2025-12-30 23:00",
        ],
        "2026-01-01 00:00",
    )
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 90, 480, 540, 1440)
]
DURATIONS = [
    timedelta(seconds=seconds)
    for seconds in (-60, 0, 10, 18, 1800, 3600, 3600, 3600, 28_800, 40 * 86_400)
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-7200, -90, 0, 0.3, 30, 1800, 1800.2, 1801, 1824, 86_400, 250_000)
]

# Synthetic staging payloads and field values that are intentionally corrupt.
MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        "null",
        "[]",
        "12",
        "not json",
        '{"delivery_id": 1, "updated_at": "2025-',
    ],
    '{"delivery_id": 1, "updated_at": "2025-01-01 00:00:00"} trailing',
    '{"delivery_id": 1, "updated_at": "2025-01-01 00:00:00"}]',
    '{"delivery_id": 1, "updated_at": "2025-01-01 00:00:00"},{}',
    '[{"delivery_id": 1, "updated_at": "2025-01-01 00:00:00"}]',
    "{'delivery_id': 1, 'updated_at': '2025-01-01 00:00:00'}",
    '{"DELIVERY_ID": 1, "updated_at": "2025-01-01 00:00:00"}',
]
INVALID_VALUES = [
    *[
        None,
        "12",
        12,
        12.0,
        True,
        "true",
        [],
        {"model": 3},
        2**63,
        1e300,
        1.005,
        -2.675,
        "",
        " ",
        'a\n"b"',
    ],
    *[
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "2025-1-1 10:00:00",
        "2025-01-01 10:00:00\n",
    ],
    *[
        "2025-01-01 10:00:00.5",
        "2025-01-01T10:00:00Z",
        "2024-09-08T00:30:00",
        "2025-01-01 10:00:60",
    ],
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table. Foreign keys are skewed: about a third reference parent ID 1."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(count):
        return [-3, 0, *range(1, count - 2), 2**40]

    def sample_foreign_key(table, key):
        return (
            choice([None, 777_777])
            if rng.random() < 0.08
            else choice([1, *(choice(table)[key] for _ in range(2))])
        )

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    vehicles = [
        {
            "vehicle_id": vehicle_id,
            "license_plate": choice(
                [*[f"P{vehicle_id}"] * 8, "SAME", "same", "p" * 21]
            ),
            "vehicle_type": choice(["Van", "Van", "VAN", ""]),
            "capacity_kg": choice([None, 0, -1, *[100] * 7]),
            "fuel_type": choice([None, "diesel"]),
            "acquisition_date": choice(DATES),
            "status": choice([None, "Active", "active", "active"]),
        }
        for vehicle_id in generate_ids(14)
    ]
    drivers = [
        {
            "driver_id": driver_id,
            "employee_code": choice([*[f"E{driver_id}"] * 8, "E"]),
            "first_name": choice(["Ana", "Ana ", ""]),
            "last_name": choice(["Paz", "PAZ"]),
            "license_number": choice([*[f"L{driver_id}"] * 8, ""]),
            "license_expiry": choice(DATES),
            "phone": choice([None, *["1" * 20] * 6, "1" * 21]),
            "hire_date": choice(DATES),
            "status": choice([None, "ACTIVE", "active", "active"]),
        }
        for driver_id in generate_ids(14)
    ]
    routes = [
        {
            "route_id": route_id,
            "route_code": f"R{route_id % 35}",
            "origin_city": choice(CITIES),
            "destination_city": choice(CITIES),
            "distance_km": choice(AMOUNTS),
            "estimated_duration_hours": choice(
                [None, 0, "-1.5", "0.01", 1, "2.37", "999.99"]
            ),
            "toll_cost": choice(AMOUNTS),
        }
        for route_id in generate_ids(40)
    ]
    trips = [
        {
            "trip_id": trip_id,
            "vehicle_id": sample_foreign_key(vehicles, "vehicle_id"),
            "driver_id": sample_foreign_key(drivers, "driver_id"),
            "route_id": sample_foreign_key(routes, "route_id"),
            "departure_datetime": (
                departure := choice(TIMESTAMPS) + choice(TIME_OFFSETS)
            ),
            "arrival_datetime": maybe_null(departure + choice(DURATIONS)),
            "fuel_consumed_liters": choice(AMOUNTS),
            "total_weight_kg": choice(AMOUNTS),
            "status": choice(
                [None, "", "Completed", "cancelled", "a/b=ñ%", *["completed"] * 12]
            ),
        }
        for trip_id in generate_ids(240)
    ]
    departures = {trip["trip_id"]: trip["departure_datetime"] for trip in trips}

    def generate_delivery(delivery_id):
        trip_id = sample_foreign_key(trips, "trip_id")
        scheduled = departures.get(trip_id, TIMESTAMPS[0]) + choice(TIME_OFFSETS)
        name = choice([NAMES[0], choice(NAMES), f"Cliente {rng.randrange(90)}"])
        street = f"Calle {rng.randrange(1500)}"
        return {
            "delivery_id": delivery_id,
            "trip_id": trip_id,
            "tracking_number": choice(
                [None, "", " ", "T", "t" * 51, *[f"T{delivery_id}"] * 15]
            ),
            "customer_name": name,
            "delivery_address": choice(
                [street, f" {street.upper()} \nnote", "", " \nonly a note"]
            ),
            "package_weight_kg": choice(WEIGHTS),
            "scheduled_datetime": maybe_null(scheduled),
            "delivered_datetime": maybe_null(scheduled + choice(DELAYS)),
            "delivery_status": choice(
                [None, "DELIVERED", "failed", "pending", "pending", *["delivered"] * 5]
            ),
            "recipient_signature": choice([None, False, True, True]),
        }

    deliveries = [generate_delivery(delivery_id) for delivery_id in generate_ids(600)]
    deliveries += [choice(deliveries) | {"delivery_id": 1000 + i} for i in range(60)]

    def generate_payload():
        record = generate_delivery(
            choice([1, rng.randrange(60), rng.randrange(590, 620)])
        )
        record["updated_at"] = choice(TIMESTAMPS[:-1]) + choice(TIME_OFFSETS)
        record["package_weight_kg"] = record["package_weight_kg"] and float(
            record["package_weight_kg"]
        )
        record["device"] = choice(
            [{"model": "X"}, {"model": None}, "X", [{"model": "X"}], {"Model": "X"}]
        )
        for key in rng.sample(sorted(record), choice([0, 1, 3])):
            record[key] = choice(INVALID_VALUES)
        fields = rng.sample(sorted(record), len(record) - choice([0, 1, 2]))
        padding = choice(["", " \n"])
        return padding + json.dumps(
            {key: record[key] for key in fields},
            default=str,
            ensure_ascii=choice([0, 1]),
        )

    payloads = [*MALFORMED_PAYLOADS, *(generate_payload() for _ in range(400))]
    payloads += rng.sample(payloads, 60)
    staging_rows = [
        {
            "raw_data": payload,
            "load_timestamp": maybe_null(choice(TIMESTAMPS) + choice(DELAYS)),
        }
        for payload in payloads
    ]

    def generate_scd2_rows(members, key_col, tracked_col):
        return [
            choice([members[2], choice(members), choice(members)])
            | choice(
                [
                    {},
                    {},
                    {},
                    {tracked_col: None},
                    {tracked_col: "SAME"},
                    {key_col.replace("key", "id"): 555},
                ]
            )
            | {
                key_col: surrogate_key,
                "valid_from": choice(DATES),
                "valid_to": choice(DATES),
            }
            | {"is_current": choice([None, False, True, True])}
            for surrogate_key in range(1, 30)
        ]

    named_drivers = [
        driver | {"full_name": f"{driver['first_name']} {driver['last_name']}"}
        for driver in drivers
    ]
    cities = sorted(set(CITIES))
    return {
        "vehicles": vehicles,
        "drivers": drivers,
        "routes": routes,
        "trips": trips,
        "deliveries": deliveries,
        "maintenance": [
            {
                "maintenance_id": maintenance_id,
                "vehicle_id": sample_foreign_key(vehicles, "vehicle_id"),
                "maintenance_date": choice(DATES[1:]),
                "maintenance_type": choice(["Frenos", "Frenos", "frenos", "t" * 51]),
                "description": choice([None, "", "d" * 3000]),
                "cost": choice(AMOUNTS),
                "next_maintenance_date": choice(DATES),
                "performed_by": choice([None, "Ana"]),
            }
            for maintenance_id in generate_ids(60)
        ],
        "staging_daily_load": staging_rows,
        "prior_dim_customer": [
            {
                "customer_key": 3 * i - 2,
                "customer_name": choice([None, *NAMES]),
                "customer_type": choice(
                    [None, "Gobierno", "gobierno", "Empresa", "Individual"]
                ),
            }
            for i in range(1, 22)
        ],
        "prior_dim_vehicle": generate_scd2_rows(
            vehicles, "vehicle_key", "license_plate"
        ),
        "prior_dim_driver": generate_scd2_rows(named_drivers, "driver_key", "phone"),
        "holidays": [
            {"holiday_date": day, "holiday_name": name}
            for day, name in [
                *((date(2024, 12, 1), name) for name in ("b", "B", "B", None)),
                (date(2025, 12, 8), None),
            ]
        ],
        "city_distances": [
            {
                "city_a": a,
                "city_b": b,
                "distance_km": choice([-80, -50, 0, 20, 440, 590]),
            }
            for a, b in rng.sample([(a, b) for a in cities for b in cities], 25)
        ],
    }

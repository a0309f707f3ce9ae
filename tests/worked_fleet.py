"""Example fleet dataset, small enough to calculate every expected result by hand.

Deliveries 1, 2 and 4 load as facts, with revenues of 25,000, 30,000 and 40,000 and delays of 0, 60 and 2,880 minutes.
Trips 1, 2 and 3 cost 260,000, 50,000 and 500,000. March 1, 2025 is a Saturday, and April 1 is a holiday.
"""

from haulhouse.defaults import HUB
from haulhouse.schemas import INPUT_TABLES

# Values follow each table's schema order; trailing columns may be omitted.
_ROWS = {
    "vehicles": [
        (1, "AAA100", "Van", 1000, "gasolina", "2024-01-15", "active"),
        (2, "BBB200", "Truck", 2000, "diesel", None, "maintenance"),
        (3, "AAA100", "Van", 1000, "gasolina", None, "active"),
    ],
    "drivers": [
        (1, "E1", "Bo", "Li", "L1", "2025-03-01", None, "2020-01-01", "active"),
        (2, "E2", "Cy", "Wu", "L2", "2026-01-31", None, None, "active"),
    ],
    "routes": [
        (1, "R1", HUB, "B", 400, 5, 60_000),
        (2, "R2", "B", "C", 100, 2, None),
        (3, "R3", HUB, "C", 700, 10, 0),
    ],
    "trips": [
        (1, 1, 1, 1, "2025-03-01 08:00", "2025-03-01 13:00", 40, 300, "completed"),
        (2, 1, 2, 2, "2025-03-01 12:00", "2025-03-01 14:00", 10, 1200, "completed"),
        (3, 2, 1, 3, "2025-03-31 20:00", "2025-04-01 06:00", 100, 1500, "completed"),
        (4, 9, 2, 2, "2025-04-02 10:00", "2025-04-02 09:00", None, None, "cancelled"),
    ],
    "deliveries": [
        (
            1,
            1,
            "T1",
            "Ana",
            "Calle 1",
            10,
            "2025-03-01 10:00",
            "2025-03-01 10:00",
            "delivered",
        ),
        (
            2,
            1,
            "T2",
            "ANA ",
            "calle 1\nring twice",
            20,
            "2025-03-01 10:30",
            "2025-03-01 11:30",
            "delivered",
        ),
        (
            3,
            2,
            "T1",
            "Eva",
            "Calle 2",
            0,
            "2025-03-01 13:00",
            "2025-03-01 11:59:30",
            "delivered",
        ),
        (
            4,
            3,
            "",
            "Ana",
            "Calle 3",
            40,
            "2025-04-01 05:00",
            "2025-04-03 05:00",
            "delivered",
        ),
        (5, 99, "T5", "Eva", "Calle 2", 5, None, None, "delivered"),
    ],
    "maintenance": [
        (1, 1, "2025-02-01", "Oil", None, 100, "2025-02-28"),
        (2, 1, "2025-04-01", "Oil", None, 400, "2025-12-25"),
        (3, 7, "2025-04-01", "Oil", None, -5, None),
    ],
    "prior_dim_customer": [(7, "Eva", "Empresa")],
    "prior_dim_vehicle": [
        (
            4,
            1,
            "AAA100",
            "Van",
            1000,
            "gasolina",
            None,
            "active",
            "2025-01-01",
            "2025-03-01",
            False,
        ),
        (
            5,
            2,
            "OLD200",
            "Truck",
            1800,
            "diesel",
            None,
            "active",
            "2025-01-01",
            None,
            True,
        ),
    ],
    "prior_dim_driver": [
        (
            3,
            2,
            "E2",
            "Cy Wu",
            "L2",
            "2026-01-31",
            None,
            None,
            "active",
            None,
            None,
            True,
        )
    ],
    "city_distances": [("B", HUB, 390)],
    "holidays": [("2025-04-01", "Fleet Day")],
}


def make_example_tables():
    return {
        name: [dict(zip(INPUT_TABLES[name].columns, row)) for row in rows]
        for name, rows in _ROWS.items()
    }

"""Input table schemas: column types, defaults and the constraints checked by the audits."""

from dataclasses import dataclass

AMOUNT = "decimal(10,2)"
TOTAL = "decimal(20,2)"
RATE = "decimal(5,2)"
LOCAL_TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column's type and constraints. For a foreign key, ``parent`` names the referenced table."""

    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: object = None
    parent: str | None = None


class Table:
    """A named table schema, with each column given as a ``Field`` or a type string."""

    def __init__(self, name: str, /, **fields: Field | str) -> None:
        self.name = name
        self.fields = {
            column: Field(spec) if isinstance(spec, str) else spec
            for column, spec in fields.items()
        }

    @property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return list(self.fields)

    @property
    def key(self) -> str:
        """The first column, which is the primary key in operational and dimension tables."""
        return self.columns[0]

    @property
    def parents(self) -> dict[str, str]:
        """A mapping from each foreign key column to the name of the table it references."""
        return {
            column: field.parent
            for column, field in self.fields.items()
            if field.parent
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {field.type}" for column, field in self.fields.items()
        )

    def pick(self, *columns: str) -> dict[str, Field]:
        """Return the field definitions of the given columns for reuse in another schema."""
        return {column: self.fields[column] for column in columns}


VEHICLES = Table(
    "vehicles",
    vehicle_id="bigint",
    license_plate=Field("string", max_length=20, required=True, unique=True),
    vehicle_type=Field("string", max_length=50, required=True),
    capacity_kg=AMOUNT,
    fuel_type=Field("string", max_length=20),
    acquisition_date="date",
    status=Field("string", max_length=20, default="active"),
)

DRIVERS = Table(
    "drivers",
    driver_id="bigint",
    employee_code=Field("string", max_length=20, required=True, unique=True),
    first_name=Field("string", max_length=100, required=True),
    last_name=Field("string", max_length=100, required=True),
    license_number=Field("string", max_length=50, required=True, unique=True),
    license_expiry="date",
    phone=Field("string", max_length=20),
    hire_date="date",
    status=Field("string", max_length=20, default="active"),
)

ROUTES = Table(
    "routes",
    route_id="bigint",
    route_code=Field("string", max_length=20, required=True, unique=True),
    origin_city=Field("string", max_length=100, required=True),
    destination_city=Field("string", max_length=100, required=True),
    distance_km=AMOUNT,
    estimated_duration_hours=RATE,
    toll_cost=Field(AMOUNT, default=0),
)

TRIPS = Table(
    "trips",
    trip_id="bigint",
    vehicle_id=Field("bigint", parent="vehicles"),
    driver_id=Field("bigint", parent="drivers"),
    route_id=Field("bigint", parent="routes"),
    departure_datetime=Field(LOCAL_TIME, required=True),
    arrival_datetime=LOCAL_TIME,
    fuel_consumed_liters=AMOUNT,
    total_weight_kg=AMOUNT,
    status=Field("string", max_length=20, default="in_progress"),
)

DELIVERIES = Table(
    "deliveries",
    delivery_id="bigint",
    trip_id=Field("bigint", parent="trips"),
    tracking_number=Field("string", max_length=50, required=True, unique=True),
    customer_name=Field("string", max_length=200, required=True),
    delivery_address=Field("string", required=True),
    package_weight_kg=AMOUNT,
    scheduled_datetime=LOCAL_TIME,
    delivered_datetime=LOCAL_TIME,
    delivery_status=Field("string", max_length=20, default="pending"),
    recipient_signature=Field("boolean", default=False),
)

MAINTENANCE = Table(
    "maintenance",
    maintenance_id="bigint",
    vehicle_id=Field("bigint", parent="vehicles"),
    maintenance_date=Field("date", required=True),
    maintenance_type=Field("string", max_length=50, required=True),
    description="string",
    cost=AMOUNT,
    next_maintenance_date="date",
    performed_by=Field("string", max_length=200),
)

LANDED_RECORDS = Table(
    "staging_daily_load", raw_data="string", load_timestamp=LOCAL_TIME
)
HOLIDAYS = Table("holidays", holiday_date="date", holiday_name="string")
CITY_DISTANCES = Table(
    "city_distances", city_a="string", city_b="string", distance_km=AMOUNT
)

# A version is valid from valid_from (inclusive) to valid_to (exclusive). A null bound means unbounded.
SCD2_FIELDS = {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}

PRIOR_DIM_CUSTOMER = Table(
    "prior_dim_customer",
    customer_key="bigint",
    customer_name="string",
    customer_type="string",
    city="string",
    first_delivery_date="date",
    total_deliveries="int",
    customer_category="string",
)

PRIOR_DIM_VEHICLE = Table(
    "prior_dim_vehicle", vehicle_key="bigint", **VEHICLES.fields, **SCD2_FIELDS
)

PRIOR_DIM_DRIVER = Table(
    "prior_dim_driver",
    driver_key="bigint",
    **DRIVERS.pick("driver_id", "employee_code"),
    full_name="string",
    **DRIVERS.pick("license_number", "license_expiry", "phone", "hire_date", "status"),
    **SCD2_FIELDS,
)

# In dependency order: parent tables come before their children.
OPERATIONAL_TABLES = {
    table.name: table
    for table in (VEHICLES, DRIVERS, ROUTES, TRIPS, DELIVERIES, MAINTENANCE)
}

INPUT_TABLES = OPERATIONAL_TABLES | {
    table.name: table
    for table in (
        LANDED_RECORDS,
        HOLIDAYS,
        CITY_DISTANCES,
        PRIOR_DIM_CUSTOMER,
        PRIOR_DIM_VEHICLE,
        PRIOR_DIM_DRIVER,
    )
}

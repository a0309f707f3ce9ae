"""Report entry points. Each job reads from a source directory and returns a DataFrame without saving any tables.

A *fact* is a delivery with a valid weight whose trip, vehicle, driver and route all exist. Names, cities and
statuses are compared exactly as stored.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from haulhouse.defaults import AS_OF, HUB
from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.plans.deliveries import OperationalTables, facts, compute_trip_totals
from haulhouse.plans.trips import filter_delivered
from haulhouse.reports import (
    cube,
    customers,
    deliveries,
    drivers,
    maintenance,
    network,
    profit,
    routes,
    vehicles,
)
from haulhouse.sources.files import read_table, read_tables

LAST_YEAR_START = date(AS_OF.year - 1, 1, 1)
LAST_YEAR_END = date(AS_OF.year - 1, 12, 31)


# Vehicles


def trip_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Return each trip's load as a percentage of vehicle capacity, where the capacity is non-null and positive."""
    return vehicles.trip_occupancy(*read_tables(spark, source, "trips", "vehicles"))


def occupancy_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and percentage of trips in each of four occupancy bands."""
    return vehicles.occupancy_bands(trip_occupancy(spark, source))


def double_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Find trips whose vehicle or driver is booked on another trip at the same time.

    Returns one row per resource and trip, with the number of other trips that overlap it.
    """
    return vehicles.find_double_bookings(read_table(spark, source, "trips"))


def vehicle_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Compute hours on the road per vehicle and month, counting overlapping intervals once."""
    return vehicles.monthly_utilization(
        *read_tables(spark, source, "vehicles", "trips")
    )


def peak_fleet_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak concurrent trips per vehicle type and day, which gives the required fleet size."""
    return vehicles.daily_peaks(*read_tables(spark, source, "vehicles", "trips"))


def vehicle_repositioning(
    spark: SparkSession, source: str, pooled_vehicles: Sequence[int] = ()
) -> DataFrame:
    """Infer unrecorded empty runs from a trip's destination to the origin of the vehicle's next trip.

    ``pooled_vehicles`` lists IDs shared by many vehicles, such as the ID for hired carriers. These are excluded.
    """
    return vehicles.infer_repositioning_moves(
        *read_tables(spark, source, "trips", "routes", "city_distances"),
        pooled_vehicles
    )


def vehicle_profitability(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute each vehicle's revenue minus fuel, toll and maintenance costs, to inform replacement decisions."""
    return profit.summarize_by_vehicle(
        OperationalTables.read(spark, source),
        read_table(spark, source, "maintenance"),
        terms,
    )


# Maintenance


def report_maintenance_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute each vehicle's maintenance cost, in total and per kilometer of completed trips."""
    return maintenance.cost_per_vehicle(
        *read_tables(spark, source, "vehicles", "maintenance", "trips", "routes")
    )


def service_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each vehicle's trip count and distance between consecutive service dates."""
    return maintenance.service_intervals(
        *read_tables(spark, source, "vehicles", "maintenance", "trips", "routes")
    )


def trip_compliance(spark: SparkSession, source: str) -> DataFrame:
    """Check each trip for an overdue service or an expired license on its departure day."""
    return maintenance.trip_compliance(
        *read_tables(spark, source, "trips", "maintenance", "drivers")
    )


def report_maintenance_due(
    spark: SparkSession, source: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Find active vehicles whose next service is overdue or due within ``days`` days, for workshop planning."""
    return maintenance.services_due(
        *read_tables(spark, source, "vehicles", "maintenance"), as_of, days
    )


# Drivers


def report_license_expiry(
    spark: SparkSession, source: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Find active drivers whose license has expired or expires within ``days`` days."""
    return drivers.expiring_licenses(read_table(spark, source, "drivers"), as_of, days)


def report_driver_performance(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Summarize completed trips, distance, deliveries and on-time rate per active driver, even those with no trips."""
    return drivers.summarize_performance(
        *read_tables(spark, source, "drivers", "trips", "routes", "deliveries"), terms
    )


def driver_monthly_ranking(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Rank drivers each month by their count of on-time delivery facts, and include the previous month's rank."""
    tables = OperationalTables.read(spark, source)
    delivered_tables = tables._replace(deliveries=filter_delivered(tables.deliveries))
    return drivers.monthly_ranking(compute_trip_totals(delivered_tables, terms))


def stop_order_adherence(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often each driver makes stops out of scheduled order, a sign of impractical route plans."""
    return drivers.count_out_of_order_stops(
        *read_tables(spark, source, "deliveries", "trips")
    )


# Routes


def report_fuel_by_route(spark: SparkSession, source: str) -> DataFrame:
    """Compute fuel consumption per 100 km for each route, using completed trips with reported fuel usage."""
    return routes.fuel_by_route(*read_tables(spark, source, "trips", "routes"))


def fuel_outliers(
    spark: SparkSession, source: str, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Find trips whose fuel usage exceeds ``factor`` times the median for their route and vehicle type.

    Outliers may indicate leaks, theft or data entry errors.
    """
    return routes.find_fuel_outliers(
        *read_tables(spark, source, "trips", "vehicles", "routes"), factor
    )


def city_distance_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the reference distance for each trip's city pair, in either order, and compute the route's extra distance.

    Unmatched pairs default to 500 km.
    """
    return routes.compare_distances(
        *read_tables(spark, source, "trips", "routes", "city_distances")
    )


def route_profitability(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute revenue, cost and margin per route and month, counting each trip's fuel and toll costs once."""
    return profit.summarize_by_route(OperationalTables.read(spark, source), terms)


def trip_consolidation(spark: SparkSession, source: str) -> DataFrame:
    """Find routes and days where the load could have been consolidated into fewer trips, with the avoidable distance."""
    return routes.find_consolidation_candidates(
        *read_tables(spark, source, "trips", "vehicles", "routes")
    )


def route_detours(spark: SparkSession, source: str) -> DataFrame:
    """Compute the excess distance driven on each route relative to the shortest path between the same cities."""
    return network.find_detours(*read_tables(spark, source, "routes", "trips"))


def earliest_arrival_from_hub(
    spark: SparkSession, source: str, hub: str = HUB
) -> DataFrame:
    """Compute a parcel's earliest arrival from the hub per start date and city, allowing transfers between trips.

    The parcel is available at midnight and travels on completed trips, with no limit on wait time or transfers.
    """
    return network.earliest_arrivals(
        *read_tables(spark, source, "trips", "routes"), hub
    )


# Deliveries


def report_deliveries_by_city(
    spark: SparkSession,
    source: str,
    first_day: date = LAST_YEAR_START,
    last_day: date = LAST_YEAR_END,
) -> DataFrame:
    """Summarize delivered packages, trips and weight by destination city for a range of scheduled dates."""
    return deliveries.summarize_by_city(
        *read_tables(spark, source, "deliveries", "trips", "routes"),
        first_day,
        last_day
    )


def report_schedule_profile(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Summarize delivered volume and delay by scheduled weekday and hour, to show when the schedule is too tight."""
    return deliveries.schedule_profile(read_table(spark, source, "deliveries"), terms)


def report_shift_performance(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Aggregate facts into volume, on-time rate and revenue by shift, time of day and day type, for staffing."""
    holidays = read_table(spark, source, "holidays")
    return deliveries.shift_performance(
        facts(OperationalTables.read(spark, source), terms), holidays
    )


def daily_kpi_trend(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Aggregate facts into daily volume, on-time rate and revenue.

    Includes the rolling 7-day on-time rate and the revenue for the same weekday a year earlier.
    """
    return deliveries.daily_trend(facts(OperationalTables.read(spark, source), terms))


def kpi_cube(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Build a cube of facts, trips, customers, late deliveries and revenue by month, destination and vehicle type.

    A null month, city or vehicle type marks a subtotal over that dimension.
    """
    return cube.build_kpi_cube(OperationalTables.read(spark, source), terms)


def daily_overdue_backlog(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the end-of-day count and weight of overdue packages per destination city."""
    return deliveries.overdue_backlog(
        *read_tables(spark, source, "deliveries", "trips", "routes"), as_of, terms
    )


# Customers


def customer_revenue_concentration(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Rank all customers by revenue and compute the cumulative share, to show dependence on the largest accounts."""
    return customers.revenue_concentration(
        facts(OperationalTables.read(spark, source), terms)
    )


def customer_retention(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that receives packages in later months."""
    return customers.cohort_retention(
        facts(OperationalTables.read(spark, source), terms)
    )


def customer_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find name variants that the dimension stores as separate customers and map each to its canonical spelling.

    Names match if they differ only in case, accents, whitespace or Unicode normalization form.
    """
    return customers.find_name_variants(read_table(spark, source, "deliveries"))


def customer_households(spark: SparkSession, source: str) -> DataFrame:
    """Group customer names into households linked by shared delivery addresses, since names are weak identifiers.

    Returns one row per name, with its household's size and lexicographically smallest name.
    """
    return customers.assign_households(read_table(spark, source, "deliveries"))

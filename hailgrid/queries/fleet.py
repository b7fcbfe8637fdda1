"""Reports on driver activity and driver-to-booking matching."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import drivers, fulfilment, nearest, shifts, supply
from hailgrid.sources.tables import TableReader
from hailgrid.workspace import resolve_output_folder

SERVICE_AREA = supply.ServiceArea(
    south=44.8, north=45.2, west=-34.05, east=-33.45, longitude_weight=0.5
)


def keyed_driver_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pings for a deterministic 50% sample of drivers."""
    return drivers.sample_by_driver(TableReader(spark, data_dir).pings())


def driver_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available and busy pings and distinct available drivers per hour and cell."""
    return drivers.compute_availability(TableReader(spark, data_dir).pings())


def driver_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available time, busy time and hire count per driver and day."""
    return drivers.compute_utilisation(TableReader(spark, data_dir).pings())


def driver_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each driver's hires from pings, since trip records have no driver ID."""
    return drivers.sessionise_hires(TableReader(spark, data_dir).pings())


def driver_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible position jumps between a driver's consecutive pings."""
    return drivers.find_position_jumps(TableReader(spark, data_dir).pings())


def ping_speed_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed per cell from consecutive pings of busy drivers."""
    return drivers.speed_by_cell(TableReader(spark, data_dir).pings())


def supply_demand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requests with available drivers per minute and cell."""
    tables = TableReader(spark, data_dir)
    return supply.compute_supply_demand_balance(tables.bookings(), tables.pings())


def nearest_available_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest available driver with a recent ping for each booking record."""
    tables = TableReader(spark, data_dir)
    return nearest.find_nearest_drivers(tables.bookings(), tables.pings())


def booking_wait_for_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's wait time until a driver is available in its cell."""
    tables = TableReader(spark, data_dir)
    return supply.compute_waiting_times(tables.bookings(), tables.pings())


def dispatch_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match available drivers to bookings one-to-one, nearest first."""
    tables = TableReader(spark, data_dir)
    return supply.dispatch(tables.bookings(), tables.pings())


def booking_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each booking to the trip that served it, if any, to measure met and unmet demand."""
    tables = TableReader(spark, data_dir)
    return fulfilment.match_bookings_to_trips(tables.bookings(), tables.trips())


def fleet_shift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain trips into shifts to estimate the minimum fleet size needed to serve them."""
    return shifts.build_shift_plan(TableReader(spark, data_dir).trips())


def driver_staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 staging points for idle drivers near booking locations."""
    tables = TableReader(spark, data_dir)
    return supply.find_staging_points(tables.bookings(), SERVICE_AREA)


def driver_reach_rolling_approx(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct driver counts per cell from stored sketches."""
    pings = TableReader(spark, data_dir).pings()
    output_dir = resolve_output_folder(spark, keep, "reach")
    return drivers.estimate_rolling_reach(
        drivers.write_daily_reach_sketches(pings, output_dir)
    )

"""Reports on the network of routes between cells."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import network
from hailgrid.sources.tables import TableReader


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix of trips, travel time and revenue from the trip export."""
    return network.route_matrix(TableReader(spark, data_dir).trip_history())


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle flow per cell throughout the day."""
    return network.net_flow(TableReader(spark, data_dir).trips())


def fleet_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan hourly vehicle moves from surplus cells to deficit cells, nearest first."""
    return network.rebalancing_moves(TableReader(spark, data_dir).trips())


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for typical and tail trip durations per pickup cell."""
    return network.duration_quantiles(TableReader(spark, data_dir).trips())


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by a PageRank-style random walk over passenger flows."""
    return network.flow_rank(TableReader(spark, data_dir).trips())


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup hotspots as connected components of adjacent high-volume tiles."""
    return network.pickup_hotspots(TableReader(spark, data_dir).trips())


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path travel time from the busiest cell to each reachable cell."""
    return network.travel_times_from_hub(TableReader(spark, data_dir).trip_history())


def mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into operating zones so that most trips start and end in the same zone."""
    return network.operating_zones(TableReader(spark, data_dir).trips())


def heavy_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes across the union of exported and live trips."""
    tables = TableReader(spark, data_dir)
    trips = tables.trip_history().unionByName(tables.trips(), allowMissingColumns=True)
    return network.heavy_routes(trips).withColumnRenamed("trips", "approx_trips")

"""Queries for the location, timing and extent of road congestion."""

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import congestion, discovery, jams, minutes, neighbours
from roadcast.sources.archive import Archive


def congestion_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-vehicle readings into a speed, class and verdict per monitor and minute."""
    readings = Archive(spark, data_dir).read("speed_readings")
    return minutes.classify_minutes(minutes.minute_stats(readings))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's jams: start, duration, severity and whether clearing was observed."""
    return congestion.congestion_episodes(Archive(spark, data_dir).minute_stats())


def speed_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each monitor's totals by quarter hour, hour and day."""
    return minutes.speed_rollups(Archive(spark, data_dir).minute_stats())


def worst_monitors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested monitors for each day."""
    return congestion.worst_monitors_per_day(Archive(spark, data_dir).minute_stats())


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monitor's speed and congestion rate by time of day to show recurring jams."""
    return congestion.time_of_day_profile(Archive(spark, data_dir).minute_stats())


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely incidents: minutes below half of the monitor's baseline speed for that hour."""
    return congestion.unusual_slowdowns(Archive(spark, data_dir).minute_stats())


def corridor_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute congestion and the bottleneck for the corridor around each target."""
    archive = Archive(spark, data_dir)
    return congestion.corridor_congestion(
        archive.minute_stats(), archive.read("neighbours")
    )


def network_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute congestion index for the whole network."""
    return congestion.network_congestion(Archive(spark, data_dir).minute_stats())


def road_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each monitor to its road group, a connected component of the neighbour graph."""
    return neighbours.find_road_groups(Archive(spark, data_dir).read("neighbours"))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jams across adjacent monitors and minutes; return origin, extent and duration."""
    archive = Archive(spark, data_dir)
    return jams.jam_clusters(archive.minute_stats(), archive.read("neighbours"))


def jam_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each neighbour's jams precede the target's, and with what lead time."""
    archive = Archive(spark, data_dir)
    return jams.jam_propagation(archive.minute_stats(), archive.read("neighbours"))


def discover_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitor pairs across the network where one's jams lead the other's by one minute."""
    archive = Archive(spark, data_dir)
    return discovery.discover_neighbours(
        archive.minute_stats(), archive.read("neighbours")
    )

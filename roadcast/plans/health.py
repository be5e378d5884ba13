"""Health and data quality queries for the monitors and the feed."""

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import health
from roadcast.sources.archive import Archive


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each monitor's history, distinguishing them from feed-wide outages."""
    return health.monitor_outages(Archive(spark, data_dir).minute_stats())


def stuck_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a monitor reports the same speed for ten or more consecutive vehicles."""
    return health.stuck_monitors(Archive(spark, data_dir).read("speed_readings"))


def fault_code_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where fault codes were counted as speeds, and flag any flipped verdicts."""
    return health.fault_code_impact(Archive(spark, data_dir).read("speed_readings"))


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly speed percentiles per monitor; unlike means, they are robust to fault codes."""
    return health.speed_percentiles(Archive(spark, data_dir).read("speed_readings"))


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message delay percentiles, used to choose how long ingestion waits for late data."""
    return health.delivery_delay_percentiles(
        Archive(spark, data_dir).read("monitor_messages")
    )


def compare_arrival_and_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds and verdicts aggregated by arrival time with those aggregated by event time."""
    return health.compare_arrival_and_event_time(
        Archive(spark, data_dir).read("monitor_messages")
    )


def active_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting monitors per minute, hour and day."""
    return health.active_monitors(Archive(spark, data_dir).read("speed_readings"))

"""The minute store: speed sum and vehicle count per monitor and minute, partitioned by date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.defaults import LAGS
from roadcast.functions.clock import HOUR, add_minutes, period_number
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators.features import FIRST_REQUESTED_MINUTE, LAST_REQUESTED_MINUTE
from roadcast.operators.joins import join_lookup
from roadcast.operators.minutes import MINUTE_KEY, average_speed, drop_empty_windows
from roadcast.sources.tables import ScanFilter, UpsertTable


class MinuteStore(UpsertTable):
    """Last-write-wins table of minute aggregates. A write with no vehicles acts as a tombstone.

    `marked` is the same log with an extra column, `late_upto`: the high-water mark of late message
    IDs included in a write. A write without it is assumed to include all earlier late messages.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.MINUTE_STATS, MINUTE_KEY, dated_by="minute_ts"
        )
        schema = f"{schemas.MINUTE_STATS}, late_upto BIGINT"
        self.marked = UpsertTable(spark, path, schema, MINUTE_KEY, dated_by="minute_ts")

    def latest(
        self, log: DataFrame, *measures: Sql, part: ScanFilter = ScanFilter()
    ) -> DataFrame:
        return drop_empty_windows(super().latest(log, *measures, part=part))

    def scan(self, monitors: DataFrame, start: datetime, end: datetime) -> DataFrame:
        """Read the history of the given `monitor_id`s from `start` to `end`, adding `avg_speed`."""
        history = self.read_between(start, end).join(
            monitors, "monitor_id", "left_semi"
        )
        return average_speed(history.drop("write_id"))

    def read_before(self, blocks: DataFrame, lags: int = LAGS) -> DataFrame:
        """Read at least the lookback needed to forecast each block's minutes from its `monitors`.

        The write log is filtered to those monitors and hours before it is deduplicated.
        """
        start = add_minutes(FIRST_REQUESTED_MINUTE, -lags)
        end = add_minutes(LAST_REQUESTED_MINUTE, -1)
        scan_filter = self.around(
            blocks.selectExpr(f"explode(array({start}, {end})) AS minute_ts")
        )
        hours = f"explode(sequence({period_number(start, HOUR)}, {period_number(end, HOUR)}))"
        monitor_hours = blocks.selectExpr("monitors", f"{hours} AS hour").selectExpr(
            "explode(monitors) AS monitor_id", "hour"
        )
        log = self.log(scan_filter).selectExpr(
            "*", f"{period_number('minute_ts', HOUR)} AS hour"
        )
        return self.latest(
            join_lookup(
                log, monitor_hours.distinct(), monitor_hours.columns, "left_semi"
            ),
            part=scan_filter,
        )

    def upsert_on_time(self, totals: DataFrame) -> None:
        """Upsert the running totals from ingestion, which exclude late messages."""
        self.marked.upsert(totals.selectExpr("*", "0L AS late_upto"))

    def add_late(self, deltas: DataFrame) -> None:
        """Merge unapplied late deltas into each minute's totals, tracked by increasing `late_id`.

        A correction is ordered immediately after the write that it corrects, so any later total
        from ingestion still replaces it and is itself corrected on the next run.
        """
        stored_totals = self.marked.read(self.around(deltas)).selectExpr(
            *MINUTE_KEY,
            "write_id",
            "coalesce(late_upto, write_id) AS late_upto",
            "if(vehicle_count > 0, struct(speed_sum, vehicle_count), NULL) AS stored",
        )
        pending_deltas = deltas.join(stored_totals, self.key, "left").where(
            "late_upto IS NULL OR late_id > late_upto"
        )
        sum_exprs = (
            f"sum({col}) + coalesce(max(stored.{col}), 0) AS {col}"
            for col in self.values
        )
        version_exprs = (
            "max(late_id) AS late_upto",
            "coalesce(max(write_id), 0) + 1 AS write_id",
        )
        self.marked.upsert(
            aggregate(pending_deltas, self.key, *sum_exprs, *version_exprs)
        )

"""Empty messages that advance a feed's watermark while no monitor is sending.

A window closes only when a later message arrives, so without heartbeats the last windows of an
idle or finished feed would stay open.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions.clock import EPOCH, timestamp_literal
from roadcast.sources import files
from roadcast.sources.feed import Feed, read_parquet_stream
from roadcast.streaming.runner import Run, await_queries
from roadcast.streaming.windows import ARRIVAL_SLACK_SECONDS

# Real messages never match, because every feed assigns a message id.
IS_HEARTBEAT = "(message_id IS NULL AND payload IS NULL)"

_PAUSE = timedelta(seconds=20)


class Heartbeats:
    """A file-based heartbeat source to union with a feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._last_sent = EPOCH

    def merge(self, messages: DataFrame) -> DataFrame:
        """Union `messages` with the heartbeat stream."""
        files.make_folder(self.spark, self.folder)
        heartbeats = read_parquet_stream(
            self.spark, self.folder, "arrived_at TIMESTAMP"
        )
        return messages.unionByName(heartbeats, allowMissingColumns=True)

    def send(self, timestamp: datetime) -> None:
        """Write a heartbeat signaling that no more messages will arrive before `timestamp`."""
        heartbeat = self.spark.range(1, numPartitions=1).selectExpr(
            f"{timestamp_literal(timestamp)} AS arrived_at"
        )
        files.configure_isolated_append(heartbeat.write).parquet(self.folder)
        self._last_sent = timestamp

    def tick(self) -> None:
        """Send a heartbeat with the current time, at most once per `_PAUSE`."""
        now = datetime.now(timezone.utc)
        if now - self._last_sent >= _PAUSE:
            self.send(now)

    def close(self, last_arrival: datetime, window_minutes: int) -> None:
        """Advance the watermark just enough to close every window containing `last_arrival`."""
        self.send(
            last_arrival
            + timedelta(minutes=window_minutes, seconds=ARRIVAL_SLACK_SECONDS)
        )


def follow_feed(
    spark: SparkSession,
    feed: Feed,
    start: Callable[[DataFrame], Sequence[StreamingQuery]],
    run: Run,
    close_minutes: int = 0,
) -> None:
    """Call `start` on the feed's messages and wait for the resulting queries to terminate.

    A live run sends wall-clock heartbeats only when idle, never while it has a backlog. If
    `close_minutes` is set to the window length, a run that has caught up treats the feed as
    finished and closes its windows. It can still resume from its checkpoint with messages that
    arrive after those windows.
    """
    heartbeats = Heartbeats(spark, f"{run.checkpoint}/heartbeats")
    messages = heartbeats.merge(feed.read_messages(spark))
    await_queries(
        *start(messages), when_idle=heartbeats.tick if run.trigger else lambda: None
    )
    if close_minutes:
        heartbeats.close(feed.last_arrival(spark), close_minutes)
        await_queries(*start(messages))

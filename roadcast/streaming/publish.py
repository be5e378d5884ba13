"""Publish vehicle readings to the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadcast.operators.messages import encode_readings
from roadcast.sources.feed import Feed
from roadcast.streaming.runner import Run


def publish_table(readings: DataFrame, feed: Feed) -> None:
    """Publish a batch of readings, one message per row."""
    feed.writer(encode_readings(readings)).save()


def publish_stream(readings: DataFrame, feed: Feed, run: Run) -> StreamingQuery:
    """Publish a stream of readings: exactly once to a file sink, at least once to a topic."""
    return run.start(feed.writer(encode_readings(readings)))

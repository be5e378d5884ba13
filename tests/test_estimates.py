"""Test that sketch-based queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from roadcast.operators.health import active_monitors, speed_percentiles
from roadcast.plans import health, health_sql
from tests.support import assert_rows_equal, rows


def assert_quantiles(estimates, quantiles, sorted_values, error):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (quantile + error) * len(
            sorted_values
        )
        assert bisect_right(sorted_values, estimate) >= (quantile - error) * len(
            sorted_values
        )


def test_speed_percentiles(spark, data_dir, duck):
    exact_rows = rows(duck.sql(health_sql.HOURLY_SPEEDS))
    expected = {(monitor, hour): speeds for monitor, hour, speeds in exact_rows}
    for monitor, hour, n_readings, *estimates in rows(
        health.speed_percentiles(spark, data_dir)
    ):
        speeds = expected.pop((monitor, hour))
        assert n_readings == len(speeds)
        assert_quantiles(estimates, [0.15, 0.5, 0.85], speeds, error=0.01)
    assert not expected


def test_delivery_delay_percentiles(spark, data_dir, duck):
    expected = dict(rows(duck.sql(health_sql.DELIVERY_DELAYS)))
    for start, n, *estimates, max_delay in rows(
        health.delivery_delay_percentiles(spark, data_dir)
    ):
        delays = expected.pop(start)
        assert (n, max_delay) == (len(delays), delays[-1])
        assert_quantiles(estimates, [0.5, 0.95, 0.99], delays, error=0.001)
    assert not expected


def test_active_monitor_count_is_exact_at_low_cardinality(spark, data_dir, duck):
    assert_rows_equal(
        health.active_monitors(spark, data_dir),
        duck.sql(health_sql.EXACT_ACTIVE_MONITORS),
    )


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    ids_df = spark.range(0, 200_000, numPartitions=12)
    ts = "timestamp_seconds(id % 3600) AS ts"
    active_df = active_monitors(
        ids_df.selectExpr("string(id div 2) AS monitor_id", "1 AS speed", ts)
    )
    ((*_, n_monitors),) = rows(active_df.where("grain = 'day'"))
    assert n_monitors == pytest.approx(100_000, rel=0.03)

    hot_key_df = ids_df.selectExpr(
        "'hot' AS monitor_id", "int(id * 7919 % 200000) AS speed", ts
    )
    ((*_, p15, p50, p85),) = rows(speed_percentiles(hot_key_df))
    assert_quantiles([p15, p50, p85], [0.15, 0.5, 0.85], range(200_000), error=0.001)

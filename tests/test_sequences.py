"""Check time-sliced, order-dependent operators against plain Python reference implementations."""

import random
from itertools import groupby

import pytest

from roadcast import schemas
from roadcast.operators.congestion import congestion_episodes
from roadcast.operators.health import stuck_monitors
from roadcast.operators.sequences import with_adjacent_rows
from tests.support import assert_rows_equal, at, make_df, make_stats_df

MIDNIGHT = "2025-03-12 00:00"


def test_adjacent_rows_span_slice_boundaries_and_empty_slices(spark):
    rng = random.Random(1)
    offsets_by_key = {
        key: sorted(rng.sample(range(3000), n)) for key, n in zip("abc", (1, 30, 400))
    }
    expected = [
        (key, at(MIDNIGHT, seconds=n), n, prev_n, next_n)
        for key, offsets in offsets_by_key.items()
        for prev_n, n, next_n in zip([None, *offsets], offsets, [*offsets[1:], None])
    ]
    events_df = make_df(spark, "key STRING, ts TIMESTAMP, n INT", expected)
    adjacent_df = with_adjacent_rows(events_df, "key", ["ts"], ["n"], slice_seconds=60)
    assert_rows_equal(
        adjacent_df.selectExpr("key", "ts", "n", "previous.n AS a", "next.n AS b"),
        expected,
    )


@pytest.mark.parametrize("readings_per_task", [1, 20, 10**6])
def test_stuck_monitor_detection_is_independent_of_slice_size(spark, readings_per_task):
    rng = random.Random(2)
    readings, expected = [], []
    for monitor_id, max_gap_seconds in {
        "busy": 2,
        "quiet": 200,
        "rare": 40_000,
    }.items():
        offset = -1000
        speed = 50
        distinct_readings = set()
        for _ in range(1000):
            offset += rng.randrange(max_gap_seconds)
            speed = speed if rng.random() < 0.8 else rng.choice([40, 50])
            readings.append((monitor_id, speed, at(MIDNIGHT, seconds=offset)))
            distinct_readings.add((at(MIDNIGHT, seconds=offset), speed))
        for speed, run in groupby(
            sorted(distinct_readings), key=lambda reading: reading[1]
        ):
            timestamps = [ts for ts, _ in run]
            if len(timestamps) >= 5:
                expected.append(
                    (monitor_id, timestamps[0], timestamps[-1], speed, len(timestamps))
                )
    stuck_df = stuck_monitors(
        make_df(spark, schemas.READINGS, readings), 5, readings_per_task
    )
    assert_rows_equal(stuck_df, expected)


def test_episodes_span_days_and_end_at_uncongested_or_missing_minute(spark):
    speeds = {("long", at(MIDNIGHT, n)): 10 for n in range(-5, 2880)}
    speeds |= {("long", at(MIDNIGHT, 2880)): 30, ("long", at(MIDNIGHT, 2881)): 20}
    speeds |= {("gap", at(MIDNIGHT, -1)): 5, ("gap", at(MIDNIGHT, 1)): 25}
    assert_rows_equal(
        congestion_episodes(make_stats_df(spark, speeds)),
        [
            (
                "long",
                at(MIDNIGHT, -5),
                at(MIDNIGHT, 2879),
                2885,
                5770,
                10.0,
                10.0,
                True,
            ),
            ("long", at(MIDNIGHT, 2881), at(MIDNIGHT, 2881), 1, 2, 20.0, 20.0, False),
            ("gap", at(MIDNIGHT, -1), at(MIDNIGHT, -1), 1, 2, 5.0, 5.0, False),
            ("gap", at(MIDNIGHT, 1), at(MIDNIGHT, 1), 1, 2, 25.0, 25.0, False),
        ],
    )

"""Extend a sample archive with a small road network covering edge cases the schemas allow.

All added rows, including the malformed payloads and paths, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT = datetime(2025, 3, 13, tzinfo=timezone.utc)
MONITOR_IDS = ["", "7", "a b", "a_b", "../x", 'q"\t\\', "é", "🚧", "￮", "z@1"]
NEIGHBOUR_LISTS = {
    "": ["7", "", "a b"],
    "a_b": ["a b", "a b", "a_b", "never heard"],
    "../x": ["../x"],
    'q"\t\\': ["é", 'q"\t\\'],
    "é": ["🚧", "￮"],
    "🚧": ["🚧", "z@1", "🚧"],
    "unheard": ["unheard", "7"],
    "newcomer": ["7", "newcomer"],
    "retired": ["retired", "7"],
}
TIMESTAMPS = [
    "2025-03-13 00:00",
    "2025-03-13 00:02",
    "2025-03-12 23:59",
    "2024-02-29 12:00",
    "1969-12-31 23:59",
    "0001-01-01 00:01",
    "9999-12-31 23:59",
    "2025-02-29 12:00",
    "2025-03-12 24:00",
    "2025-03-12 23:60",
    "2025-03-13 00:05\n",
    "２０２５-03-13 00:05",
    None,
]


def write_edge_case_archive(sample_dir: Path, output_dir: Path, seed: int = 5) -> None:
    """Copy each table in `sample_dir` to `output_dir` with edge-case rows added, in random row order."""
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    edge_cases_by_table = {
        "speed_readings": _generate_readings(rng),
        "monitor_messages": _generate_messages(rng),
        "minute_writes": _generate_writes(rng),
        "hash_rows": _generate_hash_rows(rng, runs),
        "neighbours": [
            (target, 10 * position - 15, monitor)
            for target, monitors in NEIGHBOUR_LISTS.items()
            for position, monitor in enumerate(monitors)
        ],
        "model_runs": runs,
        "saved_models": _models(rng, runs),
        "forecast_requests": _generate_requests(rng),
        "forecast_times": [(text,) for text in TIMESTAMPS],
    }
    for name, values in edge_cases_by_table.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = table.to_pylist() + [
            dict(zip(table.column_names, row)) for row in values
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _minute_timestamp(offset: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=offset)


def _generate_minute_stats(rng: random.Random) -> list[tuple]:
    minute_offsets = [*range(-1500, -1420), *range(-70, 28)]
    offsets_by_monitor = {monitor: minute_offsets for monitor in MONITOR_IDS} | {
        "newcomer": [19],
        "retired": [-1450, -1449],
    }
    return [
        (
            monitor,
            _minute_timestamp(offset),
            rng.choice([-5, 10, 20, 25, 29, 30, 45, 60, 90]) * n_vehicles,
            n_vehicles,
        )
        for monitor, offsets in offsets_by_monitor.items()
        for offset in offsets
        for n_vehicles in [rng.randint(1, 3)]
        if len(offsets) < 3 or rng.random() < 0.75
    ]


def _generate_writes(rng: random.Random) -> list[tuple]:
    initial_writes = _generate_minute_stats(rng)
    duplicate_key_writes = [
        (*row[:2], 31, rng.choice([-1, 0, 1, 2]))
        for row in rng.sample(initial_writes[:-3], 150)
    ]
    extreme_writes = [
        ("7", _minute_timestamp(-3), 2**40, 1),
        ("7", _minute_timestamp(-2), 1, 2**40),
    ]
    pre_epoch_writes = [
        ("z@1", datetime(1969, 12, 31, 23, 58, tzinfo=timezone.utc), 5, 1)
    ]
    writes = initial_writes + duplicate_key_writes + extreme_writes + pre_epoch_writes
    return [(write_id, *write) for write_id, write in enumerate(writes, start=-100)]


def _generate_readings(rng: random.Random) -> list[tuple]:
    speeds = [None, -(2**31), -100, -99, -1, 0, 7, 99, 100, 2**31 - 1]
    random_readings = [
        (
            rng.choice([*MONITOR_IDS, None, "٧"]),
            rng.choice(speeds),
            _minute_timestamp(rng.uniform(-3, 3)),
        )
        for _ in range(400)
    ]
    stuck_sensor_readings = [
        ("slow", 50, _minute_timestamp(400 * n)) for n in range(-6, 6)
    ]
    return (
        random_readings
        + random_readings[:40]
        + stuck_sensor_readings * 2
        + [("7", 1, None)]
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    def make_message(payload: str | None) -> tuple:
        arrived_at = _minute_timestamp(rng.randrange(-30, 165) / 3)
        delay = rng.choice([None, -0.001, 0, 1, 119, 120, 120.001, 3600])
        return (
            payload,
            None if delay is None else arrived_at - timedelta(seconds=delay),
            arrived_at,
        )

    speeds = [-7, 5, "029", "+30", 45, 70, "2147483647"]
    valid_payloads = [
        json.dumps({"speed": rng.choice(speeds), "monitor_id": rng.choice(MONITOR_IDS)})
        for _ in range(900)
    ]
    malformed_payloads = [
        '{"monitor_id":"7","speed":"5"}x',
        '[{"monitor_id":"7","speed":"5"}]',
        "null",
        None,
    ]
    return [
        (-i, *make_message(payload))
        for i, payload in enumerate(valid_payloads + malformed_payloads * 2)
    ]


def _generate_hash_rows(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    valid_rows = [
        (f"{minute:%Y%m%d}_{monitor}", f"{minute:%H%M}", f"{total}_{count}")
        for monitor, minute, total, count in _generate_minute_stats(rng)
    ]
    malformed_rows = [
        ("20250313_7", "2400", "1_1"),
        ("20250229_7", "0000", "1_1"),
        ("20250313_7", "1200", f"{2**63}_1"),
        ("20250313_7", "1201", "1_1\n"),
    ]
    model_paths = {target: path for _, target, _, _, path, _ in runs if path}
    return (
        valid_rows
        + malformed_rows
        + [("model", *entry) for entry in model_paths.items()]
    )


def _generate_runs(rng: random.Random) -> list[tuple]:
    runs = []
    for target, monitors in NEIGHBOUR_LISTS.items():
        for _ in range(5):
            run_id = len(runs)
            trained_at = _minute_timestamp(
                rng.choice([-9000, -1460.5, -60, -40, -40, 0, 0.5, 20, 22])
            )
            accuracy = rng.choice([None, 0.0, 0.3, 0.3, 0.6, 1.0])
            path = rng.choice([None, "/odd/shared", *[f"/odd/{run_id}"] * 12])
            input_monitors = rng.choice(
                [monitors, monitors, monitors[::-1], [*monitors, "7"]]
            )
            runs.append((run_id, target, trained_at, accuracy, path, input_monitors))
    return runs


def _models(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    models = {"/odd/empty": [], "/odd/flat": [[]] * 7}
    for *_, path, monitors in runs:
        valid_weights = [
            [rng.uniform(-1, 1) for _ in range(3 * len(monitors))] for _ in range(7)
        ]
        tied_weights = [valid_weights[0], *[valid_weights[1]] * 6]
        zero_weights = [[0.0] * len(valid_weights[0])] * 7
        ragged_weights = [*valid_weights[:6], valid_weights[6][1:]]
        if path and rng.random() < 0.95:
            models[path] = rng.choice(
                [
                    *[valid_weights] * 10,
                    tied_weights,
                    tied_weights,
                    zero_weights,
                    ragged_weights,
                    valid_weights[:6],
                    None,
                ]
            )
    return list(models.items())


def _generate_requests(rng: random.Random) -> list[tuple]:
    targets = [*NEIGHBOUR_LISTS, None, "nobody"]
    minute_offsets = [-20000, -1460.5, -60.01, -60, -40, 0.25, 21, 5000]
    requests = [
        (
            request_id,
            rng.choice(targets),
            rng.choice(TIMESTAMPS),
            _minute_timestamp(rng.choice(minute_offsets)),
        )
        for request_id in range(400)
    ]
    return requests + requests[:50]

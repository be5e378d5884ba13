"""A pooled model for all targets, including those without history or a model of their own.

The model is a table of smoothed class frequencies. Each sample maps to a cell by four binned
speeds, from most to least informative: the target's last minute, that of the next monitor in the
list, the target's mean over all lags, and the last minute of the previous monitor. Each cell's
frequencies are shrunk towards those of the coarser cell that ignores its last bin, so rare and
unseen cells still get reasonable probabilities. Training is a single aggregation, does not depend
on how the data is partitioned, and supports neighbour lists of any length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadcast.defaults import CLASSES, MIN_FREE_FLOW_CLASS, LAGS
from roadcast.functions.linear import index_of_max
from roadcast.functions.speed import class_counts, speed_class
from roadcast.functions.sql import aggregate
from roadcast.operators.samples import build_labelled_samples

N_SPEED_BINS = 9
N_INPUTS = 4
N_CELLS = N_SPEED_BINS**N_INPUTS
PRIOR_SAMPLES = 20

SCHEMA = "cell INT, chances ARRAY<DOUBLE>"


def build_pooled_samples(neighbour_lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Return `(target_id, minute_ts, speed, label, cell)` for every sample of trainable lists."""
    indexed = neighbour_lists.selectExpr(
        "*", "int(array_position(monitors, target_id)) - 1 AS own"
    )
    samples = build_labelled_samples(indexed, stats).selectExpr(
        "*", f"size(features) div {LAGS} AS n"
    )

    def get_speed(lag: int, pos: str) -> str:
        return f"features[int({LAGS - lag} * n + {pos})]"

    inputs = [
        get_speed(1, "own"),
        get_speed(1, "least(own + 1, n - 1)"),
        f"(({' + '.join(get_speed(lag, 'own') for lag in range(1, LAGS + 1))}) / {LAGS})",
        get_speed(1, "greatest(own - 1, 0)"),
    ]
    cell = " + ".join(
        f"{speed_class(value, classes=N_SPEED_BINS)} * {N_SPEED_BINS**exponent}"
        for exponent, value in enumerate(reversed(inputs))
    )
    return samples.selectExpr(
        "target_id", "minute_ts", "speed", "label", f"{cell} AS cell"
    )


def fit_pooled_model(samples: DataFrame) -> DataFrame:
    """Estimate the speed class probabilities (`chances`) for each of the `N_CELLS` cells."""
    observed = aggregate(
        samples, ["cell"], f"{class_counts('label')} AS counts"
    ).toArrow()
    counts = np.zeros((N_CELLS, CLASSES))
    counts[observed["cell"].to_numpy()] = np.reshape(
        observed["counts"].to_pylist(), (-1, CLASSES)
    )
    probs = np.full((N_CELLS, CLASSES), 1 / CLASSES)
    for level in range(N_INPUTS + 1):
        coarse = counts.reshape(N_SPEED_BINS**level, -1, CLASSES).sum(axis=1)
        smoothed = (
            np.repeat(coarse, N_CELLS // len(coarse), axis=0) + PRIOR_SAMPLES * probs
        )
        probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    model = pa.table(
        {"cell": np.arange(N_CELLS, dtype=np.int32), "chances": list(probs)}
    )
    return samples.sparkSession.createDataFrame(model, SCHEMA)


def apply_pooled_model(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely class as `prediction`, and the `probability` of congestion."""
    congestion_prob = " + ".join(
        f"chances[{label}]" for label in range(MIN_FREE_FLOW_CLASS)
    )
    predictions = model.selectExpr(
        "cell",
        f"{index_of_max('chances')} AS prediction",
        f"least({congestion_prob}, 1D) AS probability",
    )
    # Safe to broadcast: the model has exactly N_CELLS rows regardless of the training data.
    return samples.join(broadcast(predictions), "cell")

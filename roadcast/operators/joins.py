"""Join helpers for skewed keys.

Adaptive query execution (AQE) broadcasts a side that turns out to be small, and otherwise splits a
skewed partition across tasks. It skips the split if one side was just grouped by the join key or
the result is about to be, because that would require another shuffle.
"""

from pyspark.sql import Column, DataFrame

from roadcast.workspace import get_parallelism

_MAX_PARTITIONS = 2**20


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Clear the query plan's output partitioning for `df` without a shuffle."""
    return df.coalesce(_MAX_PARTITIONS)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table grouped by the join key, allowing AQE to split skewed keys."""
    return df.join(clear_partitioning(lookup), on, how)


def cross_join_schedule(df: DataFrame, key: str, schedule: DataFrame) -> DataFrame:
    """Cross join `df` with a schedule that applies to every row.

    Rows are hashed by `key` into a fixed number of partitions, and the schedule is replicated to
    each one. Neither side is broadcast, and AQE, which sees only the small inputs, cannot coalesce
    the partitions.
    """
    n_partitions = get_parallelism(df.sparkSession)
    bucketed = df.selectExpr("*", f"pmod(hash({key}), {n_partitions}) AS task")
    replicated = schedule.selectExpr(
        "*", f"explode(sequence(0, {n_partitions - 1})) AS task"
    )
    bucketed, replicated = (
        side.repartitionById(n_partitions, "task") for side in (bucketed, replicated)
    )
    return bucketed.join(replicated.hint("merge"), "task").drop("task")

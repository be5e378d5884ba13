"""Skew-resistant window operators that never process a key's full history in one task.

A plain `lag` or gaps-and-islands window sends all rows of a key to one task. These operators
partition each key's history into time slices, process each slice independently, and combine only
the boundary rows across slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadcast.functions.clock import period_number
from roadcast.functions.sql import Sql, aggregate
from roadcast.workspace import repartition_if_large


def with_adjacent_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    slice_seconds: int,
    keep: Sql = "true",
) -> DataFrame:
    """Add `previous` and `next` structs holding the `carry` columns of the key's adjacent rows.

    `order` starts with a timestamp and must be unique within a key. Only rows that satisfy the
    `keep` predicate are returned. It may reference both structs, and is applied early to reduce the
    size of the second shuffle.
    """
    time_slice = period_number(order[0], slice_seconds)
    carry_struct = f"struct({', '.join(carry)})"
    order_by = f"ORDER BY {', '.join(order)}"
    is_boundary = "(previous IS NULL OR next IS NULL)"
    slice_window = f"OVER (PARTITION BY {key}, time_slice {order_by})"
    boundary_window = f"OVER (PARTITION BY {key}, interior_slice {order_by})"
    sliced = df.selectExpr(
        "*", f"{time_slice} AS time_slice", f"{carry_struct} AS carried"
    )
    return (
        repartition_if_large(sliced, key, "time_slice")
        .selectExpr(
            "*",
            f"lag(carried) {slice_window} AS previous",
            f"lead(carried) {slice_window} AS next",
        )
        .where(f"{is_boundary} OR ({keep})")
        .selectExpr("*", f"if({is_boundary}, NULL, time_slice) AS interior_slice")
        .selectExpr(
            *df.columns,
            f"coalesce(previous, lag(carried) {boundary_window}) AS previous",
            f"coalesce(next, lead(carried) {boundary_window}) AS next",
        )
        .where(keep)
    )


def merge_consecutive_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    head: Sql,
    tail: Sql,
    measures: Sequence[Sql],
    slices: Sequence[Sql],
    keep: Sql,
) -> DataFrame:
    """Merge each key's consecutive rows into maximal runs, and return those that satisfy `keep`.

    Args:
        df: rows that each describe a run of length one.
        order: sort columns, beginning with the row's start timestamp and unique within a key.
        head, tail: a row extends the previous one if its `head` equals that row's `tail`.
        measures: aggregate expressions that rebuild every column except `key` from a run's rows.
        slices: time bucket expressions to merge within, each nested inside the next.
    """
    runs = df.selectExpr("*", "true AS opens_slice", "true AS closes_slice")
    window = (
        f"OVER (PARTITION BY {key}, time_slice, settled ORDER BY {', '.join(order)})"
    )
    global_slice = "'all'"
    for time_slice in [*slices, global_slice]:
        # A run at neither slice boundary is final, so it gets its own window partition.
        sliced = runs.selectExpr(
            "*",
            f"{time_slice} AS time_slice",
            f"if(opens_slice OR closes_slice, NULL, {order[0]}) AS settled",
            f"if(opens_slice, {head}, NULL) AS head",
            f"if(closes_slice, {tail}, NULL) AS tail",
        )
        flagged = sliced.selectExpr(
            "*",
            f"(lag(tail) {window} = head) IS TRUE AS extends",
            f"lead(head) {window} = tail AS is_extended",
            f"opens_slice AND lag(true) {window} IS NULL AS is_first",
            f"closes_slice AND lead(true) {window} IS NULL AS is_last",
        )
        candidates = flagged.where(
            f"extends OR is_extended OR is_first OR is_last OR ({keep})"
        )
        merged = aggregate(
            candidates.selectExpr("*", f"count_if(NOT extends) {window} AS run"),
            [key, "time_slice", "settled", "run"],
            *measures,
            "bool_or(is_first) AS opens_slice",
            "bool_or(is_last) AS closes_slice",
        )
        runs = merged.where(f"opens_slice OR closes_slice OR ({keep})").selectExpr(
            *df.columns, "opens_slice", "closes_slice"
        )
    return runs.where(keep).selectExpr(*df.columns)

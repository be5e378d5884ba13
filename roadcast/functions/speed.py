"""Expressions for mean speed, speed class and congestion verdict. Null speeds propagate as null."""

from roadcast.defaults import CLASS_WIDTH, CLASSES, MIN_FREE_FLOW_CLASS
from roadcast.functions.sql import Sql

FREE = "free"
CONGESTED = "congested"


def mean_speed(
    speed_sum: Sql = "speed_sum", vehicle_count: Sql = "vehicle_count"
) -> Sql:
    """Return the mean speed per vehicle, or null if there were no vehicles."""
    return f"try_divide({speed_sum}, {vehicle_count})"


def overall_speed() -> Sql:
    """Aggregate per-minute totals into a mean speed weighted by vehicle count."""
    return mean_speed("sum(speed_sum)", "sum(vehicle_count)")


def speed_class(speed: Sql, width: int = CLASS_WIDTH, classes: int = CLASSES) -> Sql:
    """Bucket a speed into a class. The lowest and highest classes are open-ended."""
    clamped = f"greatest(0, least({classes - 1}, floor({speed} / {width})))"
    return f"CASE WHEN {speed} IS NOT NULL THEN int({clamped}) END"


def class_midpoint_speed(class_: Sql) -> Sql:
    """Return the midpoint speed of a class."""
    return f"double({class_} * {CLASS_WIDTH} + {CLASS_WIDTH / 2})"


def class_counts(class_: Sql) -> Sql:
    """Aggregate rows into an array of counts per class."""
    counts = ", ".join(
        f"count_if({class_} = {class_index})" for class_index in range(CLASSES)
    )
    return f"array({counts})"


def is_congested_class(
    class_: Sql, min_free_flow_class: int = MIN_FREE_FLOW_CLASS
) -> Sql:
    """Check whether a speed class indicates congestion."""
    return f"({class_} < {min_free_flow_class})"


def is_congested(speed: Sql) -> Sql:
    """Check whether a speed indicates congestion."""
    return f"({speed} < {MIN_FREE_FLOW_CLASS * CLASS_WIDTH})"


def congestion_verdict(
    class_: Sql, min_free_flow_class: int = MIN_FREE_FLOW_CLASS
) -> Sql:
    """Map a speed class to `free` or `congested`."""
    return _verdict(is_congested_class(class_, min_free_flow_class))


def speed_verdict(speed: Sql) -> Sql:
    """Map a speed to `free` or `congested`."""
    return _verdict(is_congested(speed))


def _verdict(congested: Sql) -> Sql:
    return f"CASE {congested} WHEN true THEN '{CONGESTED}' WHEN false THEN '{FREE}' END"

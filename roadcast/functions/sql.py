"""General helpers for working with SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Sql = str


def aggregate(df: DataFrame, keys: Iterable[Sql], *measures: Sql) -> DataFrame:
    """Apply `groupBy(keys).agg(measures)`, with both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate `value` once and bind it to `name` in `body`.

    Otherwise the optimizer inlines a column into the lambda that references it, where it is
    recomputed for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def compute_once(**columns: Sql) -> Sql:
    """Build a generator that adds expensive columns without downstream filters recomputing them.

    When pushing a predicate below a projection, the optimizer duplicates the projected expression
    for every reference to it. It cannot do that with the output of a generator.
    """
    return f"inline(array(struct({', '.join(columns.values())}))) AS ({', '.join(columns)})"


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def fraction_where(condition: Sql) -> Sql:
    """Aggregate a group into the fraction of its rows that satisfy `condition`."""
    return f"(count_if({condition}) / count(*))"

"""Word splitting, line splitting and case conversion shared by all corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from roadcast.functions.sql import Sql
from roadcast.workspace import settings

BATCH_BYTES = 4 * 2**20

# Whitespace is ASCII only: space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"


def words(text: Sql) -> Sql:
    """Split text on whitespace. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def lines(text: Sql) -> Sql:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return rf"split(coalesce({text}, ''), '\n')"


def strip_whitespace(text: Sql) -> Sql:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {_WHITE_SPACE})"


def ascii_lower(text: Sql) -> Sql:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def to_valid_utf8(col_name: str) -> Column:
    """Replace invalid UTF-8 sequences, which Spark allows in strings but Python cannot decode."""
    return make_valid_utf8(col_name).alias(col_name)


def make_arrow_udf(
    function: Callable, result_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a row-wise text function as a UDF that receives columns as Arrow batches."""

    def apply(*columns):
        results = [function(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, result_type)

    return arrow_udf(apply, from_arrow_type(result_type))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to `BATCH_BYTES`, or one oversized row, for actions in this context.

    Both the JVM and Python hold several copies of each batch off-heap, and Spark's 64 MB default
    is intended for short rows.
    """
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES})

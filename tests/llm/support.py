"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, collect_records

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang STRING, source STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

_SYLLABLES = {
    "en": "th ing er wh ly sh ea ou nd st".split(),
    "de": "sch ung ge ei tz pf keit ü ver ch".split(),
    "fr": "eau é oi que elle ç aux è ment ai".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "Two Words",
    "ÀÉ İ ß \U0001f600 no\xa0break\x85next\x1fline \0 zero",
    "same line\nsame line\n same line\n\n\nsame line\r\n#*$%&|<>",
    "ho " * 30,
    "x" * 50_000,
]


def generate_text(seed: int, n_words: int = 60, language: str = "en") -> str:
    """Generate synthetic text resembling `language`. Different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as tuples (scalars for one column), sorted by the first column of `df`."""
    sorted_rows = sorted(collect_records(df), key=lambda row: row[df.columns[0]])
    values = [tuple(row[name] for name in columns) for row in sorted_rows]
    return values if len(columns) > 1 else [value for [value] in values]

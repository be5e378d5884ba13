"""A naive Bayes language classifier over hashed character trigrams."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from roadcast.functions.sql import aggregate
from roadcast.llm.text import to_valid_utf8, make_arrow_udf, limit_arrow_batch_size

# These limits cap the model size at 64 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 16

_BUCKETS = 2**BUCKET_BITS
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The fraction of each language's trigrams modelled as uniform noise: names, typos, quotations.
_NOISE = 0.05
# Each letter appears in three trigrams, so its evidence would otherwise be counted three times.
_OVERLAP = 3


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per hash bucket and language, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def likelihoods(self, spark: SparkSession, text_column: str) -> Column:
        """Return a text column's likelihood under each language, normalized to sum to 1.

        The result is null if the text has no letters or no language beats the uniform baseline.
        """
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def compute_likelihoods(text: str | None) -> np.ndarray | None:
            buckets, counts = _trigram_counts(text)
            log_scores = (
                counts @ broadcast_ratios.value[buckets].astype(np.float64) / _OVERLAP
            )
            if not (log_scores > 0).any():
                return None
            exp_scores = np.exp(log_scores - log_scores.max())
            return exp_scores / exp_scores.sum()

        return make_arrow_udf(compute_likelihoods, pa.list_(pa.float64()))(
            to_valid_utf8(text_column)
        )


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from the trigram counts of `text` per `lang`. Unlabelled rows are ignored."""
    labelled_docs = labelled_docs.where("lang IS NOT NULL").select(
        "lang", to_valid_utf8("text")
    )
    label_rows = labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(label for [label] in label_rows))
    partial_counts_df = labelled_docs.mapInArrow(
        partial(_count_trigrams, languages=languages),
        "language INT, bucket INT, n BIGINT",
    )
    with limit_arrow_batch_size(labelled_docs.sparkSession):
        totals = aggregate(
            partial_counts_df, ["bucket", "language"], "sum(n) AS n"
        ).toArrow()
    counts = np.zeros((_BUCKETS, len(languages)))
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return LanguageModel(
        languages, np.log((1 - _NOISE) * frequencies * _BUCKETS + _NOISE, dtype="f4")
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, _BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buckets, counts = _trigram_counts(text.as_py())
            totals[language][buckets] += counts
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        language_indices = np.full_like(buckets, languages.index(language))
        yield pa.record_batch(
            {"language": language_indices, "bucket": buckets, "n": counts[buckets]}
        )


def _trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's trigram hash buckets and their counts. Non-letters are treated as spaces."""
    normalized_text = f" {' '.join(_LETTERS_PATTERN.findall((text or '').lower()))} "
    code_points = np.frombuffer(normalized_text.encode("utf-32-le"), "<u4")
    hashes = (
        (code_points[:-2] * _HASH_MULTIPLIER + code_points[1:-1]) * _HASH_MULTIPLIER
        + code_points[2:]
    ) * _HASH_MULTIPLIER
    return np.unique(hashes >> (32 - BUCKET_BITS), return_counts=True)

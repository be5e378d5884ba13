"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from roadcast.functions.sql import aggregate
from roadcast.llm.rows import (
    broadcast_if_small,
    add_duplicate_ordinals,
    pack_columns,
    unpack_columns,
)
from roadcast.llm.text import words
from roadcast.workspace import materialize

MAX_RATE = 3.0
SEED = 0

_WORD_COUNT_EXPR = f"bigint(size({words('text')}))"
_EXPLODE_COPIES_EXPR = "explode(array_repeat(true, copies))"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged the number of times computed by `plan_mix`."""
    sampling_plan = _build_sampling_plan(docs, weights, share, max_rate, seed)
    return unpack_columns(repeat_rows(sampling_plan))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's `size` in words, its `source_size` and `target`, and its number of `copies`.

    A budget of `share` times the total word count is allocated by `(source, weight)`. Each target
    is capped at `max_rate` times the source's size, and the excess is redistributed by weight. A
    source's sampling rate is its target divided by its size. Each document gets `floor(rate)`
    copies, plus one with probability equal to the fractional part, using a hash of the document
    and `seed`.

    A null source is treated like any other. Sources with no words or no positive weight get no
    copies, and multiple weights for one source are summed. A null text has size 0. Duplicate rows
    all count and are sampled independently, so heavily duplicated sources stay near their targets.
    """
    sampling_plan = _build_sampling_plan(docs, weights, share, max_rate, seed)
    return unpack_columns(
        sampling_plan,
        **{name: name for name in ("size", "source_size", "target", "copies")},
    )


def repeat_rows(sampling_plan: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    return unpack_columns(pack_columns(sampling_plan, _EXPLODE_COPIES_EXPR))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in code point order, nulls last.

    Sources are numbered per range partition, so this scales to any number of sources.
    """
    sorted_sources = materialize(
        docs.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    offsets = aggregate(
        sorted_sources, ["part"], "count(*) AS n", "min(serial) AS lowest"
    ).selectExpr("part", "sum(n) OVER (ORDER BY part) - n - lowest AS shift")
    weights_expr = f"array({', '.join(f'{weight}D' for weight in weights)})"
    return sorted_sources.join(broadcast(offsets), "part").selectExpr(
        "source", f"{weights_expr}[int((serial + shift) % {len(weights)})] AS weight"
    )


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_rate: float, seed: int
) -> DataFrame:
    targets = _compute_source_targets(docs, weights, share, max_rate).withColumnRenamed(
        "source", "name"
    )
    return (
        _with_random_draws(docs, seed)
        .join(broadcast_if_small(targets), expr("source <=> name"))
        .selectExpr("*", "coalesce(try_divide(target, source_size), 0) AS rate")
        .selectExpr("*", "int(floor(rate)) + int(draw < rate - floor(rate)) AS copies")
    )


def _with_random_draws(docs: DataFrame, seed: int) -> DataFrame:
    """Return the packed rows with their `source`, `size` and a uniform `draw` in [0, 1)."""
    key_expr = f"struct(source, xxhash64({seed}L, doc_id, text) AS hash) AS key"
    packed = pack_columns(docs, "source", f"{_WORD_COUNT_EXPR} AS size", key_expr)
    duplicate_keys = (
        aggregate(packed, ["key"], "count(*) AS n_rows")
        .where("n_rows > 1")
        .select("key")
    )
    hash_expr = "if(ordinal = 0, key.hash, xxhash64(key.hash, ordinal))"
    return add_duplicate_ordinals(packed, duplicate_keys).selectExpr(
        "given",
        "source",
        "size",
        f"shiftrightunsigned({hash_expr}, 11) / {2**53}L AS draw",
    )


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, share: float, max_rate: float
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, subject to its cap.

    Each iteration redistributes the excess from capped sources, which may cap further sources.
    """
    sizes_and_weights = docs.selectExpr(
        "source", f"{_WORD_COUNT_EXPR} AS size", "0D AS weight"
    ).union(weights.selectExpr("source", "0L", "greatest(double(weight), 0)"))
    source_totals = materialize(
        aggregate(
            sizes_and_weights,
            ["source"],
            "sum(size) AS source_size",
            "sum(weight) AS weight",
        )
    )
    cap_expr = f"{max_rate}D * source_size"
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = f"{words_per_weight}D * weight > {cap_expr}"
        n_capped, remaining_words, uncapped_weight = source_totals.selectExpr(
            f"count_if({is_capped})",
            f"{share}D * sum(source_size) - {max_rate}D * sum(if({is_capped}, source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target_expr = f"least({words_per_weight}D * weight, {cap_expr}) AS target"
            return source_totals.selectExpr("source", "source_size", target_expr)
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped

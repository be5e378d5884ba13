"""Discover related monitors: pairs whose congestion is similar at a one-minute lag."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from roadcast.defaults import SEED
from roadcast.functions.clock import MINUTE, period_number
from roadcast.functions.speed import is_congested, mean_speed
from roadcast.functions.sql import aggregate, compute_once
from roadcast.workspace import materialize, get_parallelism

MIN_SIMILARITY = 0.6
MISS_CHANCE = 0.002
# Rush hour makes unrelated monitors share up to a quarter of their congested minutes. With this
# band size, about 1 in 10,000 of all pairs becomes a candidate.
HASHES_PER_BAND = 9
FOLLOWERS_PER_PART = 200
BANDS_PER_TASK = 2_000_000
MAX_BROADCAST_BANDS = 500_000

_WORD_BITS = 64
_MINUTES_PER_CHUNK = 256
_FOLD = ("fold_0", "fold_1", "fold_2", "fold_3")
_PAIR = ("follower_number", "leader_number")


def discover_neighbours(
    stats: DataFrame, neighbours: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find monitor pairs where the follower's congestion resembles the leader's a minute earlier.

    `similarity` is the exact Jaccard index, and `listed` flags leaders already in the follower's
    neighbour list. Candidates come from MinHash LSH instead of a cross join: a pair at the
    threshold is missed with probability `MISS_CHANCE`, and more similar pairs far less often.
    Identical congestion patterns are deduplicated before comparison.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("min_similarity must lie strictly between 0 and 1")
    bitmaps = materialize(_build_congestion_bitmaps(stats))
    patterns = materialize(_distinct_patterns(bitmaps))
    followers, leaders = _split_by_role(
        patterns, "number", "pattern", "words", "n_minutes"
    )
    intersection_size = """aggregate(
        map_values(map_zip_with(map_from_entries(follower_words), map_from_entries(leader_words),
                                (word, mine, theirs) -> coalesce(bit_count(mine & theirs), 0))),
        0L, (total, n) -> total + n)"""
    similar_pairs = (
        _prune_candidates(
            _find_candidate_pairs(patterns, min_similarity), patterns, min_similarity
        )
        .join(followers, "follower_number")
        .join(leaders, "leader_number")
        .selectExpr("*", compute_once(shared=intersection_size))
        .selectExpr(
            "*",
            "shared / (follower_n_minutes + leader_n_minutes - shared) AS similarity",
        )
        .where(f"similarity >= {min_similarity}D")
    )
    monitor_ids = bitmaps.withColumnRenamed("monitor_id", "id")
    follower_ids, leader_ids = _split_by_role(monitor_ids, "pattern", "id")
    pair_keys = ["follower_id", "leader_id"]
    listed_pairs = aggregate(
        neighbours,
        ["target_id AS follower_id", "monitor_id AS leader_id"],
        "true AS listed",
    )
    return (
        similar_pairs.join(follower_ids, "follower_pattern")
        .join(leader_ids, "leader_pattern")
        .where("follower_id != leader_id")
        .join(listed_pairs, pair_keys, "left")
        .selectExpr(*pair_keys, "similarity", "listed IS NOT NULL AS listed")
    )


def _build_congestion_bitmaps(stats: DataFrame) -> DataFrame:
    """Encode each monitor's congested minutes as sparse bitmaps, one as follower and one as leader.

    The leader bitmap is shifted one minute later. A day of history takes at most 23 words.
    """
    minute = period_number("minute_ts", MINUTE)
    congested_minutes = stats.where(is_congested(mean_speed())).selectExpr(
        "monitor_id",
        f"stack(2, false, {minute}, true, {minute} + 1) AS (is_leader, minute)",
    )
    words = aggregate(
        congested_minutes,
        ["monitor_id", "is_leader", f"floor(minute / {_WORD_BITS}) AS word"],
        f"bit_or(shiftleft(1L, int(pmod(minute, {_WORD_BITS})))) AS bits",
    )
    bitmaps = aggregate(
        words,
        ["monitor_id", "is_leader"],
        "sort_array(collect_list(struct(word, bits))) AS words",
        "sum(bit_count(bits)) AS n_minutes",
    )
    return bitmaps.selectExpr("*", "unhex(md5(to_json(words))) AS pattern")


def _distinct_patterns(bitmaps: DataFrame) -> DataFrame:
    """Deduplicate patterns per role, adding an ID (`number`) and a short XOR-folded bitmap.

    The IDs are only stable once the result is materialized.
    """
    fold_exprs = (
        f"""aggregate(filter(words, each -> pmod(each.word, {len(_FOLD)}) = {index}),
                      0L, (folded, each) -> folded ^ each.bits) AS {name}"""
        for index, name in enumerate(_FOLD)
    )
    patterns = bitmaps.drop("monitor_id").dropDuplicates(["is_leader", "pattern"])
    return patterns.selectExpr(
        "*", "monotonically_increasing_id() AS number", *fold_exprs
    )


def _find_candidate_pairs(patterns: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ID pairs of patterns that collide in at least one LSH band.

    Each pattern has hundreds of bands, so band rows are shuffled with the pattern ID, not the bitmap.
    Skewed bands are salted: followers are split across salts and leaders are replicated to each.
    """
    n_bands = math.ceil(
        math.log(MISS_CHANCE) / math.log1p(-(min_similarity**HASHES_PER_BAND))
    )
    band_udf = arrow_udf(
        lambda words, bits: _band_keys(words, bits, n_bands), "ARRAY<BIGINT>"
    )
    min_tasks = math.ceil(patterns.count() * n_bands / BANDS_PER_TASK)
    n_tasks = max(get_parallelism(patterns.sparkSession), min_tasks)
    repartitioned = patterns.repartition(n_tasks, "number")
    signatures = repartitioned.select(
        "number", "is_leader", band_udf("words.word", "words.bits").alias("bands")
    )
    bands = materialize(signatures).selectExpr(
        "number", "is_leader", "explode(bands) AS band"
    )
    salts = """CASE WHEN n_parts IS NULL THEN array(0)
                    WHEN is_leader THEN sequence(0, n_parts - 1)
                    ELSE array(pmod(hash(number), n_parts)) END"""
    salted = (
        bands.join(_find_skewed_bands(bands, n_tasks), "band", "left")
        .selectExpr("*", f"explode({salts}) AS part")
        .selectExpr("*", "xxhash64(band, part) AS bucket")
    )
    followers, leaders = _split_by_role(
        salted.repartition(n_tasks, "bucket"), "bucket", "number"
    )
    pairs = followers.join(
        leaders.hint("merge"), expr("follower_bucket = leader_bucket")
    )
    return pairs.select(*_PAIR).distinct()


def _find_skewed_bands(bands: DataFrame, n_tasks: int) -> DataFrame:
    """Return the bands that need salting, with a broadcast hint if the result is small enough.

    Adaptive query execution would only switch to a broadcast join after shuffling all band rows.
    """
    n_salts_expr = f"int(ceil(count(*) / {FOLLOWERS_PER_PART})) AS n_parts"
    salt_counts = aggregate(
        bands.where("NOT is_leader").repartition(n_tasks, "band"),
        ["band"],
        n_salts_expr,
    )
    skewed = materialize(salt_counts.where("n_parts > 1"))
    return broadcast(skewed) if skewed.count() <= MAX_BROADCAST_BANDS else skewed


def _prune_candidates(
    pairs: DataFrame, patterns: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop pairs whose Jaccard upper bound is below `min_similarity`. Adds no false negatives.

    False positives grow quadratically with network size, so this avoids joining them to the full
    bitmaps. The bound uses set sizes and XOR-folded bitmaps: each differing bit implies at least
    one minute in the symmetric difference.
    """
    followers, leaders = _split_by_role(patterns, "number", "n_minutes", *_FOLD)
    hamming = " + ".join(
        f"bit_count(follower_{word} ^ leader_{word})" for word in _FOLD
    )
    size_sum = "(follower_n_minutes + leader_n_minutes)"
    max_overlap = (
        f"least(follower_n_minutes, leader_n_minutes, ({size_sum} - ({hamming})) div 2)"
    )
    return (
        pairs.join(followers, "follower_number")
        .join(leaders, "leader_number")
        .where(f"{max_overlap} / ({size_sum} - {max_overlap}) >= {min_similarity}D")
        .select(*_PAIR)
    )


def _split_by_role(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into followers and leaders, prefixing each selected column with the role."""
    return (
        df.where("NOT is_leader").selectExpr(
            *(f"{name} AS follower_{name}" for name in columns)
        ),
        df.where("is_leader").selectExpr(
            *(f"{name} AS leader_{name}" for name in columns)
        ),
    )


def _band_keys(words: pa.Array, bits: pa.Array, n_bands: int) -> pa.Array:
    """Compute each bitmap's LSH band keys by summing the MinHash values in each band."""
    n_hashes = n_bands * HASHES_PER_BAND
    multipliers = pd.util.hash_array(np.arange(SEED, SEED + n_hashes)) | np.uint64(1)
    keys = []
    for row_words, row_bits in zip(words, bits):
        word, bit = np.nonzero(
            row_bits.values.to_numpy()[:, None] >> np.arange(_WORD_BITS) & 1
        )
        hashes = pd.util.hash_array(
            row_words.values.to_numpy()[word] * _WORD_BITS + bit
        )
        chunks = np.split(
            hashes, range(_MINUTES_PER_CHUNK, len(hashes), _MINUTES_PER_CHUNK)
        )
        signature = np.min(
            [np.outer(chunk, multipliers).min(axis=0) for chunk in chunks], axis=0
        )
        keys.append(signature.reshape(n_bands, -1).sum(axis=1).view(np.int64))
    return pa.array(keys, pa.list_(pa.int64()))

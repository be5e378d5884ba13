"""Score document quality by the likelihood ratio between trusted text and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Only built-in functions run on the executors.
"""

from pyspark.sql import DataFrame

from roadcast.functions.sql import Sql, aggregate, compute_once, let
from roadcast.llm.rows import literal_array, pack_columns, unpack_columns
from roadcast.llm.text import WORD_PATTERN, lines, words
from roadcast.workspace import materialize

BUCKETS = 10_000
MAX_BUCKETS = 2**20
MIN_SCORE = -0.2
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# Preserve case and tokenize punctuation runs, because all-caps text and symbols signal low quality.
_TOKEN_PATTERN = r"r'[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+'"
# The last token is paired with the end of the text. Bigrams of identical tokens share one feature:
# hashing them separately would spread them across buckets and lose the repetition signal.
_NEXT_TOKENS_EXPR = "slice(tokens, 2, size(tokens))"
_UNIGRAM_HASH_EXPR = "xxhash64(token)"
_BIGRAM_HASH_EXPR = "if(token = follower, 0, xxhash64(token, 0, follower))"
_SYMBOL_PATTERN = "'[#*$%&|<>]'"
_PSEUDO_COUNT = 4
# Weights are fixed-point integers (millionths), so scores do not depend on summation order.
_WEIGHT_SCALE = 10**6


def score_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    min_score: float = MIN_SCORE,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to every row of `docs`.

    - `n_words` and `word_chars`: the word count and total word length in code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by an 8-word window that occurs more than once in the text.
    - `base_failed`: fewer than 20 words, or more than 30% of them repeated.
    - `score`: the mean log-likelihood ratio of the text's n-grams, in nats, between
      `trusted_docs` and `docs`. At 0 the text is equally likely under both models.
    - `kept`: not `base_failed`, and a score of at least `min_score`. The default leaves a margin
      below 0 to allow for noise in the scores of ordinary texts.

    Only bucket counts are shuffled. The weights, at most `MAX_BUCKETS` of them, are embedded in the
    query plan, so texts are scored without a shuffle.

    A null or blank text has zero counts and a null score, and is not kept. Duplicate rows all count
    towards the corpus and get the same result. Without any trusted text, all scores are 0.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"there must be 1 to {MAX_BUCKETS} buckets")
    weights = dict(compute_bucket_weights(docs, trusted_docs, buckets).collect())
    score_expr = _mean_weight(
        "text", [weights.get(bucket, 0) for bucket in range(buckets)]
    )

    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(coalesce(text, ''), {_SYMBOL_PATTERN})",
        "n_dup_lines": _count_duplicate_lines("text"),
        "n_repeat_words": _count_repeated_words("words"),
    }
    scored = pack_columns(
        docs, "text", compute_once(words=words("text"), score=score_expr)
    ).selectExpr(
        "given",
        "score",
        *(f"bigint({expr}) AS {name}" for name, expr in metrics.items()),
    )
    base_failed_expr = f"(n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words)"
    return unpack_columns(
        scored,
        **{name: name for name in metrics},
        base_failed=base_failed_expr,
        kept=f"NOT {base_failed_expr} AND score >= {min_score}D",
        score="score",
    )


def compute_bucket_weights(
    raw_docs: DataFrame, trusted_docs: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Return up to `buckets` `(bucket, weight)` rows, with log ratios in millionths of a nat.

    Both multinomials are smoothed with the same proportion of a uniform distribution, so buckets
    with too few observations get a weight near 0.
    """
    texts = raw_docs.selectExpr("text", "false AS is_trusted").union(
        trusted_docs.selectExpr("text", "true")
    )
    counts = materialize(
        aggregate(
            _ngram_buckets(texts, buckets, "is_trusted"),
            ["bucket"],
            "count_if(is_trusted) AS n_trusted",
            "count_if(NOT is_trusted) AS n_raw",
        )
    )
    [scale] = counts.selectExpr(
        "coalesce(try_divide(sum(n_trusted), sum(n_raw)), 0)"
    ).first()
    ratio_expr = f"(n_trusted + {_PSEUDO_COUNT}) / (n_raw * {scale}D + {_PSEUDO_COUNT})"
    return counts.selectExpr(
        "bucket", f"bigint(round({_WEIGHT_SCALE} * ln({ratio_expr}))) AS weight"
    )


def _ngram_buckets(texts: DataFrame, buckets: int, passthrough_col: str) -> DataFrame:
    """Return one row per unigram and bigram, with its hash bucket."""
    bigrams_expr = (
        f"inline(arrays_zip(tokens, {_NEXT_TOKENS_EXPR})) AS (token, follower)"
    )
    return (
        texts.selectExpr(passthrough_col, f"{_tokens('text')} AS tokens")
        .selectExpr(passthrough_col, bigrams_expr)
        .selectExpr(
            passthrough_col,
            f"explode(array({_UNIGRAM_HASH_EXPR}, {_BIGRAM_HASH_EXPR})) AS hash",
        )
        .selectExpr(passthrough_col, f"pmod(hash, {buckets}) AS bucket")
    )


def _mean_weight(text: Sql, weights: list[int]) -> Sql:
    """Return the mean bucket weight of a text's n-grams in nats, or null if it has none."""
    weight_lookup = literal_array(weights, "BIGINT")
    ngram_weight_sum = " + ".join(
        f"{weight_lookup}[int(pmod({hash_expr}, {len(weights)}))]"
        for hash_expr in (_UNIGRAM_HASH_EXPR, _BIGRAM_HASH_EXPR)
    )
    token_weights = f"zip_with(tokens, {_NEXT_TOKENS_EXPR}, (token, follower) -> {ngram_weight_sum})"
    total = f"aggregate({token_weights}, 0L, (a, b) -> a + b)"
    mean = f"try_divide({total}, 2L * size(tokens)) / {_WEIGHT_SCALE}"
    return let("tokens", _tokens(text), mean)


def _tokens(text: Sql) -> Sql:
    return f"regexp_extract_all({text}, {_TOKEN_PATTERN}, 0)"


def _count_duplicate_lines(text: Sql) -> Sql:
    non_blank_lines = f"filter({lines(text)}, line -> line RLIKE {WORD_PATTERN})"
    return let("worded", non_blank_lines, "size(worded) - size(array_distinct(worded))")


def _count_repeated_words(word_array: Sql) -> Sql:
    """Count the words covered by windows that occur more than once.

    Sorting makes equal windows adjacent. Most texts skip the sort because their hashes are unique.
    """
    n_windows = f"(size({word_array}) - {WINDOW_WORDS - 1})"
    starts = f"sequence(1, {n_windows})"
    window = f"slice({word_array}, start, {WINDOW_WORDS})"
    hashes = f"slice({_window_hashes(word_array)}, 1, {n_windows})"
    spans = f"transform({starts}, start -> struct(concat_ws(' ', {window}) AS phrase, start))"
    is_repeated = "span.phrase IN (get(spans, i - 1).phrase, get(spans, i + 1).phrase)"
    positions = f"""transform(
        filter(spans, (span, i) -> {is_repeated}),
        span -> sequence(span.start, span.start + {WINDOW_WORDS - 1}))"""
    return f"""CASE
        WHEN {n_windows} < 2 THEN 0
        WHEN size(array_distinct({hashes})) = {n_windows} THEN 0
        ELSE {let("spans", f"sort_array({spans})", f"size(array_distinct(flatten({positions})))")}
    END"""


def _window_hashes(word_array: Sql) -> Sql:
    """Hash the sliding window at each word by merging hashes of 1, 2, 4... words pairwise."""
    hashes = f"transform({word_array}, word -> xxhash64(binary(word)))"
    width = 1
    while step := min(width, WINDOW_WORDS - width):
        next_hashes = f"slice(runs, {step + 1}, size(runs))"
        hashes = let(
            "runs",
            hashes,
            f"zip_with(runs, {next_hashes}, (a, b) -> shiftleft(a, {step}) ^ b)",
        )
        width += step
    return hashes

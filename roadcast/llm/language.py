"""Language identification that combines character-level likelihoods with source metadata.

Each text is first scored with its likelihood under each language (the `vote` column). Grouped sums
of these scores estimate the language distribution of each suffix, domain and host, and the
reliability of each declared language. A text's posterior is then the product of three factors:

- its own likelihood;
- its host's prior, smoothed towards that of its domain, its domain suffix and the whole corpus;
- the likelihood of the language declared in its markup.

For long texts the likelihood dominates and can override the markup; short texts rely on metadata.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from roadcast.functions.sql import Sql, aggregate, compute_once, let
from roadcast.llm.language_model import LanguageModel
from roadcast.llm.rows import join_sparse_lookup, pack_columns, unpack_columns
from roadcast.llm.text import limit_arrow_batch_size
from roadcast.operators.joins import join_lookup
from roadcast.workspace import materialize

MIN_CONFIDENCE = 0.5

# Country-code TLDs by the language they suggest. Evidence from the corpus can override these hints.
SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# The pseudo-count of a parent-level prior, and the odds multiplier for a suffix or markup hint.
_PRIOR_STRENGTH = 5
_HINT_ODDS = 20
# Matches the last two labels of a host, or three for domains such as `example.co.uk`.
_DOMAIN_PATTERN = (
    r"r'(?:^|\.)([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]*)?)\z'"
)
_SUFFIX_PATTERN = r"r'\.([^.]*)\z'"
_ORIGIN_COLUMNS = ["host", "declared"]
_LEVELS = ["suffix", "domain", *_ORIGIN_COLUMNS]


@dataclass(frozen=True)
class MetadataColumns:
    """A table's id columns and the SQL expressions for its host and declared language."""

    ids: Sequence[str] = ("doc_id",)
    host: Sql = "source"
    declared: Sql = "NULL"

    def key(self) -> Sql:
        """Build a join key that is equal for rows that must get the same result."""
        content_hash = (
            f"xxhash64(text, 0, string({self.host}), 0, string({self.declared}))"
        )
        return f"struct(struct({', '.join(self.ids)}) AS ids, {content_hash} AS content) AS key"


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    metadata: MetadataColumns = MetadataColumns(),
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's ids, predicted `language`, `confidence`, `text_language` and `kept` flag.

    `text_language` is predicted from the text alone. A row is `kept` if its predicted language is
    in `wanted` (by default, all model languages) and its posterior reaches `min_confidence`.

    A text that is null, has no letters or matches no known language has null results, does not
    contribute to the priors and is not kept. Rows without a host share one prior, and a missing
    declared language is ignored. Ties are broken by language sort order. Rows are not deduplicated:
    each one contributes to the priors and appears in the output.
    """
    classified_df = _classify_documents(docs, model, metadata, wanted, min_confidence)
    return classified_df.select(
        "key.ids.*", "language", "confidence", "text_language", "kept"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    metadata: MetadataColumns = MetadataColumns(),
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows that `identify_languages` flags as `kept`, unchanged."""
    classified_df = _classify_documents(docs, model, metadata, wanted, min_confidence)
    rejected_keys_df = classified_df.where("NOT kept").select("key").distinct()
    return unpack_columns(
        join_sparse_lookup(
            pack_columns(docs, metadata.key()), rejected_keys_df, "left_anti"
        )
    )


def _classify_documents(
    docs: DataFrame,
    model: LanguageModel,
    metadata: MetadataColumns,
    wanted: Collection[str] | None,
    min_confidence: float,
) -> DataFrame:
    scored_df = docs.select(
        expr(metadata.key()),
        expr(f"lower(coalesce(string({metadata.host}), '')) AS host"),
        expr(f"coalesce(string({metadata.declared}), '') AS declared"),
        model.likelihoods(docs.sparkSession, "text").alias("vote"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        likelihoods_df = materialize(scored_df)
    predictions_df = _with_posterior(likelihoods_df, model.languages).selectExpr(
        "key",
        f"{_most_likely_language('posterior')} AS language",
        "array_max(posterior) AS confidence",
        f"{_most_likely_language('vote')} AS text_language",
    )
    is_wanted = col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    is_kept = is_wanted & (col("confidence") >= min_confidence)
    return predictions_df.withColumn("kept", coalesce(is_kept, lit(False)))


def _with_posterior(likelihoods: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add each text's `posterior` distribution over languages.

    To avoid double counting, each level of the prior excludes the votes of the next narrower level,
    and no level includes the text's own vote.
    """
    sum_exprs = ", ".join(f"coalesce(sum(vote[{i}]), 0)" for i in range(len(languages)))
    totals_expr = f"CAST(array({sum_exprs}) AS ARRAY<DOUBLE>)"
    origins_df = materialize(
        aggregate(likelihoods, _ORIGIN_COLUMNS, f"{totals_expr} AS vote").selectExpr(
            "*",
            f"regexp_extract(host, {_DOMAIN_PATTERN}, 1) AS domain",
            f"regexp_extract(host, {_SUFFIX_PATTERN}, 1) AS suffix",
        )
    )
    [corpus_votes] = aggregate(origins_df, [], totals_expr).first()
    corpus_prior = [
        (count + 1) / (sum(corpus_votes) + len(languages)) for count in corpus_votes
    ]

    totals_df = origins_df.drop("vote")
    for level in _LEVELS:
        totals_df = join_lookup(
            totals_df,
            aggregate(origins_df, [level], f"{totals_expr} AS {level}_votes"),
            level,
        )

    prior = _prior_with_hint(_suffix_language("suffix"))
    for parent_votes, child_votes in [
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "host_votes"),
        ("host_votes", "vote"),
    ]:
        prior = _smoothed_distribution(parent_votes, child_votes, prior)
    declared_distribution = _smoothed_distribution(
        "declared_votes", "vote", _prior_with_hint("declared")
    )
    declared_likelihood = f"zip_with({declared_distribution}, corpus, (a, b) -> if(declared = '', 1, a / b))"
    posterior = _normalize(
        _multiply_elementwise(_multiply_elementwise(prior, declared_likelihood), "vote")
    )
    return (
        join_lookup(likelihoods, totals_df, _ORIGIN_COLUMNS)
        .withColumn("languages", lit(list(languages)).cast("ARRAY<STRING>"))
        .withColumn("corpus", lit(corpus_prior).cast("ARRAY<DOUBLE>"))
        .selectExpr("*", compute_once(posterior=posterior))
    )


def _smoothed_distribution(votes: Sql, excluded_votes: Sql, prior: Sql) -> Sql:
    remaining_votes = (
        f"zip_with({votes}, {excluded_votes}, (a, b) -> greatest(a - b, 0))"
    )
    return _normalize(
        f"zip_with({remaining_votes}, {prior}, (a, b) -> a + {_PRIOR_STRENGTH} * b)"
    )


def _prior_with_hint(hint: Sql) -> Sql:
    """Return the corpus prior, reweighted towards the `hint` language."""
    odds = let(
        "hint", hint, f"transform(languages, name -> if(name = hint, {_HINT_ODDS}, 1))"
    )
    return _normalize(_multiply_elementwise("corpus", odds))


def _suffix_language(suffix: Sql) -> Sql:
    map_entries = [
        f"'{tld}', '{language}'"
        for language, tlds in SUFFIXES.items()
        for tld in tlds.split()
    ]
    return f"try_element_at(map({', '.join(map_entries)}), {suffix})"


def _multiply_elementwise(left: Sql, right: Sql) -> Sql:
    return f"zip_with({left}, {right}, (a, b) -> a * b)"


def _normalize(values: Sql) -> Sql:
    sum_expr = "aggregate(parts, 0D, (a, b) -> a + b)"
    return let(
        "parts",
        values,
        let("whole", sum_expr, "transform(parts, part -> part / whole)"),
    )


def _most_likely_language(probabilities: Sql) -> Sql:
    return f"get(languages, int(array_position({probabilities}, array_max({probabilities}))) - 1)"

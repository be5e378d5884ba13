"""Allow or block pages by URL, using a few site-level rules and a blocklist of any size."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from roadcast.functions.sql import compute_once
from roadcast.llm import urls
from roadcast.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from roadcast.llm.rows import pack_columns, unpack_columns
from roadcast.operators.joins import clear_partitioning
from roadcast.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path as one text, such as `example.com/de/`."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Check each page's `url` against `rules` and the `url` column of `blocklist`.

    Adds `host`, `path`, `rule` (the longest match, or null), `verdict`, `canonical_url` and
    `listed`. A matching rule sets the verdict; otherwise it is `block` if the canonical URL is
    blocklisted and `allow` if not. For rules with the same host and path, `block` takes precedence.

    A Bloom filter of at most `max_blocks` blocks rules out nearly all pages without a shuffle. Only
    possible hits are shuffled for a hash join with the blocklist, which removes false positives.

    A URL that is null or has no `://` gets an empty host and path, never matches the blocklist and
    is allowed. Such URLs in the blocklist are ignored, as are duplicate entries. Each row of
    `pages` produces exactly one output row, including duplicates.
    """
    canonical = compute_once(canonical_url=urls.canonical("url"))
    blocked_urls = materialize(
        blocklist.select("url")
        .selectExpr(canonical)
        .where("canonical_url != ''")
        .distinct()
    )
    url_parts = f"{urls.host('url')} AS host", f"{urls.path('url')} AS path"
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical_url", max_blocks)
    probed = bloom.probe(pack_columns(pages, *url_parts, canonical), "canonical_url")

    lookup = clear_partitioning(
        blocked_urls.selectExpr("canonical_url", "true AS listed")
    ).hint("shuffle_hash")
    annotated = (
        probed.where("possible_hit")
        .join(lookup, "canonical_url", "left")
        .unionByName(probed.where("NOT possible_hit"), allowMissingColumns=True)
        .withColumn("rule", _longest_matching_rule(rules))
    )
    return unpack_columns(
        annotated,
        host="host",
        path="path",
        rule="rule.name",
        verdict="coalesce(rule.verdict, if(listed, 'block', 'allow'))",
        canonical_url="canonical_url",
        listed="coalesce(listed, false)",
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    dotted_host = expr("concat('.', host)")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<name STRING, verdict STRING>"))

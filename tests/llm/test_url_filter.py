"""Test URL parsing, rule matching, and the Bloom filter with its exact join. URLs are synthetic."""

from roadcast.llm import queries, urls
from roadcast.llm.bloom import BlockedBloomFilter
from roadcast.llm.url_filter import Rule, filter_urls
from tests.llm.support import collect_sorted_by_id
from tests.support import make_df, rows


def make_pages_df(spark, page_urls):
    return make_df(spark, "page_id BIGINT, url STRING", enumerate(page_urls))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/de/1?q#f": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://x.example.net/en/1#a/b": (
            "x.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "ftp://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://m.example.com/de/x": (
            "m.example.com",
            "/de/x",
            "example.com/de/",
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages_df(
        spark, [None, "", "example.net/de/", "http://example.net/en/"]
    )
    result_df = filter_urls(
        make_pages_df(spark, expected), blocklist_df, queries.URL_RULES
    )
    assert collect_sorted_by_id(result_df, "host", "path", "rule", "verdict") == list(
        expected.values()
    )


def test_block_rule_takes_precedence_over_allow_rule_for_same_pattern(spark):
    pages_df = make_pages_df(spark, ["http://a.org/"])
    result_df = filter_urls(
        pages_df, pages_df.limit(0), [Rule("allow", "org"), Rule("block", "org")]
    )
    assert collect_sorted_by_id(result_df, "verdict") == ["block"]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User@WWW.Example.org.:80/a//b/./c/../d/?z=1&a=2#top": "example.org/a/b/d?a=2&z=1",
        "https://example.org?utm_source=x&gclid=1&": "example.org/",
        "https://example.org:8080/%7euser/%2f%zz%": "example.org:8080/~user/%2F%zz%",
        "https://example.org/../../Page?utmost=1": "example.org/Page?utmost=1",
        "https:///path": "",
        None: "",
    }
    canonical_df = make_pages_df(spark, expected).selectExpr(
        "page_id", f"{urls.canonical('url')} AS url"
    )
    assert collect_sorted_by_id(canonical_df, "url") == list(expected.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id")
    candidates_df = bloom.probe(spark.range(120_000), "id").where("possible_hit")
    [(true_positives, false_positives)] = rows(
        candidates_df.selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
    )
    assert true_positives == 20_000 and false_positives < 300


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    blocklist_urls = [f"http://www.example.org/{i}/#top" for i in range(0, 3000, 3)] * 2
    page_urls = [f"https://example.org/{i}" for i in [*range(600), *[3] * 300]]
    result_df = filter_urls(
        make_pages_df(spark, page_urls),
        make_pages_df(spark, blocklist_urls),
        max_blocks=1,
    )
    assert (
        collect_sorted_by_id(result_df, "verdict")
        == ["block", "allow", "allow"] * 200 + ["block"] * 300
    )

"""Tests for language identification: held-out accuracy and the effect of each metadata signal."""

import numpy as np
import pytest

from roadcast.llm import markup, queries
from roadcast.llm.language import (
    MetadataColumns,
    identify_languages,
    filter_by_language,
)
from roadcast.llm.language_model import fit_language_model
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TEXT_SCHEMA,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import make_df, collect_records, rows

# All pages and hosts are synthetic.
PAGE_SCHEMA = f"{TEXT_SCHEMA}, host STRING, declared STRING"
LANGUAGE_HINTS = MetadataColumns(host="host", declared="declared")
# This word is equally frequent in every language in the training data.
NEUTRAL_WORD = "xxx"
WORD_BY_LANGUAGE = {"de": "ddd", "en": "eee", "fr": "fff"}


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (f"{NEUTRAL_WORD} {word}", language)
        for language, word in WORD_BY_LANGUAGE.items()
    ]
    return fit_language_model(
        make_df(spark, "text STRING, lang STRING", [*labelled_rows, ("zzz", None)])
    )


def make_unambiguous_pages(
    language: str, host: str, count: int, declared: str | None = None
) -> list[tuple]:
    return [(None, f"{WORD_BY_LANGUAGE[language]} " * 20, host, declared)] * count


def run_language_id(
    spark, model, cases: list[tuple], background_pages: list[tuple], *columns: str
) -> list:
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(doc_id, *case) for doc_id, case in enumerate(cases)] + background_pages,
    )
    result_df = identify_languages(pages_df, model, LANGUAGE_HINTS).where(
        "doc_id IS NOT NULL"
    )
    return collect_sorted_by_id(result_df, *columns)


def test_classifies_held_out_documents_accurately(spark, samples_dir):
    docs_df = queries.read_table(spark, f"{samples_dir}/sf0.01", "documents")
    held_out_df = docs_df.where("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df.drop("lang"), fit_language_model(docs_df.where("doc_id % 2 = 0"))
    )
    accuracy_df = predictions_df.join(held_out_df, "doc_id").selectExpr(
        "avg(int(language <=> lang AND kept))"
    )
    assert rows(accuracy_df)[0][0] > 0.99


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    background_pages = [
        *make_unambiguous_pages("fr", "news.one.com", 30),
        *make_unambiguous_pages("de", "shop.one.com", 10),
        *make_unambiguous_pages("de", "a.two.co.uk", 30),
        *make_unambiguous_pages("en", "three.com", 60),
    ]
    cases = {
        (NEUTRAL_WORD, None, None): "en",
        (NEUTRAL_WORD, "shop.one.com", None): "de",
        (NEUTRAL_WORD, "new.one.com", None): "fr",
        (NEUTRAL_WORD, "b.two.co.uk", None): "de",
        (NEUTRAL_WORD, "unseen.fr", None): "fr",
        (NEUTRAL_WORD, "unseen.org", "de"): "de",
        ("eee " * 20, "news.one.com", "fr"): "en",
    }
    assert run_language_id(
        spark, model, list(cases), background_pages, "language"
    ) == list(cases.values())


def test_overrides_unreliable_declared_language(spark, model):
    background_pages = [
        *make_unambiguous_pages("de", "a.com", 50, declared="en"),
        *make_unambiguous_pages("en", "b.com", 50),
    ]
    assert run_language_id(
        spark, model, [(NEUTRAL_WORD, "c.org", "en")], background_pages, "language"
    ) == ["de"]


def test_confidence_matches_hand_computed_posterior(spark, model):
    background_pages = [
        *make_unambiguous_pages("de", "a.site.com", 3, declared="de"),
        *make_unambiguous_pages("en", "b.site.com", 2),
        *make_unambiguous_pages("fr", "other.com", 4, declared="de"),
    ]

    def normalize(values):
        return np.divide(values, np.sum(values))

    corpus_prior = normalize(np.array([3, 2, 4]) + 1 / 3 + 1)
    prior = corpus_prior
    for language_counts in ([0, 0, 4], [0, 2, 0], [3, 0, 0]):
        prior = normalize(language_counts + 5 * prior)
    posterior = normalize(
        prior
        * normalize([3, 0, 4] + 5 * normalize(corpus_prior * [20, 1, 1]))
        / corpus_prior
    )
    actual = run_language_id(
        spark,
        model,
        [(NEUTRAL_WORD, "a.site.com", "de")],
        background_pages,
        "confidence",
    )
    assert actual == pytest.approx([posterior.max()])


def test_rejects_unknown_languages_and_low_confidence_ties(spark, model):
    cases = [
        (text, None, None)
        for text in (None, "", "12 + 34", "zzz", "привет мир", NEUTRAL_WORD)
    ]
    actual = run_language_id(spark, model, cases, [], "language", "confidence", "kept")
    assert actual == [*[(None, None, False)] * 5, ("de", pytest.approx(1 / 3), False)]


def test_filter_keeps_only_requested_languages(spark, model):
    input_rows = [
        (1, "ddd ddd", None, None),
        (1, "eee eee", None, "a"),
        *[(None, "fff", "x", "a")] * 2,
    ]
    filtered_df = filter_by_language(
        make_df(spark, DOCUMENT_SCHEMA, input_rows), model, wanted={"en", "fr"}
    )
    assert rows(filtered_df) == input_rows[1:]


def test_language_is_null_without_training_labels(spark):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [(1, generate_text(1), None, "a")])
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert rows(result_df) == [(1, None, None, None, False)]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    expected = {
        '<html class="a" LANG="de-AT"><p>Eins<br>zwei</p>': ("Eins zwei", "de"),
        "<html xml:lang='fr'><script>a = '</p>'</script>un &amp; <!-- <b> -->2 < 3": (
            "un 2 < 3",
            "fr",
        ),
        '<html lang=""><meta content="es" http-equiv="Content-Language">uno': (
            "uno",
            "es",
        ),
        '<html><p lang="it">one<style>never closed': ("one", None),
    }
    pages_df = make_df(
        spark, "page_id INT, html STRING", enumerate(expected)
    ).selectExpr(
        "page_id",
        f"trim(regexp_replace({markup.visible_text('html')}, ' +', ' ')) AS text",
        f"{markup.declared_language('html')} AS declared",
    )
    assert collect_sorted_by_id(pages_df, "text", "declared") == list(expected.values())


def test_query_covers_all_pages_and_documents(spark, corpus_dir, corpus):
    records = collect_records(queries.languages(spark, corpus_dir))
    url_languages = corpus.sql(
        "SELECT page_id, regexp_extract(url, '/(..)/', 1) FROM pages"
    ).fetchall()
    page_languages = {
        row["page_id"]: row["language"] for row in records if row["doc_id"] is None
    }
    assert len(page_languages) == len(url_languages) and len(
        page_languages.items() & url_languages
    ) >= 0.95 * len(url_languages)
    assert len(records) == len(url_languages) + len(
        corpus.table("documents").fetchall()
    )

"""Tests for line deduplication against hand-computed results and a SQL reference."""

from roadcast.llm import queries, queries_sql
from roadcast.llm.line_dedup import drop_shared_lines
from tests.llm.support import TEXT_SCHEMA, collect_sorted_by_id, make_documents_df
from tests.support import assert_rows_equal, make_df, rows

FOOTER = "Subscribe to our newsletter"


def test_keeps_shared_line_only_in_last_document(spark):
    two_doc_line = "A line that two documents hold"
    texts = [
        f"{FOOTER}\nfirst\n\n{two_doc_line}\n{two_doc_line}\n{FOOTER}",
        f" \t{FOOTER.upper()}\x0b\x0c\r",
        f"{two_doc_line}\n{FOOTER}\n{FOOTER}\n",
        None,
        "",
    ]
    deduped_df = drop_shared_lines(make_documents_df(spark, texts))
    assert collect_sorted_by_id(deduped_df, "text", "n_lines", "n_dropped") == [
        (f"first\n\n{two_doc_line}\n{two_doc_line}", 6, 2),
        ("", 1, 1),
        (texts[2], 4, 0),
        ("", 1, 0),
        ("", 1, 0),
    ]


def test_measures_length_in_code_points_and_ignores_only_ascii_case(spark):
    short_line = "\U0001f600" * 19
    min_length_line = "\U0001f600" * 20
    texts = [
        f"{short_line}\n{min_length_line}\n{accented_char * 20}"
        for accented_char in "éÉé"
    ]
    assert collect_sorted_by_id(
        drop_shared_lines(make_documents_df(spark, texts)), "n_dropped"
    ) == [1, 1, 0]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    two_doc_rows = [(1, FOOTER), (1, FOOTER), (2, FOOTER)]
    unchanged_df = drop_shared_lines(make_df(spark, TEXT_SCHEMA, two_doc_rows)).select(
        "doc_id", "text"
    )
    assert rows(unchanged_df) == two_doc_rows
    deduped_df = drop_shared_lines(
        make_df(spark, TEXT_SCHEMA, [*two_doc_rows, (None, FOOTER)])
    )
    assert rows(deduped_df) == [
        (1, "", 1, 1),
        (1, "", 1, 1),
        (2, FOOTER, 1, 0),
        (None, "", 1, 1),
    ]


def test_deduplicates_document_with_many_lines(spark):
    texts = ["\n".join([FOOTER, "own"] * 50_000), FOOTER, FOOTER]
    first_row, *_ = collect_sorted_by_id(
        drop_shared_lines(make_documents_df(spark, texts)), "text", "n_dropped"
    )
    assert first_row == ("\n".join(["own"] * 50_000), 50_000)


def test_query_matches_sql_reference(spark, corpus_dir, corpus):
    deduped_df = queries.shared_lines_dropped(spark, corpus_dir)
    assert_rows_equal(deduped_df, corpus.sql(queries_sql.SHARED_LINES_DROPPED))

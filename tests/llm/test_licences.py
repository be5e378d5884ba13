"""Tests for licence detection, which ignores formatting but requires matching wording."""

import textwrap

from roadcast.llm import licence_catalogue as catalogue
from roadcast.llm import queries
from roadcast.llm.licences import scan_licences
from tests.llm.support import collect_sorted_by_id, make_documents_df
from tests.support import make_df, rows


def scanned(spark, texts, catalogue_df=None):
    result_df = scan_licences(
        make_documents_df(spark, texts),
        catalogue_df or catalogue.common_licences(spark),
    )
    return collect_sorted_by_id(result_df, "licence", "licences")


def test_matches_full_text_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    texts = [
        *(textwrap.fill(catalogue.MIT, width) for width in range(20, 90, 3)),
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2021 A. Person\r\n{catalogue.MIT.upper()}",
        textwrap.indent(f"© Example Ltd\n{catalogue.MIT}", " * ").replace('"', "”"),
        catalogue.MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
    ]
    assert scanned(spark, texts) == [("MIT", ["MIT"])] * len(texts)


def test_ignores_list_markers_rights_notices_and_equivalent_words(spark):
    bulleted_text = (
        catalogue.BSD_3_CLAUSE.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "iii.")
    )
    texts = [
        f"Copyright <year> <owner>\nAll rights reserved.\n{bulleted_text.replace('HOLDER', 'OWNER')}",
        catalogue.BSD_2_CLAUSE,
        textwrap.indent(catalogue.APACHE_HEADER.replace("http", "https"), "# "),
    ]
    actual = [licence for licence, _ in scanned(spark, texts)]
    assert actual == ["BSD-3-Clause", "BSD-2-Clause", "Apache-2.0"]


def test_modified_or_unrelated_text_does_not_match(spark):
    texts = [
        catalogue.MIT.replace("is hereby granted", "is not granted"),
        catalogue.MIT + "The Software shall be used for good.",
        "This was never released under the MIT License.",
        "Copyright 2020 Example Ltd",
        "...",
        "",
        None,
    ]
    assert scanned(spark, texts) == [(None, [])] * len(texts)


def test_finds_notices_as_lines_and_sentences(spark):
    texts = [
        "Title\n// licenced under cc by-nc 4.0\nBody\nReleased under the MIT License.\n"
        * 2,
        "Welcome! Licensed under the Apache License, Version 2.0. Enjoy it.",
        "Body\n© 2020 Example Ltd. All rights reserved.",
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use',
        "// SPDX-License-Identifier: MPL-2.0\nint main;",
    ]
    assert scanned(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["Apache-2.0"]),
        (None, [catalogue.ALL_RIGHTS_RESERVED]),
        (None, ["Apache-2.0"]),
        (None, ["MPL-2.0"]),
    ]


def test_handles_duplicate_and_blank_catalogue_entries(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "DO AS\nYOU LIKE"),
        ("C", "--"),
        ("D", None),
    ]
    catalogue_df = make_df(
        spark, "licence STRING, text STRING", [*entries, *entries, (None, "Other")]
    )
    assert scanned(spark, ["do as you like", "", "Other"], catalogue_df) == [
        ("A", ["A", "B"]),
        (None, []),
        (None, []),
    ]


def test_reads_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nwhilst it lasts.")
    catalogue_df = catalogue.read_licence_folder(spark, str(tmp_path))
    assert scanned(spark, ["Use it while it lasts"], catalogue_df) == [
        ("Own-1.0", ["Own-1.0"])
    ]


def test_finds_all_notices_in_sample_corpus(spark, corpus_dir, corpus):
    result_df = (
        queries.licences_found(spark, corpus_dir)
        .where("size(licences) > 0")
        .select("doc_id")
    )
    expected = corpus.sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    )
    assert rows(result_df) == rows(expected) != []

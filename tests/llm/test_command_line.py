"""Tests for running corpus queries from the command line."""

from roadcast.llm.__main__ import main
from tests.support import rows


def test_url_verdicts_reads_blocklist_from_table(spark, corpus_dir, tmp_path):
    main(
        [
            "url-verdicts",
            corpus_dir,
            f"{tmp_path}/out",
            "--listed",
            f"{corpus_dir}/pages.parquet",
        ]
    )
    no_rule_df = spark.read.parquet(f"{tmp_path}/out").where("rule IS NULL")
    assert rows(no_rule_df.select("verdict").distinct()) == [("block",)]


def test_token_counts_uses_given_vocabulary(spark, corpus_dir, tmp_path):
    (tmp_path / "pieces.txt").write_text("on\n##e\n")
    main(
        [
            "token-counts",
            corpus_dir,
            f"{tmp_path}/out",
            "--vocabulary",
            f"{tmp_path}/pieces.txt",
        ]
    )
    in_vocabulary_df = spark.read.parquet(f"{tmp_path}/out").where(
        "n_words > 0 AND n_unknown = 0"
    )
    assert rows(in_vocabulary_df.drop("doc_id")) == [(1, 2, 0)]

"""Run the corpus operators with production settings on a directory of Parquet tables.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source` and any others |
| `labels` | `doc_id`, `quality` and `toxic` (0 or 1), for some documents |
| `benchmark` | `item_id`, `text` |
| `pages` | `page_id`, `url`, `html` |
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from roadcast.functions.sql import aggregate
from roadcast.llm import markup, urls
from roadcast.llm.decontamination import find_contamination
from roadcast.llm.language import MetadataColumns, identify_languages
from roadcast.llm.language_model import fit_language_model
from roadcast.llm.licence_catalogue import common_licences
from roadcast.llm.licences import scan_licences
from roadcast.llm.line_dedup import drop_shared_lines
from roadcast.llm.mixing import assign_round_robin_weights, plan_mix, repeat_rows
from roadcast.llm.quality import score_quality
from roadcast.llm.rows import broadcast_if_small
from roadcast.llm.sharding import assign_shards
from roadcast.llm.simhash import near_duplicate_groups
from roadcast.llm.token_counts import count_tokens
from roadcast.llm.url_filter import Rule, filter_urls
from roadcast.llm.vocabulary import read_pieces
from roadcast.workspace import materialize

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, using those labelled high-quality and non-toxic as the trusted set."""
    docs = _read_texts(spark, data_dir)
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    return score_quality(
        docs, docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str, listed: DataFrame) -> DataFrame:
    """Check each page's `url` against `URL_RULES` and the blocklist `listed`."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, listed, URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    return drop_shared_lines(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def licences_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licences in each document, as a full-text match or an embedded notice."""
    return scan_licences(_read_texts(spark, data_dir), common_licences(spark)).drop(
        "text"
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    Shards are balanced by bytes, so the assignment after adding a shard cannot be predicted and
    `grown_shard` is null.
    """
    docs = _read_texts(spark, data_dir).selectExpr(
        "*", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "size", "source_size", "target"]
    sampling_plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).select(*columns, "copies")
    plan_with_ids = materialize(
        sampling_plan.withColumn("serial", monotonically_increasing_id())
    )
    sampled_word_counts = aggregate(
        repeat_rows(plan_with_ids), ["serial"], "sum(size) AS taken"
    )
    return plan_with_ids.join(sampled_word_counts, "serial", "left").selectExpr(
        *columns, "coalesce(taken, 0) AS taken"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count subword tokens per document, using the vocabulary in `$TOKENIZER_DIR` by default."""
    pieces = read_pieces(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return count_tokens(_read_texts(spark, data_dir), pieces).drop("text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document; each row has a `page_id` or a `doc_id`.

    Document labels are used only to train the text model. A page's markup and host provide extra
    signals, and a document's source is used in place of a host.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").selectExpr(
        "page_id",
        f"{markup.visible_text('html')} AS text",
        f"{urls.site('url')} AS source",
        f"{markup.declared_language('html')} AS declared",
    )
    texts = docs.select("doc_id", "text", "source").unionByName(
        pages, allowMissingColumns=True
    )
    metadata_columns = MetadataColumns(ids=("doc_id", "page_id"), declared="declared")
    return identify_languages(texts, fit_language_model(docs), metadata_columns)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

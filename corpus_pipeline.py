"""Pipeline that turns raw documents into training shards.

    python corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <new folder>

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input directory and `docs` is the
full output of the previous stage. All stages except the last preserve their input columns. Empty
input produces empty output, and stages read only `doc_id`, `text`, `lang` and `source`.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadcast.llm.decontamination import drop_contaminated
from roadcast.llm.language import filter_by_language
from roadcast.llm.language_model import fit_language_model
from roadcast.llm.mixing import assign_round_robin_weights, mix_sources
from roadcast.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table
from roadcast.llm.sharding import assign_shards, write_shards
from roadcast.llm.simhash import drop_near_duplicates
from roadcast.workspace import new_shared_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that appears in `lang`. Drop text that is null or has no letters.

    The labels are only used to train the language model. If there are none, all documents are kept.
    """
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, by weight. Copies keep their `doc_id`."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size` and a unique (`shard`, `slot`) pair to every row, including upsampled copies."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents` and return the sharded rows.

    Each stage's output is written to shared storage and read back, so losing an executor only
    requires recomputing its tasks for the current stage.
    """
    return _apply_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    mixed_docs = _apply_stages(spark, STAGES[:-1], args.data_dir)
    write_shards(shard(spark, mixed_docs, args.data_dir), args.output)


def _apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    staging_dir = new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}.parquet")
        docs = read_table(spark, staging_dir, name)
    return docs


if __name__ == "__main__":
    main()

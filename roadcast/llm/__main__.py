"""Run one of the corpus `queries` over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadcast.llm import queries

_QUERIES = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.shared_lines_dropped,
    queries.near_duplicates,
    queries.licences_found,
    queries.shard_places,
    queries.source_mix,
    queries.token_counts,
    queries.languages,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query."""
    parser = argparse.ArgumentParser("python -m roadcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of tables")
        subparser.add_argument("output", help="a new folder for the result")
        if query is queries.url_verdicts:
            subparser.add_argument(
                "--listed", required=True, help="a table of blocked `url`s"
            )
        if query is queries.token_counts:
            subparser.add_argument("--vocabulary", help="a tokenizer's vocabulary file")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    options = vars(build_parser().parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    if "listed" in options:
        options["listed"] = spark.read.parquet(options["listed"])
    query(spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()

"""Command-line entry point: `python -m roadcast <command> --help`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from roadcast import commands


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand for each public function in `commands`, with options from its signature."""
    parser = argparse.ArgumentParser("roadcast", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in inspect.getmembers(commands, inspect.isfunction):
        if function.__module__ != commands.__name__ or name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function, output=None)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **_option(parameter)
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the result; else a preview"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    spark = SparkSession.builder.appName(f"roadcast {function.__name__}").getOrCreate()
    result = function(spark, **options)
    if output is not None:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=False)


def _option(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    base_kwargs = {"required": True} if required else {"default": parameter.default}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in (datetime, datetime | None):
        return {**base_kwargs, "type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    if get_origin(annotation) is tuple:
        return {**base_kwargs, "nargs": "+"}
    if get_origin(annotation) is Literal:
        return {**base_kwargs, "choices": get_args(annotation)}
    return {**base_kwargs, "type": annotation}


if __name__ == "__main__":
    main()

"""CLI with one subcommand per job and built-in query, exposing function parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from triptych import jobs
from triptych.plans.registry import BUILTIN_QUERIES, public_functions
from triptych.session import build_session
from triptych.sources.versions import publish

_OPTION_TYPES = {
    hint: option_type
    for option_type in (str, int, float)
    for hint in (option_type, option_type | None)
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    _run_command(_build_parser(), argv, spark)


def run_query(
    program: str,
    queries: Mapping[str, Callable],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Build a standalone CLI for ``queries`` and run the query named in ``argv``."""
    parser = argparse.ArgumentParser(prog=program)
    _add_queries(parser, queries)
    _run_command(parser, argv, spark)


def _run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    result_df = function(spark or build_session(), **options)
    if result_df is not None:
        (publish(result_df, save_to) if save_to else result_df).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="triptych", description="Spark jobs for films, posts and embeddings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_commands(subparsers, public_functions(jobs))
    _add_queries(
        subparsers.add_parser(
            "query", help="Run a ready-made query on a folder of Parquet tables."
        ),
        BUILTIN_QUERIES,
    )
    return parser


def _add_queries(
    parser: argparse.ArgumentParser, queries: Mapping[str, Callable]
) -> None:
    for command_parser in _add_commands(
        parser.add_subparsers(required=True, metavar="name"), queries
    ):
        command_parser.add_argument(
            "--save-to", help="folder in which to publish the whole result"
        )


def _add_commands(
    subparsers, functions: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    command_parsers = []
    for name, function in functions.items():
        summary = inspect.getdoc(function).splitlines()[0]
        command_parser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        command_parser.set_defaults(function=function)
        hints = typing.get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            flag = "--" + parameter.name.replace("_", "-")
            hint = hints[parameter.name]
            if hint is bool:
                command_parser.add_argument(flag, action="store_true")
            elif hint == Sequence[int]:
                command_parser.add_argument(
                    flag,
                    type=int,
                    nargs="+",
                    default=parameter.default,
                    help="default: %(default)r",
                )
            elif option_type := _OPTION_TYPES.get(hint):
                if parameter.default is parameter.empty:
                    command_parser.add_argument(flag, type=option_type, required=True)
                else:
                    command_parser.add_argument(
                        flag,
                        type=option_type,
                        default=parameter.default,
                        help="default: %(default)r",
                    )
        command_parsers.append(command_parser)
    return command_parsers

"""Command-line interface. Each command's arguments are derived from its function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyfit.catalog import Command, all_commands, all_queries
from tallyfit.session import build_session
from tallyfit.sources.files import require_paths_absent


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query on a directory of Parquet tables."""
    return all_queries()[name](spark, data_dir)


def _summary(function: Command) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    options = {
        "type": value_type,
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
        return
    if value_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **options
    )


def build_parser(
    program: str, commands: Mapping[str, Command]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``list-queries`` if :func:`run_query` is included."""
    parser = argparse.ArgumentParser(
        prog=program, description=f"Run a {program} job on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    if run_query in commands.values():
        subcommands.add_parser(
            "list-queries", help="List the queries and what they do."
        ).set_defaults(job=None)
    for name, job in commands.items():
        summary = _summary(job)
        subparser = subcommands.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the whole result to this new Parquet folder, not a preview",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many local threads"
        )
        subparser.add_argument("--memory", help="the heap of a local run, such as 8g")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command or query specified by ``argv``."""
    dispatch(build_parser("tallyfit", {"run_query": run_query, **all_commands()}), argv)


def dispatch(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Parse ``argv`` with a parser from :func:`build_parser` and run the selected command."""
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    if job is None:
        for name, function in all_queries().items():
            print(f"{name:28}{_summary(function)}")
        return
    if job is run_query and arguments["name"] not in all_queries():
        parser.error(f"there is no query {arguments['name']!r}; see list-queries")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    try:
        _run_job(job, **arguments)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tallyfit: {error}") from error


def _run_job(
    job: Command,
    result: str | None,
    local_cores: int | None,
    memory: str | None,
    **job_kwargs,
) -> None:
    spark = SparkSession.getActiveSession() or build_session(
        local_cores=local_cores, memory=memory
    )
    require_paths_absent(spark, result)
    result_df = job(spark, **job_kwargs)
    if result is None:
        result_df.show(truncate=80)
    else:
        result_df.write.parquet(result)

"""Command-line interface. Each job is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    bars,
    books,
    events,
    futures,
    ingest,
    learning,
    logs,
    storage,
    subscriptions,
    tickers,
    trades,
    users,
)
from tickloom.session import build_session
from tickloom.sources.json_records import write_json_records
from tickloom.sources.table import overwrite_table

JOB_MODULES = (
    ingest,
    events,
    logs,
    trades,
    bars,
    tickers,
    books,
    futures,
    subscriptions,
    users,
    storage,
    learning,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in ``modules``."""
    parser = argparse.ArgumentParser(prog="tickloom", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "output_dir":
                subparser.add_argument(
                    "--output", dest="output_dir", help="folder to write to"
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_options(parameter),
                )
        subparser.add_argument(
            "--save", metavar="DIR", help="also store the result as a table here"
        )
        subparser.add_argument(
            "--save-as", choices=("parquet", "json"), default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(modules).parse_args(argv))
    job, save_dir, save_format, rows_to_show = map(
        args.pop, ("job", "save", "save_as", "show")
    )
    result = job(SparkSession.getActiveSession() or build_session(), **args)
    if save_dir:
        is_json = save_format == "json"
        result = (
            write_json_records(result, save_dir).read()
            if is_json
            else overwrite_table(result, save_dir)
        )
    if rows_to_show:
        result.show(rows_to_show, truncate=False)


def _argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return options | {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return options | {"type": get_args(param_type)[0], "nargs": "+"}
    if get_origin(param_type) is Mapping:
        return options | {"type": json.loads, "metavar": "JSON"}
    return options | {"type": iso_time if param_type is datetime else param_type}


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or the literal ``now``.

    A timestamp without an offset is returned as a naive datetime and is meant to be read as UTC.
    """
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)

"""Command-line interface with one subcommand per job. Options are generated from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from acreline.plans import (
    batching,
    catalog,
    collecting,
    configuration,
    consolidating,
    entities,
    estimates,
    geography,
    maintenance,
    publishing,
    quality,
    register,
    runs,
    scheduling,
    transforming,
)
from acreline.session import build_session
from acreline.streaming import jobs as streams

_MODULES = [
    runs,
    catalog,
    scheduling,
    collecting,
    configuration,
    batching,
    transforming,
    publishing,
    register,
    consolidating,
    quality,
    entities,
    geography,
    maintenance,
    estimates,
    streams,
]
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _runtime_defaults() -> dict[str, Any]:
    """Return the CLI overrides for job defaults: the current UTC date and time, and strict mode."""
    now = datetime.now(UTC)
    return {"run_date": now.date(), "as_of": now, "strict": True}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = _runtime_defaults().get(parameter.name, parameter.default)
    arg_type = next(
        (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
        parameter.annotation,
    )
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, type=_PARSERS.get(arg_type, arg_type))
    elif arg_type is bool:
        parser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    elif get_origin(parameter.annotation) is Sequence:
        parser.add_argument(flag, default=default, nargs="+")
    else:
        parser.add_argument(
            flag,
            default=default,
            type=_PARSERS.get(arg_type, arg_type),
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "acreline", description="Collect, validate, assemble and publish land datasets."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save its result or show the first rows."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("acreline").setLevel(logging.INFO)
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    output_path = arguments.pop("save")
    result_df = job(build_session(), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()

"""Command-line interface: ``python -m winback <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date
from types import UnionType

from pyspark.errors import AnalysisException

from winback.jobs import JOBS
from winback.models.predictor import ModelsMissingError
from winback.reporting import logger
from winback.runtime import build_session
from winback.sources.csv_files import ExtractError

# Errors caused by an invalid path or option. These are logged without a stack trace.
_USER_ERRORS = (
    AnalysisException,
    ExtractError,
    FileExistsError,
    ModelsMissingError,
    ValueError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="winback", description="Customer retention analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--save", help="a new folder to write the whole result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is inspect.Parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, save_path, num_rows = map(
        options.pop, ("job", "data_dir", "save", "show")
    )
    logging.basicConfig(format="%(message)s\n")
    logger.setLevel(logging.INFO)
    try:
        result = JOBS[job_name](build_session(), data_dir, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(num_rows, truncate=60)
    except _USER_ERRORS as error:
        logger.error("%s failed: %s", job_name, error)
        return 1
    return 0


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_type = parameter.annotation
    if isinstance(option_type, UnionType):
        option_type, _ = typing.get_args(option_type)
    is_sequence = typing.get_origin(option_type) is Sequence
    if is_sequence:
        [option_type] = typing.get_args(option_type)
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type={date: _parse_date, int: int, float: float}.get(option_type, str),
        nargs="+" if is_sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2024-07-31"
        ) from error

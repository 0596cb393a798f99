"""Command-line interface: ``python -m railtide <job> <data folder> [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from railtide.models.selection import Selection
from railtide.periods import DayRange
from railtide.plans.catalog import JOBS
from railtide.session import start_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="railtide",
        description="Rail timetables, live boards and delay prediction.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and save or print its result."""
    options = vars(args).copy()
    job_name, data_dir, output_dir, n_rows = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    result = JOBS[job_name](spark, data_dir, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(n_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job in its own SparkSession."""
    args = build_parser().parse_args(argv)
    with start_session(f"railtide {args.job}") as spark:
        run(spark, args)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    allowed_types = (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )
    base_type = typing.get_origin(allowed_types[0]) or allowed_types[0]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": argparse.SUPPRESS, "help": f"default: {parameter.default}"}

    if base_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif base_type is Sequence:
        kwargs["nargs"] = "*"
    elif base_type is tuple:
        kwargs |= {"nargs": 2, "type": int, "metavar": ("LOW", "HIGH")}
    elif base_type is Mapping:
        kwargs |= {"type": _parse_mapping, "metavar": "KEY=VALUE,..."}
    elif base_type is Selection:
        kwargs |= {
            "type": _parse_selection,
            "metavar": "START:END",
            "help": "the saved days to use",
        }
    else:
        converter = base_type if base_type in (int, float) else str
        kwargs["type"] = (
            _make_optional_parser(converter)
            if types.NoneType in allowed_types
            else converter
        )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _parse_selection(text: str) -> Selection:
    return Selection(DayRange.of(*text.split(":", 1)))


def _parse_mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _make_optional_parser(
    converter: Callable[[str], object],
) -> Callable[[str], object]:
    """Wrap a converter to parse an empty string as ``None``, which lets users disable a default filter."""

    def parse_optional(text: str) -> object:
        return converter(text) if text else None

    return parse_optional

"""Command-line interface to run the batch pipeline, a report or a stream, or to profile a file."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright import plans, streaming
from tablewright.errors import TablewrightError
from tablewright.filesystem import join_path
from tablewright.operators import profile
from tablewright.operators.columns import numeric_columns
from tablewright.plans.batch import run_all_jobs
from tablewright.session import build_session
from tablewright.sources.csv_files import read_csv
from tablewright.sources.feeds import RECORD_KEY_COLUMNS
from tablewright.sources.outputs import Output
from tablewright.sources.parquet import read_parquet
from tablewright.sources.workbooks import read_excel
from tablewright.streaming.runner import Pace

MAX_DISPLAY_ROWS = 50


def discover_jobs(package: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's public functions that have a ``data_dir`` parameter, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_public = inspect.isfunction(member) and not name.startswith("_")
            if (
                is_public
                and member.__module__ == module.name
                and _has_parameter(member, "data_dir")
            ):
                jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        args.handle(build_session(args.master), args)
    except (TablewrightError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the reports and streams")

    run_parser = subparsers.add_parser(
        "run", help="take the four inputs to five written outputs"
    )
    run_parser.add_argument(
        "--start-over", action="store_true", help="do not resume a stopped run"
    )
    run_parser.set_defaults(handle=_run)

    report_parser = subparsers.add_parser(
        "report", help="show one report, and save it under --output"
    )
    report_parser.add_argument("name", choices=discover_jobs(plans), metavar="NAME")
    report_parser.set_defaults(handle=_report)

    stream_parser = subparsers.add_parser(
        "stream", help="bring one streaming job's table up to date"
    )
    stream_parser.add_argument("name", choices=discover_jobs(streaming), metavar="NAME")
    stream_parser.add_argument(
        "--interval", help="keep polling, for example every '1 minute'"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="how much input a batch reads"
    )
    stream_parser.add_argument(
        "--no-compact", action="store_true", help="leave merging to readers"
    )
    stream_parser.set_defaults(handle=_stream)

    for subparser in (run_parser, report_parser, stream_parser):
        subparser.add_argument("--data", required=True, help="the folder of inputs")
        subparser.add_argument(
            "--output",
            required=subparser is not report_parser,
            help="the output folder",
        )

    inspect_parser = subparsers.add_parser(
        "inspect", help="profile a file or a folder of files"
    )
    inspect_parser.add_argument("format", choices=("csv", "parquet", "xlsx"))
    inspect_parser.add_argument("path")
    inspect_parser.add_argument(
        "--sheet", default="results", help="the sheet to read from workbooks"
    )
    inspect_parser.set_defaults(handle=_inspect)
    return parser


def _list_jobs() -> None:
    for command, package in (("report", plans), ("stream", streaming)):
        for name, job in discover_jobs(package).items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(run_all_jobs(spark, args.data, args.output, resume=not args.start_over))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs(plans)[args.name]
    report_df = job(
        spark, args.data, *([args.output] if _has_parameter(job, "output_dir") else [])
    )
    if args.output:
        output = Output(spark, join_path(args.output, "reports", args.name))
        output.replace(report_df)
        report_df = output.read_parquet()
    _show(report_df)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs(streaming)[args.name]
    job(
        spark,
        args.data,
        args.output,
        Pace(args.batch_bytes, args.interval, not args.no_compact),
    )
    print(f"{args.name} has caught up in {args.output}")


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.format == "xlsx":
        df = read_excel(spark, args.path, args.sheet).drop(*RECORD_KEY_COLUMNS)
    else:
        df = {"csv": read_csv, "parquet": read_parquet}[args.format](spark, args.path)
    profile.info(df).show(len(df.columns), truncate=False)
    if numeric_columns(df):
        profile.describe(df).show(len(df.columns), truncate=False)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters

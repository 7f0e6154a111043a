"""Command-line interface for running a job with the given input paths and output directory."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.models.learners import STANDARD_LEARNERS, THOROUGH_LEARNERS
from shelfcast.plans.registry import get_all_jobs, get_jobs_by_area
from shelfcast.runtime import build_session
from shelfcast.sources import files
from shelfcast.sources.readers import read_csv
from shelfcast.sources.schemas import READABLE_TABLE_SCHEMAS
from shelfcast.sources.sinks import REPORTS_DIR, JobOutput

LEARNER_PRESETS = {"standard": STANDARD_LEARNERS, "thorough": THOROUGH_LEARNERS}
MAX_DISPLAY_ROWS = 25


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Order prediction and stock planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(get_all_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the result, files and reports go",
    )
    run_parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="a folder that holds the input tables under their names",
    )
    for table in READABLE_TABLE_SCHEMAS:
        run_parser.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="PATH",
            help="one input, in place of --data",
        )
    run_parser.add_argument(
        "--models",
        metavar="FOLDER",
        help="the output folder of the job that stored the models",
    )
    run_parser.add_argument(
        "--learners",
        choices=LEARNER_PRESETS,
        help="how much to spend on fitting, if not the job's default",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def list_jobs() -> None:
    for area, jobs in get_jobs_by_area().items():
        print(area)
        for name, job in jobs.items():
            print(f"  {name:<33}{inspect.getdoc(job).splitlines()[0]}")


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job, write its output to the ``result`` table, and show the result and any reports."""
    job = get_all_jobs()[args.job]
    cli_kwargs = {
        "output_dir": args.output,
        "model_dir": args.models,
        "learners": LEARNER_PRESETS.get(args.learners),
    }
    job_kwargs = {
        name: value
        for name, value in cli_kwargs.items()
        if value and name in inspect.signature(job).parameters
    }
    output = JobOutput(spark, args.job, args.output)
    output.table(
        "result", job(spark, args.data or _table_paths(args), **job_kwargs)
    ).show(MAX_DISPLAY_ROWS)
    for report in files.matching(spark, output.path(REPORTS_DIR), "*"):
        if latest_path := files.get_latest_version_path(spark, report):
            print(latest_path)
            read_csv(spark, latest_path).show(MAX_DISPLAY_ROWS)


def _table_paths(args: argparse.Namespace) -> dict[str, str]:
    return {
        table: getattr(args, table)
        for table in READABLE_TABLE_SCHEMAS
        if getattr(args, table)
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        list_jobs()
        return 0
    if bool(args.data) == bool(_table_paths(args)):
        parser.error("give either --data or the path of each input")
    try:
        run_job(build_session(args.master), args)
    except ShelfcastError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    return 0

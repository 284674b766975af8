"""Command-line interface for listing, describing and running jobs."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from signalmill import streaming
from signalmill.plans import (
    ads,
    bidding,
    credit,
    lookalike,
    recommend,
    scores,
    targeting,
    text,
)
from signalmill.session import build_session
from signalmill.sources.workspace import Workspace

DOMAINS = (
    ads,
    bidding,
    lookalike,
    credit,
    targeting,
    scores,
    text,
    recommend,
    streaming,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(domain, name) for domain in DOMAINS for name in domain.__all__
}


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and the input and output directories."""
    return {
        name: p
        for name, p in list(inspect.signature(job).parameters.items())[2:]
        if name != "output_dir"
    }


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job arguments: ISO dates, Python literals, or plain strings as a fallback."""
    job_params = _get_job_parameters(job)
    settings = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in job_params:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(job_params) or 'none'}"
            )
        if isinstance(job_params[name].default, date):
            settings[name] = date.fromisoformat(value)
            continue
        try:
            settings[name] = ast.literal_eval(value)
        except (SyntaxError, ValueError):
            settings[name] = value
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signalmill", description="Feature, model and evaluation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its settings"
    )
    run_parser = subparsers.add_parser("run", help="run one job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="the folder with the job's tables or delivered files",
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="the folder for its outputs; give it again to resume",
    )
    run_parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="a new folder in which to keep the returned table as well",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit provides it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for domain in DOMAINS:
            print(f"\n{inspect.getdoc(domain).splitlines()[0]}")
            for name in domain.__all__:
                print(f"  {name}: {inspect.getdoc(JOBS[name]).splitlines()[0]}")
        return
    job = JOBS[args.job]
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *[f"--set {n}={p.default}" for n, p in _get_job_parameters(job).items()],
            sep="\n",
        )
        return
    try:
        settings = parse_settings(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("signalmill").setLevel(logging.INFO)
    spark = build_session(f"signalmill {args.job}", args.master)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, args.output, **settings)
    else:
        result_df = Workspace(spark, args.output).table(
            args.job, lambda: job(spark, args.input, **settings)
        )
    if args.result:
        result_df.write.parquet(args.result)
        result_df = spark.read.parquet(args.result)
    result_df.show(args.show)

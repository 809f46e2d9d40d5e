"""CLI to ``list`` jobs, ``run`` a batch job, ``admit`` a JSON feed, or ``stream`` a feed."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelkit.plans.jobs import JOBS
from panelkit.session import build_session
from panelkit.sources.catalog import SCHEMAS
from panelkit.sources.layout import Layout
from panelkit.storage import DATABASE_KEY, register_revision_view, publish_parquet
from panelkit.streaming.feed import read_feed
from panelkit.streaming.intake import Intake
from panelkit.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    try:
        options.carry_out(options)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))


def _list_jobs(options: argparse.Namespace) -> None:
    streaming_jobs = {name: job for name, (job, _) in STREAMS.items()}
    for command, jobs in {"run": JOBS, "stream": streaming_jobs}.items():
        for name, job in jobs.items():
            print(f"{command:7}{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = _parse_job_parameters(job, options.set, options.output)
    spark_conf = {DATABASE_KEY: options.database} if options.database else {}
    spark = build_session(options.job, options.master, spark_conf)
    result_df = job(spark, options.data, **parameters)
    if options.output:
        revision = publish_parquet(result_df, f"{options.output}/{options.job}.parquet")
        register_revision_view(spark, options.job, revision)
        print(revision)
    else:
        result_df.show(options.rows)


def _run_admission_checks(options: argparse.Namespace) -> None:
    spark = build_session(f"admit-{options.table}", options.master)
    intake = Intake(spark, options.table, options.output)
    intake.admit(
        options.feed,
        Layout.of(spark, options.data),
        options.files_per_batch,
        options.every,
    )
    file_report_df = intake.read("files").sort(
        "missing_fields", "unreadable_lines", ascending=False
    )
    file_report_df.show(options.rows, truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    job, table = STREAMS[options.job]
    spark = build_session(options.job, options.master)
    time_formats = Layout.of(spark, options.data).time_formats
    feed = read_feed(
        spark,
        table,
        options.feed,
        options.files_per_batch,
        options.format,
        time_formats,
    )
    job(feed, options.data, f"{options.output}/{options.job}", options.every).show(
        options.rows
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder of the source tables"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )

    feed_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    feed_parser.add_argument(
        "--feed", required=True, help="the folder where new files arrive"
    )
    feed_parser.add_argument(
        "--output", required=True, help="the folder of the tables and their progress"
    )
    feed_parser.add_argument("--files-per-batch", type=int, default=1000)
    feed_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )

    parser = argparse.ArgumentParser(
        prog="panelkit", description="Run an analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        carry_out=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a batch job"
    )
    run_parser.set_defaults(carry_out=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--output", help="store the result and the job's reports in this folder"
    )
    run_parser.add_argument(
        "--database", help="keep a view of each stored table in this database"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON, an ISO date or plain text",
    )

    admit_parser = subparsers.add_parser(
        "admit", parents=[feed_parser], help="check the files of a JSON feed"
    )
    admit_parser.set_defaults(carry_out=_run_admission_checks)
    admit_parser.add_argument("table", choices=SCHEMAS, metavar="TABLE")

    stream_parser = subparsers.add_parser(
        "stream", parents=[feed_parser], help="bring a live table up to date"
    )
    stream_parser.set_defaults(carry_out=_run_stream)
    stream_parser.add_argument("job", choices=STREAMS, metavar="JOB")
    stream_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    return parser


def _parse_job_parameters(
    job: Callable[..., DataFrame], overrides: Sequence[str], output_dir: str | None
) -> dict:
    accepted_params = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {"output_dir": output_dir} if "output_dir" in accepted_params else {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in accepted_params:
            raise argparse.ArgumentTypeError(
                f"The job takes no {name}; it takes {list(accepted_params)}"
            )
        job_kwargs[name] = _parse_value(raw_value, accepted_params[name].annotation)
    if "layout" in job_kwargs:
        job_kwargs["layout"] = Layout(**job_kwargs["layout"])
    return job_kwargs


def _parse_value(raw_value: str, annotation: object) -> object:
    try:
        return (
            date.fromisoformat(raw_value)
            if annotation is date
            else json.loads(raw_value)
        )
    except json.JSONDecodeError:
        return raw_value

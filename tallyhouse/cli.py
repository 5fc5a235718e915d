"""Command-line interface: run a job that reads raw tables and writes to an output directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.plans.delivery import jobs as delivery
from tallyhouse.plans.housing import jobs as housing
from tallyhouse.plans.loyalty import jobs as loyalty
from tallyhouse.plans.outbreak import jobs as outbreak
from tallyhouse.plans.publishing import jobs as publishing
from tallyhouse.plans.telemetry import jobs as telemetry
from tallyhouse.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_session,
    choose_shuffle_partitions,
)
from tallyhouse.sources.catalog import new_session_for_database
from tallyhouse.sources.files import Folder
from tallyhouse.streaming.shop import LoyaltyPoints, OrderPickups
from tallyhouse.streaming.telemetry import (
    HourlyActivity,
    OnboardingState,
    QualityMonitor,
    SessionUpsert,
)

BATCH_JOBS = {
    "build-warehouse": telemetry.build_warehouse,
    "load-batch": telemetry.load_batch,
    "backfill": telemetry.backfill,
    "query-warehouse": telemetry.query_warehouse,
    "publish-catalog": publishing.publish_catalog,
    "loyalty-reports": loyalty.write_reports,
    "delivery-reports": delivery.write_reports,
    "outbreak-reports": outbreak.write_reports,
    "clean-outbreak": outbreak.write_clean_series,
    "clean-housing": housing.write_clean_sales,
}
STREAM_JOBS = {
    "stream-sessions": SessionUpsert,
    "stream-quality": QualityMonitor,
    "stream-activity": HourlyActivity,
    "stream-onboarding": OnboardingState,
    "stream-pickups": OrderPickups,
    "stream-points": LoyaltyPoints,
}
# argparse options for each job parameter exposed on the command line.
ARGUMENTS = {
    "input_dir": {"help": "folder of raw tables"},
    "output_dir": {"help": "a new folder, or that of an earlier run"},
    "warehouse_dir": {"help": "output folder of a warehouse job"},
    "database": {"help": "name of the database to publish in"},
    "statement": {"help": "the SQL to run"},
    "batch": {"type": int, "help": "number of this delivery, higher than any before"},
    "cuts": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days on which a batch begins",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in {**BATCH_JOBS, **STREAM_JOBS}.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        for parameter in inspect.signature(job).parameters:
            if parameter in ARGUMENTS:
                command.add_argument(parameter, **ARGUMENTS[parameter])
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        if name in BATCH_JOBS:
            command.add_argument(
                "--publish-in", help="database for tables and views, if any"
            )
        else:
            command.add_argument(
                "--every", help='keep running at this interval, as "5 minutes"'
            )
            command.add_argument(
                "--max-files", type=int, help="most files in a micro-batch"
            )
    return parser


def run(
    spark: SparkSession, job: str, show: int, every: str | None = None, **job_args
) -> None:
    """Run a job by its command name and print the first `show` rows of its result."""
    if database := job_args.pop("publish_in", None):
        spark = new_session_for_database(spark, database)
    if job in BATCH_JOBS:
        source = Folder(spark, job_args.get("input_dir") or job_args["warehouse_dir"])
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, choose_shuffle_partitions(spark, source.size)
        )
        BATCH_JOBS[job](spark, **job_args).show(show, truncate=False)
    elif every:
        STREAM_JOBS[job](spark, **job_args).start(every).awaitTermination()
    else:
        STREAM_JOBS[job](spark, **job_args).catch_up().show(show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    run(get_session(f"tallyhouse {args.job}"), **vars(args))

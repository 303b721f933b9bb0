"""Command-line entry point of the whole attribution job.

    python -m creditflow.cli --events PATH --impressions PATH \\
        --output-dir DIR --partitions N [--input-format csv|parquet]

Arguments are checked before anything is read. The job writes both reports
to a staging folder inside the output directory; only when both are written
are they published as ``DIR/count_of_events.csv`` and
``DIR/count_of_users.csv``, each one file whose first line is the header.
Any failure ends with a non-zero exit status and publishes no report.
Spark settings (master, memory, executors) come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import logging
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditflow.plans.pipeline import REPORT_SCHEMA, REPORTS, run
from creditflow.sources.csv_files import read_events_csv, read_impressions_csv
from creditflow.sources.sinks import filesystem_for, path_exists, publish_file, read_report, single_part_file
from creditflow.sources.tables import read_events, read_impressions

log = logging.getLogger("creditflow")


class ArgumentError(ValueError):
    """Raised when the command line is incomplete or invalid."""


def _positive_int(text: str) -> int:
    try:
        value = int(text)
    except (TypeError, ValueError):
        raise argparse.ArgumentTypeError(f"not an integer: {text!r}") from None
    if value <= 0:
        raise argparse.ArgumentTypeError(f"must be positive: {value}")
    return value


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse and validate the command line; raises ``ArgumentError``."""

    class _Parser(argparse.ArgumentParser):
        def error(self, message: str):
            raise ArgumentError(message)

    p = _Parser(prog="creditflow", description="Last-touch attribution reports.")
    p.add_argument("--events", required=True, help="event log path")
    p.add_argument("--impressions", required=True, help="impression log path")
    p.add_argument("--output-dir", required=True, help="folder receiving the two report files")
    p.add_argument("--partitions", required=True, type=_positive_int, help="input partition count")
    p.add_argument("--input-format", choices=["csv", "parquet"], default="csv")
    args = p.parse_args(argv)
    for name in ("events", "impressions", "output_dir"):
        if not getattr(args, name):
            raise ArgumentError(f"--{name.replace('_', '-')} must not be empty")
    return args


def _read(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    if args.input_format == "csv":
        imps = read_impressions_csv(spark, args.impressions).withColumnRenamed("impression_timestamp", "timestamp")
        return read_events_csv(spark, args.events), imps
    return read_events(spark, args.events), read_impressions(spark, args.impressions)


def report_files(output_dir: str) -> dict[str, str]:
    """Published file of each report."""
    return {name: f"{output_dir.rstrip('/')}/{name}.csv" for name in REPORTS}


def launch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job for parsed arguments and publish both report files."""
    targets = report_files(args.output_dir)
    for path in targets.values():
        if path_exists(spark, path):
            raise FileExistsError(path)
    staging = f"{args.output_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    events, impressions = _read(spark, args)
    run(spark, events, impressions, staging, args.partitions)
    parts = {name: single_part_file(spark, f"{staging}/{name}") for name in REPORTS}
    published = []
    try:
        for name, part in parts.items():
            publish_file(spark, part, targets[name])
            published.append(targets[name])
    except Exception:
        # Withdraw what this run published, so a failure leaves no report.
        for path in published:
            fs, p = filesystem_for(spark, path)
            fs.delete(p, False)
        raise
    # The staging folder was made by this run; nothing else lives in it.
    fs, p = filesystem_for(spark, staging)
    fs.delete(p, True)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command line; returns the process exit status."""
    try:
        args = parse_args(sys.argv[1:] if argv is None else argv)
    except ArgumentError as exc:
        print(f"creditflow: {exc}", file=sys.stderr)
        return 2
    try:
        session = spark or SparkSession.builder.appName("creditflow").getOrCreate()
        launch(session, args)
    except Exception:
        log.exception("attribution job failed")
        return 1
    return 0


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Both published report files joined into events and users per group."""
    frames = [
        read_report(spark, path, REPORT_SCHEMA).withColumnRenamed("count", REPORTS[name])
        for name, path in report_files(output_dir).items()
    ]
    keys = ["advertiser_id", "event_type"]
    return frames[0].join(frames[1], on=keys, how="full_outer").select(*keys, "events", "users")


if __name__ == "__main__":
    sys.exit(main())

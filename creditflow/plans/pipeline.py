"""The whole batch job: two logs in, two reports out.

``run`` deduplicates clicks, attributes events to impressions and writes
``count_of_events`` and ``count_of_users`` as single sorted CSV files with a
header. Both reports come from one aggregate, which is persisted while the
two writers read it and released afterwards. Output paths are checked before
any work starts, and an existing path is an error.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.attribution import attribute
from creditflow.operators.dedupe import clean_events
from creditflow.plans.reports import REPORT_KEYS, events_and_users
from creditflow.sources.feeds import EVENT_FEED_LAYOUT, IMPRESSION_FEED_LAYOUT, parse_feed_lines
from creditflow.sources.sinks import (
    filesystem_for,
    is_complete,
    list_folders,
    path_exists,
    read_report,
    write_report,
)
from creditflow.sources.tables import conform_events, conform_impressions

REPORTS = {"count_of_events": "events", "count_of_users": "users"}
REPORT_SCHEMA = "advertiser_id INT, event_type STRING, count BIGINT"


def _report_frame(events: DataFrame, impressions: DataFrame, num_partitions: int | None) -> DataFrame:
    # The partition count sets the parallelism of the keyed dedup shuffle; the
    # raw logs are not shuffled just to spread them, since every later step
    # shuffles by key anyway. Results never depend on it.
    typed = conform_events(events)
    clean = clean_events(typed, num_partitions=num_partitions)
    attributed = attribute(clean, conform_impressions(impressions), raw_events=typed)
    return events_and_users(attributed)


def _write_one(report: DataFrame, value: str, path: str, mode: str) -> None:
    write_report(report.select(*REPORT_KEYS, F.col(value).alias("count")), path, REPORT_KEYS, mode)


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Both written reports joined into ``advertiser_id, event_type, events, users``."""
    frames = [
        read_report(spark, f"{output_dir}/{name}", REPORT_SCHEMA).withColumnRenamed("count", value)
        for name, value in REPORTS.items()
    ]
    return frames[0].join(frames[1], on=REPORT_KEYS, how="full_outer").select(*REPORT_KEYS, "events", "users")


def run(
    spark: SparkSession,
    events: DataFrame,
    impressions: DataFrame,
    output_dir: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the whole job and write both reports under ``output_dir``.

    Fails before reading anything if a report path already exists. Returns the
    reports as written, read back from the files.
    """
    targets = {name: f"{output_dir}/{name}" for name in REPORTS}
    for path in targets.values():
        if path_exists(spark, path):
            raise FileExistsError(path)
    report = _report_frame(events, impressions, num_partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, value in REPORTS.items():
            _write_one(report, value, targets[name], "errorifexists")
    finally:
        report.unpersist()
    return read_reports(spark, output_dir)


def parse_feeds(event_feed: DataFrame, impression_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events and impressions from raw feed lines, every delivery counted."""
    events = parse_feed_lines(event_feed, EVENT_FEED_LAYOUT)
    impressions = parse_feed_lines(impression_feed, IMPRESSION_FEED_LAYOUT).withColumnRenamed(
        "impression_timestamp", "timestamp"
    )
    return events, impressions


def run_from_feeds(
    spark: SparkSession, event_feed: DataFrame, impression_feed: DataFrame, output_dir: str
) -> DataFrame:
    """The whole job on raw CSV lines, parsed with the fixed positional layouts."""
    events, impressions = parse_feeds(event_feed, impression_feed)
    return run(spark, events, impressions, output_dir)


def input_fingerprint(spark: SparkSession, *frames: DataFrame) -> str:
    """A digest of the files behind ``frames``: path, size and modification time."""
    entries = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            fs, p = filesystem_for(spark, f)
            st = fs.getFileStatus(p)
            entries.append([f, int(st.getLen()), int(st.getModificationTime())])
    return hashlib.sha256(json.dumps(entries).encode()).hexdigest()


def complete_attempt(spark: SparkSession, report_dir: str, fingerprint: str) -> str | None:
    """Path of a complete attempt (success marker) written from inputs with
    ``fingerprint`` under ``report_dir``, or None."""
    for name in list_folders(spark, report_dir):
        path = f"{report_dir}/{name}"
        if name.startswith(f"{fingerprint}-") and is_complete(spark, path):
            return path
    return None


def run_resumable(
    spark: SparkSession,
    events: DataFrame,
    impressions: DataFrame,
    output_dir: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the job so that a rerun after a stop delivers the reports of an
    uninterrupted run.

    Every attempt writes each report into a new folder
    ``output_dir/<report>/<input fingerprint>-<attempt id>``; an attempt is
    complete only with its success marker. A complete attempt from the same
    input files is kept and not written again; partial attempts and attempts
    from other inputs are never read. Nothing is deleted, and running it
    again changes nothing.
    """
    fingerprint = input_fingerprint(spark, events, impressions)
    chosen = {name: complete_attempt(spark, f"{output_dir}/{name}", fingerprint) for name in REPORTS}
    pending = [name for name, path in chosen.items() if path is None]
    if pending:
        attempt = f"{fingerprint}-{uuid.uuid4().hex}"
        report = _report_frame(events, impressions, num_partitions).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name in pending:
                path = f"{output_dir}/{name}/{attempt}"
                _write_one(report, REPORTS[name], path, "errorifexists")
                chosen[name] = path
        finally:
            report.unpersist()
    frames = [
        read_report(spark, chosen[name], REPORT_SCHEMA).withColumnRenamed("count", value)
        for name, value in REPORTS.items()
    ]
    return frames[0].join(frames[1], on=REPORT_KEYS, how="full_outer").select(*REPORT_KEYS, "events", "users")


__all__ = [
    "REPORTS",
    "REPORT_SCHEMA",
    "input_fingerprint",
    "parse_feeds",
    "read_report",
    "read_reports",
    "run",
    "run_from_feeds",
    "run_resumable",
    "write_report",
]

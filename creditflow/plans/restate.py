"""Daily attribution report that is published early and restated by day.

The report is a table partitioned by day. Restating it replaces only the days
whose figures changed. A group that lost all its events stays in its day with
figures of 0, which readers skip, so that a day left without any events is
replaced like every other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.plans.feeds import first_deliveries, path_hour_end_seconds
from creditflow.plans.reports import REPORT_KEYS
from creditflow.session import materialize
from creditflow.sources.feeds import FeedLayout, split_feed_lines
from creditflow.sources.sinks import write_table

DAILY_SCHEMA = "advertiser_id INT, event_type STRING, events BIGINT, users BIGINT, day DATE"


def delivered_rows(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Typed rows of the valid lines of each path's first delivery.

    ``late`` tells whether the file landed an hour or more after the end of
    the hour that its path names; a path without an hour is never late.
    """
    valid, _ = split_feed_lines(first_deliveries(feed), layout)
    landed_after = F.unix_micros("received_at") - path_hour_end_seconds() * 1_000_000
    late = F.coalesce(landed_after >= 3_600_000_000, F.lit(False))
    return valid.select(*[name for name, _ in layout.fields], late.alias("late"))


def publish_days(report: DataFrame, path: str) -> None:
    """Write a daily report as a new table partitioned by day."""
    write_table(report.repartition("day"), path, partition_by=["day"])


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The published figures of every day."""
    table = spark.read.schema(DAILY_SCHEMA).parquet(path).where("events > 0")
    return table.select("day", *REPORT_KEYS, "events", "users")


def restate_days(report: DataFrame, path: str, day: dt.date | None = None) -> DataFrame:
    """Bring the table at ``path`` in line with ``report`` and return the
    groups that changed, with their figures before and after.

    Only days with a changed group are replaced; with ``day``, only that one.
    Repeating the call finds no change and replaces nothing.
    """
    before = read_days(report.sparkSession, path).withColumn("after", F.lit(0))
    both = before.unionByName(report.withColumn("after", F.lit(1)))
    if day is not None:
        both = both.where(F.col("day") == F.lit(day))
    figures = [
        F.sum(F.when(F.col("after") == side, F.col(name)).otherwise(0)).alias(f"{name}_{when}")
        for side, when in enumerate(["before", "after"])
        for name in ["events", "users"]
    ]
    # Written before the table changes, since it holds the figures before.
    compared = materialize(both.groupBy("day", *REPORT_KEYS).agg(*figures))
    changes = compared.where("events_before != events_after OR users_before != users_after")
    days = changes.select(F.col("day").alias("changed_day")).distinct()
    replaced = compared.join(days, F.col("day").eqNullSafe(F.col("changed_day")), "left_semi").select(
        "day", *REPORT_KEYS, F.col("events_after").alias("events"), F.col("users_after").alias("users")
    )
    write_table(replaced.repartition("day"), path, mode="overwrite", partition_by=["day"])
    return changes

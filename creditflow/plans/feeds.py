"""Monitoring of delivered raw files.

A feed row is one physical line of a delivered file. The same path can be
delivered more than once (a later ``received_at``); the first delivery is
the one that counts for ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import strip_one_cr
from creditflow.sources.feeds import FeedLayout

# dt=YYYY-MM-DD/hr=HH in a landing path names the hour the file covers.
_PATH_DAY = r"dt=(\d{4}-\d{2}-\d{2})"
_PATH_HOUR = r"hr=(\d{2})"


def path_hour_end_seconds(path_col: str = "file_path"):
    """Epoch second at which the UTC hour named by dt= and hr= in a path ends;
    null when the path names none."""
    day = F.regexp_extract(F.col(path_col), _PATH_DAY, 1).try_cast("date")
    hour = F.regexp_extract(F.col(path_col), _PATH_HOUR, 1).try_cast("int")
    return F.unix_date(day).cast("long") * 86400 + (hour.cast("long") + 1) * 3600


def file_inventory(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """One row per delivered path: deliveries, first and last arrival, lines,
    blank lines and header of the first delivery, and whole hours late.

    Lines are first summarised per delivery (path, received_at), then per
    path, so no path's lines are gathered in one place.
    """
    text = strip_one_cr(F.col("line"))
    per_delivery = feed.groupBy("file_path", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(text == "", 1)).alias("blank_lines"),
        F.max((F.col("line_no") == 1) & (text == F.lit(layout.header))).alias("has_header"),
    )
    per_path = per_delivery.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by(F.struct("lines", "blank_lines", "has_header"), F.col("received_at")).alias("_first"),
    )
    late_us = F.unix_micros(F.col("first_received")) - path_hour_end_seconds() * F.lit(1000000)
    hours_late = F.greatest(F.floor(late_us / F.lit(3600 * 1000000)).cast("long"), F.lit(0).cast("long"))
    return per_path.select(
        F.lit(layout.name).alias("feed"),
        "file_path",
        "deliveries",
        "first_received",
        "last_received",
        F.col("_first.lines").alias("lines"),
        F.col("_first.blank_lines").alias("blank_lines"),
        F.coalesce(F.col("_first.has_header"), F.lit(False)).alias("has_header"),
        hours_late.alias("hours_late"),
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows of each path's earliest delivery only."""
    first = feed.groupBy("file_path").agg(F.min("received_at").alias("_first_at"))
    return (
        feed.join(first, on="file_path", how="inner")
        .where(F.col("received_at") == F.col("_first_at"))
        .drop("_first_at")
    )

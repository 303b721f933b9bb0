"""Repair of known faults in both logs: time units, id case, type spellings."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UUID_TEXT = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"

# Times from here on are in milliseconds.
FIRST_MILLISECOND_TIME = 100_000_000_000

ASCII_MARKS = "".join(map(chr, range(0x21, 0x7F)))
FULLWIDTH_MARKS = "".join(map(chr, range(0xFF01, 0xFF5F)))


def repaired_time(t: Column) -> Column:
    """Seconds, rounded down; time 0 stands for a missing time."""
    return F.when(t >= FIRST_MILLISECOND_TIME, F.floor(t / 1000).cast("long")).when(t != 0, t)


def repaired_user(user: Column) -> Column:
    """UUIDs in lower case; empty text stands for a missing user."""
    return F.when(user.rlike(UUID_TEXT), F.lower(user)).when(user != "", user)


def repaired_type(event_type: Column) -> Column:
    """Plain lower-case spelling without anything from the first ``?`` on."""
    plain = F.translate(event_type, FULLWIDTH_MARKS, ASCII_MARKS)
    plain = F.translate(F.trim(F.substring_index(plain, "?", 1)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain != "", plain)


def repair(log: DataFrame) -> DataFrame:
    """The same rows of an event or impression log, repaired."""
    fixed = log.withColumn("timestamp", repaired_time(F.col("timestamp"))).withColumn("user_id", repaired_user(F.col("user_id")))
    return fixed.withColumn("event_type", repaired_type(F.col("event_type"))) if "event_type" in log.columns else fixed


def compare_reports(repaired: DataFrame, logged: DataFrame) -> DataFrame:
    """Both attribution reports side by side, 0 where a group is absent."""
    keys = ["advertiser_id", "event_type"]
    before = logged.select(*keys, F.col("events").alias("events_as_logged"), F.col("users").alias("users_as_logged"))
    return repaired.join(before, keys, "full").na.fill(0, ["events", "users", "events_as_logged", "users_as_logged"])

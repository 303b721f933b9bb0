"""Headerless CSV files of the two logs, read with the fixed positional schemas.

Columns bind by position and are never inferred. Under Spark's default
PERMISSIVE mode a malformed field becomes null and the rest of the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Event rows from headerless CSV files under ``path``."""
    return spark.read.schema(EVENT_SCHEMA).option("header", False).option("mode", "PERMISSIVE").csv(path)


def read_impressions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Impression rows from headerless CSV files under ``path``; the time
    column is renamed ``impression_timestamp``."""
    df = spark.read.schema(IMPRESSION_SCHEMA).option("header", False).option("mode", "PERMISSIVE").csv(path)
    return df.withColumnRenamed("timestamp", "impression_timestamp")

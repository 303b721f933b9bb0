"""Typed parquet tables of the two logs.

Readers select and cast to the fixed schemas, so the rest of the job never
depends on what the files declare; Catalyst prunes unused columns and pushes
filters down into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_events(df: DataFrame) -> DataFrame:
    """Project and cast any event-shaped frame to the event schema."""
    return _conform(df, EVENT_SCHEMA)


def conform_impressions(df: DataFrame) -> DataFrame:
    """Project and cast any impression-shaped frame to the impression schema."""
    return _conform(df, IMPRESSION_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Typed event log from a parquet path."""
    return conform_events(spark.read.parquet(path))


def read_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Typed impression log from a parquet path."""
    return conform_impressions(spark.read.parquet(path))

"""Fixed input schemas of the two logs.

Both logs bind columns by position when read from headerless CSV, so the
schemas are constants and types are never inferred. Times are epoch seconds
kept as BIGINT so dates after January 2038 stay representable.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("event_id", T.StringType(), True),
        T.StructField("advertiser_id", T.IntegerType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
)

IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("advertiser_id", T.IntegerType(), True),
        T.StructField("creative_id", T.IntegerType(), True),
        T.StructField("user_id", T.StringType(), True),
    ]
)

_SCHEMAS = {"event": EVENT_SCHEMA, "impression": IMPRESSION_SCHEMA}

# Column groups used throughout the jobs.
PAIR_KEYS = ["advertiser_id", "user_id"]
CLICK_KEYS = ["event_id", "advertiser_id", "user_id", "event_type"]
CLICK_TYPE = "click"
CLICK_WINDOW_SECONDS = 60


def schema_for(name: str) -> T.StructType:
    """Return the fixed schema of the ``event`` or ``impression`` log."""
    try:
        return _SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(_SCHEMAS)}") from None

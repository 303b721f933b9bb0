"""Raw feed lines: one row per physical line of a delivered CSV file.

A feed row is ``(file_path, line_no, received_at, line)``. Parsing happens
column-wise on the JVM: one trailing carriage return is removed, the line is
split on commas outside double quotes, and fields bind by position to a fixed
layout. Number fields must be an optional minus sign followed by digits and
fit their type; otherwise they are null (when loading) or the line is
rejected with a reason (when validating).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import is_integer_text, parse_integer, strip_one_cr
from creditflow.functions.csv_fields import csv_fields

FEED_COLUMNS = ["file_path", "line_no", "received_at", "line"]


@dataclass(frozen=True)
class FeedLayout:
    """Positional layout of one feed's lines.

    ``fields`` lists ``(output name, type)`` in file order, the type being
    ``bigint``, ``int`` or ``string``; ``header`` is the header line some
    files start with.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    header: str

    @property
    def width(self) -> int:
        return len(self.fields)


# Event lines: timestamp,event_id,advertiser_id,user_id,event_type
EVENT_FEED_LAYOUT = FeedLayout(
    name="event",
    fields=(
        ("timestamp", "bigint"),
        ("event_id", "string"),
        ("advertiser_id", "int"),
        ("user_id", "string"),
        ("event_type", "string"),
    ),
    header="timestamp,event_id,advertiser_id,user_id,event_type",
)

# Impression lines: timestamp,advertiser_id,creative_id,user_id
IMPRESSION_FEED_LAYOUT = FeedLayout(
    name="impression",
    fields=(
        ("impression_timestamp", "bigint"),
        ("advertiser_id", "int"),
        ("creative_id", "int"),
        ("user_id", "string"),
    ),
    header="timestamp,advertiser_id,creative_id,user_id",
)

_TEXT = "_cf_text"
_FIELDS = "_cf_fields"


def _with_fields(feed: DataFrame) -> DataFrame:
    text = strip_one_cr(F.col("line"))
    return feed.withColumn(_TEXT, text).withColumn(_FIELDS, csv_fields(F.col(_TEXT)))


def _field(i: int) -> Column:
    return F.try_element_at(F.col(_FIELDS), F.lit(i + 1))


def _typed_columns(layout: FeedLayout) -> list[Column]:
    cols = []
    for i, (name, type_name) in enumerate(layout.fields):
        value = _field(i)
        if type_name != "string":
            value = parse_integer(value, type_name)
        cols.append(value.alias(name))
    return cols


def _reason(layout: FeedLayout) -> Column:
    bad_numbers = [
        _field(i).isNotNull() & ~is_integer_text(_field(i), t)
        for i, (_, t) in enumerate(layout.fields)
        if t != "string"
    ]
    any_bad = F.lit(False)
    for b in bad_numbers:
        any_bad = any_bad | b
    return (
        F.when(F.col(_TEXT) == "", F.lit("blank"))
        .when(F.size(F.col(_FIELDS)) != layout.width, F.lit("field_count"))
        .when(any_bad, F.lit("bad_number"))
    )


def parse_feed_lines(feed: DataFrame, layout: FeedLayout, keep: list[str] | None = None) -> DataFrame:
    """Typed rows from feed lines, as a permissive CSV scan gives them.

    A blank line gives no row; every other line gives exactly one. Missing
    fields are null, extra fields are dropped, empty fields are null, and a
    number field that is not valid is null while the row's other fields stay.
    ``keep`` names feed columns to carry in front of the typed ones.
    """
    keep = keep or []
    df = _with_fields(feed).where(F.col(_TEXT) != "")
    return df.select([F.col(c) for c in keep] + _typed_columns(layout))


def reject_feed_lines(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Feed rows whose line is not a well-formed record, with the first reason
    that applies: ``blank``, ``field_count`` or ``bad_number``."""
    df = _with_fields(feed).withColumn("reason", _reason(layout))
    return df.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def split_feed_lines(feed: DataFrame, layout: FeedLayout) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (valid typed rows with feed metadata, rejects)."""
    df = _with_fields(feed).withColumn("reason", _reason(layout))
    valid = df.where(F.col("reason").isNull()).select(
        F.col("file_path"), F.col("line_no"), F.col("received_at"), *_typed_columns(layout)
    )
    rejects = df.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    return valid, rejects

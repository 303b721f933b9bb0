"""Global row numbers without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.storage import shuffle_width, stored

# monotonically_increasing_id() holds the partition above this bit.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """``df``, stored, with ``number``: each row's place from 0 in ``order``.

    Rows are cut into ranges, sorted inside them and counted, and the counts of
    earlier ranges are added. ``order`` should tell repeated rows apart, since
    rows equal in all of it share a range.
    """
    ranges = df.repartitionByRange(shuffle_width(df.sparkSession), *order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("number", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("number", ROW_BITS)
    # One row per range.
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.shiftleft("part", ROW_BITS)
    shifts = counts.select("part", shift.alias("shift"))
    return placed.join(F.broadcast(shifts), part == F.col("part")).select(
        *[c for c in df.columns], (F.col("number") + F.col("shift")).alias("number")
    )

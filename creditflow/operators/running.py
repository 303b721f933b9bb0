"""Running totals along time within a key, split into time buckets.

A window ``partitionBy(keys).orderBy(time)`` sorts each key in one task, so
a key holding a large share of the rows becomes one huge task. Running sums
are associative, so they split: a window over (keys, bucket) gives the total
inside the bucket up to the row, and a window over one summary row per
(keys, bucket) gives the total of all earlier buckets. Each task then sees at
most one bucket of a key, or one row per bucket of a key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_B = "_cf_rb"
_BT = "_cf_rbt"
_CARRY = "_cf_rcarry"


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_cols: Sequence[str],
    value_col: str,
    out_col: str,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same keys
    that sort at or before this row by (time, ties), the row included.

    Rows tied on every order column are summed in an unspecified order among
    themselves, so give tied rows the same value or order them fully.
    """
    keys = list(keys)
    order = [time_col, *tie_cols]
    b = F.expr(f"`{time_col}` div {int(bucket_seconds)}")
    rows = df.withColumn(_B, b)
    w_local = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn(out_col, F.sum(value_col).over(w_local))
    totals = rows.groupBy(*keys, _B).agg(F.sum(value_col).alias(_BT))
    w_carry = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn(_CARRY, F.sum(_BT).over(w_carry)).select(*keys, _B, _CARRY)
    out = local.join(carry, on=keys + [_B], how="left")
    return out.withColumn(out_col, F.col(out_col) + F.coalesce(F.col(_CARRY), F.lit(0))).drop(_B, _CARRY)

"""Backward as-of join: for each left row, the latest right time before it.

Spark has no public as-of join, and the naive forms do not scale: an
inequality join emits every earlier pair (quadratic per key), and one window
partitioned by the equality keys sorts a hot key in a single task. This
operator gathers the rows of most keys whole, in one shuffle. For keys with very
many rows it splits time into fixed buckets and works in two levels:

* **Local:** left and right rows of the same (keys, bucket) are unioned and
  sorted by time in a window partitioned by (keys, bucket); a running ``max``
  of the right time gives the latest right time inside the bucket. When right
  rows are distinct per (keys, time) and left rows per (keys, time, few
  columns), one window partition is bounded by the bucket width.
* **Carry:** per (keys, bucket) the largest right time is summarised, and a
  running ``max`` over the *buckets* of a key gives the latest right time in
  any earlier bucket. That window holds one row per bucket, bounded by the
  time span divided by the bucket width, never by the row count.

The answer is the local value when there is one, otherwise the carry.
Right rows at the same time as the left row qualify only when ``strict`` is
false; null keys and null times never match, as in an inner equi-join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.operators.busy import busy_keys, by_size

DEFAULT_BUCKET_SECONDS = 86400

_SIDE = "_cf_side"
_BUCKET = "_cf_bucket"
_T = "_cf_t"
_RT = "_cf_rt"
_CARRY = "_cf_carry"
_LOCAL = "_cf_local"


def _bucket(col: str, bucket_seconds: int):
    # Integer division truncates toward zero; buckets only need to be
    # monotone in time, which truncation keeps.
    return F.expr(f"`{col}` div {int(bucket_seconds)}")


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    out_col: str,
    strict: bool = True,
    how: str = "inner",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    left_cover: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the latest ``right_time`` of ``right`` rows with equal
    ``keys`` that is earlier than (or, when not ``strict``, equal to) the left
    row's ``left_time``.

    ``how="inner"`` keeps only left rows with a match; ``how="left"`` keeps
    every left row, with null where nothing matches. Left rows pass through
    with all their columns; repeated left rows stay repeated.

    ``left_cover`` may name a cheaper frame with the ``keys`` and
    ``left_time`` columns whose (key, bucket) pairs include every left row's,
    such as the raw log a derived left side was computed from. The carry pass
    then reads it instead of the left side, so an expensive left side is
    computed once.
    """
    keys = list(keys)
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    names = keys, left_time, right_time, out_col, strict
    sides = [left.where(all_not_null(*keys, left_time)), right.where(all_not_null(*keys, right_time))]
    if left_cover is not None:
        sides.append(left_cover.where(all_not_null(*keys, left_time)))
    busy = busy_keys(keys, *sides[-2:]) if left_cover is not None else busy_keys(keys, *sides)
    result = by_size(busy, lambda *s: _by_key(*s[:2], *names), lambda *s: _by_bucket(*s[:2], *names, bucket_seconds, *s[2:]), *sides)
    if how == "inner":
        return result.where(F.col(out_col).isNotNull())
    unmatched = left.where(~all_not_null(*keys, left_time)).withColumn(out_col, F.lit(None).cast("long"))
    return result.unionByName(unmatched)


def _by_key(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, out_col: str, strict: bool) -> DataFrame:
    """Every left row with its latest earlier right time or null, each key in one task."""
    both = left.unionByName(right.select(*keys, F.col(right_time).alias(_RT)), allowMissingColumns=True).repartition(*keys)
    is_right = F.col(_RT).isNotNull()
    # Left rows sort before right rows of the same time when strict.
    order = [F.coalesce(_RT, left_time), is_right if strict else ~is_right]
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(out_col, F.max(_RT).over(upto)).where(~is_right).select(*left.columns, out_col)


def _by_bucket(
    left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, out_col: str, strict: bool,
    bucket_seconds: int, left_cover: DataFrame | None = None,
) -> DataFrame:
    """Every left row with its latest earlier right time or null, by buckets of time."""
    rv = (
        right.select(*keys, F.col(right_time).alias(_RT))
        .distinct()
        .withColumn(_BUCKET, _bucket(_RT, bucket_seconds))
    )

    # Local pass: union both sides per (keys, bucket) and take a running max.
    # Left rows sort before right rows of the same time when strict.
    left_side, right_side = (0, 1) if strict else (1, 0)
    l_rows = left.withColumn(_T, F.col(left_time)).withColumn(_SIDE, F.lit(left_side)).withColumn(
        _BUCKET, _bucket(left_time, bucket_seconds)
    )
    r_rows = rv.withColumn(_T, F.col(_RT)).withColumn(_SIDE, F.lit(right_side))
    unioned = l_rows.unionByName(r_rows, allowMissingColumns=True)
    w_local = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(F.col(_T), F.col(_SIDE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = (
        unioned.withColumn(_LOCAL, F.max(F.col(_RT)).over(w_local))
        .where(F.col(_SIDE) == left_side)
        .drop(_RT, _T, _SIDE)
    )

    # Carry pass: latest right time in any earlier bucket of the same keys.
    # One summary row per right bucket and one marker row per left bucket; a
    # range frame on the bucket number sees strictly earlier buckets only.
    # The count keeps the optimizer from merging this aggregate into the right
    # side's distinct, so both passes start from the same distinct rows.
    r_summary = (
        rv.groupBy(*keys, _BUCKET)
        .agg(F.max(_RT).alias(_RT), F.count(F.lit(1)).alias("_cf_n"))
        .select(*keys, _BUCKET, _RT, F.lit(1).alias(_SIDE))
    )
    # A counting aggregate, not a distinct: the optimizer would merge a
    # distinct into the left input's own distinct aggregate.
    cover = l_rows
    if left_cover is not None:
        cover = left_cover.withColumn(_BUCKET, _bucket(left_time, bucket_seconds))
    l_buckets = (
        cover.groupBy(*keys, _BUCKET)
        .agg(F.count(F.lit(1)).alias("_cf_n"))
        .select(*keys, _BUCKET, F.lit(None).cast("long").alias(_RT), F.lit(0).alias(_SIDE))
    )
    w_carry = Window.partitionBy(*keys).orderBy(_BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    carry = (
        r_summary.unionByName(l_buckets)
        .withColumn(_CARRY, F.max(_RT).over(w_carry))
        .where(F.col(_SIDE) == 0)
        .select(*keys, _BUCKET, _CARRY)
    )

    joined = local.join(carry, on=keys + [_BUCKET], how="left")
    return joined.withColumn(out_col, F.coalesce(F.col(_LOCAL), F.col(_CARRY))).select(*left.columns, out_col)


def asof_forward_earliest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the earliest ``right_time`` with equal keys that is
    strictly earlier than the left time (first touch). Only left rows with a
    match are kept.

    The earliest earlier time is the key's overall earliest right time when
    that is before the left time, so it is a plain aggregate and an equi-join.
    """
    keys = list(keys)
    first = (
        right.where(all_not_null(*keys, right_time))
        .groupBy(*keys)
        .agg(F.min(right_time).alias(out_col))
    )
    lv = left.where(all_not_null(*keys, left_time))
    return lv.join(first, on=keys, how="inner").where(F.col(out_col) < F.col(left_time)).select(
        *left.columns, out_col
    )

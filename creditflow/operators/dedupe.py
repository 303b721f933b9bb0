"""Anchored time-window deduplication.

Per key, the earliest time is kept and becomes the anchor; every later time
up to and including ``anchor + window`` is dropped; the first time beyond it
is kept and becomes the new anchor. This is neither gap-based (``lag``) nor
fixed buckets: each decision depends on the last *kept* time, a sequential
recurrence along each key's sorted distinct times.

Plan, chosen so that no key, however hot, is handled by one task:

1. ``distinct`` on (key, time), combined map-side and hashed on key *and*
   time: a key holding a third of all rows collapses to one row per second.
2. Time is cut into buckets (at least a day, and many windows, wide), and one
   window over (key, bucket) decides nearly every row. A time more than a
   window after the one before it opens a run and is always kept; times up to
   a window after the opening are dropped. Rows of the last two windows of a
   bucket are also copied to the next one, so runs across buckets are seen.
3. What is left are times further behind the opening of a long unbroken run,
   such as a robot's clicks. Among themselves they follow the same rule, since
   the first of them in each run is always kept. They are usually few.
4. These late times are folded by bucket: one ``mapInArrow`` pass turns each
   bucket into a small transfer table (for every way the previous anchor can
   enter the bucket, at most ``window + 1`` ways, the anchor it leaves with),
   Spark's ``aggregate`` folds a key's tables in bucket order, and each bucket
   is then scanned from its entering anchor, in parallel.

The result of step 2 is written once, so the log is read once. Per task the
work is bounded by the bucket width (distinct seconds) or the number of
buckets of a key, never by the number of rows.
"""

from __future__ import annotations

import sys
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.schemas import CLICK_KEYS, CLICK_TYPE, CLICK_WINDOW_SECONDS
from creditflow.session import materialize

# The scans run in Python workers; ship them by value so executors need only
# pyarrow and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUCKET = "_cf_bucket"
_IN = "_cf_in"
_T = "_cf_t"
_LATE = "_cf_late"
# Windows up to about 35,000 years keep every in-bucket offset far from overflow.
_MAX_WINDOW = 2**40
_MAX_TIME = 2**63 - 1


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a non-null (value, is-null) column pair per key part."""
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, (T.StringType, T.BinaryType)) else F.lit(0)
        v, n = f"_cf_k{i}v", f"_cf_k{i}n"
        df = df.withColumn(v, F.coalesce(F.col(k), default.cast(dtype))).withColumn(n, F.col(k).isNull())
        cols += [v, n]
    return df, cols


def _group_starts(batch: pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    """Flags marking rows whose (non-null) group columns differ from the row before."""
    n = batch.num_rows
    starts = np.zeros(n, dtype=bool)
    starts[0] = True
    for c in cols:
        col = batch.column(c)
        starts[1:] |= pc.not_equal(col.slice(1), col.slice(0, n - 1)).to_numpy(zero_copy_only=False)
    return starts


def _chains(key: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Next-anchor links and chain ends for rows sorted by ``key``.

    ``key`` orders rows by group then time and keeps groups apart; ``ends``
    is each row's group end. Returns, per row, the index of the next anchor
    (``len(key)`` when none) and the index of the last anchor of the chain
    starting at the row, by pointer doubling.
    """
    n = len(key)
    nxt = np.searchsorted(key, key + window, side="right")
    nxt = np.where(nxt < ends, nxt, n)
    jump = np.append(nxt, n)  # index n is the "no next anchor" sentinel
    last = np.append(np.where(nxt < n, nxt, np.arange(n)), n)
    while True:
        live = jump[:n] < n
        if not live.any():
            break
        ahead = jump[jump[:n]]
        last[:n] = np.where(live, last[jump[:n]], last[:n])
        jump[:n] = np.where(live, ahead, n)
    return nxt, last[:n]


def _group_layout(rows: pa.RecordBatch, names: Sequence[str], window: int):
    """Times, first row, size and number of each group, and a sort key that
    keeps groups apart, with the stride between them."""
    n = rows.num_rows
    first = np.flatnonzero(_group_starts(rows, names))
    sizes = np.diff(np.append(first, n))
    gid = np.repeat(np.arange(len(first)), sizes)
    t = rows.column(_T).to_numpy(zero_copy_only=False).astype(np.int64)
    offset = t - t[first][gid]  # within a bucket, so far below 2**62
    stride = int(offset.max()) + window + 2
    return t, first, sizes, gid, gid.astype(np.int64) * stride + offset, stride


def _summaries(rows: pa.RecordBatch, names: Sequence[str], window: int) -> pa.RecordBatch:
    """Per (key, bucket): entry times a previous anchor can enter at and the
    anchor each entry leaves with. An anchor within one window of every time
    of the bucket enters nowhere and passes through unchanged."""
    t, first, sizes, gid, key, stride = _group_layout(rows, names, window)
    _, last = _chains(key, (first + sizes)[gid], window)
    # Entries: times up to first + window - 1, plus the first time after them.
    reach = np.arange(len(first), dtype=np.int64) * stride + (window - 1)
    m = np.searchsorted(key, reach, side="right") - first
    k = np.minimum(m + 1, sizes)
    chosen = np.arange(len(t)) - first[gid] < k[gid]
    offsets = np.concatenate([[0], np.cumsum(k)]).astype(np.int32)
    entry = pa.ListArray.from_arrays(pa.array(offsets), pa.array(t[chosen]))
    exits = pa.ListArray.from_arrays(pa.array(offsets), pa.array(t[last[chosen]]))
    keys = rows.select(list(names)).take(pa.array(first))
    return pa.RecordBatch.from_arrays(list(keys.columns) + [entry, exits], names=list(names) + ["entry_times", "exit_times"])


def _kept_rows(rows: pa.RecordBatch, names: Sequence[str], window: int) -> pa.RecordBatch:
    """Rows kept when each bucket is entered by its anchor (``_cf_in``, null
    for none): the first time beyond the anchor's window, then its chain."""
    t, first, sizes, gid, key, _ = _group_layout(rows, names, window)
    n = len(t)
    following, _ = _chains(key, (first + sizes)[gid], window)
    entering = rows.column(_IN)
    anchor = pc.fill_null(entering, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    limit = np.where(anchor > _MAX_TIME - window, _MAX_TIME, anchor + window)
    beyond = pc.is_null(entering).to_numpy(zero_copy_only=False) | (t > limit)
    kept = np.append(beyond, False)
    kept[1:n] &= ~(beyond[:-1] & (gid[1:] == gid[:-1]))
    # Every pass doubles the stretch of the chain that is marked.
    jump = np.append(following, n)
    while (jump[:n] < n).any():
        kept[jump[np.flatnonzero(kept[:n])]] = True
        kept[n] = False
        jump = jump[jump]
    return rows.filter(pa.array(kept[:n]))


def _by_group(convert, cols: Sequence[str], window: int):
    """Run ``convert`` on complete (key, bucket) groups. Rows arrive sorted by
    group and time; a group running past an Arrow batch is carried over."""
    names = list(cols) + [_BUCKET]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = batch if carry is None else pa.concat_batches([carry, batch])
            tail = int(np.flatnonzero(_group_starts(rows, names))[-1])
            if tail > 0:
                yield convert(rows.slice(0, tail), names, window)
            carry = rows.slice(tail)
        if carry is not None:
            yield convert(carry, names, window)

    return run


def run_openings(
    df: DataFrame, keys: Sequence[str], time_col: str, window: int, width: int, num_partitions: int | None = None
) -> DataFrame:
    """``keys``, time and whether it is late, without the times known to be
    dropped: openings of runs, and times over a window behind an opening."""
    rows = df.where(F.col(time_col).isNotNull()).select(*keys, F.col(time_col).cast("long").alias(_T)).distinct()

    def bucket(t):
        return F.floor(t / F.lit(width)).cast("long")

    seen_until = F.coalesce(F.try_add(F.col(_T), F.lit(2 * window)), F.lit(_MAX_TIME))
    place = [*keys, _BUCKET]
    placed = rows.withColumn(_BUCKET, F.explode(F.sequence(bucket(F.col(_T)), bucket(seen_until))))
    if num_partitions:
        placed = placed.repartition(num_partitions, *place)
    ordered = Window.partitionBy(*place).orderBy(_T)

    def beyond(earlier):
        # No earlier time, or one too far back to subtract, is beyond any window.
        return F.coalesce(F.try_subtract(F.col(_T), earlier) > window, F.lit(True))

    opened = placed.withColumn("_cf_opens", beyond(F.lag(_T).over(ordered)))
    opening = F.last(F.when(F.col("_cf_opens"), F.col(_T)), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        opened.withColumn(_LATE, beyond(opening))
        .where((F.col(_BUCKET) == bucket(F.col(_T))) & (F.col("_cf_opens") | F.col(_LATE)))
        .select(*keys, _T, _LATE)
    )


def dedupe_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    num_partitions: int | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Anchored dedup of ``df`` on ``keys`` with an inclusive window.

    Returns one row per key and kept time, with columns ``keys + [time_col]``.
    Null key parts group together; rows with a null time are ignored.
    """
    keys = list(keys)
    window = int(window_seconds)
    if not 0 <= window <= _MAX_WINDOW:
        raise ValueError(f"window must be between 0 and {_MAX_WINDOW} seconds")
    width = int(bucket_seconds or max(86400, 16 * (window + 1)))
    found = materialize(run_openings(df, keys, time_col, window, width, num_partitions))
    kept = found.where(~F.col(_LATE)).select(*keys, _T)
    late = found.where(F.col(_LATE)).select(*keys, _T)
    if not late.isEmpty():
        kept = kept.unionByName(_fold_late(late, keys, window, width, num_partitions))
    return kept.select(*keys, F.col(_T).alias(time_col))


def _fold_late(rows: DataFrame, keys: list[str], window: int, width: int, num_partitions: int | None) -> DataFrame:
    """Anchored dedup of distinct (keys, time) rows by bucket transfer tables."""
    rows, cols = _null_safe_keys(rows, keys)
    rows = rows.withColumn(_BUCKET, F.floor(F.col(_T) / F.lit(width)).cast("long"))
    place = cols + [_BUCKET]
    placed = rows.repartition(num_partitions, *place) if num_partitions else rows.repartition(*place)

    summary_schema = T.StructType(
        [placed.schema[c] for c in place]
        + [
            T.StructField("entry_times", T.ArrayType(T.LongType())),
            T.StructField("exit_times", T.ArrayType(T.LongType())),
        ]
    )
    summaries = placed.sortWithinPartitions(*place, _T).mapInArrow(_by_group(_summaries, cols, window), summary_schema)

    # Fold each key's bucket tables in bucket order to get entering anchors.
    tables = summaries.groupBy(*cols).agg(
        F.sort_array(F.collect_list(F.struct(_BUCKET, "entry_times", "exit_times"))).alias("_tables")
    )
    empty_in = F.array().cast(T.ArrayType(T.StructType([T.StructField(_BUCKET, T.LongType()),
                                                         T.StructField(_IN, T.LongType())])))
    start = F.struct(F.lit(None).cast("long").alias("a"), empty_in.alias("ins"))

    def step(acc, tb):
        # The first entry time beyond the anchor's window is where the chain
        # enters; none means the bucket keeps nothing and the anchor passes on.
        a = acc["a"]
        threshold = F.try_add(a, F.lit(window))
        hit = F.array_position(F.transform(tb["entry_times"], lambda x: x > threshold), True)
        idx = F.when(a.isNull(), F.lit(1)).otherwise(hit)
        leaves = F.when(idx > 0, F.element_at(tb["exit_times"], idx.cast("int"))).otherwise(a)
        ins = F.concat(acc["ins"], F.array(F.struct(tb[_BUCKET].alias(_BUCKET), a.alias(_IN))))
        return F.struct(leaves.alias("a"), ins.alias("ins"))

    entering = tables.select(*cols, F.explode(F.aggregate("_tables", start, step)["ins"]).alias("_e")).select(
        *cols, F.col(f"_e.{_BUCKET}").alias(_BUCKET), F.col(f"_e.{_IN}").alias(_IN)
    )

    joined = placed.join(entering, on=place, how="inner")
    out_schema = T.StructType([joined.schema[c] for c in joined.columns])
    kept = joined.sortWithinPartitions(*place, _T).mapInArrow(_by_group(_kept_rows, cols, window), out_schema)
    return kept.select(*keys, _T)


def filter_clicks(events: DataFrame, click_type: str = CLICK_TYPE) -> DataFrame:
    """Rows whose type is exactly the click type (case, spaces and Unicode count)."""
    return events.where(F.col("event_type") == F.lit(click_type))


def filter_non_clicks(events: DataFrame, click_type: str = CLICK_TYPE) -> DataFrame:
    """Rows whose type is not null and not exactly the click type."""
    return events.where(F.col("event_type") != F.lit(click_type))


def dedupe_clicks(
    events: DataFrame,
    window_seconds: int = CLICK_WINDOW_SECONDS,
    click_type: str = CLICK_TYPE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Remove repeated clicks.

    Per (event_id, advertiser_id, user_id, event_type) a click is kept and
    repeats up to ``window_seconds`` after the last kept one are dropped.
    Clicks with different event ids never suppress each other. Returns rows
    in the event schema: ``timestamp, event_id, advertiser_id, user_id, event_type``.
    """
    kept = dedupe_within(filter_clicks(events, click_type), CLICK_KEYS, "timestamp", window_seconds, num_partitions)
    return kept.select("timestamp", "event_id", "advertiser_id", "user_id", "event_type")


def clean_events(
    events: DataFrame,
    window_seconds: int = CLICK_WINDOW_SECONDS,
    click_type: str = CLICK_TYPE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Event log ready for attribution: non-click rows as logged (repeats and
    null times included) plus deduplicated clicks; rows with a null type are
    dropped. The time column is renamed ``event_timestamp``."""
    cols = ["timestamp", "event_id", "advertiser_id", "user_id", "event_type"]
    others = filter_non_clicks(events, click_type).select(*cols)
    clicks = dedupe_clicks(events, window_seconds, click_type, num_partitions)
    return others.unionByName(clicks).withColumnRenamed("timestamp", "event_timestamp")


def click_history(events: DataFrame, click_type: str = CLICK_TYPE) -> DataFrame:
    """Logged times of each click key before dedup: one row per distinct
    (event_id, advertiser_id, user_id, event_type) with ``click_times`` in
    ascending order, repeats kept, nulls skipped."""
    return (
        filter_clicks(events, click_type)
        .groupBy(*CLICK_KEYS)
        .agg(F.sort_array(F.collect_list("timestamp")).alias("click_times"))
    )

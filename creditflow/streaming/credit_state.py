"""Attribution of two log streams with state per advertiser and user.

Spark keeps each pair's clicks, clean event times and impression times in its
state store, cut into days. A micro-batch reads only the days its own rows
touch and their neighbours, works out which credits change, and appends those
to the table; other pairs and other days are neither read nor written.

An impression is credited with a type's first event after it and up to the next
impression. So a new impression can change only its own credits and those of
the impression before it, and a new or dropped event only that of the latest
impression before it. There is no watermark: rows of any age count.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from creditflow.functions.columns import all_not_null
from creditflow.schemas import CLICK_TYPE, CLICK_WINDOW_SECONDS, PAIR_KEYS
from creditflow.streaming.tables import BATCH, read_batches, write_batch

# Executors get this module's code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DAY = 86400
_IMPRESSIONS = "impression"
_CREDIT = "advertiser_id INT, user_id STRING, event_type STRING, impression_timestamp BIGINT, event_timestamp BIGINT"
_CREDIT_KEYS = [*PAIR_KEYS, "event_type", "impression_timestamp"]


def kept_times(times: Iterable[int], window: int) -> set[int]:
    """Times kept when those up to ``window`` after the last kept one are dropped."""
    kept: list[int] = []
    for t in sorted(times):
        if not kept or t - kept[-1] > window:
            kept.append(t)
    return set(kept)


class TimeSeries:
    """Sorted times by series name, stored by day; each time counts its sources.

    ``days`` holds the days of a series, ``times`` the times of one day. Both
    are mappings of a key to lists that live in the state store. What was read
    is kept until :meth:`save`, which writes back only what changed.
    """

    def __init__(self, days, times) -> None:
        self._stores = {"days": days, "times": times}
        self._read: dict[tuple, list[list[int]]] = {}
        self._changed: set[tuple] = set()

    def _get(self, store: str, *key) -> list[list[int]]:
        if (store, *key) not in self._read:
            found = self._stores[store].getValue(key) if self._stores[store].containsKey(key) else None
            self._read[store, *key] = [list(part) for part in found] if found else [[], []]
        return self._read[store, *key]

    def add(self, series: str, t: int, sources: int = 1) -> None:
        """Count ``sources`` more (or fewer) for ``t``; a time without any is gone."""
        self._change("times", (series, t // _DAY), t, sources)
        times, _ = self._get("times", series, t // _DAY)
        days, _ = self._get("days", series)
        held = bisect_left(days, t // _DAY) < bisect_right(days, t // _DAY)
        if held != bool(times):
            self._change("days", (series,), t // _DAY, 1 if times else -1)

    def _change(self, store: str, key: tuple, value: int, by: int) -> None:
        values, counts = self._get(store, *key)
        at = bisect_left(values, value)
        if at == len(values) or values[at] != value:
            values.insert(at, value)
            counts.insert(at, 0)
        counts[at] += by
        if counts[at] <= 0:
            del values[at], counts[at]
        self._changed.add((store, *key))

    def holds(self, series: str, t: int) -> bool:
        times, _ = self._get("times", series, t // _DAY)
        return bisect_left(times, t) < bisect_right(times, t)

    def after(self, series: str, t: int) -> int | None:
        """The first time later than ``t``."""
        times, _ = self._get("times", series, t // _DAY)
        at = bisect_right(times, t)
        if at < len(times):
            return times[at]
        days, _ = self._get("days", series)
        at = bisect_right(days, t // _DAY)
        return self._get("times", series, days[at])[0][0] if at < len(days) else None

    def before(self, series: str, t: int) -> int | None:
        """The last time earlier than ``t``."""
        times, _ = self._get("times", series, t // _DAY)
        at = bisect_left(times, t)
        if at:
            return times[at - 1]
        days, _ = self._get("days", series)
        at = bisect_left(days, t // _DAY)
        return self._get("times", series, days[at - 1])[0][-1] if at else None

    def save(self) -> None:
        for store, *key in self._changed:
            values, counts = self._read[store, *key]
            if values:
                self._stores[store].updateValue(tuple(key), (values, counts))
            elif self._stores[store].containsKey(tuple(key)):
                self._stores[store].removeKey(tuple(key))


def _moved_credits(series: TimeSeries, kind: str, settled: dict[int, int | None]) -> Iterator[tuple[str, int | None]]:
    """New impressions that take an event of type ``kind``, and the ``settled``
    ones before them, which may have had it. Goes from event to event, as a
    robot can have many types and far more impressions than events of most."""
    new = list(settled)
    i = 0
    while i < len(new):
        event = series.after(f"event {kind}", new[i])
        if event is None:
            return
        at = series.before(_IMPRESSIONS, event)
        if at in settled:
            yield kind, at
            yield kind, settled[at]
        i = bisect_left(new, event)


class CreditChanges(StatefulProcessor):
    """Credits that the new rows of an advertiser and user change.

    Returns rows of the attributed-events table; a null ``event_timestamp``
    says that the impression no longer has a credited event of that type.
    """

    def __init__(self, window: int = CLICK_WINDOW_SECONDS) -> None:
        self._window = window

    def init(self, handle) -> None:
        lists = "held ARRAY<BIGINT>, sources ARRAY<BIGINT>"
        self._days = handle.getMapState("days", "series STRING", lists)
        self._times = handle.getMapState("times", "series STRING, day BIGINT", lists)
        self._clicks = handle.getMapState("clicks", "named BOOLEAN, event_id STRING", "logged ARRAY<BIGINT>")
        self._types = handle.getMapState("types", "event_type STRING", "seen BOOLEAN")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        series = TimeSeries(self._days, self._times)
        shown, happened, clicks = set(), set(), {}
        for row in rows:
            if row.event_type is None:
                shown.add(row.timestamp)
            elif row.event_type == CLICK_TYPE:
                clicks.setdefault((row.event_id is not None, row.event_id or ""), set()).add(row.timestamp)
            else:
                happened.add((row.event_type, row.timestamp))

        shown = {t for t in shown if not series.holds(_IMPRESSIONS, t)}
        changed = {(kind, t): 1 for kind, t in happened if not series.holds(f"event {kind}", t)}
        for click, logged in clicks.items():
            earlier = set(self._clicks.getValue(click)[0]) if self._clicks.containsKey(click) else set()
            if logged <= earlier:
                continue
            self._clicks.updateValue(click, (sorted(earlier | logged),))
            was, now = kept_times(earlier, self._window), kept_times(earlier | logged, self._window)
            for t in was ^ now:
                changed[CLICK_TYPE, t] = changed.get((CLICK_TYPE, t), 0) + (1 if t in now else -1)

        for t in shown:
            series.add(_IMPRESSIONS, t)
        for (kind, t), sources in changed.items():
            if sources:
                series.add(f"event {kind}", t, sources)
        for kind in {kind for kind, _ in changed}:
            if not self._types.containsKey((kind,)):
                self._types.updateValue((kind,), (True,))

        # The latest impression before each new one that is not new itself.
        settled: dict[int, int | None] = {}
        for t in sorted(shown):
            at = series.before(_IMPRESSIONS, t)
            settled[t] = settled[at] if at in settled else at
        touched = set()
        for kind, t in changed:
            at = series.before(_IMPRESSIONS, t)
            touched |= {(kind, at), (kind, settled.get(at))}
        if shown:
            for (kind,) in self._types.keys():
                touched |= set(_moved_credits(series, kind, settled))
        for kind, at in touched:
            if at is None:
                continue
            event, following = series.after(f"event {kind}", at), series.after(_IMPRESSIONS, at)
            credited = event if event is not None and (following is None or event <= following) else None
            if credited is not None or at not in shown:
                yield Row(advertiser_id=key[0], user_id=key[1], event_type=kind, impression_timestamp=at, event_timestamp=credited)
        series.save()


def credit_changes(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Stream of changed credits from the streams of both logs."""
    whole = all_not_null(*PAIR_KEYS, "timestamp")
    happened = events.where(whole & F.col("event_type").isNotNull()).select(*PAIR_KEYS, "timestamp", "event_id", "event_type")
    shown = impressions.where(whole).select(*PAIR_KEYS, "timestamp")
    rows = happened.unionByName(shown, allowMissingColumns=True)
    return rows.groupBy(*PAIR_KEYS).transformWithState(CreditChanges(), _CREDIT, "Update", "None")


def start_credit_stream(
    events: DataFrame, impressions: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the table under ``out_dir`` equal to attribution of all rows so far.

    A micro-batch adds its changes under its own number, so one that runs again
    after a stop replaces what it wrote before.
    """
    spark = events.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/credit", batch_id)

    writer = credit_changes(events, impressions).writeStream.outputMode("update").foreachBatch(append)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # State of this kind lives in RocksDB only; a query keeps the settings it started with.
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def read_credit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current attributed events: the latest change of each credit, unless it took the credit away."""
    changes = read_batches(spark, f"{out_dir}/credit", StructType.fromDDL(_CREDIT))
    latest = changes.groupBy(*_CREDIT_KEYS).agg(F.max_by("event_timestamp", BATCH).alias("event_timestamp"))
    return latest.where("event_timestamp IS NOT NULL")

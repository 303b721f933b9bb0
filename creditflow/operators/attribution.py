"""Last-touch attribution of clean events to impressions.

Rules:

* An impression qualifies for an event when advertiser and user are equal and
  non-null and its non-null time is strictly earlier; there is no lookback
  limit unless one is asked for.
* Last touch: per (advertiser, user, event type, event second) the latest
  qualifying impression wins. Event ids are ignored, so same-type events in
  the same second merge into one event instant.
* First response: per (advertiser, user, event type, impression second) only
  the earliest event counts; later events never fall back to older impressions.

The main path never builds the (event, earlier impression) pairs: last touch
is an as-of join on distinct event instants (see :mod:`creditflow.operators.asof`)
and first response is one aggregate, so the work is linear in the input.
The pair-based steps are kept as their own operators for inspection.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.operators.asof import DEFAULT_BUCKET_SECONDS, asof_backward, asof_forward_earliest
from creditflow.operators.busy import busy_keys, by_size
from creditflow.schemas import PAIR_KEYS
from creditflow.session import materialize

INSTANT = ["advertiser_id", "user_id", "event_type", "event_timestamp"]
ATTRIBUTED = ["advertiser_id", "user_id", "event_type", "impression_timestamp", "event_timestamp"]


def impression_times(impressions: DataFrame) -> DataFrame:
    """(advertiser_id, user_id, impression_timestamp) of usable impressions.

    Accepts impressions whose time column is ``timestamp`` or already
    ``impression_timestamp``.
    """
    t = "impression_timestamp" if "impression_timestamp" in impressions.columns else "timestamp"
    return impressions.select(*PAIR_KEYS, F.col(t).alias("impression_timestamp")).where(
        all_not_null(*PAIR_KEYS, "impression_timestamp")
    )


def event_instants(clean: DataFrame) -> DataFrame:
    """Distinct (advertiser_id, user_id, event_type, event_timestamp) of clean
    events that can be attributed at all."""
    return clean.where(all_not_null(*INSTANT)).select(*INSTANT).distinct()


def pair_rows(clean: DataFrame, impressions: DataFrame, *columns: str) -> DataFrame:
    """Distinct event instants and impressions with all rows of an advertiser
    and user in one partition: time ``t``, ``event_type`` (null for impressions)
    and the given ``columns`` of impressions (null for events)."""
    time = "impression_timestamp" if "impression_timestamp" in impressions.columns else "timestamp"
    events = clean.where(all_not_null(*INSTANT)).select(*PAIR_KEYS, F.col("event_timestamp").alias("t"), "event_type")
    shown = impressions.where(all_not_null(*PAIR_KEYS, time)).select(*PAIR_KEYS, F.col(time).alias("t"), *columns)
    return events.unionByName(shown, allowMissingColumns=True).repartition(*PAIR_KEYS).distinct()


def for_each_type(rows: DataFrame, credited: Column, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """:func:`pair_rows` with each impression repeated for every event type of
    its ``keys`` as ``kind``. Only events that are ``credited`` stay."""
    shown = F.col("event_type").isNull()
    kinds = F.collect_set(F.when(credited, F.col("event_type"))).over(Window.partitionBy(*keys))
    own = F.when(credited, F.array("event_type")).otherwise(F.array().cast("array<string>"))
    return rows.withColumn("kind", kinds).withColumn("kind", F.explode(F.when(shown, F.col("kind")).otherwise(own)))


def event_cover(events: DataFrame | None) -> DataFrame | None:
    """(advertiser, user, time) of a raw event log: its buckets include every
    clean event's, since cleaning only removes rows."""
    if events is None:
        return None
    t = "timestamp" if "timestamp" in events.columns else "event_timestamp"
    return events.select(*PAIR_KEYS, F.col(t).alias("event_timestamp"))


def latest_impression_per_event(
    clean: DataFrame,
    impressions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    raw_events: DataFrame | None = None,
) -> DataFrame:
    """Last touch per event instant: columns advertiser_id, user_id,
    event_type, event_timestamp, impression_timestamp.

    ``raw_events``, the log ``clean`` came from, lets the as-of join find
    time buckets from a plain scan instead of recomputing the clean events.
    """
    return asof_backward(
        event_instants(clean),
        impression_times(impressions),
        PAIR_KEYS,
        "event_timestamp",
        "impression_timestamp",
        "impression_timestamp",
        strict=True,
        bucket_seconds=bucket_seconds,
        left_cover=event_cover(raw_events),
    )


def first_response(last_touch: DataFrame) -> DataFrame:
    """Keep the earliest event per (advertiser, user, type, impression second)."""
    return last_touch.groupBy("advertiser_id", "user_id", "event_type", "impression_timestamp").agg(
        F.min("event_timestamp").alias("event_timestamp")
    )


def attribute(
    clean: DataFrame,
    impressions: DataFrame,
    lookback_seconds: int | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    raw_events: DataFrame | None = None,
) -> DataFrame:
    """Effective attribution: last touch, then first response.

    With ``lookback_seconds`` an impression qualifies only when the event is
    at most that many seconds after it. The latest earlier impression is the
    closest one, so the limit is a filter on the last-touch result.
    ``raw_events`` is the log ``clean`` came from (optional, saves work).
    """
    lt = latest_impression_per_event(clean, impressions, bucket_seconds, raw_events)
    if lookback_seconds is not None:
        lt = lt.where(
            F.try_subtract(F.col("event_timestamp"), F.col("impression_timestamp")) <= F.lit(int(lookback_seconds))
        )
    return first_response(lt).select(*ATTRIBUTED)


def attribute_first_touch(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    """First-touch variant: each event instant is credited to the earliest
    earlier impression of its advertiser and user, then first response."""
    ft = asof_forward_earliest(
        event_instants(clean),
        impression_times(impressions),
        PAIR_KEYS,
        "event_timestamp",
        "impression_timestamp",
        "impression_timestamp",
    )
    return first_response(ft).select(*ATTRIBUTED)


def matched_instants(
    clean: DataFrame,
    impressions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    raw_events: DataFrame | None = None,
) -> DataFrame:
    """Distinct (advertiser_id, user_id, event_timestamp) of clean events that
    have a qualifying impression, with the latest one as impression_timestamp."""
    instants = (
        clean.where(all_not_null("advertiser_id", "user_id", "event_timestamp"))
        .select(*PAIR_KEYS, "event_timestamp")
        .distinct()
    )
    return asof_backward(
        instants,
        impression_times(impressions),
        PAIR_KEYS,
        "event_timestamp",
        "impression_timestamp",
        "impression_timestamp",
        bucket_seconds=bucket_seconds,
        left_cover=event_cover(raw_events),
    )


def asof_last_touch(
    clean: DataFrame,
    impressions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    raw_events: DataFrame | None = None,
) -> DataFrame:
    """Every clean event row (repeats kept, nothing merged) with the latest
    strictly earlier impression time of its advertiser and user.

    The as-of join runs on distinct (advertiser, user, second) instants, and
    the rows are joined back on that instant; a hot user with many rows in one
    second is a skewed many-to-one join, which adaptive execution splits.
    """
    counted = materialize(counted_rows(clean.where(all_not_null("advertiser_id", "user_id", "event_timestamp"))))
    lt = matched_instants(counted, impressions, bucket_seconds, raw_events)
    joined = counted.join(lt, on=PAIR_KEYS + ["event_timestamp"], how="inner")
    return repeat_rows(joined).select(
        "event_timestamp", "event_id", "advertiser_id", "user_id", "event_type", "impression_timestamp"
    )


CLEAN_COLUMNS = ["event_timestamp", "event_id", "advertiser_id", "user_id", "event_type"]


def counted_rows(clean: DataFrame) -> DataFrame:
    """Distinct clean rows with their number of copies (``_cf_copies``);
    copies of a row collapse map-side however many there are."""
    return clean.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("_cf_copies"))


def repeat_rows(counted: DataFrame) -> DataFrame:
    """Expand counted rows back into their copies."""
    return counted.withColumn("_cf_copy", F.explode(F.array_repeat(F.lit(1), F.col("_cf_copies").cast("int")))).drop(
        "_cf_copy", "_cf_copies"
    )


def first_event_after_impressions(
    clean: DataFrame,
    impressions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    raw_events: DataFrame | None = None,
) -> DataFrame:
    """First response per impression instant, whether or not a later
    impression wins last touch: for each distinct impression second and each
    event type seen for the advertiser and user, the earliest event of that
    type strictly after it.

    The rows of an advertiser and user are gathered once and read backwards in
    time; only for very busy users they are cut into buckets of time. Whether
    users are busy is read from ``raw_events``, the log ``clean`` came from.
    """
    busy = busy_keys(PAIR_KEYS, impressions, clean if raw_events is None else raw_events)
    return by_size(busy, _first_events, lambda c, i: _first_events_by_bucket(c, i, bucket_seconds), clean, impressions)


def _first_events(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    return _first_later(pair_rows(clean, impressions), PAIR_KEYS)


def _first_later(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First later event of each type for every impression among the rows of its ``keys``."""
    shown = F.col("event_type").isNull()
    # Impressions before the events of their own second, which don't count for them.
    later = Window.partitionBy(*keys, "kind").orderBy(F.desc("t"), shown.desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = for_each_type(rows, ~shown, keys).withColumn("event_timestamp", F.min(F.when(~shown, F.col("t"))).over(later))
    return found.where(shown & F.col("event_timestamp").isNotNull()).select(
        *PAIR_KEYS, F.col("kind").alias("event_type"), F.col("t").alias("impression_timestamp"), "event_timestamp"
    )


def _first_events_by_bucket(clean: DataFrame, impressions: DataFrame, bucket_seconds: int) -> DataFrame:
    """Every bucket of time also gets the first event of each type after it, and
    is then complete in itself. Types are numbered meanwhile, as robots log many
    long ones."""
    keys, bucket = [*PAIR_KEYS, "bucket"], F.expr(f"t div {int(bucket_seconds)}")
    events = materialize(event_instants(clean).withColumnRenamed("event_timestamp", "t").withColumn("bucket", bucket))
    numbers = materialize(events.select("event_type").distinct().withColumn("number", F.monotonically_increasing_id().cast("string")))
    events = events.join(F.broadcast(numbers), "event_type").select(*keys, "t", F.col("number").alias("event_type"))
    shown = impression_times(impressions).withColumnRenamed("impression_timestamp", "t").withColumn("bucket", bucket)
    firsts = events.groupBy(*PAIR_KEYS, "event_type", F.col("bucket").alias("later")).agg(F.min("t").alias("t"))
    following = shown.select(*keys).distinct().join(firsts, PAIR_KEYS).where("later > bucket").groupBy(*keys, "event_type").agg(F.min("t").alias("t"))
    rows = events.unionByName(following).unionByName(shown, allowMissingColumns=True)
    found = _first_later(rows.repartition(*keys).distinct(), keys).withColumnRenamed("event_type", "number")
    return found.join(F.broadcast(numbers), "number").select(*PAIR_KEYS, "event_type", "impression_timestamp", "event_timestamp")


# --- Pair-based steps: the history join, the range join and their aggregates.


def impression_history(impressions: DataFrame) -> DataFrame:
    """One row per distinct (advertiser_id, user_id), null parts included,
    with the pair's non-null impression times ascending, repeats kept."""
    t = "impression_timestamp" if "impression_timestamp" in impressions.columns else "timestamp"
    return impressions.groupBy(*PAIR_KEYS).agg(
        F.sort_array(F.collect_list(F.col(t))).alias("impression_timestamp_list")
    )


def join_event_history(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Attach each pair's impression history to its clean events (inner
    equi-join; null keys never match)."""
    h = history.where(all_not_null(*PAIR_KEYS))
    c = clean.where(all_not_null(*PAIR_KEYS))
    return c.join(h, on=PAIR_KEYS, how="inner").select(
        "impression_timestamp_list", "event_timestamp", "event_id", "advertiser_id", "user_id", "event_type"
    )


def prior_impressions(joined: DataFrame) -> DataFrame:
    """Keep the history times strictly before the event, in order."""
    prior = F.filter(F.col("impression_timestamp_list"), lambda t: t < F.col("event_timestamp"))
    return joined.select(
        "event_timestamp",
        "event_id",
        "advertiser_id",
        "user_id",
        "event_type",
        F.coalesce(prior, F.array().cast("array<bigint>")).alias("prior_impression_list"),
    )


def candidate_pairs(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every clean event with every strictly earlier impression of the same
    advertiser and user (a bag: repeats on either side repeat pairs).

    This is a range join and is quadratic within a busy pair by definition;
    the attribution path does not use it.
    """
    t = "impression_timestamp" if "impression_timestamp" in impressions.columns else "timestamp"
    imps = impressions.select(*PAIR_KEYS, F.col(t).alias("impression_timestamp")).where(
        all_not_null(*PAIR_KEYS, "impression_timestamp")
    )
    ev = clean.where(all_not_null(*PAIR_KEYS, "event_timestamp"))
    pairs = ev.join(imps, on=PAIR_KEYS, how="inner").where(F.col("impression_timestamp") < F.col("event_timestamp"))
    return pairs.select("event_timestamp", "event_id", "advertiser_id", "user_id", "event_type", "impression_timestamp")


def latest_from_pairs(pairs: DataFrame) -> DataFrame:
    """Last touch from candidate pairs: max impression per event instant."""
    return pairs.groupBy(*INSTANT).agg(F.max("impression_timestamp").alias("impression_timestamp"))


def first_from_pairs(pairs: DataFrame) -> DataFrame:
    """First event per impression instant and type from candidate pairs."""
    return pairs.groupBy("advertiser_id", "user_id", "event_type", "impression_timestamp").agg(
        F.min("event_timestamp").alias("event_timestamp")
    )

"""Credit that fades with age: an earlier impression counts half as much for
every half-life that lies between it and the event.

An event's touches share one unit in proportion to ``2 ** (-age / half-life)``.
Only ages relative to the event's latest touch matter for the shares, so two
running sums along the touches are enough, both fading at the same rate:

* forwards, what all touches up to a touch weigh next to it;
* backwards, what the events credited at later touches still owe to it.

The rows of very busy users, which no task should hold together, are cut into
buckets of time. Touches get their credit from events of their own bucket as
above, and from later buckets by sums over whole buckets.

Times may lie thousands of half-lives apart, as milliseconds among seconds do,
where plain powers of two leave the range of a double. Sums are therefore kept
relative to the start of their day and of their era, and eras before the last
one weigh nothing that a double could show.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.operators.asof import asof_backward
from creditflow.operators.attribution import event_instants, for_each_type, pair_rows
from creditflow.operators.busy import busy_keys, by_size
from creditflow.operators.linear import creative_key, creative_of
from creditflow.schemas import PAIR_KEYS
from creditflow.session import materialize

ERA_HALF_LIVES = 400


def fading_sum(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, out_col: str, half_life: int, bucket_seconds: int = 86400
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the key's rows up to this
    one, each halved for every ``half_life`` between them.

    ``time_col`` is unique within ``keys``. A key is summed in buckets of time
    whose totals are carried on, so no task sorts a whole key.
    """
    keys = list(keys)
    era_buckets = max(1, ERA_HALF_LIVES * half_life // bucket_seconds)

    def scaled(value: Column, seconds: Column) -> Column:
        return value * F.pow(F.lit(2.0), seconds / half_life)

    since_bucket = F.col(time_col) - F.col("_bucket") * bucket_seconds
    since_era = (F.col("_bucket") - F.col("_era") * era_buckets) * bucket_seconds
    rows = df.withColumn("_bucket", F.floor(F.col(time_col) / bucket_seconds)).withColumn("_scaled", scaled(F.col(value_col), since_bucket))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    local = rows.withColumn("_local", F.sum("_scaled").over(inside))

    totals = rows.groupBy(*keys, "_bucket").agg(F.sum("_scaled").alias("_total")).withColumn("_era", F.floor(F.col("_bucket") / era_buckets))
    totals = totals.withColumn("_total", scaled(F.col("_total"), since_era))
    eras = totals.groupBy(*keys, "_era").agg(F.sum("_total").alias("_before")).withColumn("_era", F.col("_era") + 1)
    earlier = Window.partitionBy(*keys, "_era").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    length = F.lit(-era_buckets * bucket_seconds)
    carried = F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)) + F.coalesce(scaled(F.col("_before"), length), F.lit(0.0))
    carry = totals.join(eras, [*keys, "_era"], "left").withColumn("_carry", scaled(carried, -since_era)).select(*keys, "_bucket", "_carry")
    return (
        local.join(carry, [*keys, "_bucket"])
        .withColumn(out_col, scaled(F.col("_local") + F.col("_carry"), -since_bucket))
        .select(*df.columns, out_col)
    )


def fading_sum_by_key(df: DataFrame, keys: Sequence[str], time_col: str, value: Column, out_col: str, half_life: int) -> DataFrame:
    """As :func:`fading_sum`, with each key in one task. Rows of the same time
    may repeat, and each has the sum over all of them."""
    length = ERA_HALF_LIVES * half_life
    rows = df.withColumn("_era", F.floor(F.col(time_col) / length))
    growth = F.pow(F.lit(2.0), (F.col(time_col) - F.col("_era") * length) / half_life)
    rows = rows.withColumn("_scaled", value * growth)
    inside = Window.partitionBy(*keys, "_era").orderBy(time_col).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_era").rangeBetween(-1, -1)
    total = F.sum("_scaled").over(inside) + F.coalesce(F.sum("_scaled").over(before), F.lit(0.0)) * 2.0**-ERA_HALF_LIVES
    return rows.withColumn(out_col, total / growth).select(*df.columns, out_col)


def time_decay_credit(clean: DataFrame, impressions: DataFrame, half_life: int = 604_800, bucket_seconds: int = 86400) -> DataFrame:
    """Credit per (advertiser_id, creative_id, event_type).

    Events are distinct instants of ``clean`` with an earlier impression of the
    same advertiser and user; touches are the distinct (second, creative) among
    those. Per advertiser and type, credit sums to the number of events.
    """
    busy = busy_keys(PAIR_KEYS, impressions, clean)
    shares = by_size(
        busy, lambda c, i: _time_decay(c, i, half_life), lambda c, i: _time_decay_by_bucket(c, i, half_life, bucket_seconds), clean, impressions
    )
    return shares.groupBy("advertiser_id", "creative_id", "event_type").agg(F.sum("credit").alias("credit"))


def _time_decay(clean: DataFrame, impressions: DataFrame, half_life: int) -> DataFrame:
    touch = F.col("event_type").isNull()
    rows = pair_rows(clean, impressions, "creative_id")
    weighed = fading_sum_by_key(rows, PAIR_KEYS, "t", F.when(touch, 1.0).otherwise(0.0), "weight", half_life)
    past = Window.partitionBy(*PAIR_KEYS).orderBy("t", touch).rowsBetween(Window.unboundedPreceding, 0)
    seen = weighed.withColumn("last", F.last(F.when(touch, F.struct("t", "weight")), ignorenulls=True).over(past))
    # Events count at their latest touch, as all shares are relative to it.
    placed = for_each_type(seen, F.col("last").isNotNull()).withColumn("back", -F.col("last.t"))
    keys = [*PAIR_KEYS, "kind"]
    owed = F.when(touch, 0.0).otherwise(1 / F.col("last.weight"))
    later = Window.partitionBy(*keys).orderBy("back").rangeBetween(Window.unboundedPreceding, 0)
    credited = fading_sum_by_key(placed, keys, "back", owed, "credit", half_life).withColumn("events", F.count("event_type").over(later))
    return credited.where(touch & (F.col("events") > 0)).select("advertiser_id", "creative_id", F.col("kind").alias("event_type"), "credit")


def _time_decay_by_bucket(clean: DataFrame, impressions: DataFrame, half_life: int, bucket_seconds: int) -> DataFrame:
    touches = (
        impressions.where(all_not_null(*PAIR_KEYS, "timestamp")).select(*PAIR_KEYS, F.col("timestamp").alias("t"), "creative_id").distinct()
    )
    touches = materialize(touches)
    seconds = materialize(
        fading_sum(touches.groupBy(*PAIR_KEYS, "t").agg(F.count("*").alias("n")), PAIR_KEYS, "t", "n", "weight", half_life, bucket_seconds)
    )
    last = asof_backward(
        event_instants(clean), seconds.select(*PAIR_KEYS, F.col("t").alias("touch_t")), PAIR_KEYS, "event_timestamp", "touch_t", "t", bucket_seconds=bucket_seconds
    )
    events = last.groupBy(*PAIR_KEYS, "event_type", "t").agg(F.count("*").alias("events"))
    start = (F.floor(F.col("t") / bucket_seconds) * bucket_seconds).alias("start")
    owed = F.col("events") / F.col("weight") * F.pow(F.lit(2.0), (start - F.col("t")) / half_life)
    events = materialize(
        events.join(seconds.select(*PAIR_KEYS, "t", "weight"), [*PAIR_KEYS, "t"]).select(*PAIR_KEYS, start, "event_type", "t", owed.alias("owed"))
    )
    near = _credit_in_bucket(events, touches.select("*", start), half_life)
    return near.unionByName(_credit_of_earlier_buckets(events, touches.select("*", start), half_life, bucket_seconds))


def _credit_in_bucket(events: DataFrame, touches: DataFrame, half_life: int) -> DataFrame:
    """What touches get from events of their own bucket. ``owed`` is what an
    event gives to a touch of weight one at the ``start`` of the bucket."""
    keys, touch = [*PAIR_KEYS, "start"], F.col("event_type").isNull()
    # These rows are few bytes, but each touch is repeated for every event type.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = for_each_type(events.unionByName(touches, allowMissingColumns=True).repartition(tasks, *keys), ~touch, keys)
    later = Window.partitionBy(*keys, "kind").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("sum", F.sum("owed").over(later)).where(touch & F.col("sum").isNotNull())
    credit = F.col("sum") * F.pow(F.lit(2.0), (F.col("t") - F.col("start")) / half_life)
    return found.select("advertiser_id", "creative_id", F.col("kind").alias("event_type"), credit.alias("credit"))


def _credit_of_earlier_buckets(events: DataFrame, touches: DataFrame, half_life: int, bucket_seconds: int) -> DataFrame:
    """What touches get from events of later buckets, from one sum per bucket
    and creative and one per bucket and event type."""
    following = F.col("start") + bucket_seconds
    faded = F.pow(F.lit(2.0), (F.col("t") - following) / half_life)
    given = touches.groupBy(*PAIR_KEYS, creative_key().alias("creative"), following.alias("start")).agg(F.sum(faded).alias("n"))
    given = materialize(given)
    begun = given.groupBy(*PAIR_KEYS, "creative").agg(F.min("start").alias("begun"))
    owed = materialize(events.groupBy(*PAIR_KEYS, "start", "event_type").agg(F.sum("owed").alias("owed")))
    asked = owed.select(*PAIR_KEYS, "start").distinct().join(begun, PAIR_KEYS).where("start >= begun").drop("begun")
    times = asked.withColumn("n", F.lit(0.0)).unionByName(given).groupBy(*PAIR_KEYS, "creative", "start").agg(F.sum("n").alias("n"))
    parts = fading_sum(times, [*PAIR_KEYS, "creative"], "start", "n", "part", half_life, bucket_seconds)
    return owed.join(parts, [*PAIR_KEYS, "start"]).select(
        "advertiser_id", creative_of("creative").alias("creative_id"), "event_type", (F.col("owed") * F.col("part")).alias("credit")
    )

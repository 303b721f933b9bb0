"""Linear multi-touch credit without building (event, impression) pairs.

Each event instant carries one unit of credit, split equally over the distinct
(impression second, creative) touches strictly before it. For an event ``e``
with ``n(e)`` earlier touches, every earlier touch gets ``1 / n(e)``. Summed
per touch and event type, a touch ``p`` receives the sum of ``1 / n(e)`` over
later events ``e`` of that type. Both quantities are running sums along time:

* ``n(e)``: running count of touches before each event (touches sort after
  events of the same second, so they are strictly earlier only when earlier);
* per type, the running sum of ``1 / n(e)`` taken backwards in time, read at
  each touch (events of the touch's own second sort after it).

So the whole computation is two running sums and aggregates, linear in the
input instead of quadratic per busy advertiser and user. The rows of an
advertiser and user are shuffled once and summed together. Only those of very
busy users are summed by buckets of time; their event instants and weights each
feed two branches and are written once to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.operators.asof import asof_backward
from creditflow.operators.attribution import event_instants, for_each_type, pair_rows
from creditflow.operators.busy import busy_keys, by_size
from creditflow.operators.running import running_sum
from creditflow.schemas import PAIR_KEYS
from creditflow.session import materialize

# Outside the range of creative ids.
NO_CREATIVE = 1 << 40


def linear_credit(
    clean: DataFrame, impressions: DataFrame, bucket_seconds: int = 86400, raw_events: DataFrame | None = None
) -> DataFrame:
    """Credit per (advertiser_id, creative_id, event_type), a DOUBLE summing to
    the number of attributable event instants of each advertiser and type.

    ``raw_events``, the log ``clean`` came from, tells with a plain scan which
    users are busy.
    """
    busy = busy_keys(PAIR_KEYS, impressions, clean if raw_events is None else raw_events)
    shares = by_size(busy, _linear, lambda c, i: _linear_by_bucket(c, i, bucket_seconds), clean, impressions)
    return shares.groupBy("advertiser_id", "creative_id", "event_type").agg(F.sum("credit").alias("credit"))


def _linear(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    touch = F.col("event_type").isNull()
    past = Window.partitionBy(*PAIR_KEYS).orderBy("t", touch).rowsBetween(Window.unboundedPreceding, 0)
    counted = pair_rows(clean, impressions, "creative_id").withColumn("n", F.count(F.when(touch, 1)).over(past))
    later = Window.partitionBy(*PAIR_KEYS, "kind").orderBy(F.desc("t"), touch.desc()).rowsBetween(Window.unboundedPreceding, 0)
    credit = F.sum(F.when(~touch, 1 / F.col("n"))).over(later)
    return (
        for_each_type(counted, F.col("n") > 0)
        .withColumn("credit", credit)
        .where(touch & (F.col("credit") > 0))
        .select("advertiser_id", "creative_id", F.col("kind").alias("event_type"), "credit")
    )


def _linear_by_bucket(clean: DataFrame, impressions: DataFrame, bucket_seconds: int) -> DataFrame:
    inst = materialize(event_instants(clean))
    touches = (
        impressions.where(all_not_null(*PAIR_KEYS, "timestamp"))
        .select(*PAIR_KEYS, F.col("timestamp").alias("t"), "creative_id")
        .distinct()
    )

    # n(e): touches strictly before each event instant.
    ev = inst.select(*PAIR_KEYS, "event_type", F.col("event_timestamp").alias("t"), F.lit(0).alias("side"),
                     F.lit(0).alias("v"))
    tp = touches.select(*PAIR_KEYS, F.lit(None).cast("string").alias("event_type"), "t", F.lit(1).alias("side"),
                        F.lit(1).alias("v"))
    counted = running_sum(ev.unionByName(tp), PAIR_KEYS, "t", ["side"], "v", "n_before", bucket_seconds)
    weights = materialize(
        counted.where((F.col("side") == 0) & (F.col("n_before") > 0)).select(
            *PAIR_KEYS, "event_type", "t", (F.lit(1.0) / F.col("n_before")).alias("w")
        )
    )

    seen = seen_by_creative(weights, touches, bucket_seconds)
    return seen.select("advertiser_id", "creative_id", "event_type", (F.col("seen") * F.col("w")).alias("credit"))


def seen_by_creative(events: DataFrame, touches: DataFrame, bucket_seconds: int) -> DataFrame:
    """``events`` at ``t``, repeated for each creative with touches before them,
    and the number of those as ``seen``. An advertiser has few creatives, but a
    robot can log any number of event types, so touches are not repeated by type."""
    given = touches.withColumn("creative", creative_key())
    # Events are few bytes, but each is repeated for every creative; a shuffle by
    # user would leave all those of a robot to one task.
    shown = F.broadcast(given.select(*PAIR_KEYS, "creative").distinct())
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = events.repartition(tasks, *PAIR_KEYS, "event_type", "t")
    asked = spread.join(shown, PAIR_KEYS).withColumns({"side": F.lit(0), "v": F.lit(0)})
    given = given.select(*PAIR_KEYS, "creative", "t", F.lit(1).alias("side"), F.lit(1).alias("v"))
    counted = running_sum(asked.unionByName(given, allowMissingColumns=True), [*PAIR_KEYS, "creative"], "t", ["side"], "v", "seen", bucket_seconds)
    return counted.where("side = 0 AND seen > 0").withColumn("creative_id", creative_of("creative")).drop("creative", "side", "v")


def creative_key() -> Column:
    """``creative_id`` as a number that is never null, for joins."""
    return F.coalesce(F.col("creative_id").cast("long"), F.lit(NO_CREATIVE))


def creative_of(key: str) -> Column:
    """The ``creative_id`` of a :func:`creative_key`."""
    return F.when(F.col(key) != NO_CREATIVE, F.col(key).cast("int"))


def position_based_credit(
    clean: DataFrame, impressions: DataFrame, bucket_seconds: int = 86400, raw_events: DataFrame | None = None
) -> DataFrame:
    """U-shaped credit per (advertiser_id, creative_id, event_type).

    An event instant's earlier touches (distinct (second, creative), ordered
    by time then creative with nulls last) share one unit: a single touch gets
    all of it, two touches half each, and with ``n >= 3`` touches the first and
    last get 0.4 each and every middle touch 0.2 / (n - 2).

    ``raw_events`` serves as for linear credit.
    """
    busy = busy_keys(PAIR_KEYS, impressions, clean if raw_events is None else raw_events)
    shares = by_size(busy, _position_based, lambda c, i: _position_based_by_bucket(c, i, bucket_seconds), clean, impressions)
    return shares.groupBy("advertiser_id", "creative_id", "event_type").agg(F.sum("credit").alias("credit"))


def _position_based(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    """A middle touch gets the shares of the events after the touch that follows it."""
    touch, n = F.col("event_type").isNull(), F.col("n")
    creative = F.when(touch, F.struct("creative_id"))
    past = Window.partitionBy(*PAIR_KEYS).orderBy("t", touch, F.asc_nulls_last("creative_id")).rowsBetween(Window.unboundedPreceding, 0)
    counted = pair_rows(clean, impressions, "creative_id").select(
        "*",
        F.count(F.when(touch, 1)).over(past).alias("n"),
        F.first(creative, ignorenulls=True).over(past).alias("first"),
        F.last(creative, ignorenulls=True).over(past).alias("last"),
    )
    back = Window.partitionBy(*PAIR_KEYS, "kind").orderBy(F.desc("t"), touch.desc(), F.desc_nulls_first("creative_id"))
    weight = F.when(~touch & (n >= 3), 0.2 / (n - 2))
    later = F.coalesce(F.sum(weight).over(back.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    following = F.last(F.when(touch, F.col("later")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    rows = for_each_type(counted, n > 0).withColumn("later", later).withColumn("middle", following)

    def share(of: str, credit) -> Column:
        return F.struct(F.col(f"{of}.creative_id").alias("creative_id"), credit.alias("credit"))

    end = F.when(n == 1, 1.0).when(n == 2, 0.5).otherwise(0.4)
    shares = F.when(touch, F.array(share("last", F.when(n > 1, F.col("middle")))))
    shares = shares.when(n == 1, F.array(share("first", end))).otherwise(F.array(share("first", end), share("last", end)))
    return rows.select("advertiser_id", F.col("kind").alias("event_type"), F.inline(shares)).where("credit > 0").select(
        "advertiser_id", "creative_id", "event_type", "credit"
    )


def _position_based_by_bucket(clean: DataFrame, impressions: DataFrame, bucket_seconds: int) -> DataFrame:
    """The first touch is the pair's earliest touch; the last is found by an
    as-of join; the others before an event are counted by creative."""
    inst = materialize(event_instants(clean))
    touches = (
        impressions.where(all_not_null(*PAIR_KEYS, "timestamp"))
        .select(*PAIR_KEYS, F.col("timestamp").alias("t"), "creative_id")
        .distinct()
    )
    # The touch that sorts last within a second: a null creative if any, else the largest.
    last_in_second = touches.groupBy(*PAIR_KEYS, "t").agg(
        F.when(F.count(F.lit(1)) > F.count("creative_id"), F.lit(None).cast("int"))
        .otherwise(F.max("creative_id"))
        .alias("last_creative")
    )
    first_touch = touches.groupBy(*PAIR_KEYS).agg(
        F.min(F.struct("t", F.col("creative_id").isNull().alias("_null"), "creative_id")).alias("_f")
    ).select(*PAIR_KEYS, F.col("_f.t").alias("first_t"), F.col("_f.creative_id").alias("first_creative"))

    ev = inst.select(*PAIR_KEYS, "event_type", F.col("event_timestamp").alias("t"), F.lit(0).alias("side"),
                     F.lit(0).alias("v"))
    tp = touches.select(*PAIR_KEYS, F.lit(None).cast("string").alias("event_type"), "t", F.lit(1).alias("side"),
                        F.lit(1).alias("v"))
    counted = running_sum(ev.unionByName(tp), PAIR_KEYS, "t", ["side"], "v", "n", bucket_seconds)
    events = counted.where((F.col("side") == 0) & (F.col("n") > 0)).select(*PAIR_KEYS, "event_type", "t", "n")
    last = asof_backward(events, touches.select(*PAIR_KEYS, F.col("t").alias("_lt")), PAIR_KEYS, "t", "_lt", "last_t")
    events = materialize(
        last.join(last_in_second.withColumnRenamed("t", "last_t"), on=PAIR_KEYS + ["last_t"], how="inner")
        .join(first_touch, on=PAIR_KEYS, how="inner")
        .withColumn("w", F.when(F.col("n") >= 3, F.lit(0.2) / (F.col("n") - 2)).otherwise(F.lit(0.0)))
    )

    end_share = F.when(F.col("n") == 1, F.lit(1.0)).when(F.col("n") == 2, F.lit(0.5)).otherwise(F.lit(0.4))
    firsts = events.select("advertiser_id", F.col("first_creative").alias("creative_id"), "event_type",
                           end_share.alias("credit"))
    lasts = events.where(F.col("n") >= 2).select(
        "advertiser_id", F.col("last_creative").alias("creative_id"), "event_type",
        F.when(F.col("n") == 2, F.lit(0.5)).otherwise(F.lit(0.4)).alias("credit"),
    )

    # Touches of each creative but the event's first and last one.
    ends = sum(F.col(c).eqNullSafe(F.col("creative_id")).cast("int") for c in ("first_creative", "last_creative"))
    weighed = seen_by_creative(events.where("n >= 3"), touches, bucket_seconds)
    middles = weighed.withColumn("middle", F.col("seen") - ends).where("middle > 0").select(
        "advertiser_id", "creative_id", "event_type", (F.col("middle") * F.col("w")).alias("credit")
    )
    return firsts.unionByName(lasts).unionByName(middles).select("advertiser_id", "creative_id", "event_type", "credit")

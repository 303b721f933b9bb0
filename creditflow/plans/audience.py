"""What happens to users after an advertiser's ads reached them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.operators.attribution import event_instants
from creditflow.schemas import PAIR_KEYS
from creditflow.session import materialize

FUNNEL = [("clicked", "click"), ("visited", "visit"), ("purchased", "purchase")]


def first_impressions(impressions: DataFrame) -> DataFrame:
    """Earliest impression time ``at`` per advertiser and user."""
    return impressions.where(all_not_null(*PAIR_KEYS, "timestamp")).groupBy(*PAIR_KEYS).agg(F.min("timestamp").alias("at"))


def first_after(events: DataFrame, event_type: str, start: DataFrame) -> DataFrame:
    """Earliest event of a type strictly after ``at`` of ``start``, as the new
    ``at``; pairs without one are left out. ``events`` are event instants."""
    later = events.where(F.col("event_type") == event_type).join(start, PAIR_KEYS).where(F.col("event_timestamp") > F.col("at"))
    return later.groupBy(*PAIR_KEYS).agg(F.min("event_timestamp").alias("at"))


def conversion_funnel(clean: DataFrame, impressions: DataFrame) -> DataFrame:
    """Users per advertiser who were reached, then clicked, visited and
    purchased, each step strictly after the one before."""
    events = materialize(event_instants(clean.where(F.col("event_type").isin([t for _, t in FUNNEL]))))
    step = materialize(first_impressions(impressions))
    steps = [step.select("advertiser_id", F.lit("reached").alias("step"))]
    for name, event_type in FUNNEL:
        step = materialize(first_after(events, event_type, step))
        steps.append(step.select("advertiser_id", F.lit(name).alias("step")))
    users = steps[0]
    for more in steps[1:]:
        users = users.unionByName(more)
    names = ["reached", *(name for name, _ in FUNNEL)]
    return users.groupBy("advertiser_id").agg(*[F.count(F.when(F.col("step") == n, 1)).alias(f"{n}_users") for n in names])


def conversion_curve(events: DataFrame, impressions: DataFrame, start: int, end: int, days: int = 30) -> DataFrame:
    """Share of reached users who purchase within 1 to ``days`` days.

    Only rows timed from ``start`` up to ``end`` (epoch seconds, exclusive)
    count. Users who did not purchase are watched until the latest time in the
    logs, so the share is the Kaplan-Meier estimate: a user leaves the base
    when no longer watched instead of counting as never purchasing.
    """
    events = events.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    impressions = impressions.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    last = events.select("timestamp").unionByName(impressions.select("timestamp")).agg(F.max("timestamp")).first()[0]

    reached = materialize(first_impressions(impressions))
    bought = first_after(event_instants(events.withColumnRenamed("timestamp", "event_timestamp")), "purchase", reached)
    watched = reached.join(bought.withColumnRenamed("at", "bought_at"), PAIR_KEYS, "left").select(
        "advertiser_id",
        (F.coalesce("bought_at", F.lit(last).cast("long")) - F.col("at")).alias("seconds"),
        F.col("bought_at").isNotNull().cast("long").alias("bought"),
    )
    # One row per advertiser and second of delay, so a window stays bounded by the period.
    per_delay = watched.groupBy("advertiser_id", "seconds").agg(F.count("*").alias("left"), F.sum("bought").alias("bought"))
    still = Window.partitionBy("advertiser_id").orderBy(F.col("seconds").desc())
    stays = 1 - F.col("bought") / F.col("watching")
    per_day = (
        per_delay.withColumn("watching", F.sum("left").over(still))
        .groupBy("advertiser_id", F.ceil(F.col("seconds") / 86400).cast("int").alias("day"))
        .agg(
            F.sum("left").alias("left"),
            F.sum("bought").alias("bought"),
            F.sum(F.when(stays > 0, F.ln(stays))).alias("log_stays"),
            F.max(stays <= 0).alias("all_bought"),
        )
    )
    totals = per_day.groupBy("advertiser_id").agg(
        F.sum("left").alias("users"),
        F.sort_array(F.collect_list(F.struct("day", "bought", F.coalesce("log_stays", F.lit(0.0)).alias("log_stays"), "all_bought"))).alias("found"),
    )
    so_far = F.filter("found", lambda x: x["day"] <= F.col("day"))
    figures = totals.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn("so_far", so_far)
    stayed = F.exp(F.aggregate("so_far", F.lit(0.0), lambda a, x: a + x["log_stays"]))
    purchasers = F.aggregate("so_far", F.lit(0).cast("long"), lambda a, x: a + x["bought"])
    share = F.when(F.exists("so_far", lambda x: x["all_bought"]), 1.0).otherwise(1 - stayed)
    return figures.withColumn("purchasers", purchasers).select(
        "advertiser_id", "day", "users", "purchasers", F.greatest(share, F.col("purchasers") / F.col("users")).alias("converted_share")
    )


def alike_users(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Counts of alike users per advertiser: those who saw equally many other advertisers.

    ``exposed`` of them saw the advertiser's ads and ``others`` did not;
    ``exposed_buyers`` and ``other_buyers`` count the buyers of either kind.
    Only groups with an exposed user are returned; ``other_buyers`` may be null for 0.
    """
    exposed = materialize(first_impressions(impressions))
    seen = exposed.groupBy("user_id").agg(F.count("*").alias("seen"))
    everyone = events.select("user_id").unionByName(impressions.select("user_id")).where("user_id IS NOT NULL").distinct()
    users = materialize(everyone.join(seen, "user_id", "left").select("user_id", F.coalesce("seen", F.lit(0).cast("long")).alias("seen")))
    bought = (
        events.where((F.col("event_type") == "purchase") & all_not_null(*PAIR_KEYS, "timestamp"))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("timestamp").alias("last_purchase"))
    )
    pairs = exposed.join(bought, PAIR_KEYS, "full").join(users, "user_id")
    cells = materialize(
        pairs.groupBy("advertiser_id", "seen").agg(
            F.count("at").alias("exposed"),
            F.count(F.when(F.col("last_purchase") > F.col("at"), 1)).alias("exposed_buyers"),
            F.count(F.when(F.col("at").isNull(), 1)).alias("other_buyers"),
        )
    )
    alike = cells.select("advertiser_id", (F.col("seen") + 1).alias("seen"), F.col("exposed").alias("not_other"), "other_buyers")
    sizes = users.groupBy((F.col("seen") + 1).alias("seen")).agg(F.count("*").alias("size"))
    return (
        cells.where("exposed > 0").drop("other_buyers")
        .join(sizes, "seen", "left")
        .join(alike, ["advertiser_id", "seen"], "left")
        .withColumn("others", F.coalesce("size", F.lit(0)) - F.coalesce("not_other", F.lit(0)))
    )


def exposure_lift(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Buyers among users who saw an advertiser's ads against those expected
    from users who did not but saw equally many other advertisers.

    All figures come from counts per advertiser and number of advertisers
    seen, so users are never compared one by one.
    """
    compared = alike_users(events, impressions)

    def total(value):
        return F.coalesce(F.sum(F.when(F.col("others") > 0, value)), F.lit(0))

    share = F.coalesce("other_buyers", F.lit(0)) / F.when(F.col("others") > 0, F.col("others"))
    return (
        compared.groupBy("advertiser_id")
        .agg(
            total(F.col("exposed")).alias("exposed_users"),
            total(F.col("exposed_buyers")).alias("exposed_buyers"),
            total(F.col("exposed") * share).cast("double").alias("expected_buyers"),
        )
        .withColumn("lift", F.col("exposed_buyers") / F.when(F.col("expected_buyers") > 0, F.col("expected_buyers")))
    )

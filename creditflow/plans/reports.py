"""Attribution reports per advertiser and event type.

Each report is a grouped aggregate over attributed events. Exact distinct
users use Spark's distinct aggregation, which first aggregates on
(group, user) with a map-side combine, so a hot advertiser or user never sends
raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import epoch_day
from creditflow.operators.asof import asof_backward
from creditflow.session import materialize

REPORT_KEYS = ["advertiser_id", "event_type"]


def events_per_user(attributed: DataFrame) -> DataFrame:
    """Attributed events per advertiser, event type and user."""
    return attributed.groupBy("advertiser_id", "event_type", "user_id").agg(F.count(F.lit(1)).alias("count"))


def count_of_events(attributed: DataFrame) -> DataFrame:
    """Attributed events per advertiser and event type (column ``count``)."""
    return attributed.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("count"))


def count_of_users(attributed: DataFrame) -> DataFrame:
    """Exact unique users with an attributed event per advertiser and type."""
    return attributed.groupBy(*REPORT_KEYS).agg(F.count_distinct("user_id").alias("count"))


def events_and_users(attributed: DataFrame) -> DataFrame:
    """Both reports in one aggregate: ``events`` and ``users`` per group."""
    return attributed.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def approx_events_and_users(attributed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact events and a HyperLogLog++ estimate of unique users per group."""
    return attributed.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", relative_sd).cast("long").alias("users_estimate"),
    )


def top_users_per_advertiser(attributed: DataFrame, k: int = 10, salts: int = 64) -> DataFrame:
    """The ``k`` users with most attributed events per advertiser, ties broken
    by user id.

    Per-user counts are ranked in two rounds so a large advertiser's users are
    never sorted by one task: first within (advertiser, hash of user modulo
    ``salts``), keeping ``k`` per group, then among those at most ``k * salts``
    candidates. A user falls in exactly one group, so the result is exact.
    """
    order = [F.col("events").desc(), F.col("user_id").asc()]
    per_user = attributed.groupBy("advertiser_id", "user_id").agg(F.count(F.lit(1)).alias("events"))
    salted = per_user.withColumn("_cf_salt", F.pmod(F.xxhash64("user_id"), F.lit(salts)))
    local = salted.withColumn(
        "_cf_r", F.row_number().over(Window.partitionBy("advertiser_id", "_cf_salt").orderBy(*order))
    ).where(F.col("_cf_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("advertiser_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("advertiser_id", F.col("rank").cast("int"), "user_id", "events")


LATENCY_RANGE_SECONDS = 3600


def latency_distribution(attributed: DataFrame, range_seconds: int = LATENCY_RANGE_SECONDS) -> DataFrame:
    """Exact impression-to-event latency per group: count, min, median, p90,
    max (nearest-rank quantiles, no interpolation) and mean.

    The q-quantile is the latency at rank ceil(q * n). It is found in two
    rounds so no task sorts a whole group: per-value counts are summed into
    latency ranges, running counts over a group's ranges locate the range
    holding each rank, and only those ranges are walked value by value, each
    bounded by the range width.
    """
    lat = (F.col("event_timestamp") - F.col("impression_timestamp")).alias("latency")
    # Per-value counts feed both rounds; written once instead of recomputing
    # the attribution behind them per branch.
    per_value = materialize(
        attributed.groupBy(*REPORT_KEYS, lat)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_r", F.floor(F.col("latency") / F.lit(range_seconds)).cast("long"))
    )
    per_range = per_value.groupBy(*REPORT_KEYS, "_r").agg(
        F.sum("n").alias("rn"),
        F.min("latency").alias("rmin"),
        F.max("latency").alias("rmax"),
        F.sum(F.col("latency").cast("double") * F.col("n")).alias("rsum"),
    )
    w_before = Window.partitionBy(*REPORT_KEYS).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("rn").over(Window.partitionBy(*REPORT_KEYS))
    ranges = (
        per_range.withColumn("before", F.coalesce(F.sum("rn").over(w_before), F.lit(0)))
        .withColumn("total", total)
        .withColumn("t50", F.expr("(total + 1) div 2"))
        .withColumn("t90", F.expr("(total * 9 + 9) div 10"))
    )

    def holds(target: str):
        return (F.col("before") < F.col(target)) & (F.col(target) <= F.col("before") + F.col("rn"))

    stats = ranges.groupBy(*REPORT_KEYS).agg(
        F.max("total").alias("events"),
        F.min("rmin").alias("min_latency"),
        F.max("rmax").alias("max_latency"),
        (F.sum("rsum") / F.max("total")).alias("mean_latency"),
    )
    chosen = ranges.where(holds("t50") | holds("t90")).select(*REPORT_KEYS, "_r", "before", "t50", "t90")
    w_in = Window.partitionBy(*REPORT_KEYS, "_r").orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    walked = per_value.join(chosen, on=REPORT_KEYS + ["_r"], how="inner").withColumn(
        "rank", F.col("before") + F.sum("n").over(w_in)
    )
    picks = walked.groupBy(*REPORT_KEYS).agg(
        F.min(F.when(F.col("rank") >= F.col("t50"), F.col("latency"))).alias("median_latency"),
        F.min(F.when(F.col("rank") >= F.col("t90"), F.col("latency"))).alias("p90_latency"),
    )
    return stats.join(picks, on=REPORT_KEYS).select(
        *REPORT_KEYS, "events", "min_latency", "median_latency", "p90_latency", "max_latency", "mean_latency"
    )


def approx_latency_quantiles(attributed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile latency per group from Spark's
    mergeable quantile sketch (rank error about 1/accuracy), with exact counts."""
    lat = F.col("event_timestamp") - F.col("impression_timestamp")
    agg = attributed.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(lat, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        *REPORT_KEYS,
        "events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def attribution_rate(clean: DataFrame, attributed: DataFrame) -> DataFrame:
    """Share of clean event instants that attribution credits, per group.

    ``clean`` counts distinct (user, second) among the group's clean rows with
    both present (the unit attribution merges on); ``attributed`` is the
    group's attributed rows, 0 if none; ``rate`` is null when ``clean`` is 0.
    """
    base = (
        clean.where(F.col("advertiser_id").isNotNull())
        .groupBy(*REPORT_KEYS)
        .agg(F.count_distinct("user_id", "event_timestamp").alias("clean"))
    )
    credited = count_of_events(attributed).withColumnRenamed("count", "attributed")
    joined = base.join(credited, on=REPORT_KEYS, how="left").withColumn(
        "attributed", F.coalesce(F.col("attributed"), F.lit(0).cast("long"))
    )
    rate = F.when(F.col("clean") > 0, F.col("attributed").cast("double") / F.col("clean"))
    return joined.select(*REPORT_KEYS, "clean", "attributed", rate.alias("rate"))


def creative_of_impressions(impressions: DataFrame) -> DataFrame:
    """Creative named for each impression instant: the smallest non-null
    creative among impression rows of that advertiser, user and second."""
    t = "impression_timestamp" if "impression_timestamp" in impressions.columns else "timestamp"
    return (
        impressions.where(F.col("advertiser_id").isNotNull() & F.col("user_id").isNotNull() & F.col(t).isNotNull())
        .groupBy("advertiser_id", "user_id", F.col(t).alias("impression_timestamp"))
        .agg(F.min("creative_id").alias("creative_id"))
    )


def with_creative(attributed: DataFrame, impressions: DataFrame) -> DataFrame:
    """Attributed rows with the creative of their credited impression."""
    return attributed.join(
        creative_of_impressions(impressions), on=["advertiser_id", "user_id", "impression_timestamp"], how="inner"
    )


def attribution_by_creative(attributed: DataFrame, impressions: DataFrame) -> DataFrame:
    """Attributed events per advertiser, creative and event type."""
    return (
        with_creative(attributed, impressions)
        .groupBy("advertiser_id", "creative_id", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def click_through_by_creative(
    attributed: DataFrame, impressions: DataFrame, click_type: str = "click"
) -> DataFrame:
    """Impressions, attributed clicks and click-through rate per advertiser and
    creative (a null creative is its own group)."""
    shown = (
        impressions.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id", "creative_id")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    clicked = (
        with_creative(attributed.where(F.col("event_type") == click_type), impressions)
        .groupBy("advertiser_id", "creative_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .withColumnRenamed("advertiser_id", "_adv")
        .withColumnRenamed("creative_id", "_cre")
    )
    cond = (shown["advertiser_id"] == clicked["_adv"]) & shown["creative_id"].eqNullSafe(clicked["_cre"])
    joined = shown.join(clicked, cond, "left")
    clicks = F.coalesce(F.col("clicks"), F.lit(0).cast("long"))
    return joined.select(
        "advertiser_id",
        "creative_id",
        "impressions",
        clicks.alias("clicks"),
        (clicks.cast("double") / F.col("impressions")).alias("ctr"),
    )


def events_per_day(attributed: DataFrame) -> DataFrame:
    """Attributed events and unique users per UTC day of the event, advertiser
    and event type; a time with no calendar date gives a null day."""
    return (
        attributed.withColumn("day", epoch_day("event_timestamp"))
        .groupBy("day", *REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def reach_per_day(impressions: DataFrame, approximate: bool = False, relative_sd: float = 0.01) -> DataFrame:
    """Impressions and users reached per UTC day and advertiser; rows with no
    advertiser or time, or a time beyond year 9999, are ignored."""
    rows = impressions.where(F.col("advertiser_id").isNotNull()).withColumn("day", epoch_day("timestamp"))
    rows = rows.where(F.col("day").isNotNull())
    if approximate:
        reach = F.approx_count_distinct("user_id", relative_sd).cast("long").alias("reach_estimate")
    else:
        reach = F.count_distinct("user_id").alias("reach")
    return rows.groupBy("day", "advertiser_id").agg(F.count(F.lit(1)).alias("impressions"), reach)


def click_dedup_summary(events: DataFrame, kept_clicks: DataFrame, click_type: str = "click") -> DataFrame:
    """Logged clicks, kept clicks and removed clicks per advertiser (a null
    advertiser is its own group)."""
    raw = events.where(F.col("event_type") == click_type).groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("raw_clicks")
    )
    kept = kept_clicks.groupBy(F.col("advertiser_id").alias("_adv")).agg(F.count(F.lit(1)).alias("kept_clicks"))
    joined = raw.join(kept, raw["advertiser_id"].eqNullSafe(kept["_adv"]), "left")
    kept_n = F.coalesce(F.col("kept_clicks"), F.lit(0).cast("long"))
    return joined.select(
        "advertiser_id", "raw_clicks", kept_n.alias("kept_clicks"), (F.col("raw_clicks") - kept_n).alias("removed_clicks")
    )


def impression_frequency(impressions: DataFrame) -> DataFrame:
    """How many users of each advertiser saw exactly n of its impressions."""
    per_user = (
        impressions.where(F.col("advertiser_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("advertiser_id", "user_id")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    return per_user.groupBy("advertiser_id", "impressions").agg(F.count(F.lit(1)).alias("users"))


def user_touch_paths(impressions: DataFrame, clean: DataFrame, purchase_type: str = "purchase") -> DataFrame:
    """Each advertiser and user's creatives in time order (ties by creative,
    nulls last), first and last touch, and purchases after the first touch."""
    rows = impressions.where(
        F.col("advertiser_id").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    touches = rows.groupBy("advertiser_id", "user_id").agg(
        F.sort_array(
            F.collect_list(F.struct("timestamp", F.col("creative_id").isNull().alias("n"), "creative_id"))
        ).alias("_path"),
        F.min("timestamp").alias("first_touch"),
        F.max("timestamp").alias("last_touch"),
    )
    purchases = clean.where(
        (F.col("event_type") == purchase_type) & F.col("advertiser_id").isNotNull() & F.col("user_id").isNotNull()
    ).select("advertiser_id", "user_id", "event_timestamp")
    firsts = touches.select("advertiser_id", "user_id", "first_touch")
    bought = (
        purchases.join(firsts, on=["advertiser_id", "user_id"])
        .where(F.col("event_timestamp") > F.col("first_touch"))
        .groupBy("advertiser_id", "user_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return touches.join(bought, on=["advertiser_id", "user_id"], how="left").select(
        "advertiser_id",
        "user_id",
        F.transform("_path", lambda s: s["creative_id"]).alias("touches"),
        "first_touch",
        "last_touch",
        F.coalesce(F.col("purchases"), F.lit(0).cast("long")).alias("purchases"),
    )


def attributed_event_audit(attributed: DataFrame, clean: DataFrame) -> DataFrame:
    """Attributed rows with the sorted distinct event ids merged into them."""
    keys = ["advertiser_id", "user_id", "event_type", "event_timestamp"]
    ids = (
        clean.where(F.col("advertiser_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("event_id")).alias("event_ids"))
    )
    return attributed.join(ids, on=keys, how="inner").select(
        "advertiser_id", "user_id", "event_type", "impression_timestamp", "event_timestamp", "event_ids"
    )


def _profile(df: DataFrame, checks: list[tuple[str, object]]) -> DataFrame:
    """One row per named check with the number of rows meeting it, plus the
    number of repeated rows (all rows minus distinct rows)."""
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("rows")) for name, _ in checks])
        ).alias("s")
    ).select("s.check", "s.rows")
    repeats = (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("duplicate_rows").alias("check"), "rows")
    )
    return stacked.unionByName(repeats)


def event_quality(events: DataFrame) -> DataFrame:
    """Validation profile of the event log: twelve checks with row counts."""
    t, e, u, ty = F.col("timestamp"), F.col("event_id"), F.col("user_id"), F.col("event_type")
    checks = [
        ("rows", F.lit(True)),
        ("null_timestamp", t.isNull()),
        ("zero_timestamp", t == 0),
        ("millisecond_timestamp", t >= 100000000000),
        ("null_event_id", e.isNull()),
        ("long_event_id", F.char_length(e) > 64),
        ("null_advertiser", F.col("advertiser_id").isNull()),
        ("null_user", u.isNull()),
        ("empty_user", u == ""),
        ("null_type", ty.isNull()),
        ("noncanonical_type", ty.isNotNull() & ~ty.isin("click", "visit", "purchase")),
    ]
    return _profile(events, checks)


def impression_quality(impressions: DataFrame) -> DataFrame:
    """Validation profile of the impression log: eleven checks with row counts."""
    t, u = F.col("timestamp"), F.col("user_id")
    checks = [
        ("rows", F.lit(True)),
        ("null_timestamp", t.isNull()),
        ("zero_timestamp", t == 0),
        ("millisecond_timestamp", t >= 100000000000),
        ("null_advertiser", F.col("advertiser_id").isNull()),
        ("null_creative", F.col("creative_id").isNull()),
        ("null_user", u.isNull()),
        ("empty_user", u == ""),
        ("uppercase_user", u.isNotNull() & (u != F.lower(u))),
        ("long_user", F.char_length(u) > 64),
    ]
    return _profile(impressions, checks)


def lookback_sensitivity(last_touch: DataFrame, lookback_days: tuple[int, ...] = (1, 7, 14, 30)) -> DataFrame:
    """Events and unique users per advertiser and type when impressions older
    than each lookback no longer qualify, one block of rows per lookback.

    The latest earlier impression is the closest, so each lookback is a filter
    on the same last-touch rows followed by first response per impression.
    """
    blocks = []
    for days in lookback_days:
        latency = F.try_subtract(F.col("event_timestamp"), F.col("impression_timestamp"))
        within = last_touch.where(latency <= F.lit(int(days) * 86400))
        first = within.groupBy("advertiser_id", "user_id", "event_type", "impression_timestamp").agg(
            F.min("event_timestamp").alias("event_timestamp")
        )
        blocks.append(events_and_users(first).select(F.lit(int(days)).alias("lookback_days"), *REPORT_KEYS, "events", "users"))
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


# Delay bands of a removed click behind the kept click it repeats, in seconds.
REPEAT_DELAY_BANDS = [("0s", 0, 0), ("1-10s", 1, 10), ("11-30s", 11, 30), ("31-60s", 31, 60), ("over 60s", 61, None)]


def _with_key_pairs(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add a non-null (value, is-null) column pair per key part, so null key
    parts match each other in equi-joins."""
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if dtype.typeName() == "string" else F.lit(0)
        df = df.withColumn(f"_cf_p{i}v", F.coalesce(F.col(k), default.cast(dtype))).withColumn(
            f"_cf_p{i}n", F.col(k).isNull()
        )
        cols += [f"_cf_p{i}v", f"_cf_p{i}n"]
    return df, cols


def click_repeat_delays(clicks: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """Removed click rows per advertiser and delay band behind the kept click
    they repeat (the latest kept click of the same key at or before them).

    Logged rows are first counted per (key, second); the kept click each
    second falls behind comes from a non-strict as-of join, so no key's
    clicks are paired with each other.
    """
    counted = clicks.where(F.col("timestamp").isNotNull()).groupBy(*keys, "timestamp").agg(
        F.count(F.lit(1)).alias("_cf_rows")
    )
    counted, pairs = _with_key_pairs(counted, keys)
    anchors, kpairs = _with_key_pairs(kept.select(*keys, F.col("timestamp").alias("_cf_anchor")), keys)
    found = asof_backward(
        counted, anchors.select(*kpairs, "_cf_anchor"), pairs, "timestamp", "_cf_anchor", "_cf_kept", strict=False
    )
    delay = F.col("timestamp") - F.col("_cf_kept")
    repeats = F.when(delay == 0, F.col("_cf_rows") - 1).otherwise(F.col("_cf_rows"))
    band = None
    for name, lo, hi in REPEAT_DELAY_BANDS:
        cond = delay >= lo if hi is None else delay.between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    out = found.select("advertiser_id", band.alias("delay_band"), repeats.alias("repeats")).where(F.col("repeats") > 0)
    return out.groupBy("advertiser_id", "delay_band").agg(F.sum("repeats").alias("repeats"))


def frequency_response(impressions: DataFrame, clean: DataFrame, purchase_type: str = "purchase") -> DataFrame:
    """Purchase rate per advertiser by how many impressions a user saw first.

    For each advertiser and user, ``impressions`` counts their impression rows
    (repeats included) strictly before their first purchase, or all of them
    when they never purchased; users with none are left out. A user converted
    when a purchase followed at least one impression. One row per advertiser
    and count: users, converted users and their share.
    """
    keys = ["advertiser_id", "user_id"]
    shown = impressions.where(
        F.col("advertiser_id").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    bought = (
        clean.where((F.col("event_type") == purchase_type) & F.col("advertiser_id").isNotNull()
                    & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(*keys)
        .agg(F.min("event_timestamp").alias("_first_purchase"))
    )
    before = shown.join(bought, on=keys, how="left").where(
        F.col("_first_purchase").isNull() | (F.col("timestamp") < F.col("_first_purchase"))
    )
    per_user = before.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"), F.max(F.col("_first_purchase").isNotNull()).alias("_converted")
    )
    return per_user.groupBy("advertiser_id", "impressions").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("_converted"), 1)).alias("converted_users"),
        (F.count(F.when(F.col("_converted"), 1)) / F.count(F.lit(1))).alias("conversion_rate"),
    )

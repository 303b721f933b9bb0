"""Orders of creatives that lead to purchases.

Frequent sequences are grown one creative at a time: every part of a frequent
sequence is frequent too, so only users who hold a frequent sequence are joined
to the creatives they saw later. A user's path stays one row per creative
throughout, spread over the cluster by advertiser and user.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.schemas import PAIR_KEYS
from creditflow.session import materialize

LEAST_BUYERS = 10
LEAST_SHARE = 0.05


def creative_paths(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """One row per creative a user saw for an advertiser: when first (``at``),
    and whether the user is a buyer.

    A buyer has a purchase later than the path's first time; of a buyer's
    creatives only those first seen before the earliest such purchase stay.
    """
    seen = (
        impressions.where(all_not_null(*PAIR_KEYS, "creative_id", "timestamp"))
        .groupBy(*PAIR_KEYS, "creative_id")
        .agg(F.min("timestamp").alias("at"))
    )
    purchases = events.where((F.col("event_type") == "purchase") & all_not_null(*PAIR_KEYS, "timestamp"))
    bought = (
        purchases.select(*PAIR_KEYS, "timestamp").distinct()
        .join(seen.groupBy(*PAIR_KEYS).agg(F.min("at").alias("start")), PAIR_KEYS)
        .where("timestamp > start")
        .groupBy(*PAIR_KEYS)
        .agg(F.min("timestamp").alias("bought_at"))
    )
    paths = seen.join(bought, PAIR_KEYS, "left").where("bought_at IS NULL OR at < bought_at")
    return paths.select(*PAIR_KEYS, "creative_id", "at", F.col("bought_at").isNotNull().alias("buyer"))


def creative_sequences(paths: DataFrame, least_buyers: int = LEAST_BUYERS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sequences in the paths of at least ``least_buyers`` buyers and
    ``least_share`` of the advertiser's buyers, of any length.

    A path contains a sequence if each creative was first seen strictly later
    than the one before it. ``users`` counts everyone whose path contains it and
    ``purchase_rate`` is the share of buyers among them.
    """
    paths = materialize(paths)
    enough = (
        paths.where("buyer").groupBy("advertiser_id").agg(F.count_distinct("user_id").alias("all_buyers"))
        .select("advertiser_id", F.greatest(F.lit(least_buyers), F.col("all_buyers") * F.lit(least_share)).alias("enough"))
    )

    def frequent(held: DataFrame) -> DataFrame:
        counts = held.groupBy("advertiser_id", "creatives").agg(F.count_if("buyer").alias("buyers"), F.count("*").alias("users"))
        return materialize(counts.join(enough, "advertiser_id").where("buyers >= enough").drop("enough"))

    # A creative stands once in a path, so a user holds a sequence in one way only.
    held = paths.select(*PAIR_KEYS, "at", "buyer", F.array("creative_id").alias("creatives"))
    found = [frequent(held)]
    names = found[0].select("advertiser_id", F.col("creatives")[0].alias("creative_id"))
    later = materialize(paths.join(names, ["advertiser_id", "creative_id"], "left_semi"))
    later = later.select(*PAIR_KEYS, "creative_id", F.col("at").alias("next_at"))
    while not found[-1].isEmpty():
        kept = held.join(found[-1], ["advertiser_id", "creatives"], "left_semi")
        longer = kept.join(later, PAIR_KEYS).where("next_at > at")
        held = materialize(
            longer.select(*PAIR_KEYS, F.col("next_at").alias("at"), "buyer", F.array_append("creatives", F.col("creative_id")).alias("creatives"))
        )
        found.append(frequent(held))
    return reduce(DataFrame.unionByName, found).withColumn("purchase_rate", F.col("buyers") / F.col("users"))

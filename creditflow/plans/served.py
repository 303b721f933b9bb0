"""Reports on ads served with an id and actions that may name the ad followed.

Deliveries can repeat, so rows of one id are one ad or one action. Credit goes
to the latest strictly earlier ad of the same advertiser and user, in a tie to
the largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.operators.asof import asof_backward
from creditflow.schemas import PAIR_KEYS

_SHOWN = "shown_at"


def with_last_ad(actions: DataFrame, ads: DataFrame) -> DataFrame:
    """``actions`` with ``credited_id``, the ad credited with each; null if none.

    ``actions`` must hold an action once, and ``ads`` an ad.
    """
    latest = (
        ads.where(all_not_null(*PAIR_KEYS, "timestamp"))
        .groupBy(*PAIR_KEYS, F.col("timestamp").alias(_SHOWN))
        .agg(F.max("impression_id").alias("credited_id"))
    )
    timed = asof_backward(actions, latest, PAIR_KEYS, "timestamp", _SHOWN, _SHOWN, how="left")
    return timed.join(latest, [*PAIR_KEYS, _SHOWN], "left").select(*actions.columns, "credited_id")


def attribution_accuracy(served: DataFrame, tracked: DataFrame) -> DataFrame:
    """How often last-touch credit names the ad whose link the user followed.

    One row per advertiser and event type. An action is linked if it names a
    served ad, whoever saw that; ``accuracy`` is null without linked actions.
    """
    ads, actions = served.dropDuplicates(["impression_id"]), tracked.dropDuplicates(["action_id"])
    actions = actions.where(all_not_null("advertiser_id", "event_type"))
    known = ads.select("impression_id", F.lit(True).alias("linked"))
    judged = with_last_ad(actions, ads).join(known, "impression_id", "left")
    credited, same = F.col("credited_id").isNotNull(), F.col("credited_id") == F.col("impression_id")
    return (
        judged.groupBy("advertiser_id", "event_type")
        .agg(
            F.count("linked").alias("linked"),
            F.count_if(F.col("linked") & same).alias("same_ad"),
            F.count_if(F.col("linked") & credited & ~same).alias("other_ad"),
            F.count_if(F.col("linked") & ~credited).alias("no_ad"),
            F.count_if(F.col("linked").isNull() & credited).alias("unlinked_credited"),
        )
        .withColumn("accuracy", F.col("same_ad") / F.when(F.col("linked") > 0, F.col("linked")))
    )


def ad_return(served: DataFrame, tracked: DataFrame) -> DataFrame:
    """Price of each creative's ads against the value of purchases credited to them.

    Purchases of one advertiser, user and second are one. Of those credited to
    an ad only the earliest counts.
    """
    ads, actions = served.dropDuplicates(["impression_id"]), tracked.dropDuplicates(["action_id"])
    purchases = (
        actions.where((F.col("event_type") == "purchase") & all_not_null(*PAIR_KEYS, "timestamp"))
        .groupBy(*PAIR_KEYS, "timestamp")
        .agg(F.sum("value_cents").alias("value_cents"))
    )
    earned = (
        with_last_ad(purchases, ads)
        .where("credited_id IS NOT NULL")
        .groupBy(F.col("credited_id").alias("impression_id"))
        .agg(F.lit(1).alias("bought"), F.min_by("value_cents", "timestamp").alias("value_cents"))
    )
    none = F.lit(0).cast("long")
    return (
        ads.where("advertiser_id IS NOT NULL")
        .join(earned, "impression_id", "left")
        .groupBy("advertiser_id", "creative_id")
        .agg(
            F.count("*").alias("ads"),
            F.coalesce(F.sum("price_micros"), none).alias("spend_micros"),
            F.count("bought").alias("purchases"),
            F.coalesce(F.sum("value_cents"), none).alias("revenue_cents"),
        )
        .withColumn("return_on_spend", F.col("revenue_cents") * 10000 / F.when(F.col("spend_micros") != 0, F.col("spend_micros")))
    )


AD_RETURN_SCHEMA = (
    "advertiser_id INT, creative_id INT, ads BIGINT, spend_micros BIGINT, purchases BIGINT, revenue_cents BIGINT, return_on_spend DOUBLE"
)

_ONCE_SQL = """
WITH ads AS (SELECT impression_id, any_value(timestamp) AS t, any_value(advertiser_id) AS a, any_value(user_id) AS u,
                    any_value(creative_id) AS c, any_value(price_micros) AS price FROM served_ads GROUP BY 1),
actions AS (SELECT action_id, any_value(timestamp) AS t, any_value(advertiser_id) AS a, any_value(user_id) AS u,
                   any_value(event_type) AS kind, any_value(impression_id) AS followed, any_value(value_cents) AS cents
            FROM tracked_actions GROUP BY 1)
"""

ATTRIBUTION_ACCURACY_SQL = _ONCE_SQL + """,
judged AS (SELECT x.a, x.kind, x.followed, x.followed IN (SELECT impression_id FROM ads) AS linked,
                  (SELECT max((i.t, i.impression_id)) FROM ads i WHERE i.a = x.a AND i.u = x.u AND i.t < x.t) AS last
           FROM actions x WHERE x.a IS NOT NULL AND x.kind IS NOT NULL),
named AS (SELECT *, last[2] AS credited FROM judged)
SELECT a AS advertiser_id, kind AS event_type, count(*) FILTER (linked) AS linked,
       count(*) FILTER (linked AND credited = followed) AS same_ad,
       count(*) FILTER (linked AND credited <> followed) AS other_ad,
       count(*) FILTER (linked AND credited IS NULL) AS no_ad,
       count(*) FILTER (linked IS NOT TRUE AND credited IS NOT NULL) AS unlinked_credited,
       count(*) FILTER (linked AND credited = followed) / nullif(count(*) FILTER (linked), 0) AS accuracy
FROM named GROUP BY ALL
"""

AD_RETURN_SQL = _ONCE_SQL + """,
purchases AS (SELECT a, u, t, sum(cents) AS cents FROM actions
              WHERE kind = 'purchase' AND a IS NOT NULL AND u IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
credited AS (SELECT p.t, p.cents, (SELECT max((i.t, i.impression_id)) FROM ads i WHERE i.a = p.a AND i.u = p.u AND i.t < p.t) AS last
             FROM purchases p),
earned AS (SELECT last[2] AS id, arg_min(coalesce(cents, 0), t) AS cents FROM credited WHERE last IS NOT NULL GROUP BY 1)
SELECT a AS advertiser_id, c AS creative_id, count(*) AS ads, coalesce(sum(price), 0)::BIGINT AS spend_micros, count(id) AS purchases,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
       coalesce(sum(cents), 0)::DOUBLE * 10000 / nullif(coalesce(sum(price), 0), 0)::DOUBLE AS return_on_spend
FROM ads LEFT JOIN earned ON id = impression_id WHERE a IS NOT NULL GROUP BY a, c
"""

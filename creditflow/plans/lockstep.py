"""User ids that see ads in lockstep, such as automated browsers on one schedule.

Two users are compared by the advertisers and hours in which ads were served to
them. Comparing everyone is out of reach, so each user gets a MinHash signature:
the chance that one of its values agrees for two users is their similarity.
Users who agree on a whole band of values are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null, epoch_hour_start
from creditflow.session import materialize

LEAST_HOURS = 10
LEAST_SIMILARITY = 0.7
# A pair of similarity 0.7 shares no band with a chance of (1 - 0.7^4)^24, or 0.14 %.
BANDS = 24
BAND_WIDTH = 4


def lockstep_users(served: DataFrame, least_hours: int = LEAST_HOURS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of users who share at least ``least_similarity`` of their hours.

    Users with fewer than ``least_hours`` hours are left out. ``shared_hours``
    and ``similarity`` (shared hours over hours of either) are exact; a pair just
    above the bound is missed with a chance of 0.14 %.
    """
    hours = materialize(
        served.where(all_not_null("user_id", "advertiser_id", "timestamp"))
        .select("user_id", "advertiser_id", epoch_hour_start("timestamp").alias("hour"))
        .distinct()
    )
    smallest = [F.min(F.xxhash64("advertiser_id", "hour", F.lit(i))).alias(f"h{i}") for i in range(BANDS * BAND_WIDTH)]
    bands = [F.xxhash64(*[f"h{i}" for i in range(b * BAND_WIDTH, (b + 1) * BAND_WIDTH)]) for b in range(BANDS)]
    users = materialize(
        hours.groupBy("user_id").agg(F.count("*").alias("hours"), *smallest)
        .where(F.col("hours") >= least_hours)
        .select("user_id", "hours", F.array(*bands).alias("bands"))
    )

    def side(name: str) -> DataFrame:
        return users.select(F.col("user_id").alias(f"user_{name}"), F.col("hours").alias(f"hours_{name}"),
                            F.col("bands").alias(f"bands_{name}"), F.posexplode("bands").alias("band", "value"))

    # Only the first band that two users share brings them together, so a pair comes once.
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda a, b: a == b), True) - 1
    fewer, more = F.least("hours_a", "hours_b"), F.greatest("hours_a", "hours_b")
    pairs = (
        side("a").join(side("b"), ["band", "value"])
        .where((F.col("user_a") < F.col("user_b")) & (fewer >= more * least_similarity) & (first_shared == F.col("band")))
        .select("user_a", "user_b", "hours_a", "hours_b")
    )
    of_a = hours.withColumnRenamed("user_id", "user_a")
    of_b = hours.withColumnRenamed("user_id", "user_b")
    shared = (
        pairs.join(of_a, "user_a").join(of_b, ["user_b", "advertiser_id", "hour"])
        .groupBy("user_a", "user_b", "hours_a", "hours_b")
        .agg(F.count("*").alias("shared_hours"))
    )
    similarity = F.col("shared_hours") / (F.col("hours_a") + F.col("hours_b") - F.col("shared_hours"))
    return shared.select("user_a", "user_b", "shared_hours", similarity.alias("similarity")).where(F.col("similarity") >= least_similarity)


LOCKSTEP_USERS_SQL = """
WITH hours AS (SELECT DISTINCT user_id AS u, advertiser_id AS a, floor(timestamp / 3600) AS h FROM served_ads
               WHERE user_id IS NOT NULL AND advertiser_id IS NOT NULL AND timestamp IS NOT NULL),
sizes AS (SELECT u, count(*) AS n FROM hours GROUP BY u HAVING count(*) >= 10),
pairs AS (SELECT x.u AS user_a, y.u AS user_b, count(*) AS shared_hours FROM hours x JOIN hours y ON x.a = y.a AND x.h = y.h AND x.u < y.u GROUP BY ALL)
SELECT user_a, user_b, shared_hours, shared_hours / (p.n + q.n - shared_hours) AS similarity
FROM pairs JOIN sizes p ON p.u = user_a JOIN sizes q ON q.u = user_b WHERE shared_hours / (p.n + q.n - shared_hours) >= 0.7
"""

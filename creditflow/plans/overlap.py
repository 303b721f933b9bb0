"""How many users advertisers share, from small stored summaries.

A Theta sketch keeps the smallest hashes of a set of users. Sketches of single
days unite to one of any range of days, and two of them tell how large their
union, intersection and differences are, so the log is read once for all later
questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null, epoch_day

# Logarithm of the number of hashes kept. Smaller audiences are counted exactly;
# for larger ones the standard error is 0.8 % of the users in either audience.
SKETCH_SIZE = 14


def daily_audiences(impressions: DataFrame) -> DataFrame:
    """``day`` (UTC), ``advertiser_id`` and ``audience``, a sketch of the users reached."""
    reached = impressions.where(all_not_null("advertiser_id", "user_id")).withColumn("day", epoch_day("timestamp")).where("day IS NOT NULL")
    return reached.groupBy("day", "advertiser_id").agg(F.expr(f"theta_sketch_agg(user_id, {SKETCH_SIZE})").alias("audience"))


def audience_overlap(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated users in either, both and only one of two advertisers' audiences.

    ``daily`` is what :func:`daily_audiences` returned; both days are included.
    One row per pair of advertisers that reached anybody, also if they share
    nobody: every pair is part of the answer. The log's size plays no part.
    """
    chosen = daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    whole = chosen.groupBy("advertiser_id").agg(F.expr(f"theta_union_agg(audience, {SKETCH_SIZE})").alias("audience"))
    a = whole.select(F.col("advertiser_id").alias("advertiser_a"), F.col("audience").alias("a")).repartition("advertiser_a")
    b = whole.select(F.col("advertiser_id").alias("advertiser_b"), F.col("audience").alias("b"))
    sets = {"either": f"theta_union(a, b, {SKETCH_SIZE})", "both": "theta_intersection(a, b)", "only_a": "theta_difference(a, b)", "only_b": "theta_difference(b, a)"}
    sizes = [F.expr(f"theta_sketch_estimate({s})").cast("long").alias(name) for name, s in sets.items()]
    return a.join(b, F.col("advertiser_a") < F.col("advertiser_b")).select("advertiser_a", "advertiser_b", *sizes)

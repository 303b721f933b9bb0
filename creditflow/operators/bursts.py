"""Hours in which a count stays far above or below what is usual.

A cumulative-sum detector adds up how far each hour exceeds a limit and starts
again at 0 whenever the sum would fall below it. That sum equals the plain
running total minus the lowest running total so far, so windows compute it and
no hour waits for the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
WEEK_HOURS = 168


def hourly_counts(times: DataFrame, key: str, start: int, hours: int) -> DataFrame:
    """``key``, ``hour`` (from 0) and ``n``: rows per key and hour, 0 included.

    ``times`` has ``key`` and ``timestamp`` (epoch seconds). ``start`` is the
    first hour's. Every key with a row gets all hours, also if none of its rows
    falls into them.
    """
    hour = F.floor((F.col("timestamp") - start) / HOUR)
    counted = times.groupBy(key, F.when((hour >= 0) & (hour < hours), hour).alias("hour")).agg(F.count("*").alias("n"))
    every = counted.select(key).distinct().select(key, F.explode(F.expr(f"sequence(0L, {hours - 1}L)")).alias("hour"))
    return every.join(counted, [key, "hour"], "left").select(key, "hour", F.coalesce("n", F.lit(0)).alias("n"))


def volume_alerts(counts: DataFrame, key: str, threshold: float = 10.0) -> DataFrame:
    """Surges and drops in the ``n`` of each ``key`` over its ``hour``.

    What is usual is the median of the same hour of the week. A surge adds up
    ``n`` beyond twice the usual number and one more, a drop what is missing to
    half of it. An alert begins when that sum reaches ``threshold`` and lasts
    until the sum is back at 0. Returns ``key``, ``kind``, ``first_hour``,
    ``last_hour``, and ``n`` and ``usual`` summed over the alert.

    Windows hold one row per hour of a key, however many rows were counted.
    """
    same_hour = Window.partitionBy(key, F.col("hour") % WEEK_HOURS)
    usual = counts.withColumn("usual", F.median("n").over(same_hour))
    kinds = {"surge": F.col("n") - 2 * F.col("usual") - 1, "drop": F.col("usual") / 2 - F.col("n")}
    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), s.alias("step")) for k, s in kinds.items()])).alias("s")
    rows = usual.select(key, "hour", "n", "usual", steps).select(key, "hour", "n", "usual", "s.*")

    def so_far(value: Column, *more: str) -> Column:
        return value.over(Window.partitionBy(key, "kind", *more).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))

    scored = rows.withColumn("total", so_far(F.sum("step")))
    scored = scored.withColumn("score", F.col("total") - F.least(F.lit(0.0), so_far(F.min("total"))))
    # Hours between two zeros belong together; the zero itself leads its run.
    runs = scored.withColumn("run", so_far(F.count_if(F.col("score") == 0))).where("score > 0")
    alert = runs.withColumn("alert", so_far(F.max(F.col("score") >= threshold), "run")).where("alert")
    return alert.groupBy(key, "kind", "run").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.sum("n").alias("n"), F.sum("usual").alias("usual")
    ).drop("run")

"""Shapley values of the purchase rate over the creatives that users saw.

A coalition of creatives is worth the share of buyers among the users who saw
none but its creatives; no such users, no worth. A creative's value is what it
adds to the rate on average over all orders in which creatives can join.
Values of an advertiser sum to its purchase rate over all reached users.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import materialize

# Functions that run in Python workers travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to so many creatives all coalitions are weighed; above, orders are sampled.
EXACT_CREATIVES = 12
ORDERS = 400


def exact_values(sets: pd.DataFrame) -> pd.DataFrame:
    """Values of one advertiser's creatives from the rates of all coalitions."""
    creatives = sorted({c for own in sets["creatives"] for c in own})
    n, place = len(creatives), {c: i for i, c in enumerate(creatives)}
    totals = np.zeros((2, 1 << n))
    for own, users, buyers in zip(sets["creatives"], sets["users"], sets["buyers"]):
        totals[:, sum(1 << place[c] for c in own)] += users, buyers
    masks = np.arange(1 << n)
    for i in range(n):  # sums over all subsets, one creative at a time
        holds = masks[masks >> i & 1 == 1]
        totals[:, holds] += totals[:, holds ^ (1 << i)]
    rates = np.divide(totals[1], totals[0], out=np.zeros(1 << n), where=totals[0] > 0)
    sizes = np.bitwise_count(masks).astype(int)
    orders = np.array([factorial(k) * factorial(n - k - 1) / factorial(n) for k in range(n)])
    values = []
    for i in range(n):
        without = masks[masks >> i & 1 == 0]
        values.append(float((orders[sizes[without]] * (rates[without | 1 << i] - rates[without])).sum()))
    return pd.DataFrame({"advertiser_id": sets["advertiser_id"].iloc[0], "creative_id": creatives, "value": values})


def hashed(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """XXH64 of 32-bit integers, as Spark's ``xxhash64`` gives it."""
    h = np.asarray(seed).astype(np.uint64) + np.uint64(0x27D4EB2F165667C5 + 4)
    h = h ^ (values.astype(np.uint32).astype(np.uint64) * np.uint64(0x9E3779B185EBCA87))
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x165667B19E3779F9)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return (h ^ (h >> np.uint64(32))).view(np.int64)


def _completed_by(orders: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For sets of creatives, the users and buyers whose last creative in order
    ``number`` is ``creative_id``, summed over each batch of sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            advertiser = batch["advertiser_id"].to_numpy().astype(np.int64)
            sizes = batch["creatives"].value_lengths().to_numpy()
            # Both ids in one number, which keeps the sign of either.
            held = np.repeat(advertiser << 32, sizes) | batch["creatives"].flatten().to_numpy().astype(np.uint32).astype(np.int64)
            known, which = np.unique(held, return_inverse=True)
            owner, creative = (known >> 32).astype(np.int32), known.astype(np.uint32).view(np.int32)
            starts, people = np.cumsum(sizes) - sizes, [batch[c].to_numpy() for c in ("users", "buyers")]
            place = np.empty(len(known), np.int64)
            for number in range(1, orders + 1):
                order = np.lexsort((creative, hashed(creative, hashed(np.array([number]), 42))))
                place[order] = np.arange(len(order))
                last = order[np.maximum.reduceat(place[which], starts)]
                users, buyers = (np.bincount(last, n, len(known)).astype(np.int64) for n in people)
                found = np.flatnonzero(users)
                columns = owner[found], np.full(len(found), number, np.int32), creative[found], users[found], buyers[found]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["advertiser_id", "number", "creative_id", "users", "buyers"])

    return run


def sampled_values(sets: DataFrame, orders: int = ORDERS) -> DataFrame:
    """Values as means over random orders, each given by a hash of the creative.

    In one order, users count from the last of their creatives on, so the rates
    of all its coalitions are running sums over the advertiser's creatives.
    """
    creatives = sets.select("advertiser_id", F.explode("creatives").alias("creative_id")).distinct()
    joined = creatives.select("*", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("number"))
    # Sets are few bytes but much work, so a fixed number of tasks shares them.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    complete = (
        sets.select("advertiser_id", "creatives", "users", "buyers")
        .repartition(tasks, "advertiser_id", "creatives")
        .mapInArrow(_completed_by(orders), "advertiser_id INT, number INT, creative_id INT, users BIGINT, buyers BIGINT")
        .groupBy("advertiser_id", "number", "creative_id")
        .agg(F.sum("users").alias("users"), F.sum("buyers").alias("buyers"))
    )
    order = Window.partitionBy("advertiser_id", "number").orderBy(F.xxhash64("number", "creative_id"), "creative_id")
    rate = F.coalesce(F.try_divide(F.sum("buyers").over(order), F.sum("users").over(order)), F.lit(0.0))
    return (
        joined.join(complete, ["advertiser_id", "number", "creative_id"], "left")
        .withColumn("rate", rate)
        .withColumn("added", F.col("rate") - F.coalesce(F.lag("rate").over(order), F.lit(0.0)))
        .groupBy("advertiser_id", "creative_id")
        .agg((F.sum("added") / orders).alias("value"))
    )


def shapley_values(users: DataFrame, exact_creatives: int = EXACT_CREATIVES) -> DataFrame:
    """Value and credit per advertiser and creative.

    ``users`` has one row per advertiser and user with ``creatives`` (distinct
    ones seen before the first purchase, or ever) and ``converted``. Returns
    ``advertiser_id``, ``creative_id``, ``value`` (part of the purchase rate),
    ``shapley_credit`` (the same part of the purchases), ``users`` who saw the
    creative and ``converting_users`` among them. Values can be negative.
    """
    sets = materialize(
        users.groupBy("advertiser_id", F.array_sort("creatives").alias("creatives")).agg(
            F.count("*").alias("users"), F.count_if("converted").alias("buyers")
        )
    )
    seen = sets.select("advertiser_id", F.explode("creatives").alias("creative_id"), "users", "buyers")
    seen = seen.groupBy("advertiser_id", "creative_id").agg(F.sum("users").alias("users"), F.sum("buyers").alias("converting_users"))
    sizes = seen.groupBy("advertiser_id").agg((F.count("*") <= exact_creatives).alias("few"))
    reached = sets.groupBy("advertiser_id").agg(F.sum("users").alias("reached"))
    sized = sets.join(sizes, "advertiser_id")
    # At most 2 ** exact_creatives rows per advertiser.
    exact = sized.where("few").drop("few").groupBy("advertiser_id").applyInPandas(exact_values, "advertiser_id INT, creative_id INT, value DOUBLE")
    values = exact.unionByName(sampled_values(sized.where("NOT few").drop("few")))
    return (
        values.join(seen, ["advertiser_id", "creative_id"])
        .join(reached, "advertiser_id")
        .select("advertiser_id", "creative_id", "value", (F.col("value") * F.col("reached")).alias("shapley_credit"), "users", "converting_users")
    )

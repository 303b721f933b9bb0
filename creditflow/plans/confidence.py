"""Intervals for the attribution rate and the exposure lift.

An interval tells how far a figure would move had other users been logged. The
bootstrap draws as many users as there are, with replacement, and computes the
figure anew, many times over. Users who add the same to a figure are
interchangeable, so only their number matters: each redraw takes those numbers
from a multinomial distribution, which is exactly what drawing single users
gives. The users are thus read once, whatever the number of redraws, and a task
holds one row per kind of user.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import all_not_null
from creditflow.plans.audience import alike_users
from creditflow.plans.reports import REPORT_KEYS

# Executors get this module's code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REDRAWS = 2000
_CELLS_AT_ONCE = 4_000_000
_INTERVAL = "measure STRING, advertiser_id INT, event_type STRING, value DOUBLE, low DOUBLE, high DOUBLE"


def redraw(sizes: np.ndarray, users: int, figure, seed: int, redraws: int = REDRAWS) -> np.ndarray:
    """Values of ``figure`` over redraws of ``users`` users, without undefined ones.

    ``sizes`` counts the users of each kind that matters; the rest of the users
    can be drawn too and add nothing. ``figure`` takes counts with one row per
    redraw and one column per kind.
    """
    rng = np.random.default_rng(seed)
    shares = np.append(sizes, max(users - sizes.sum(), 0)) / max(users, sizes.sum())
    block = max(1, _CELLS_AT_ONCE // len(shares))
    values = [figure(rng.multinomial(users, shares, min(block, redraws - at))[:, :-1]) for at in range(0, redraws, block)]
    found = np.concatenate(values)
    return found[~np.isnan(found)]


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.full(len(part), np.nan), where=whole > 0)


def _row(measure: str, advertiser: int, event_type: str | None, kinds: pd.DataFrame, figure) -> pd.DataFrame:
    sizes = kinds["size"].to_numpy(np.int64)
    value = figure(sizes[None, :])[0]
    if np.isnan(value):
        return pd.DataFrame(columns=["measure", "advertiser_id", "event_type", "value", "low", "high"])
    seed = zlib.crc32(repr((measure, int(advertiser), event_type)).encode())
    low, high = np.quantile(redraw(sizes, int(kinds["users"].iloc[0]), figure, seed), [0.025, 0.975], method="inverted_cdf")
    return pd.DataFrame([[measure, advertiser, event_type, value, low, high]],
                        columns=["measure", "advertiser_id", "event_type", "value", "low", "high"])


def _rate_interval(kinds: pd.DataFrame) -> pd.DataFrame:
    kinds = kinds.sort_values(["clean", "attributed"])
    clean, attributed = kinds["clean"].to_numpy(float), kinds["attributed"].to_numpy(float)
    first = kinds.iloc[0]
    return _row("attribution_rate", first["advertiser_id"], first["event_type"], kinds,
                lambda drawn: _ratio(drawn @ attributed, drawn @ clean))


def _lift_interval(kinds: pd.DataFrame) -> pd.DataFrame:
    # Four columns of counts per group of alike users, in this order.
    kinds = kinds.sort_values(["seen", "exposed", "buyer"], ascending=[True, False, False])

    def lift(drawn: np.ndarray) -> np.ndarray:
        buyers, exposed_rest, other_buyers, other_rest = (drawn[:, i::4] for i in range(4))
        others = other_buyers + other_rest
        share = np.divide(other_buyers, others, out=np.zeros(others.shape), where=others > 0)
        expected = ((buyers + exposed_rest) * share).sum(axis=1)
        return _ratio((buyers * (others > 0)).sum(axis=1), expected)

    return _row("exposure_lift", kinds["advertiser_id"].iloc[0], None, kinds, lift)


def attribution_rate_intervals(clean: DataFrame, attributed: DataFrame, users: int) -> DataFrame:
    """95 % interval of each advertiser's and event type's attribution rate.

    ``users`` is the number of users of both logs, from :func:`count_users`.
    """
    keys = [*REPORT_KEYS, "user_id"]
    happened = (
        clean.where(all_not_null("advertiser_id", "user_id", "event_timestamp"))
        .groupBy(*keys, "event_timestamp").agg(F.lit(1).alias("clean"))
        .groupBy(*keys).agg(F.count("*").alias("clean"))
    )
    credited = attributed.groupBy(*keys).agg(F.count("*").alias("attributed"))
    kinds = (
        happened.join(credited, keys, "left")
        .groupBy(*REPORT_KEYS, "clean", F.coalesce("attributed", F.lit(0)).alias("attributed"))
        .agg(F.count("*").alias("size"))
    )
    return kinds.withColumn("users", F.lit(users)).groupBy(*REPORT_KEYS).applyInPandas(_rate_interval, _INTERVAL)


def exposure_lift_intervals(events: DataFrame, impressions: DataFrame, users: int) -> DataFrame:
    """95 % interval of each advertiser's exposure lift; ``users`` as above."""
    none = F.lit(0).cast("long")
    counts = alike_users(events, impressions).withColumn("other_buyers", F.coalesce("other_buyers", none))

    def kind(exposed: bool, buyer: bool, size):
        return F.struct(F.lit(exposed).alias("exposed"), F.lit(buyer).alias("buyer"), size.cast("long").alias("size"))

    kinds = F.array(
        kind(True, True, F.col("exposed_buyers")),
        kind(True, False, F.col("exposed") - F.col("exposed_buyers")),
        kind(False, True, F.col("other_buyers")),
        kind(False, False, F.col("others") - F.col("other_buyers")),
    )
    rows = counts.select("advertiser_id", "seen", F.inline(kinds))
    return rows.withColumn("users", F.lit(users)).groupBy("advertiser_id").applyInPandas(_lift_interval, _INTERVAL)


def count_users(events: DataFrame, impressions: DataFrame) -> int:
    """Number of distinct users of both logs."""
    return events.select("user_id").unionByName(impressions.select("user_id")).agg(F.count_distinct("user_id")).first()[0]

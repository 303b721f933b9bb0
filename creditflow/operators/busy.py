"""Which keys have too many rows for one task.

Most advertisers see a user a few times. Their rows are cheapest to handle
together: shuffled once by key, then only sorted and scanned. A robot's key can
hold a large share of the whole log, and must be cut into stretches of time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 16
BUSY_ROWS = 200_000


def busy_keys(keys: Sequence[str], *logs: DataFrame) -> Column | None:
    """Condition that holds for every key with more than ``BUSY_ROWS`` rows;
    None when there is no such key.

    Rows are counted by hash of their key, so a few small keys that share a hash
    with a large one count as busy too. Runs one small job over the keys.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    rows = reduce(DataFrame.unionAll, [log.select(slot.alias("slot")) for log in logs])
    # At most one number per BUSY_ROWS rows, and never more than SLOTS.
    full = rows.groupBy("slot").count().where(F.col("count") > BUSY_ROWS).collect()
    return slot.isin([r.slot for r in full]) if full else None


def by_size(busy: Column | None, small: Callable[..., DataFrame], large: Callable[..., DataFrame], *logs: DataFrame) -> DataFrame:
    """``small`` of the rows of ``logs`` whose key isn't busy, and ``large`` of the others."""
    if busy is None:
        return small(*logs)
    return small(*[log.where(~busy) for log in logs]).unionByName(large(*[log.where(busy) for log in logs]))

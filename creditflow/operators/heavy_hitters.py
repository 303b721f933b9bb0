"""Frequent values in one pass with mergeable Misra-Gries summaries.

Each partition streams its Arrow batches through a summary of at most ``k``
counters: batch counts are added in, and whenever more than ``k`` values are
held, the ``(k+1)``-th largest count is subtracted from all and non-positive
counters are dropped. A value's counter then underestimates its true count by
at most ``n / (k + 1)`` for ``n`` rows seen. Partition summaries are merged by
summing, which keeps the bound at ``N / (k + 1)`` overall, so only about
``k`` rows per partition are shuffled whatever the data size.
"""

from __future__ import annotations

import math
import sys
from typing import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship the partition summary by value so executors need only pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNT = "_cf_count"


def _summarize(col: str, k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch.column(col)
            seen += len(values) - values.null_count
            vc = pc.value_counts(values.drop_null())
            if len(vc) == 0:
                continue
            batch_counts = pd.Series(
                vc.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                index=vc.field("values").to_pylist(),
            )
            counters = counters.add(batch_counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        users = list(counters.index) + [None]
        counts = list(counters.to_numpy(dtype="int64")) + [seen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(users, type=pa.string()), pa.array(counts, type=pa.int64())], names=[col, _COUNT]
        )

    return summarize


def heavy_hitters(
    df: DataFrame, col: str, share: float = 0.01, lower_share: float = 0.009, estimate_name: str = "estimate"
) -> DataFrame:
    """Values of ``col`` (non-null, compared exactly) holding at least
    ``share`` of the non-null rows, and none below ``lower_share``.

    The summary size is chosen so the undercount is at most half the gap
    between the two shares; the estimate is the merged counter.
    """
    gap = (share - lower_share) / 2.0
    if gap <= 0:
        raise ValueError("share must exceed lower_share")
    k = int(math.ceil(1.0 / gap))
    threshold = lower_share + gap
    schema = T.StructType([T.StructField(col, T.StringType(), True), T.StructField(_COUNT, T.LongType(), False)])
    summaries = df.select(F.col(col).cast("string").alias(col)).mapInArrow(_summarize(col, k), schema)
    merged = summaries.groupBy(col).agg(F.sum(_COUNT).alias(_COUNT))
    total = merged.where(F.col(col).isNull()).select(F.col(_COUNT).alias("_cf_total"), F.lit(0).alias("_cf_one"))
    candidates = merged.where(F.col(col).isNotNull()).withColumn("_cf_one", F.lit(0))
    # The total is a single row, so broadcasting it is bounded by construction.
    joined = candidates.join(F.broadcast(total), on="_cf_one", how="inner")
    return joined.where(F.col(_COUNT) >= F.col("_cf_total") * F.lit(threshold)).select(
        col, F.col(_COUNT).alias(estimate_name)
    )

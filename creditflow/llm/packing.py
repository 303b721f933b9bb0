"""Length buckets of least padding, and batches of a token budget in them.

Sequences of one batch are padded to one length. Given a number of buckets,
dynamic programming over the histogram of all lengths finds the boundaries
that add the fewest padding tokens; batches are then filled inside a bucket.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from creditflow.llm.storage import convert_column, kept_by_worker, shuffle_width, stored
from creditflow.llm.token_files import default_tokenizer_file, word_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row's whole ``text``, one end token
    included; a null text counts as empty."""
    encoder = kept_by_worker(docs.sparkSession, word_encoder(tokenizer_file or default_tokenizer_file(), 100_000, 50_000))

    def make():
        count = encoder().count
        return lambda texts: pa.array(count(texts.to_pylist()) + 1)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return convert_column(texts, "text", "n_tokens", LongType(), make, most_bytes=1 << 21)


def bucket_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend; each sequence is padded to its bucket's upper length.
    """
    if not lengths:
        return []
    before = [0, *accumulate(counts)]
    # Padded tokens of all shorter sequences in the buckets so far.
    total, choices = [0] + [lengths[j] * before[j + 1] for j in range(len(lengths))], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total, chosen = one_more_bucket(lengths, before, total)
        choices.append(chosen)
    ends, last = [], len(lengths)
    for chosen in reversed(choices):
        ends.append(lengths[last - 1])
        last = chosen[last - 1]
        if not last:
            return ends[::-1]
    return [lengths[last - 1], *ends[::-1]]


def one_more_bucket(lengths: list[int], before: list[int], total: list[int]) -> tuple[list[int], list[int]]:
    """Least tokens with one bucket more, and where that bucket begins.

    A last bucket from i to j costs ``total[i] + lengths[j] * (before[j + 1] -
    before[i])``: for each i a line in ``lengths[j]``. Lines get steeper and
    lengths longer, so the lower hull is walked once, in linear time and memory.
    """
    hull: list[int] = []
    least, chosen, at = [0], [], 0
    for j, length in enumerate(lengths):
        while len(hull) > at + 1:
            a, b = hull[-2:]
            if (total[j] - total[a]) * (before[b] - before[a]) > (total[b] - total[a]) * (before[j] - before[a]):
                break
            hull.pop()
        hull.append(j)
        while at + 1 < len(hull) and total[hull[at + 1]] - length * before[hull[at + 1]] <= total[hull[at]] - length * before[hull[at]]:
            at += 1
        least.append(total[hull[at]] + length * (before[j + 1] - before[hull[at]]))
        chosen.append(hull[at])
    return least, chosen


def pack(counts: DataFrame, max_length: int = 2048, buckets: int = 8, batch_tokens: int = 65536) -> DataFrame:
    """Assign every document's tokens to padded batches.

    ``counts`` has ``doc_id`` and ``n_tokens``. Documents over ``max_length``
    tokens are cut into sequences of that length and a rest. Returns one row
    per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket_length``
    (what it is padded to), ``batch`` (numbered inside its bucket from 0) and
    ``slot`` in the batch. A batch holds ``batch_tokens // bucket_length``
    sequences, one at least; only the last batch of a bucket can hold fewer.
    Null or non-positive counts have no sequence; repeated rows are packed each time.
    """
    spark = counts.sparkSession
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_length).cast("long")))
    pieces = (
        counts.where("n_tokens > 0")
        .select("doc_id", "n_tokens", starts.alias("token_start"))
        .withColumn("n_tokens", F.least(F.lit(max_length), F.col("n_tokens") - F.col("token_start")))
    )
    # At most max_length rows, whatever the input.
    histogram = sorted(pieces.groupBy("n_tokens").count().collect())
    bounds = bucket_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    bucket = F.lit(None).cast("long")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(bucket)

    # A bucket can hold most rows, so it is numbered in slices: a count per
    # slice gives each slice's first number.
    mixed = F.xxhash64("doc_id", "token_start")
    placed = pieces.withColumn("bucket_length", bucket).withColumn("slice", F.pmod(mixed, F.lit(shuffle_width(spark))))
    earlier = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        placed.groupBy("bucket_length", "slice")
        .count()
        .select("bucket_length", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")),
        "packing-offsets",
    )
    inside = Window.partitionBy("bucket_length", "slice").orderBy(mixed, "doc_id", "token_start", "n_tokens")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return (
        placed.withColumn("number", F.row_number().over(inside) - 1)
        .join(offsets, ["bucket_length", "slice"])
        .withColumn("number", F.col("number") + F.col("offset"))
        .select(
            "doc_id", "token_start", "n_tokens", "bucket_length",
            F.floor(F.col("number") / per_batch).alias("batch"),
            (F.col("number") % per_batch).cast("int").alias("slot"),
        )
    )


def pack_documents(docs: DataFrame, **settings) -> DataFrame:
    """:func:`pack` over the token counts of whole texts."""
    return pack(stored(token_counts(docs), "token-counts"), **settings)

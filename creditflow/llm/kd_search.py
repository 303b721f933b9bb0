"""Exact highest inner products by KD-trees over shards of the vectors.

Vectors are dealt to shards of bounded size and each shard gets its own tree:
median splits along the widest dimension, with a tight bounding box per node.
A query walks a tree best-first by the largest inner product its boxes allow
and stops at its k-th best score. Every block of queries first searches one
shard; the k-th scores found there travel with the block to all other shards,
where most boxes can then be passed over.
"""

from __future__ import annotations

import heapq
import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest integer up to which sums of doubles are exact.
EXACT = 2**53


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``parts``: floor(scale * x) of each component, as long.

    Vectors that are null or hold null or non-finite components are left out,
    and so are vectors without an id.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    parts = F.col("embedding").cast("array<double>")
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.forall(parts, finite))
        .select("vec_id", F.transform(parts, lambda x: F.floor(x * scale)).alias("parts"))
    )


def matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """Integer rows as one matrix; shorter rows are filled up with zeros."""
    lists = rows.to_pylist()
    width = max(map(len, lists), default=0)
    return np.array([r + [0] * (width - len(r)) for r in lists], np.int64).reshape(len(lists), width)


def narrow(points: np.ndarray) -> np.ndarray:
    """``points`` in the smallest signed integers that hold them all."""
    least, most = points.min(initial=0), points.max(initial=0)
    return points.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= least and most <= np.iinfo(t).max))


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> dict:
    """Tree as arrays: rows in leaf order and, per node, its row range, its
    children (0 for a leaf) and its bounding box."""
    order = np.arange(len(ids))
    spans, children, low, high = [(0, len(ids))], [0], [], []
    node = 0
    while node < len(spans):
        start, end = spans[node]
        own = points[order[start:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        if end - start > leaf_rows:
            middle = (end - start) // 2
            widest = int((high[-1] - low[-1]).argmax())
            order[start:end] = order[start:end][np.argpartition(own[:, widest], middle)]
            children[node] = len(spans)
            spans += [(start, start + middle), (start + middle, end)]
            children += [0, 0]
        node += 1
    return {
        "ids": ids[order], "points": points[order], "spans": spans, "children": children,
        "low": np.array(low), "high": np.array(high),
    }


def search_tree(tree: dict, query_id: int, query: np.ndarray, k: int, bound: float) -> list[tuple[int, int]]:
    """Best ``k`` (score, -vec_id) of a shard among scores of at least ``bound``."""
    def ceiling(nodes):
        return np.maximum(query * tree["low"][nodes], query * tree["high"][nodes]).sum(axis=1)

    best: list[tuple[int, int]] = []
    waiting = [(-float(ceiling([0])[0]), 0)]
    while waiting and -waiting[0][0] >= bound:
        node = heapq.heappop(waiting)[1]
        child = tree["children"][node]
        if child:
            for side, top in enumerate(ceiling([child, child + 1])):
                if top >= bound:
                    heapq.heappush(waiting, (-float(top), child + side))
            continue
        start, end = tree["spans"][node]
        scores, ids = tree["points"][start:end] @ query, tree["ids"][start:end]
        open_rows = np.flatnonzero((scores >= bound) & (ids != query_id))
        first = open_rows[np.lexsort((ids[open_rows], -scores[open_rows]))[:k]]
        best = heapq.nlargest(k, best + [(int(s), -int(i)) for s, i in zip(scores[first], ids[first])])
        if len(best) == k:
            bound = max(bound, best[-1][0])
    return best


def top_products(
    vectors: DataFrame, queries: Column, k: int = 5, shard_rows: int = 8192, leaf_rows: int = 256, block_queries: int = 512
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    highest inner products of every query with the other vectors.

    ``vectors`` holds ``vec_id`` and integer ``parts``; ``queries`` selects
    the rows to search for. Equal scores go to the smaller vec_id. Rows that
    share the query's vec_id are never its results; other repeated rows count
    each time. Missing trailing components count as zero. With fewer than
    ``k`` other vectors, all are returned.
    """
    vectors = stored(vectors, "vectors")
    asked = vectors.where(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-asked.count() // block_queries))

    def plant(key: tuple, table: pa.Table) -> pa.Table:
        tree = build_tree(table["vec_id"].to_numpy(), matrix(table["parts"]), leaf_rows)
        tree |= {part: narrow(tree[part]) for part in ("points", "low", "high")}
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        block = table["query_id"].to_numpy(), narrow(matrix(table["parts"])), table["bound"].to_numpy()
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "asked": pa.array([pickle.dumps(block)], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_bytes, block_bytes in zip(batch["tree"], batch["asked"]):
                tree = pickle.loads(tree_bytes.as_py())
                ids, points, bounds = pickle.loads(block_bytes.as_py())
                width = max(points.shape[1], tree["points"].shape[1])
                points = np.pad(points.astype(np.int64), ((0, 0), (0, width - points.shape[1])))
                for part in ("points", "low", "high"):
                    tree[part] = np.pad(tree[part].astype(np.int64), ((0, 0), (0, width - tree[part].shape[1])))
                if width * float(np.abs(points).max(initial=0)) * float(np.abs(tree["points"]).max(initial=0)) < EXACT:
                    points = points.astype(float)
                    tree |= {part: tree[part].astype(float) for part in ("points", "low", "high")}
                rows = [
                    (query_id, -negative, score)
                    for query_id, query, bound in zip(ids.tolist(), points, bounds.tolist())
                    for score, negative in search_tree(tree, query_id, query, k, bound)
                ]
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    def searched(blocks_by_shard: DataFrame) -> DataFrame:
        # Spark can't tell that a block is repeated for every shard and would
        # take the blocks for a small table to broadcast through the driver.
        return blocks_by_shard.hint("merge").join(trees, "shard").mapInArrow(search, found)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def in_blocks(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        return keyed.groupBy("block").applyInArrow(gather, "block int, asked binary")

    found = "query_id long, vec_id long, score long"
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    trees = stored(vectors.withColumn("shard", shard).groupBy("shard").applyInArrow(plant, "shard int, tree binary"), "trees")
    asked = asked.select(F.col("vec_id").alias("query_id"), "parts")
    first = in_blocks(asked.withColumn("bound", F.lit(float("-inf")))).withColumn("shard", F.col("block") % shards)
    near = stored(best(searched(first)).drop("rank"), "first-shard")
    if shards == 1:
        return best(near).select("query_id", "rank", "vec_id", "score")

    bounds = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    bound = F.when(F.col("n") >= k, F.col("kth")).otherwise(F.lit(float("-inf"))).cast("double")
    bounded = asked.join(bounds, "query_id", "left").select("query_id", "parts", F.coalesce(bound, F.lit(float("-inf"))).alias("bound"))
    rest = (
        in_blocks(bounded)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where(F.col("shard") != F.col("block") % shards)
    )
    return best(near.unionByName(searched(rest))).select("query_id", "rank", "vec_id", "score")

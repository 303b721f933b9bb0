"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; direction
    and repeats do not matter. Returns ``node`` and ``root``, one row per node
    that can reach a smaller one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Links
    stay at most as many as at the start, and each step is an aggregate and a
    many-to-one join, so no neighbourhood is ever collected into one row.
    """
    current = write_links(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(current)
    while mark[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = _hand_over(both.where("b > a"), _lowest(both))
        lowest = _lowest(spread)
        star = _hand_over(spread, lowest).unionByName(lowest.select("a", F.col("low").alias("b")))
        current = write_links(star.where("a != b").distinct())
        previous, mark = mark, _mark(current)
        if mark == previous:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def write_links(links: DataFrame) -> DataFrame:
    """Cut the lineage with a table of known size, broadcast only when small."""
    path = fresh_dir(links.sparkSession, "components")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _lowest(links: DataFrame) -> DataFrame:
    """Smallest node that each node ``a`` knows, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _hand_over(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest node ``a`` knows."""
    handed = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return handed.where("a != b").distinct()


def _mark(links: DataFrame) -> tuple:
    """Count and checksum that tell whether the link set changed."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

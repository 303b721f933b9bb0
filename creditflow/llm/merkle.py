"""Merkle manifest of a dataset, and proofs that rows still belong to it.

Rows of one group, in order, are the leaves of a tree whose nodes hash up to
``FAN`` nodes below them. The group trees' tops are the leaves of one more
tree, whose top is the root. Each run of nodes that hash to one parent is kept
as a row that names its parent's run and its place there, so a recursive query
can climb from any leaf: it puts the digest found now in place of the recorded
one, hashes the run, and goes on with the parent.

Leaves of one run share everything above it. They climb as one row, which holds
the digest that each leaf leads to, so a proof is built once per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.ordering import numbered
from creditflow.llm.storage import stored

FAN = 8

# Below this height few enough leaves share a run to meet it in one task. Each
# height from here on has FAN times more copies of its runs, and every climbing
# row takes one of the copies.
SHARED_HEIGHT = 4

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def field(column: Column) -> Column:
    """A value with its length in front, so that neighbours cannot flow together."""
    value = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def digest(text: Column) -> Column:
    """Binary SHA-256."""
    return F.unhex(F.sha2(text, 256))


def joined(digests: Column) -> Column:
    """Digests of an array as one lowercase hex text."""
    return F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), "")


def leaf_digests(docs: DataFrame, found: str | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``row``, ``leaf`` and ``now`` of every row.

    ``leaf`` hashes the recorded row. ``now`` hashes it with the text in column
    ``found``, or equals ``leaf`` when there is none.
    """
    fields = [field(F.col(c)) for c in LEAF_COLUMNS]
    now = fields if found is None else [*fields[:-1], field(F.col(found))]
    return docs.select(
        "doc_id", "lang", F.monotonically_increasing_id().alias("row"), digest(F.concat(*fields)).alias("leaf"), digest(F.concat(*now)).alias("now")
    )


def build_runs(nodes: DataFrame, height: int, largest: int) -> tuple[DataFrame, DataFrame, int]:
    """Hash ``nodes`` (``tree``, ``place``, ``size`` of the tree's level and
    ``node``) level by level until each tree has one node.

    ``largest`` is the highest ``size``. Returns the runs (``tree``, ``height``,
    ``run``, ``members`` and ``last``: whether the run makes its tree's top), the
    tops (``tree``, ``node``) and the height above all runs.
    """
    runs, tops = [], [nodes.where("size = 1")]
    level = nodes.where("size > 1")
    while largest > 1:
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda x: x["node"])
        run = level.groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("run")).agg(members.alias("members"))
        run = stored(run.select("tree", F.lit(height).alias("height"), "run", "size", "members"), "merkle-runs")
        runs.append(run.select("tree", "height", "run", "members", (F.col("size") <= FAN).alias("last")))
        above = run.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("size") / FAN).alias("size"), digest(joined(F.col("members"))).alias("node")
        )
        tops.append(above.where("size = 1"))
        level = above.where("size > 1")
        largest = -(-largest // FAN)
        height += 1
    none = nodes.sparkSession.createDataFrame([], "tree LONG, height INT, run LONG, members ARRAY<BINARY>, last BOOLEAN")
    return reduce(DataFrame.unionAll, runs, none), reduce(DataFrame.unionByName, tops).select("tree", "node"), height


def with_parent(runs: DataFrame, last: Column, groups: int, top_height: int) -> DataFrame:
    """Add the run that a run's parent stands in (``up_tree``, ``up_height``,
    ``up_run``), its place there (``up_slot``) and the copies of that run.

    The parent of a tree's last run is a leaf of the tree of tops, ``-1``; that
    of the last run of all is the root and stands in none.
    """
    inside = F.struct("tree", (F.col("height") + 1).alias("height"), F.floor(F.col("run") / FAN).alias("run"), (F.col("run") % FAN).cast("int").alias("slot"))
    above = F.struct(
        F.lit(-1).cast("long").alias("tree"), F.lit(top_height).alias("height"),
        F.floor(F.col("tree") / FAN).alias("run"), (F.col("tree") % FAN).cast("int").alias("slot"),
    )
    up = F.when(~last, inside).when((F.col("tree") >= 0) & F.lit(groups > 1), above)
    return runs.withColumn("up", up).select(
        "*", *[F.col("up")[c].alias(f"up_{c}") for c in ("tree", "height", "run", "slot")], copies(F.col("up.height")).alias("up_copies")
    ).drop("up")


def copies(height: Column) -> Column:
    """Number of copies of each run at ``height``."""
    return F.pow(F.lit(FAN), F.greatest(F.lit(0), height - SHARED_HEIGHT + 1)).cast("long")


# {starts} are leaf runs whose own siblings are folded in already; {runs} hold
# for each slot the digests before and after it.
CLIMB = """
WITH RECURSIVE climb (start_tree, start_run, found, proof, tree, height, run, slot, seat) AS (
    SELECT tree, run, found, CAST('' AS BINARY), up_tree, up_height, up_run, up_slot, pmod(xxhash64(tree, run), up_copies)
    FROM {starts}
    UNION ALL
    SELECT start_tree, start_run,
           transform(found, f -> unhex(sha2(concat(before[slot], lower(hex(f)), after[slot]), 256))),
           concat(proof, unhex(concat(before[slot], after[slot]))),
           up_tree, up_height, up_run, up_slot, pmod(xxhash64(start_tree, start_run), up_copies)
    FROM climb JOIN {runs} ON tree = at_tree AND height = at_height AND run = at_run AND seat = at_seat
)
SELECT start_tree, start_run, found, proof FROM climb WHERE tree IS NULL
"""


def climbed(starts: DataFrame, runs: DataFrame) -> DataFrame:
    """What each row of ``starts`` has found and gathered at the root."""
    spark = starts.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(CLIMB, starts=starts, runs=runs), "merkle-climb")
    finally:
        if before is None:
            spark.conf.unset(limit)
        else:
            spark.conf.set(limit, before)


def sides(digests: Column) -> tuple[Column, Column]:
    """For each place of an array, the digests before it and after it as text."""
    places = F.sequence(F.lit(1), F.size(digests))
    return F.transform(places, lambda i: joined(F.slice(digests, 1, i - 1))), F.transform(places, lambda i: joined(F.slice(digests, i + 1, FAN)))


def prove_rows(docs: DataFrame, found: str | None = None) -> DataFrame:
    """Check every row of ``docs`` against the manifest of all rows.

    Rows are hashed over ``LEAF_COLUMNS`` and grouped by ``lang``, missing
    first; a group's leaves ascend by doc_id, missing first, then by digest.
    Column ``found``, if given, holds the text that is there now, while
    ``text`` is the recorded one.

    Returns per row ``doc_id`` and, as lowercase hex, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (over all siblings on the way to the root) and
    ``folded_root`` (the root that the text found now leads to), and
    ``verified``, whether that is the root. Repeated rows are leaves each, and
    no rows give no result. Other columns are not read.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("row")]
    leaves = numbered(leaf_digests(docs, found), order, "merkle-leaves")
    groups = leaves.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = stored(numbered(groups, [F.col("lang").asc_nulls_first()], "merkle-groups").withColumnRenamed("number", "tree"), "merkle-trees")
    totals = trees.agg(F.count("*").alias("groups"), F.coalesce(F.max("size"), F.lit(0)).alias("largest")).first()

    placed = leaves.join(trees.withColumnRenamed("lang", "own"), F.col("lang").eqNullSafe(F.col("own"))).select(
        "doc_id", "tree", (F.col("number") - F.col("first")).alias("place"), "size", F.col("leaf").alias("node"), "now"
    )
    placed = stored(placed, "merkle-placed")
    runs, tops, height = build_runs(placed.select("tree", "place", "size", "node"), 0, totals.largest)
    tops = stored(tops, "merkle-subroots")
    upper = tops.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(totals.groups).alias("size"), "node")
    upper_runs, root, _ = build_runs(upper, height, totals.groups)
    root = F.lit(bytes(root.first().node).hex() if totals.groups else None)

    before, after = sides(F.col("members"))
    links = with_parent(runs.unionAll(upper_runs).where("height > 0 OR tree < 0"), F.col("last"), totals.groups, height).select(
        F.col("tree").alias("at_tree"), F.col("height").alias("at_height"), F.col("run").alias("at_run"),
        F.explode(F.sequence(F.lit(0).cast("long"), copies(F.col("height")) - 1)).alias("at_seat"),
        before.alias("before"), after.alias("after"), *[f"up_{c}" for c in ("tree", "height", "run", "slot", "copies")],
    )

    # Siblings in the leaves' own run differ, so this step comes before the climb.
    own = (
        placed.groupBy("tree", F.floor(F.col("place") / FAN).alias("run"), "size")
        .agg(F.array_sort(F.collect_list(F.struct("place", "doc_id", F.col("node").alias("leaf"), "now"))).alias("leaves"))
        .withColumn("height", F.lit(0))
    )
    before, after = sides(F.col("leaves.leaf"))
    own = own.withColumn("sides", F.arrays_zip(before.alias("before"), after.alias("after"), F.col("leaves.now").alias("now")))
    folded = F.transform("sides", lambda s: F.when(F.col("size") == 1, s["now"]).otherwise(digest(F.concat(s["before"], F.lower(F.hex(s["now"])), s["after"]))))
    starts = stored(with_parent(own.withColumn("found", folded), F.col("size") <= FAN, totals.groups, height).drop("sides"), "merkle-starts")

    before, after = sides(F.col("leaves.leaf"))
    ends = climbed(starts.select("tree", "run", "found", "up_tree", "up_height", "up_run", "up_slot", "up_copies"), stored(links, "merkle-links"))
    rows = (
        starts.select("tree", "run", F.arrays_zip("leaves", before.alias("before"), after.alias("after")).alias("leaves"))
        .join(ends, (F.col("tree") == F.col("start_tree")) & (F.col("run") == F.col("start_run")))
        .join(tops.select(F.col("tree").alias("top"), F.lower(F.hex("node")).alias("subroot")), F.col("tree") == F.col("top"))
        .select("subroot", "proof", F.explode(F.arrays_zip("leaves", "found")).alias("one"))
    )
    siblings = F.concat("one.leaves.before", "one.leaves.after", F.lower(F.hex("proof")))
    result = rows.select(
        "one.leaves.leaves.doc_id", F.lower(F.hex("one.leaves.leaves.leaf")).alias("leaf"), "subroot", root.alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), F.lower(F.hex("one.found")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))

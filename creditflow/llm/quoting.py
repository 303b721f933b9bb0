"""Conversations rebuilt from the passages that messages quote.

Mail-like messages repeat what they answer behind ``>`` marks. Quoted passages
are normalised and hashed, and linked to the latest earlier message of the
conversation that wrote the same passage. The shallowest quote tells which message is
answered; following these replies gives threads, and the quotes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.storage import stored
from creditflow.operators.asof import asof_backward

MARKS = r"^(?:[ \t]{0,3}>)+"

# Lines that introduce a quote, in English, French, German and Spanish.
INTRODUCTION = r"^(?:On .* wrote|Le .* a écrit|Am .* schrieb.*|El .* escribió) ?:\s*$"

# Turns of a conversation that are searched together.
TURNS = 1000


def without_quotes(text: Column, quoted: Column) -> Column:
    """Text without the lines whose places ``quoted`` lists, nor the line that
    introduces them. Other lines with marks are the message's own words."""
    lines = F.split(text, "\r?\n")
    gone = F.coalesce(quoted, F.array().cast("array<int>"))
    introduces = F.filter(
        F.transform(lines, lambda x, i: F.when(x.rlike(INTRODUCTION) & F.arrays_overlap(gone, F.array(i + 1, i + 2)), i)), lambda i: i.isNotNull()
    )
    kept = F.filter(lines, lambda x, i: ~F.array_contains(gone, i) & ~F.array_contains(introduces, i))
    return F.trim(F.array_join(kept, "\n"), F.lit(" \t\r\n"))


def passages(messages: DataFrame) -> DataFrame:
    """``row``, ``conv_id``, ``turn``, quote ``level`` (0 for own words),
    ``run``, ``at`` (its lines), ``size`` and ``passage``, a hash that ignores case, white space
    and line breaks.

    A passage is a run of lines of one level up to an empty line; each of its
    lines is a passage too, so that a partial quote is found.
    """
    lines = messages.select("row", "conv_id", "turn", F.posexplode(F.split("text", "\r?\n")).alias("at", "line"))
    marks = F.regexp_extract("line", MARKS, 0)
    body = F.trim(F.regexp_replace(F.lower(F.expr("substring(line, length(marks) + 1)")), r"\s+", " "))
    levelled = (
        lines.where(~F.col("line").rlike(INTRODUCTION))
        .withColumn("marks", marks)
        .select("row", "conv_id", "turn", "at", F.length(F.regexp_replace("marks", "[^>]", "")).alias("level"), body.alias("body"))
    )
    inside = Window.partitionBy("row").orderBy("at")
    breaks = (F.col("body") == "") | ~F.col("level").eqNullSafe(F.lag("level").over(inside))
    runs = (
        levelled.withColumn("breaks", breaks.cast("int"))
        .withColumn("run", F.sum("breaks").over(inside))
        .where("body <> ''")
        .groupBy("row", "conv_id", "turn", "level", "run")
        .agg(F.array_sort(F.collect_list(F.struct("at", "body"))).alias("lines"))
    )
    whole = F.array(F.struct(F.col("lines.at").alias("at"), F.array_join("lines.body", " ").alias("body")))
    single = F.transform("lines", lambda x: F.struct(F.array(x["at"]).alias("at"), x["body"].alias("body")))
    parts = F.when(F.size("lines") == 1, whole).otherwise(F.concat(whole, single))
    both = runs.select("row", "conv_id", "turn", "level", "run", F.explode(parts).alias("part")).select("*", "part.*")
    return both.select("row", "conv_id", "turn", "level", "run", "at", F.length("body").alias("size"), F.unhex(F.sha2("body", 256)).alias("passage"))


def answered_turns(messages: DataFrame) -> DataFrame:
    """``row``, ``reply_to``, the earlier turn that a message quotes, and
    ``quoted``, the places of the lines that quote any.

    Each passage is linked to the latest earlier turn that wrote it, so common
    phrases never multiply. The longest passage found in a run of quoted lines
    speaks for the run; of the runs the shallowest decides, then the latest turn.
    """
    found = stored(passages(messages), "passages")
    written = found.where("level = 0").select("conv_id", "passage", F.col("turn").alias("author"))
    linked = asof_backward(found.where("level > 0"), written, ["conv_id", "passage"], "turn", "author", "author", bucket_seconds=TURNS)
    later = (-F.col("author")).alias("later")
    return (
        linked.groupBy("row", "run", "level")
        .agg(F.min(F.struct(-F.col("size"), later)).alias("longest"), F.flatten(F.collect_set("at")).alias("at"))
        .groupBy("row")
        .agg(F.min(F.struct("level", "longest.later")).alias("nearest"), F.flatten(F.collect_list("at")).alias("quoted"))
        .select("row", (-F.col("nearest.later")).alias("reply_to"), "quoted")
    )


def thread_places(replies: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``thread`` (first turn of the chain of replies)
    and ``depth`` in it, for one row per turn with ``reply_to``.

    Every look-up doubles the distance covered, and turns that have reached
    the start of their thread leave the join.
    """
    columns = ["conv_id", "turn", "thread", "depth"]
    start = stored(
        replies.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"), F.when(F.col("reply_to").isNull(), 0).otherwise(1).alias("depth")),
        "threads",
    )
    settled, pending = start.where("depth = 0"), start.where("depth > 0")
    while not pending.isEmpty():
        upper = settled.unionByName(pending).where("depth > 0").select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"), F.col("depth").alias("more")
        )
        moved = stored(
            pending.join(upper, ["conv_id", "thread"], "left").select(
                "conv_id", "turn", F.coalesce("above", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("more").isNull().alias("settled"),
            ),
            "threads",
        )
        settled = settled.unionByName(moved.where("settled").select(columns))
        pending = moved.where("NOT settled").select(columns)
    return settled


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages in reply order, without what they quote from earlier ones.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``thread``, ``depth``, ``turn``, ``role``, ``reply_to`` and ``text``,
    sorted by the first four: every message comes after the one it answers.
    A message that quotes nothing known starts a thread. A null text counts as
    empty. Rows that share conversation and turn all stay and take the reply of
    the one that quotes the latest turn; rows without either stay as threads
    of their own with null ``thread``.
    """
    rows = stored(
        messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id()),
        "messages",
    )
    placed = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    answered = stored(answered_turns(placed), "answered")
    replies = (
        placed.select("row", "conv_id", "turn")
        .join(answered.select("row", "reply_to"), "row", "left")
        .groupBy("conv_id", "turn")
        .agg(F.max("reply_to").alias("reply_to"))
    )
    replies = stored(replies, "replies")
    places = thread_places(replies).join(replies, ["conv_id", "turn"])
    return (
        rows.join(answered.select("row", "quoted"), "row", "left")
        .join(places, ["conv_id", "turn"], "left")
        .select("conv_id", "thread", F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "role", "reply_to", without_quotes(F.col("text"), F.col("quoted")).alias("text"))
        .orderBy("conv_id", "thread", "depth", "turn")
    )

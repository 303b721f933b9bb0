"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition becomes one run: its digests in order, each with the
smallest identifier that has it. Runs then meet in rounds; in each round a
fixed number of neighbouring runs merge into one, which keeps the smallest
identifier per digest, until one run is left. A digest that a third of all
rows share enters a merge at most once per run, so no task sees a group whole,
and every round is cut by digest into as many parts as the session shuffles to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import stored

# Runs that meet in one merge.
FAN_IN = 8

# A merged entry must agree in all of these: the SHA-256 of the text, an
# independent 64-bit hash and the length in bytes.
PROOF = ["digest", "second_hash", "n_bytes"]


def text_digests(docs: DataFrame) -> DataFrame:
    """Identifier, run and digest of every row's whole text.

    Runs of ASCII white space count as one space and a null text as empty.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return (
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("second_hash"),
            F.octet_length("text").alias("n_bytes"),
        )
    )


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Smallest identifier (``keep``) and number of rows (``group_size``) per
    distinct text, merged run by run.

    Identifiers order by doc_id, missing ones last, then by row.
    """
    identifier = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row")
    last = digests.agg(F.max("run")).first()[0] or 0
    runs = digests.groupBy("run", *PROOF).agg(F.min(identifier).alias("keep"), F.count("*").alias("group_size"))
    while last:
        last //= fan_in
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *PROOF)
            .agg(F.min("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest doc_id stays; among repeats of
    that doc_id one row stays. A row without a doc_id stays only when no equal
    text has one, and its ``keep_id`` is then null. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    digests = stored(text_digests(docs), "digests")
    merged = merge_runs(digests)
    groups = stored(merged.where("group_size > 1"), "digest-groups")
    keep_row = F.coalesce("keep.row", "row")
    return digests.join(groups, PROOF, "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("row") == keep_row).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


# The same result stated for DuckDB over a table ``documents`` with unique ids.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""

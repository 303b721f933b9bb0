"""User ids that belong to one person, and logs rewritten to persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import packed_id
from creditflow.operators.components import connected_components, write_links


def person_ids(events: DataFrame) -> DataFrame:
    """``user_id`` and ``person_id`` of every id that is not its own person.

    Ids logged under one event id belong together, directly or through other
    ids, and the smallest of them names the person. Null and empty ids link
    nothing. Each id is linked to the smallest one of its event id only, so an
    event id with many users gives as many links, not all their pairs. Most
    have one user only and are left out before the log is joined with them.
    """
    logged = events.where("event_id IS NOT NULL AND user_id != ''").select(packed_id("event_id").alias("event_id"), "user_id")
    users = logged.groupBy("event_id").agg(F.min("user_id").alias("b"), F.max("user_id").alias("last"))
    shared = write_links(users.where("b < last").select("event_id", "b"))
    links = logged.join(shared, "event_id").select(F.col("user_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("user_id"), F.col("root").alias("person_id"))


def by_person(log: DataFrame, people: DataFrame) -> DataFrame:
    """The same rows of a log with ``user_id`` replaced by the person's id."""
    named = log.join(people, "user_id", "left").withColumn("user_id", F.coalesce("person_id", "user_id"))
    return named.select(*log.columns)

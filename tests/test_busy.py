"""Keys with very many rows give the same results as all others."""

import random

import pytest

from pyspark.sql import functions as F

from creditflow.operators import busy, decay, linear
from creditflow.operators.attribution import attribute, first_event_after_impressions
from creditflow.operators.decay import time_decay_credit
from creditflow.operators.linear import linear_credit, position_based_credit
from creditflow.schemas import IMPRESSION_SCHEMA, PAIR_KEYS


@pytest.fixture(scope="module")
def logs(spark):
    draw = random.Random(5)
    # Made-up users: "robot" has most rows.
    users = ["robot"] * 8 + ["a", "b", None]
    clean = [(draw.randrange(400_000), None, 1, draw.choice(users), draw.choice(["visit", "purchase", "click"])) for _ in range(150)]
    shown = [(draw.randrange(400_000), 1, draw.choice([None, 1, 2, 3]), draw.choice(users)) for _ in range(200)]
    clean += [(t, None, 1, u, "visit") for t, _, _, u in shown[:20]]
    names = "event_timestamp LONG, event_id STRING, advertiser_id INT, user_id STRING, event_type STRING"
    return spark.createDataFrame(clean, names), spark.createDataFrame(shown + shown[:9], IMPRESSION_SCHEMA)


@pytest.mark.parametrize(
    "job", [attribute, first_event_after_impressions, linear_credit, position_based_credit, time_decay_credit]
)
def test_busy_keys_change_no_result(logs, monkeypatch, job):
    def rows():
        found = job(*logs)
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found.select(*sorted(found.columns)).collect()), key=repr)

    expected = rows()
    monkeypatch.setattr(busy, "BUSY_ROWS", 60)
    assert expected and rows() == expected


def test_events_of_a_robot_are_shared_between_tasks(spark, monkeypatch):
    """Each is repeated for every creative, which is too much for one task."""
    # Made-up robot with an event each second.
    events = spark.range(1000).selectExpr("1 AS advertiser_id", "'robot' AS user_id", "'visit' AS event_type", "id AS t").coalesce(1)
    touches = spark.range(9).selectExpr("1 AS advertiser_id", "'robot' AS user_id", "id AS t", "int(id) AS creative_id")
    tasks = []

    def count_tasks(rows, *others):
        tasks.append(rows.where("side = 0").select(F.spark_partition_id()).distinct().count())
        return rows.withColumn("seen", F.lit(1))

    monkeypatch.setattr(linear, "running_sum", count_tasks)
    linear.seen_by_creative(events, touches, 86400)
    assert tasks[0] > 1


def test_fading_credit_repeats_no_event_for_every_creative(spark, monkeypatch):
    # Made-up robot with 300 events and 20 creatives within two days.
    names = "event_timestamp LONG, event_id STRING, advertiser_id INT, user_id STRING, event_type STRING"
    clean = spark.createDataFrame([(500 * i + 1, None, 1, "robot", "visit") for i in range(300)], names)
    shown = spark.createDataFrame([(500 * i, 1, i % 20, "robot") for i in range(300)], IMPRESSION_SCHEMA)
    rows, fading_sum = [], decay.fading_sum

    def count_rows(df, keys, *others):
        if keys != PAIR_KEYS:
            rows.append(df.count())
        return fading_sum(df, keys, *others)

    monkeypatch.setattr(decay, "fading_sum", count_rows)
    monkeypatch.setattr(busy, "BUSY_ROWS", 60)
    credit = decay.time_decay_credit(clean, shown).collect()
    assert sum(r.credit for r in credit) == pytest.approx(300)
    assert rows and rows[0] < 300

import os
from collections import defaultdict
from itertools import combinations

import pytest

from creditflow.plans import jobs
from creditflow.plans.overlap import audience_overlap, daily_audiences
from creditflow.schemas import IMPRESSION_SCHEMA

DAY = 86_400
START = 1_773_100_800  # 2026-03-10


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_overlap_is_within_the_stated_error(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    users = defaultdict(set)
    rows = spark.read.parquet(f"{folder}/ad_impressions.parquet").where(f"timestamp >= {START} AND timestamp < {START + 7 * DAY}")
    for r in rows.where("advertiser_id IS NOT NULL AND user_id IS NOT NULL").select("advertiser_id", "user_id").distinct().collect():
        users[r.advertiser_id].add(r.user_id)
    found = {(r[0], r[1]): r[2:] for r in jobs.run_audience_overlap(spark, folder).collect()}
    assert found.keys() == set(combinations(sorted(users), 2))
    for (a, b), sizes in found.items():
        exact = (len(users[a] | users[b]), len(users[a] & users[b]), len(users[a] - users[b]), len(users[b] - users[a]))
        assert all(abs(s - e) <= max(5, 0.05 * exact[0]) for s, e in zip(sizes, exact))


def test_large_audiences(spark):
    users = spark.range(200_000).selectExpr(f"{START} + id % {DAY} AS timestamp", "1 AS advertiser_id", "1 AS creative_id", "CAST(id AS STRING) AS user_id")
    others = spark.range(150_000, 250_000).selectExpr(f"{START} + {DAY}", "2", "2", "CAST(id AS STRING)")
    row = audience_overlap(daily_audiences(users.unionAll(others)), "2026-03-10", "2026-03-11").first()
    assert row[:2] == (1, 2)
    assert all(abs(s - e) < 0.04 * 250_000 for s, e in zip(row[2:], (250_000, 50_000, 150_000, 50_000)))


def test_no_rows(spark):
    daily = daily_audiences(spark.createDataFrame([], IMPRESSION_SCHEMA))
    assert audience_overlap(daily, "2026-03-10", "2026-03-11").collect() == []

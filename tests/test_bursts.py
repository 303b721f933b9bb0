import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest

from creditflow.operators.bursts import hourly_counts, volume_alerts
from creditflow.plans import jobs

HOURS = 720


def brute_force(counts):
    """Alerts of one key's hourly counts, hour by hour."""
    usual = [median(counts[h % 168 :: 168]) for h in range(len(counts))]
    found = []
    for kind in ("surge", "drop"):
        score, first = 0, None
        for h, (n, u) in enumerate(zip([*counts, None], [*usual, None])):
            if n is not None:
                score = max(0, score + (n - 2 * u - 1 if kind == "surge" else u / 2 - n))
            if first is not None and (n is None or score == 0):
                found.append((kind, first, h - 1, sum(counts[first:h]), sum(usual[first:h])))
                first = None
            if first is None and n is not None and score >= 10:
                first = h
    return found


def test_alerts_equal_hour_by_hour_scores(spark):
    draw = random.Random(7)
    counts = {k: [draw.randrange(6 * k + 2) for _ in range(HOURS)] for k in range(5)}
    counts[1][100:103] = [40, 0, 40]
    counts[3][700:] = [90] * 20
    counts[4][300:330] = [0] * 30
    rows = [(k, h, n) for k, c in counts.items() for h, n in enumerate(c)]
    found = volume_alerts(spark.createDataFrame(rows, "k INT, hour LONG, n LONG"), "k").collect()
    expected = Counter((k, *alert) for k, c in counts.items() for alert in brute_force(c))
    assert {kind for _, kind, *_ in expected} == {"surge", "drop"}
    assert Counter((r.k, r.kind, r.first_hour, r.last_hour, r.n, r.usual) for r in found) == expected


def test_hours_without_rows_count_zero(spark):
    rows = spark.createDataFrame([(1, 0), (1, 3599), (1, 7200), (1, -1), (1, 10800), (2, None)], "k INT, timestamp LONG")
    found = {(r.k, r.hour): r.n for r in hourly_counts(rows, "k", 0, 3).collect()}
    assert found == {(1, 0): 2, (1, 1): 0, (1, 2): 1, (2, 0): 0, (2, 1): 0, (2, 2): 0}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_click_alerts_of_the_action_log(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    clicks = spark.read.parquet(f"{folder}/tracked_actions.parquet").where("event_type = 'click' AND advertiser_id IS NOT NULL")
    counts = defaultdict(lambda: [0] * HOURS)
    for _, advertiser, time in {(r.action_id, r.advertiser_id, r.timestamp) for r in clicks.collect()}:
        hours = counts[advertiser]
        if time is not None and 0 <= (hour := (time - int(start.timestamp())) // 3600) < HOURS:
            hours[hour] += 1
    expected = {(a, kind, start + timedelta(hours=f), start + timedelta(hours=l), n, u) for a, c in counts.items() for kind, f, l, n, u in brute_force(c)}
    found = jobs.run_click_volume_alerts(spark, folder).collect()
    assert {(*r[:2], r[2].astimezone(timezone.utc), r[3].astimezone(timezone.utc), *r[4:]) for r in found} == expected
    assert len(found) == len(expected)

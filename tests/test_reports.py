import math
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from creditflow.operators.heavy_hitters import heavy_hitters
from creditflow.operators.linear import linear_credit
from creditflow.operators.dedupe import clean_events
from creditflow.plans import jobs, reports
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA

ATTR = "advertiser_id INT, user_id STRING, event_type STRING, impression_timestamp BIGINT, event_timestamp BIGINT"


def test_latency_nearest_rank(spark):
    lat = [5, 1, 3, 2, 4]
    rows = [(1, f"u{i}", "visit", 100, 100 + x) for i, x in enumerate(lat)]
    r = reports.latency_distribution(spark.createDataFrame(rows, ATTR)).collect()[0]
    assert (r.events, r.min_latency, r.median_latency, r.p90_latency, r.max_latency) == (5, 1, 3, 5, 5)
    assert r.mean_latency == 3.0


def test_top_users_ties_by_user_id(spark):
    rows = [(1, u, "visit", i, i + 1) for i, u in enumerate(["b", "a", "c", "c"])]
    got = reports.top_users_per_advertiser(spark.createDataFrame(rows, ATTR), k=2).collect()
    assert sorted((r.rank, r.user_id, r.events) for r in got) == [(1, "c", 2), (2, "a", 1)]


def test_quality_profile_counts_repeats_with_nulls(spark):
    rows = [(None, None, None, None, None)] * 3 + [(0, "e", 1, "", "Click")] + [(10**12, "x" * 70, 1, "u", "click")]
    got = {r.check: r.rows for r in reports.event_quality(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got["rows"] == 5 and got["duplicate_rows"] == 2 and got["null_type"] == 3
    assert got["zero_timestamp"] == 1 and got["millisecond_timestamp"] == 1 and got["long_event_id"] == 1
    assert got["empty_user"] == 1 and got["noncanonical_type"] == 1 and len(got) == 12


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    # Made-up user ids with a skewed distribution: a few heavy users and a long tail.
    users = ["bot"] * 3000 + ["heavy"] * 120 + ["edge"] * 95 + [f"u{rng.randrange(4000)}" for _ in range(6785)]
    rng.shuffle(users)
    df = spark.createDataFrame([(u,) for u in users] + [(None,)] * 50, "user_id STRING").repartition(6)
    n = len(users)
    truth = Counter(users)
    got = {r.user_id: r.clicks for r in heavy_hitters(df, "user_id", estimate_name="clicks").collect()}
    for u, c in truth.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - truth[u]) <= 0.001 * n


def test_linear_credit_matches_pairs(spark):
    rng = random.Random(5)
    events = [(rng.randrange(0, 3000, 7), rng.choice("abc"), rng.choice([1, 2]), rng.choice(["u", "v"]),
               rng.choice(["visit", "purchase"])) for _ in range(120)]
    imps = [(rng.randrange(0, 3000, 5), rng.choice([1, 2]), rng.choice([5, 6, None]), rng.choice(["u", "v"]))
            for _ in range(120)]
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    im = spark.createDataFrame(imps, IMPRESSION_SCHEMA)
    got = {(r.advertiser_id, r.creative_id, r.event_type): r.credit
           for r in linear_credit(clean_events(ev), im, bucket_seconds=200).collect()}
    touches = defaultdict(set)
    for t, adv, cre, user in imps:
        touches[(adv, user)].add((t, cre))
    inst = {(adv, user, typ, t) for t, _i, adv, user, typ in events}
    want = defaultdict(float)
    for adv, user, typ, t in inst:
        prior = [p for p in touches[(adv, user)] if p[0] < t]
        for _pt, cre in prior:
            want[(adv, cre, typ)] += 1.0 / len(prior)
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_latency_quantiles_across_ranges_match_nearest_rank(spark):
    rng = random.Random(9)
    rows = []
    for g in range(4):
        for _ in range(rng.randrange(1, 60)):
            rows.append((g % 2, f"u{rng.randrange(5)}", ["visit", "click"][g // 2], 0, rng.choice([1, 2, 3, 50, 51, 400, 9000])))
    got = {(r.advertiser_id, r.event_type): r for r in
           reports.latency_distribution(spark.createDataFrame(rows, ATTR), range_seconds=7).collect()}
    groups = defaultdict(list)
    for adv, _u, typ, imp, ev in rows:
        groups[(adv, typ)].append(ev - imp)
    assert set(got) == set(groups)
    for k, values in groups.items():
        v = sorted(values)
        n = len(v)
        r = got[k]
        assert (r.events, r.min_latency, r.max_latency) == (n, v[0], v[-1])
        assert r.median_latency == v[math.ceil(0.5 * n) - 1] and r.p90_latency == v[math.ceil(0.9 * n) - 1]
        assert math.isclose(r.mean_latency, sum(v) / n)


def test_repeat_delays_add_up_to_removed_clicks(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    profile = defaultdict(int)
    for r in jobs.run_click_repeat_delay_profile(spark, folder).collect():
        profile[r.advertiser_id] += r.repeats
    timed = (
        jobs.load_events(spark, folder)
        .where((F.col("event_type") == "click") & F.col("timestamp").isNotNull())
        .groupBy("advertiser_id").count().collect()
    )
    kept = {r.advertiser_id: r.kept_clicks for r in jobs.run_click_dedup_summary(spark, folder).collect()}
    for r in timed:
        assert profile.get(r.advertiser_id, 0) == r["count"] - kept.get(r.advertiser_id, 0)


def test_frequency_response_counts_impressions_before_first_purchase(spark):
    imps = spark.createDataFrame(
        [(10, 1, 5, "a"), (10, 1, 5, "a"), (20, 1, 6, "a"), (50, 1, 5, "a"),  # a: 3 rows before buying at 30
         (10, 1, 5, "b"),  # b: 1 row, never buys
         (40, 1, 5, "c"),  # c: bought at 35 before any impression: none counted, left out
         (None, 1, 5, "d"), (10, None, 5, "e")],
        IMPRESSION_SCHEMA,
    )
    clean = spark.createDataFrame(
        [(30, "p1", 1, "a", "purchase"), (60, "p2", 1, "a", "purchase"), (35, "p3", 1, "c", "purchase")],
        "event_timestamp BIGINT, event_id STRING, advertiser_id INT, user_id STRING, event_type STRING",
    )
    got = sorted(map(tuple, reports.frequency_response(imps, clean).collect()))
    assert got == [(1, 1, 1, 0, 0.0), (1, 3, 1, 1, 1.0)]

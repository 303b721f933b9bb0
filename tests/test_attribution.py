import random

import pytest

from creditflow.operators import attribution as attr
from creditflow.operators.asof import asof_backward
from creditflow.operators.dedupe import clean_events
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA
from tests import brute

def _pairs(spark):
    """Events beside their user's impressions, paired with the earlier ones."""
    history = "impression_timestamp_list ARRAY<BIGINT>, event_timestamp BIGINT, event_id STRING, advertiser_id INT, user_id STRING, event_type STRING"
    rows = [
        ([5, 8], 8, "same-second", 4, "kim", "visit"),
        ([5, 8], 9, "after-both", 4, "kim", "visit"),
        ([5, 8], 30, "later", 4, "kim", "visit"),
        ([5, 8], 30, "other-type", 4, "kim", "purchase"),
        ([70], 60, "too-early", 4, "lee", "click"),
        ([], 60, "unseen", 9, "lee", "click"),
    ]
    prior = attr.prior_impressions(spark.createDataFrame(rows, history))
    return prior.selectExpr(
        "event_timestamp", "event_id", "advertiser_id", "user_id", "event_type",
        "explode(prior_impression_list) AS impression_timestamp",
    )


def test_prior_impressions_and_pairs(spark):
    got = sorted((r.event_id, r.impression_timestamp) for r in _pairs(spark).collect())
    assert got == [
        ("after-both", 5), ("after-both", 8), ("later", 5), ("later", 8), ("other-type", 5), ("other-type", 8), ("same-second", 5),
    ]


def test_effective_attribution_from_pairs(spark):
    credited = attr.first_from_pairs(attr.latest_from_pairs(_pairs(spark))).collect()
    got = sorted((r.event_type, r.impression_timestamp, r.event_timestamp) for r in credited)
    assert got == [("purchase", 8, 30), ("visit", 5, 8), ("visit", 8, 9)]


@pytest.mark.parametrize(
    "imps, events, expected",
    [
        ([100], [("visit", 100, "a")], []),  # same second does not qualify
        ([50, 100], [("visit", 100, "a")], [("visit", 50, 100)]),
        ([10, 20], [("visit", 30, "a"), ("visit", 40, "b")], [("visit", 20, 30)]),  # no fallback
        ([10], [("visit", 30, "a"), ("purchase", 40, "b")], [("visit", 10, 30), ("purchase", 10, 40)]),
        ([10, 20], [("visit", 30, "a"), ("visit", 30, "b")], [("visit", 20, 30)]),  # same-second merge
        ([110], [("click", 100, "a"), ("click", 120, "a")], []),  # dedup comes first
        ([110], [("click", 100, "a"), ("click", 120, "b")], [("click", 110, 120)]),
        ([1], [("visit", 1000000000, "a")], [("visit", 1, 1000000000)]),  # no lookback limit
        ([10], [(None, 30, "a")], []),
        ([10], [("visit", None, "a")], []),
        ([], [("visit", 30, "a")], []),
    ],
)
def test_attribution_cases(spark, imps, events, expected):
    ev = spark.createDataFrame([(t, i, 7, "u", typ) for typ, t, i in events], EVENT_SCHEMA)
    im = spark.createDataFrame([(t, 7, 1, "u") for t in imps], IMPRESSION_SCHEMA)
    got = attr.attribute(clean_events(ev), im).collect()
    assert sorted((r.event_type, r.impression_timestamp, r.event_timestamp) for r in got) == sorted(expected)
    assert attr.attribute(clean_events(ev), im).columns == [
        "advertiser_id", "user_id", "event_type", "impression_timestamp", "event_timestamp"
    ]


def test_null_user_never_matches(spark):
    ev = spark.createDataFrame([(30, "a", 7, None, "visit")], EVENT_SCHEMA)
    im = spark.createDataFrame([(10, 7, 1, None)], IMPRESSION_SCHEMA)
    assert attr.attribute(clean_events(ev), im).count() == 0


def _random_logs(seed, n_events=250, n_imps=250):
    rng = random.Random(seed)
    users = [None, "u1", "U1", "u2", ""]
    types = ["click", "visit", "purchase", "Click", None]
    span = 20000
    events = [
        (rng.choice([None] + list(range(0, span, 3))), rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None]),
         rng.choice(users), rng.choice(types))
        for _ in range(n_events)
    ]
    events += events[:20]  # exact repeats
    imps = [
        (rng.choice([None] + list(range(0, span, 5))), rng.choice([1, 2, None]), rng.choice([5, 6, None]),
         rng.choice(users))
        for _ in range(n_imps)
    ]
    return events, imps


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("bucket", [7, 500, 86400])
def test_attribution_matches_brute_force(spark, seed, bucket):
    events, imps = _random_logs(seed)
    ev = spark.createDataFrame(events, EVENT_SCHEMA).repartition(4)
    im = spark.createDataFrame(imps, IMPRESSION_SCHEMA).repartition(3)
    got = attr.attribute(clean_events(ev), im, bucket_seconds=bucket).collect()
    expected = brute.attribute(brute.clean_events(events), imps)
    assert sorted((tuple(r) for r in got), key=repr) == expected


@pytest.mark.parametrize("seed", range(2))
def test_lookback_matches_brute_force(spark, seed):
    events, imps = _random_logs(seed)
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    im = spark.createDataFrame(imps, IMPRESSION_SCHEMA)
    got = attr.attribute(clean_events(ev), im, lookback_seconds=1000, bucket_seconds=300).collect()
    expected = brute.attribute(brute.clean_events(events), imps, lookback=1000)
    assert sorted((tuple(r) for r in got), key=repr) == expected


@pytest.mark.parametrize("seed", range(2))
def test_two_routes_agree(spark, seed):
    events, imps = _random_logs(seed + 10)
    clean = clean_events(spark.createDataFrame(events, EVENT_SCHEMA))
    im = spark.createDataFrame(imps, IMPRESSION_SCHEMA)
    direct = attr.attribute(clean, im, bucket_seconds=50)
    pairs = attr.candidate_pairs(clean, im)
    via_pairs = attr.first_from_pairs(attr.latest_from_pairs(pairs)).select(*direct.columns)
    assert sorted(map(tuple, direct.collect()), key=repr) == sorted(map(tuple, via_pairs.collect()), key=repr)
    first_direct = attr.first_event_after_impressions(clean, im, bucket_seconds=50)
    assert sorted(map(tuple, first_direct.collect()), key=repr) == sorted(
        map(tuple, attr.first_from_pairs(pairs).select(*first_direct.columns).collect()), key=repr
    )


def test_asof_non_strict_and_left(spark):
    left = spark.createDataFrame([("k", 10), ("k", 20), ("k", 5), ("z", 9), (None, 9)], "key STRING, t BIGINT")
    right = spark.createDataFrame([("k", 10), ("k", 3), ("z", 10)], "key STRING, r BIGINT")
    strict = asof_backward(left, right, ["key"], "t", "r", "hit", bucket_seconds=4)
    assert sorted(map(tuple, strict.collect())) == [("k", 5, 3), ("k", 10, 3), ("k", 20, 10)]
    loose = asof_backward(left, right, ["key"], "t", "r", "hit", strict=False, how="left", bucket_seconds=4)
    assert sorted(map(tuple, loose.collect()), key=repr) == sorted(
        [("k", 5, 3), ("k", 10, 10), ("k", 20, 10), ("z", 9, None), (None, 9, None)], key=repr
    )

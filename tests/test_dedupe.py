import random

import pytest

from creditflow.operators.dedupe import clean_events, click_history, dedupe_clicks, dedupe_within
from creditflow.schemas import EVENT_SCHEMA
from tests import brute


def _kept(spark, times, window=60):
    df = spark.createDataFrame([("k", t) for t in times], "k STRING, t BIGINT")
    return sorted(r.t for r in dedupe_within(df, ["k"], "t", window).collect())


def test_window_dedup_keeps_anchors(spark):
    # 45 and 58 lie behind 0; 75 starts a window of its own that swallows 130.
    assert _kept(spark, [130, 0, 58, 75, 45, 400, 199]) == [0, 75, 199, 400]


@pytest.mark.parametrize(
    "times, kept",
    [
        ([100, 160], [100]),  # boundary is inclusive
        ([100, 161], [100, 161]),
        ([100, 140, 180, 220, 260], [100, 180, 260]),  # anchored, not gap-based
        ([119, 121], [119]),  # not fixed buckets
        ([100, 100], [100]),
        ([100, 130, 130, 170], [100, 170]),
        ([0, 100], [0, 100]),  # time zero is an ordinary time
        ([None, 100], [100]),
        ([None], []),
    ],
)
def test_window_edge_cases(spark, times, kept):
    assert _kept(spark, times) == kept


def test_click_dedup_keys_and_types(spark):
    first = (7000, "tap", 31, "ann", "click")
    others = [
        (7010, "tap", 32, "ann", "click"),  # another advertiser
        (7020, "tap", 31, "bob", "click"),  # another user
        (7030, "press", 31, "ann", "click"),  # another event id
    ]
    repeats = [(7000, "tap", 31, "ann", "click"), (7060, "tap", 31, "ann", "click")]
    not_clicks = [(7001, "tap", 31, "ann", "CLICK"), (7002, "tap", 31, "ann", "visit")]
    df = spark.createDataFrame([*repeats, *others, *not_clicks, first], EVENT_SCHEMA)
    assert sorted(tuple(r) for r in dedupe_clicks(df).collect()) == sorted([first, *others])


def test_null_key_parts_group_together(spark):
    rows = [(100, None, None, None, "click"), (130, None, None, None, "click"), (200, None, None, None, "click")]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert sorted(r.timestamp for r in dedupe_clicks(df).collect()) == [100, 200]


def test_clean_events_keeps_non_clicks_and_drops_null_types(spark):
    rows = [
        (10, "a", 1, "u", "visit"),
        (10, "a", 1, "u", "visit"),  # repeated non-click rows stay
        (None, "b", 1, "u", "purchase"),  # null time stays for non-clicks
        (20, "c", 1, "u", None),  # null type is dropped
        (30, "d", 1, "u", "click"),
        (40, "d", 1, "u", "click"),
        (50, "e", 1, "u", "click "),  # trailing space: not a click
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted((tuple(r) for r in clean_events(df).collect()), key=repr)
    expected = sorted(
        [(10, "a", 1, "u", "visit"), (10, "a", 1, "u", "visit"), (None, "b", 1, "u", "purchase"),
         (30, "d", 1, "u", "click"), (50, "e", 1, "u", "click ")],
        key=repr,
    )
    assert got == expected


def test_click_history_lists_times_before_dedup(spark):
    rows = [(30, "d", 1, "u", "click"), (10, "d", 1, "u", "click"), (None, "d", 1, "u", "click"), (30, "d", 1, "u", "click")]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = click_history(df).collect()
    assert len(got) == 1 and got[0].click_times == [10, 30, 30]


def _random_rows(seed, n, keys=3, span=400):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.choice([None] + [f"k{i}" for i in range(keys)])
        t = rng.choice([None] + list(range(0, span, rng.choice([1, 7, 30]))))
        out.append((k, t))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_matches_brute_force_across_small_batches(spark, seed):
    rows = _random_rows(seed, 600)
    df = spark.createDataFrame(rows, "k STRING, t BIGINT").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted((tuple(r) for r in dedupe_within(df, ["k"], "t", 60, num_partitions=3).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute.dedupe_rows(rows, [0], 1, 60)


def test_idempotent(spark):
    rows = _random_rows(11, 300)
    df = spark.createDataFrame(rows, "k STRING, t BIGINT")
    once = dedupe_within(df, ["k"], "t", 60)
    twice = dedupe_within(once, ["k"], "t", 60)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("bucket, window", [(7, 60), (50, 60), (61, 60), (1000, 60), (3, 5), (10, 0)])
def test_bucketed_fold_matches_brute_force(spark, seed, bucket, window):
    rows = _random_rows(100 + seed, 500, keys=2, span=900)
    # A dense run: one key with a time every second, chains never merge.
    rows += [("dense", t) for t in range(0, 300)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        out = dedupe_within(df, ["k"], "t", window, num_partitions=3, bucket_seconds=bucket)
        got = sorted((tuple(r) for r in out.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute.dedupe_rows(rows, [0], 1, window)


def test_extreme_and_negative_times(spark):
    big = 2**63 - 1
    rows = [("k", big), ("k", big - 30), ("k", big - 100), ("k", -(2**63)), ("k", -5), ("k", 50), ("k", 56)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT")
    got = sorted(r.t for r in dedupe_within(df, ["k"], "t", 60, bucket_seconds=10).collect())
    assert got == sorted(t for _, t in brute.dedupe_rows(rows, [0], 1, 60))

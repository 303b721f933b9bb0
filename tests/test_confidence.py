import numpy as np

from creditflow.plans.confidence import attribution_rate_intervals, redraw


def test_redraws_of_kinds_equal_redraws_of_single_users():
    rng = np.random.default_rng(3)
    clean, credited = rng.integers(0, 4, 300), rng.integers(0, 2, 300)
    credited = np.minimum(clean, credited)
    drawn = rng.integers(0, 300, (20000, 300))
    want = np.quantile(credited[drawn].sum(axis=1) / clean[drawn].sum(axis=1), [0.025, 0.5, 0.975])
    kinds, sizes = np.unique(np.stack([clean, credited]), axis=1, return_counts=True)
    keep = kinds[0] > 0
    values = redraw(sizes[keep], 300, lambda n: (n @ kinds[1][keep]) / (n @ kinds[0][keep]), seed=1, redraws=20000)
    assert np.allclose(np.quantile(values, [0.025, 0.5, 0.975]), want, atol=0.004)


def test_intervals_cover_the_true_rate(spark):
    # Made-up logs: 150 advertisers, each of whose users is credited with a chance of 0.4.
    rng = np.random.default_rng(8)
    users = [(a, f"{a}-{u}", "visit", t, bool(hit)) for a in range(150) for u in range(80)
             for hit in [rng.random() < 0.4] for t in range(1 + u % 3)]
    columns = "advertiser_id INT, user_id STRING, event_type STRING, event_timestamp BIGINT, hit BOOLEAN"
    clean = spark.createDataFrame(users, columns)
    rows = attribution_rate_intervals(clean, clean.where("hit"), 150 * 80).collect()
    assert len(rows) == 150 and all(r.low <= r.value <= r.high for r in rows)
    covered = sum(r.low <= 0.4 <= r.high for r in rows) / len(rows)
    assert 0.88 <= covered <= 0.99


def test_groups_without_clean_events_have_no_interval(spark):
    columns = "advertiser_id INT, user_id STRING, event_type STRING, event_timestamp BIGINT"
    clean = spark.createDataFrame([(1, None, "visit", 5), (2, "u", "visit", None)], columns)
    assert attribution_rate_intervals(clean, clean.limit(0), 1).collect() == []

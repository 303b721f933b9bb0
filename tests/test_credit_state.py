import random

from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA
from creditflow.streaming.credit_state import TimeSeries, _moved_credits, read_credit, start_credit_stream
from tests import brute

DAY = 86400


def _logs(seed):
    """Made-up log rows over a few days, with nulls, repeats and times far apart."""
    rng = random.Random(seed)

    def time():
        return rng.choice([None, rng.randrange(-300, 300), rng.randrange(4) * DAY + rng.randrange(0, 200, 7), 10**12 + rng.randrange(90)])

    events = [(time(), rng.choice(["a", "b", "", None]), rng.choice([1, 2, None]), rng.choice(["u", "v", None]),
               rng.choice(["click", "click", "visit", "impression", None])) for _ in range(240)]
    shown = [(time(), rng.choice([1, 2, None]), rng.choice([7, None]), rng.choice(["u", "v", None])) for _ in range(120)]
    return events + events[:20], shown + shown[:20]


def test_credit_follows_rows_in_any_order_across_restarts(spark, tmp_path):
    events, shown = _logs(5)
    seen_events, seen_shown = [], []
    for part in range(3):
        seen_events += events[part::3]
        seen_shown += shown[part::3]
        spark.createDataFrame(events[part::3], EVENT_SCHEMA).repartition(2).write.mode("append").parquet(f"{tmp_path}/events")
        spark.createDataFrame(shown[part::3], IMPRESSION_SCHEMA).repartition(2).write.mode("append").parquet(f"{tmp_path}/shown")
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}")
                   for name, schema in [("events", EVENT_SCHEMA), ("shown", IMPRESSION_SCHEMA)]]
        start_credit_stream(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        got = sorted(map(tuple, read_credit(spark, f"{tmp_path}/out").collect()), key=repr)
        assert got == brute.attribute(brute.clean_events(seen_events), seen_shown)


def test_batch_writes_only_credits_of_its_own_users(spark, tmp_path):
    def run(events, shown):
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
        spark.createDataFrame(shown, IMPRESSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/shown")
        streams = [spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
                   for name, schema in [("events", EVENT_SCHEMA), ("shown", IMPRESSION_SCHEMA)]]
        start_credit_stream(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()

    run([(20, "a", 1, "u", "visit"), (20, "b", 1, "v", "visit")], [(10, 1, 7, "u"), (10, 1, 7, "v")])
    # A later impression takes the credit of user u.
    run([], [(15, 1, 7, "u")])
    changes = spark.read.parquet(f"{tmp_path}/out/credit").where("batch_id = 1").collect()
    assert sorted((r.user_id, r.impression_timestamp, r.event_timestamp or 0) for r in changes) == [("u", 10, 0), ("u", 15, 20)]


class _Store(dict):
    getValue, containsKey, updateValue = dict.get, dict.__contains__, dict.__setitem__


def test_impressions_without_events_cost_no_look_ups():
    series = TimeSeries(_Store(), _Store())
    for t in range(0, 5000, 5):
        series.add("impression", t)
    for t in (12, 13, 4000):
        series.add("event visit", t)
    asked = []
    series.after = lambda name, t, after=series.after: asked.append(t) or after(name, t)
    settled = {t: t - 5 if t else None for t in range(0, 5000, 10)}
    assert set(_moved_credits(series, "visit", settled)) == {("visit", 10), ("visit", 5)}
    assert len(asked) < 5

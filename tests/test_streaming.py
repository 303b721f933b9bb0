import datetime as dt
import random
import tempfile

from creditflow.operators.attribution import attribute
from creditflow.operators.dedupe import clean_events
from creditflow.plans.reports import events_and_users
from creditflow.sources.feeds import EVENT_FEED_LAYOUT
from creditflow.streaming import files

FEED = "file_path STRING, line_no INT, received_at TIMESTAMP, line STRING"


def _logs(seed):
    rng = random.Random(seed)
    events = [(rng.randrange(0, 5000, 3), rng.choice(["a", "b", None]), rng.choice([1, 2]), rng.choice(["u", "v", None]),
               rng.choice(["click", "click", "visit", "purchase", None])) for _ in range(160)]
    imps = [(rng.randrange(0, 5000, 5), rng.choice([1, 2, None]), rng.choice([7, None]), rng.choice(["u", "v"]))
            for _ in range(160)]
    return events, imps


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_file_ingest_takes_each_path_once(spark):
    base = tempfile.mkdtemp(prefix="cf-files-")
    t0 = dt.datetime(2026, 3, 2, 5, 10)
    path = "landing/events/dt=2026-03-02/hr=04/c-000.csv"
    first = [(path, 1, t0, "1772424000,a,1,u,click"), (path, 2, t0, "bad,line")]
    again = [(path, 1, t0 + dt.timedelta(hours=3), "1772424000,a,1,u,click"),
             (path, 2, t0 + dt.timedelta(hours=3), "bad,line")]
    other = [("landing/events/dt=2026-03-02/hr=05/c-001.csv", 1, t0 + dt.timedelta(hours=4), "1772427600,b,1,v,visit")]
    for rows in (first, again, other):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{base}/src")
        stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
        files.start_file_ingest(stream, EVENT_FEED_LAYOUT, f"{base}/out", f"{base}/chk").awaitTermination()
    rows = files.read_ingested(spark, f"{base}/out", EVENT_FEED_LAYOUT).collect()
    assert sorted((r.file_path[-9:], r.line_no, r.event_id) for r in rows) == [("c-000.csv", 1, "a"), ("c-001.csv", 1, "b")]
    rejects = files.read_quarantine(spark, f"{base}/out").collect()
    assert [(r.line, r.reason) for r in rejects] == [("bad,line", "field_count")]


def test_windowed_counts_drop_late_and_future_lines(spark):
    base = tempfile.mkdtemp(prefix="cf-windows-")
    hour = 1772424000  # 2026-03-02 04:00 UTC
    recv = dt.datetime(2026, 3, 2, 11, 0, 0, 500000)  # 6 h 0.5 s after the hour ends
    lines = [
        f"{hour + 10},a,1,u,click",  # its hour ended more than 6 h before arrival: late
        f"{hour + 3600 + 10},b,1,u,click",  # counted
        f"{hour + 9 * 3600},c,1,u,click",  # after arrival: future
    ]
    rows = [("landing/events/dt=2026-03-02/hr=05/c.csv", i + 1, recv, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{base}/src")
    stream = spark.readStream.schema(FEED).parquet(f"{base}/src")
    files.start_windowed_counts(stream, EVENT_FEED_LAYOUT, f"{base}/out", f"{base}/chk").awaitTermination()
    got = files.read_windowed_counts(spark, f"{base}/out").collect()
    assert [(r.window_start, r.lines) for r in got] == [(dt.datetime(2026, 3, 2, 5, 0), 1)]
    files.start_late_lines_report(spark.readStream.schema(FEED).parquet(f"{base}/src"), EVENT_FEED_LAYOUT,
                                  f"{base}/late", f"{base}/chk2").awaitTermination()
    r = files.read_late_lines_report(spark, f"{base}/late").collect()[0]
    assert (r.lines, r.late_lines, r.future_lines, r.max_lateness_seconds) == (3, 1, 1, 7 * 3600 - 10)


def test_delivery_split_over_batches_arrives_whole(spark, tmp_path):
    from datetime import datetime

    from creditflow.streaming.files import first_deliveries_in_batch

    def rows(*keys):
        made = [(path, n, datetime(2026, 3, 1, hour), "x") for path, n, hour in keys]
        return spark.createDataFrame(made, "file_path STRING, line_no INT, received_at TIMESTAMP, line STRING")

    taken = str(tmp_path / "taken")
    first = first_deliveries_in_batch(spark, rows(("f", 1, 5), ("g", 1, 5)), taken, 0).collect()
    second = first_deliveries_in_batch(spark, rows(("f", 2, 5), ("f", 1, 9), ("h", 1, 9)), taken, 1).collect()
    assert sorted((r.file_path, r.line_no) for r in first) == [("f", 1), ("g", 1)]
    assert sorted((r.file_path, r.line_no) for r in second) == [("f", 2), ("h", 1)]

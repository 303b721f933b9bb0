"""Jobs without an exact SQL statement, checked on real tables against
plain-Python parsing or against their stated error bounds."""

import csv
import math
import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from creditflow.plans import duckdb_sql as sql
from creditflow.plans import jobs
from creditflow.sources.feeds import EVENT_FEED_LAYOUT
from creditflow.streaming import files

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
EVENT_TYPES = [INT64, None, INT32, None, None]
IMPRESSION_TYPES = [INT64, INT32, INT32, None]


def _strip(line):
    return line[:-1] if line.endswith("\r") else line


def _number(text, bounds):
    if text is None:
        return None
    body = text[1:] if text.startswith("-") else text
    if not (body.isascii() and body.isdigit()):
        return None
    v = int(text)
    return v if bounds[0] <= v <= bounds[1] else None


def _fields(line):
    return next(csv.reader([_strip(line)]))


def _parse(line, types):
    if _strip(line) == "":
        return None
    f = [x if x != "" else None for x in _fields(line)]
    f = (f + [None] * len(types))[: len(types)]
    return tuple(_number(v, b) if b else v for v, b in zip(f, types))


def _reason(line, types):
    if _strip(line) == "":
        return "blank"
    f = _fields(line)
    if len(f) != len(types):
        return "field_count"
    for v, b in zip(f, types):
        if b and v != "" and _number(v, b) is None:
            return "bad_number"
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _feed_rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.mark.parametrize(
    "job, feed, types",
    [(jobs.run_load_events_csv, "event_feed", EVENT_TYPES), (jobs.run_load_impressions_csv, "impression_feed", IMPRESSION_TYPES)],
)
def test_load_matches_python_csv(spark, folder, job, feed, types):
    got = Counter(map(tuple, job(spark, folder).collect()))
    expected = Counter(p for p in (_parse(r.line, types) for r in _feed_rows(spark, folder, feed)) if p is not None)
    assert got == expected


@pytest.mark.parametrize(
    "job, feed, types",
    [(jobs.run_event_line_rejects, "event_feed", EVENT_TYPES), (jobs.run_impression_line_rejects, "impression_feed", IMPRESSION_TYPES)],
)
def test_rejects_match_python_csv(spark, folder, job, feed, types):
    got = Counter((r.file_path, r.line_no, r.line, r.reason) for r in job(spark, folder).collect())
    expected = Counter(
        (r.file_path, r.line_no, r.line, _reason(r.line, types))
        for r in _feed_rows(spark, folder, feed)
        if _reason(r.line, types)
    )
    assert got == expected


def test_job_on_raw_lines_matches_duckdb(spark, folder):
    events = [p for p in (_parse(r.line, EVENT_TYPES) for r in _feed_rows(spark, folder, "event_feed")) if p]
    imps = [p for p in (_parse(r.line, IMPRESSION_TYPES) for r in _feed_rows(spark, folder, "impression_feed")) if p]
    con = duckdb.connect()
    con.execute('CREATE TABLE ad_events ("timestamp" BIGINT, event_id VARCHAR, advertiser_id INTEGER, user_id VARCHAR, event_type VARCHAR)')
    con.execute('CREATE TABLE ad_impressions ("timestamp" BIGINT, advertiser_id INTEGER, creative_id INTEGER, user_id VARCHAR)')
    con.executemany("INSERT INTO ad_events VALUES (?, ?, ?, ?, ?)", events)
    con.executemany("INSERT INTO ad_impressions VALUES (?, ?, ?, ?)", imps)
    expected = Counter(con.execute(sql.ATTRIBUTION_REPORT_SQL).fetchall())
    assert Counter(map(tuple, jobs.run_attribution_job_csv(spark, folder).collect())) == expected


def test_approximate_reports_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r.advertiser_id, r.event_type): r for r in jobs.run_attribution_report(spark, folder).collect()}
    approx = {(r.advertiser_id, r.event_type): r for r in jobs.run_approx_count_of_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, r in exact.items():
        assert approx[k].events == r.events
        assert abs(approx[k].users_estimate - r.users) <= max(2, 0.05 * r.users)
    reach = {(r.day, r.advertiser_id): r for r in jobs.run_daily_reach(spark, folder).collect()}
    est = {(r.day, r.advertiser_id): r for r in jobs.run_approx_daily_reach(spark, folder).collect()}
    assert set(reach) == set(est)
    for k, r in reach.items():
        assert est[k].impressions == r.impressions
        assert abs(est[k].reach_estimate - r.reach) <= max(2, 0.05 * r.reach)


def test_latency_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lat = defaultdict(list)
    for r in jobs.run_attributed_events(spark, folder).collect():
        lat[(r.advertiser_id, r.event_type)].append(r.event_timestamp - r.impression_timestamp)
    for r in jobs.run_approx_latency_quantiles(spark, folder).collect():
        values = sorted(lat[(r.advertiser_id, r.event_type)])
        n = len(values)
        assert r.events == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_click_users_on_real_clicks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clicks = [r.user_id for r in jobs.load_events(spark, folder).where(F.col("event_type") == "click").collect()
              if r.user_id is not None]
    n, truth = len(clicks), Counter(clicks)
    got = {r.user_id: r.clicks_estimate for r in jobs.run_heavy_click_users(spark, folder).collect()}
    for u, c in truth.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    assert all(abs(est - truth[u]) <= 0.001 * n for u, est in got.items())


def test_file_streams_equal_first_deliveries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(f"{folder}/event_feed.parquet").collect()
    first = {}
    for r in feed:
        first[r.file_path] = min(first.get(r.file_path, r.received_at), r.received_at)
    rows = [r for r in feed if r.received_at == first[r.file_path]]
    expected = Counter(
        (r.file_path, r.line_no) + _parse(r.line, EVENT_TYPES) for r in rows if _reason(r.line, EVENT_TYPES) is None
    )
    base = tempfile.mkdtemp(prefix="cf-feedstream-")
    ordered = sorted(feed, key=lambda r: r.received_at)
    schema = "file_path STRING, line_no INT, received_at TIMESTAMP, line STRING"
    for i in range(3):
        chunk = ordered[i * len(ordered) // 3:(i + 1) * len(ordered) // 3]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{base}/src")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
        files.start_file_ingest(stream, EVENT_FEED_LAYOUT, f"{base}/out", f"{base}/chk").awaitTermination()
    got = Counter(
        (r.file_path, r.line_no, r.timestamp, r.event_id, r.advertiser_id, r.user_id, r.event_type)
        for r in files.read_ingested(spark, f"{base}/out", EVENT_FEED_LAYOUT).collect()
    )
    assert got == expected

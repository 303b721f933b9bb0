import datetime as dt

from creditflow.operators.attribution import attribute
from creditflow.operators.dedupe import clean_events
from creditflow.plans import jobs, persons, reports, restate
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA
from creditflow.session import fresh_dir
from creditflow.sources.feeds import EVENT_FEED_LAYOUT

MONDAY, TUESDAY = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
MONDAY_10H = 1772445600


def _daily(spark, events):
    shown = spark.createDataFrame([(MONDAY_10H, 1, 7, "u")], IMPRESSION_SCHEMA)
    return reports.events_per_day(attribute(clean_events(spark.createDataFrame(events, EVENT_SCHEMA)), shown))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restating_replaces_changed_days_only(spark):
    on_time = [(MONDAY_10H + 60, "a", 1, "u", "click"), (MONDAY_10H + 90000, "b", 1, "u", "visit")]
    late = [(MONDAY_10H + 600, "c", 1, "u", "visit")]
    path = fresh_dir(spark, "restated")
    restate.publish_days(_daily(spark, on_time), path)
    click, visit = (MONDAY, 1, "click", 1, 1), (MONDAY, 1, "visit", 1, 1)
    assert _rows(restate.read_days(spark, path)) == [click, (TUESDAY, 1, "visit", 1, 1)]

    # The late visit takes the impression's credit, so Tuesday loses its only row.
    full = _daily(spark, on_time + late)
    assert _rows(restate.restate_days(full, path, MONDAY)) == [(MONDAY, 1, "visit", 0, 0, 1, 1)]
    assert _rows(restate.read_days(spark, path)) == [click, visit, (TUESDAY, 1, "visit", 1, 1)]
    assert _rows(restate.restate_days(full, path)) == [(TUESDAY, 1, "visit", 1, 1, 0, 0)]
    assert _rows(restate.read_days(spark, path)) == [click, visit]
    assert _rows(restate.restate_days(full, path)) == []
    assert _rows(restate.read_days(spark, path)) == [click, visit]


def test_first_delivery_decides_lateness(spark):
    def landed(hour, minute):
        return dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)

    folder = "landing/events/dt=2026-03-02/hr=10/"
    # Lines made up for the test.
    lines = [
        (folder + "x.csv", 1, landed(11, 59), "5,a,1,u,visit"),
        (folder + "x.csv", 1, landed(15, 0), "5,a,1,u,visit"),
        (folder + "y.csv", 1, landed(12, 0), "6,b,1,u,visit\r"),
        (folder + "y.csv", 2, landed(12, 0), "6,b,1"),
        ("elsewhere.csv", 1, landed(20, 0), "7,c,1,,visit"),
    ]
    feed = spark.createDataFrame(lines, "file_path STRING, line_no INT, received_at TIMESTAMP, line STRING")
    rows = restate.delivered_rows(feed, EVENT_FEED_LAYOUT).select("timestamp", "event_id", "late")
    assert _rows(rows) == [(5, "a", False), (6, "b", True), (7, "c", False)]


def test_persons_join_ids_through_others(spark):
    logged = [("e1", "d"), ("e1", "c"), ("e2", "c"), ("e2", "b"), ("e2", "b"), ("e3", "z"), ("e3", ""), ("e3", None), (None, "z"), (None, "b")]
    events = spark.createDataFrame([(1, e, 1, u, "visit") for e, u in logged], EVENT_SCHEMA)
    people = persons.person_ids(events)
    assert _rows(people) == [("c", "b"), ("d", "b")]
    replaced = [r.user_id for r in persons.by_person(events, people).collect()]
    assert replaced.count("b") == 6 and replaced.count("z") == 2 and replaced.count("") == 1 and replaced.count(None) == 1


def test_late_files_change_the_published_report(spark, data_dir):
    changes = jobs.run_restate_report_after_late_files(spark, f"{data_dir}/sf0.001").collect()
    assert changes
    assert all((r.events_before, r.users_before) != (r.events_after, r.users_after) for r in changes)

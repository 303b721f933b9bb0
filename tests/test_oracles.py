"""Every job with an exact statement is compared with DuckDB on real tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from creditflow.plans import duckdb_sql as sql
from creditflow.plans import jobs

CASES = [
    (jobs.run_attributed_events, sql.ATTRIBUTED_EVENTS_SQL),
    (jobs.run_first_event_per_impression, sql.FIRST_EVENT_PER_IMPRESSION_SQL),
    (jobs.run_events_per_user, sql.EVENTS_PER_USER_SQL),
    (jobs.run_count_of_events, sql.COUNT_OF_EVENTS_SQL),
    (jobs.run_count_of_users, sql.COUNT_OF_USERS_SQL),
    (jobs.run_first_touch_attribution, sql.FIRST_TOUCH_ATTRIBUTION_SQL),
    (jobs.run_linear_attribution, sql.LINEAR_ATTRIBUTION_SQL),
    (jobs.run_position_based_attribution, sql.POSITION_BASED_ATTRIBUTION_SQL),
    (jobs.run_attribution_by_creative, sql.ATTRIBUTION_BY_CREATIVE_SQL),
    (jobs.run_attribution_lookback_window, sql.ATTRIBUTION_LOOKBACK_WINDOW_SQL),
    (jobs.run_attribution_window_sensitivity, sql.ATTRIBUTION_WINDOW_SENSITIVITY_SQL),
    (jobs.run_unattributed_events, sql.UNATTRIBUTED_EVENTS_SQL),
    (jobs.run_dedupe_window, sql.DEDUPE_WINDOW_SQL),
    (jobs.run_dedupe_clicks, sql.DEDUPE_CLICKS_SQL),
    (jobs.run_clean_events, sql.CLEAN_EVENTS_SQL),
    (jobs.run_click_history, sql.CLICK_HISTORY_SQL),
    (jobs.run_impression_history, sql.IMPRESSION_HISTORY_SQL),
    (jobs.run_join_event_history, sql.JOIN_EVENT_HISTORY_SQL),
    (jobs.run_prior_impressions, sql.PRIOR_IMPRESSIONS_SQL),
    (jobs.run_candidate_pairs, sql.CANDIDATE_PAIRS_SQL),
    (jobs.run_asof_last_touch, sql.ASOF_LAST_TOUCH_SQL),
    (jobs.run_latest_impression_per_event, sql.LATEST_IMPRESSION_PER_EVENT_SQL),
    (jobs.run_attributed_event_audit, sql.ATTRIBUTED_EVENT_AUDIT_SQL),
    (jobs.run_daily_attribution_report, sql.DAILY_ATTRIBUTION_REPORT_SQL),
    (jobs.run_attribution_rate, sql.ATTRIBUTION_RATE_SQL),
    (jobs.run_conversion_latency, sql.CONVERSION_LATENCY_SQL),
    (jobs.run_click_dedup_summary, sql.CLICK_DEDUP_SUMMARY_SQL),
    (jobs.run_click_repeat_delay_profile, sql.CLICK_REPEAT_DELAY_PROFILE_SQL),
    (jobs.run_impression_frequency_report, sql.IMPRESSION_FREQUENCY_REPORT_SQL),
    (jobs.run_frequency_response, sql.FREQUENCY_RESPONSE_SQL),
    (jobs.run_click_through_by_creative, sql.CLICK_THROUGH_BY_CREATIVE_SQL),
    (jobs.run_top_users_per_advertiser, sql.TOP_USERS_PER_ADVERTISER_SQL),
    (jobs.run_user_touch_paths, sql.USER_TOUCH_PATHS_SQL),
    (jobs.run_event_quality_report, sql.EVENT_QUALITY_REPORT_SQL),
    (jobs.run_impression_quality_report, sql.IMPRESSION_QUALITY_REPORT_SQL),
    (jobs.run_feed_file_inventory, sql.FEED_FILE_INVENTORY_SQL),
    (jobs.run_daily_reach, sql.DAILY_REACH_SQL),
    (jobs.run_attribution_report, sql.ATTRIBUTION_REPORT_SQL),
    (jobs.run_attribution_job, sql.ATTRIBUTION_REPORT_SQL),
    (jobs.run_launch_attribution, sql.ATTRIBUTION_REPORT_SQL),
    (jobs.run_sink_csv_roundtrip, sql.COUNT_OF_EVENTS_SQL),
    (jobs.run_sink_single_file_report, sql.COUNT_OF_USERS_SQL),
    (jobs.run_filter_clicks, sql.FILTER_CLICKS_SQL),
    (jobs.run_filter_non_clicks, sql.FILTER_NON_CLICKS_SQL),
    (jobs.run_conform_events, sql.CONFORM_EVENTS_SQL),
    (jobs.run_conversion_funnel, sql.CONVERSION_FUNNEL_SQL),
    (jobs.run_conversion_curve, sql.CONVERSION_CURVE_SQL),
    (jobs.run_exposure_lift, sql.EXPOSURE_LIFT_SQL),
    (jobs.run_attribution_on_repaired_logs, sql.ATTRIBUTION_ON_REPAIRED_LOGS_SQL),
    (jobs.run_attribution_by_person, sql.ATTRIBUTION_BY_PERSON_SQL),
]

TABLES = ["ad_events", "ad_impressions", "event_feed", "impression_feed"]


def _value(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, (list, tuple)):
        return tuple(_value(v) for v in x)
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return x


def _bag(rows):
    return Counter(tuple(_value(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_and_db(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("job, statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, folder_and_db, job, statement):
    folder, con = folder_and_db
    got = job(spark, folder).collect()
    expected = con.execute(statement).fetchall()
    assert _bag(got) == _bag(expected)

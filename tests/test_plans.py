"""Physical plan shape of the main jobs: pushdown, pruning, no pair joins,
no row-at-a-time Python."""

import os

import pytest

from creditflow.operators.dedupe import filter_clicks, run_openings
from creditflow.plans import jobs
from creditflow.schemas import CLICK_KEYS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [jobs.run_attributed_events, jobs.run_attribution_report, jobs.run_asof_last_touch,
     jobs.run_first_event_per_impression, jobs.run_linear_attribution, jobs.run_unattributed_events,
     jobs.run_position_based_attribution, jobs.run_attribution_window_sensitivity, jobs.run_click_repeat_delay_profile],
)
def test_no_pairs_and_no_row_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_click_filter_reaches_scan_and_creative_is_pruned(spark, folder):
    plan = _plan(jobs.run_attributed_events(spark, folder))
    assert "EqualTo(event_type,click)" in plan
    impression_scans = [line for line in plan.splitlines() if "ad_impressions" in line and "ReadSchema" in line]
    assert impression_scans and all("creative_id" not in line for line in impression_scans)


def test_click_dedup_reads_the_log_once_and_stays_native(spark, folder):
    clicks = filter_clicks(jobs.load_events(spark, folder))
    plan = _plan(run_openings(clicks, CLICK_KEYS, "timestamp", 60, 86400))
    assert plan.count("FileScan") == 1 and "EqualTo(event_type,click)" in plan
    assert plan.count("Exchange") <= 2 and "InArrow" not in plan

import os

import pytest

from creditflow.plans import jobs


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("ad_events", "ad_impressions", "tracked_actions", "served_ads"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.run_daily_attribution_report, jobs.run_audience_overlap, jobs.run_click_volume_alerts, jobs.run_rate_confidence_intervals,
    jobs.run_attribution_accuracy, jobs.run_ad_return_report, jobs.run_lockstep_users, jobs.run_creative_sequences,
])
def test_empty_tables_give_typed_empty_results(spark, data_dir, empty_tables, job):
    found = job(spark, empty_tables)
    assert found.collect() == []
    assert found.dtypes == job(spark, os.path.join(data_dir, "sf0.001")).dtypes


def test_no_impressions_train_no_model(spark, empty_tables):
    assert jobs.run_conversion_propensity_model(spark, empty_tables).collect() == [(0, 0, 0, None)]

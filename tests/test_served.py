import duckdb
import pytest

from creditflow.plans import jobs, lockstep, served

ADS = "impression_id BIGINT, timestamp BIGINT, advertiser_id INT, creative_id INT, user_id STRING, price_micros INT"
ACTIONS = "action_id BIGINT, timestamp BIGINT, advertiser_id INT, user_id STRING, event_type STRING, impression_id BIGINT, value_cents INT"


def _rows(rows):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job, sql", [
    (jobs.run_attribution_accuracy, served.ATTRIBUTION_ACCURACY_SQL),
    (jobs.run_ad_return_report, served.AD_RETURN_SQL),
    (jobs.run_lockstep_users, lockstep.LOCKSTEP_USERS_SQL),
])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_reports_equal_their_sql(spark, data_dir, job, sql, size):
    con = duckdb.connect()
    for name in ("served_ads", "tracked_actions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{size}/{name}.parquet'")
    assert _rows(job(spark, f"{data_dir}/{size}").collect()) == _rows(con.execute(sql).fetchall())


def test_credit_beside_the_followed_ad(spark):
    ads = spark.createDataFrame([(1, 10, 5, 7, "u", 100), (2, 10, 5, 8, "u", 300), (3, 30, 5, 7, "u", None), (3, 30, 5, 7, "u", None)], ADS)
    actions = spark.createDataFrame(
        [(1, 20, 5, "u", "purchase", 1, 40), (2, 20, 5, "u", "purchase", None, 2), (3, 25, 5, "u", "purchase", 2, 900),
         (4, 30, 5, "u", "purchase", 3, None), (5, 5, 5, "u", "purchase", 3, 1), (5, 5, 5, "u", "purchase", 3, 1)], ACTIONS)
    # At second 10 the larger id wins; the ad of second 30 is not before second 30.
    assert served.attribution_accuracy(ads, actions).collect() == [(5, "purchase", 4, 1, 2, 1, 1, 0.25)]
    assert _rows(served.ad_return(ads, actions).collect()) == [(5, 7, 2, 100, 0, 0, 0.0), (5, 8, 1, 300, 1, 42, 1400.0)]


def test_users_on_one_schedule_are_found(spark):
    # Made-up schedules: pairs of users share 14 of 17 hours, others share little.
    rows = []
    for pair in range(60):
        for member in range(2):
            hours = [pair * 11 + h for h in range(14)] + [5000 + pair * 10 + member * 4 + h for h in range(member + 1)]
            rows += [(0, 3600 * h, 1, 1, f"{pair:02}-{member}", 1) for h in hours]
    found = lockstep.lockstep_users(spark.createDataFrame(rows, ADS)).collect()
    assert {(r.user_a, r.user_b) for r in found} == {(f"{p:02}-0", f"{p:02}-1") for p in range(60)}
    assert {(r.shared_hours, round(r.similarity, 6)) for r in found} == {(14, round(14 / 17, 6))}

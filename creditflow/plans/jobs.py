"""Batch jobs over a folder of log tables.

Each function takes a ``SparkSession`` and a folder that holds the tables as
``<folder>/<name>.parquet`` and returns a DataFrame. Most are lazy; jobs that
write (reports, loaded tables, models) or that write a shared intermediate
once to the checkpoint folder run that part when called, and the returned
frame reads what was written. The folder layout is the only assumption.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.cli import main as command_line, read_published
from creditflow.functions.columns import packed_id
from creditflow.operators import attribution as attr
from creditflow.operators.bursts import hourly_counts, volume_alerts
from creditflow.operators.decay import time_decay_credit
from creditflow.operators.dedupe import (
    clean_events,
    click_history,
    dedupe_clicks,
    dedupe_within,
    filter_clicks,
    filter_non_clicks,
)
from creditflow.operators.heavy_hitters import heavy_hitters
from creditflow.operators.linear import linear_credit, position_based_credit
from creditflow.plans import audience, confidence, lockstep, models, persons, reports, restate, sequences, served
from creditflow.plans.feeds import file_inventory
from creditflow.plans.overlap import audience_overlap, daily_audiences
from creditflow.plans.pipeline import REPORT_SCHEMA, run, run_from_feeds
from creditflow.plans.repair import compare_reports, repair
from creditflow.schemas import CLICK_KEYS
from creditflow.session import fresh_dir, materialize
from creditflow.sources.feeds import EVENT_FEED_LAYOUT, IMPRESSION_FEED_LAYOUT, parse_feed_lines, reject_feed_lines
from creditflow.sources.sinks import read_report, single_part_file, write_report, write_table
from creditflow.sources.tables import conform_events, conform_impressions, read_table


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``ad_events`` of a table folder."""
    return conform_events(read_table(spark, folder, "ad_events"))


def load_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``ad_impressions`` of a table folder."""
    return conform_impressions(read_table(spark, folder, "ad_impressions"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_events(load_events(spark, folder))


def _attribute(spark: SparkSession, folder: str, clean: DataFrame | None = None, **options) -> DataFrame:
    """Attribution over the folder's logs; the raw event log is passed along
    so the as-of join reads time buckets from a plain scan."""
    events = load_events(spark, folder)
    clean = clean_events(events) if clean is None else clean
    return attr.attribute(clean, load_impressions(spark, folder), raw_events=events, **options)


def _attributed(spark: SparkSession, folder: str) -> DataFrame:
    return _attribute(spark, folder)


def _attributed_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed events whose ``user_id`` is packed, see :func:`packed_id`."""
    events = load_events(spark, folder).withColumns({name: packed_id(name) for name in ("event_id", "user_id")})
    impressions = load_impressions(spark, folder).withColumn("user_id", packed_id("user_id"))
    return attr.attribute(clean_events(events), impressions, raw_events=events)


# --- Event cleaning


def run_dedupe_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with repeats within 60 s of the last kept one removed."""
    return dedupe_clicks(load_events(spark, folder))


def run_dedupe_window(spark: SparkSession, folder: str) -> DataFrame:
    """The general anchored dedup on (user_id, event_type) with a one-day window."""
    return dedupe_within(load_events(spark, folder), ["user_id", "event_type"], "timestamp", 86400)


def run_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Non-click events as logged plus deduplicated clicks."""
    return _clean(spark, folder)


def run_click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Logged times of each click key before dedup."""
    return click_history(load_events(spark, folder))


# --- Attribution steps


def run_impression_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted impression times per advertiser and user."""
    return attr.impression_history(load_impressions(spark, folder))


def run_join_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with their pair's whole impression history."""
    hist = attr.impression_history(load_impressions(spark, folder))
    return attr.join_event_history(_clean(spark, folder), hist)


def run_prior_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with the history times strictly before them."""
    return attr.prior_impressions(run_join_event_history(spark, folder))


def run_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean event paired with every strictly earlier impression."""
    return attr.candidate_pairs(_clean(spark, folder), load_impressions(spark, folder))


def run_asof_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean event row with its latest strictly earlier impression time."""
    events = load_events(spark, folder)
    return attr.asof_last_touch(clean_events(events), load_impressions(spark, folder), raw_events=events)


def run_latest_impression_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Last touch per event instant (same-second events merged)."""
    events = load_events(spark, folder)
    return attr.latest_impression_per_event(clean_events(events), load_impressions(spark, folder), raw_events=events)


def run_first_event_per_impression(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest later event of each type per impression instant."""
    events = load_events(spark, folder)
    return attr.first_event_after_impressions(clean_events(events), load_impressions(spark, folder), raw_events=events)


def run_attributed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Effective attribution: last touch, then first response."""
    return _attributed(spark, folder)


def run_first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch attribution, then first response."""
    return attr.attribute_first_touch(_clean(spark, folder), load_impressions(spark, folder))


# --- Reports


def run_events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed events per advertiser, event type and user."""
    return reports.events_per_user(_attributed(spark, folder))


def run_count_of_events(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed events per advertiser and event type."""
    return reports.count_of_events(_attributed(spark, folder))


def run_count_of_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact unique attributed users per advertiser and event type."""
    return reports.count_of_users(_attributed(spark, folder))


def run_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports side by side: events and users per advertiser and type."""
    return reports.events_and_users(_attributed_packed(spark, folder))


def run_approx_count_of_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact events and approximate unique users per advertiser and type."""
    return reports.approx_events_and_users(_attributed(spark, folder))


def run_attribution_lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """Events and users when impressions older than 30 days do not qualify."""
    return reports.events_and_users(_attribute(spark, folder, lookback_seconds=2592000))


def run_conversion_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Exact latency distribution from credited impression to event."""
    return reports.latency_distribution(_attributed(spark, folder))


def run_approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles from a mergeable sketch."""
    return reports.approx_latency_quantiles(_attributed(spark, folder))


def run_top_users_per_advertiser(spark: SparkSession, folder: str) -> DataFrame:
    """Ten users with most attributed events per advertiser."""
    return reports.top_users_per_advertiser(_attributed(spark, folder))


def run_attribution_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean event instants credited, per advertiser and type."""
    clean = materialize(_clean(spark, folder))
    return reports.attribution_rate(clean, _attribute(spark, folder, clean))


def run_unattributed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events no impression can be credited with, per advertiser and type."""
    events = load_events(spark, folder)
    counted = materialize(attr.counted_rows(clean_events(events)))
    keys = ["advertiser_id", "user_id", "event_timestamp"]
    matched = attr.matched_instants(counted, load_impressions(spark, folder), raw_events=events).select(*keys)
    # Null keys never match, so rows lacking advertiser, user or time stay.
    left = counted.join(matched, on=keys, how="left_anti")
    return left.groupBy("advertiser_id", "event_type").agg(F.sum("_cf_copies").alias("events"))


def run_attribution_by_creative(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed events per advertiser, creative and event type."""
    return reports.attribution_by_creative(_attributed(spark, folder), load_impressions(spark, folder))


def run_click_through_by_creative(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, attributed clicks and click-through rate per creative."""
    return reports.click_through_by_creative(_attributed(spark, folder), load_impressions(spark, folder))


def run_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and exact reach per UTC day and advertiser."""
    return reports.reach_per_day(load_impressions(spark, folder))


def run_approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and approximate reach per UTC day and advertiser."""
    return reports.reach_per_day(load_impressions(spark, folder), approximate=True)


def run_audience_overlap(spark: SparkSession, folder: str, first_day: str = "2026-03-10", last_day: str = "2026-03-16") -> DataFrame:
    """Users whom two advertisers both reached in a range of days, answered
    from a stored table of daily sketches."""
    path = fresh_dir(spark, "daily_audiences")
    daily = daily_audiences(load_impressions(spark, folder))
    write_table(daily, path, partition_by=["day"])
    return audience_overlap(spark.read.schema(daily.schema).parquet(path), first_day, last_day)


def run_click_volume_alerts(spark: SparkSession, folder: str, start: int = 1_772_323_200, hours: int = 720) -> DataFrame:
    """Hours in which an advertiser's clicks surge or stop, from ``start``
    (by default 2026-03-01 00:00 UTC) on. A click delivered twice is one."""
    actions = read_table(spark, folder, "tracked_actions").where("event_type = 'click' AND advertiser_id IS NOT NULL")
    clicks = actions.select("action_id", "advertiser_id", "timestamp").distinct()
    alerts = volume_alerts(hourly_counts(clicks, "advertiser_id", start, hours), "advertiser_id")

    def time(hour: str):
        return F.timestamp_seconds(F.col(hour) * 3600 + start).alias(hour)

    return alerts.select(
        "advertiser_id", "kind", time("first_hour"), time("last_hour"), F.col("n").alias("clicks"), F.col("usual").alias("usual_clicks")
    )


def run_daily_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed events and users per UTC day, advertiser and type, written
    as a table partitioned by day and read back."""
    daily = reports.events_per_day(_attributed(spark, folder))
    path = fresh_dir(spark, "daily_attribution_report")
    write_table(daily, path, mode="overwrite", partition_by=["day"])
    return spark.read.schema(daily.schema).parquet(path).select("day", "advertiser_id", "event_type", "events", "users")


def run_click_dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Logged, kept and removed clicks per advertiser."""
    events = load_events(spark, folder)
    return reports.click_dedup_summary(events, dedupe_clicks(events))


def run_impression_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per advertiser by number of impressions seen."""
    return reports.impression_frequency(load_impressions(spark, folder))


def run_user_touch_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Creative sequence and later purchases per advertiser and user."""
    return reports.user_touch_paths(load_impressions(spark, folder), _clean(spark, folder))


def run_attributed_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed rows with the event ids merged into them."""
    clean = materialize(_clean(spark, folder))
    return reports.attributed_event_audit(_attribute(spark, folder, clean), clean)


def run_event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation profile of the event log."""
    return reports.event_quality(load_events(spark, folder))


def run_impression_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation profile of the impression log."""
    return reports.impression_quality(load_impressions(spark, folder))


def run_linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Linear multi-touch credit per advertiser, creative and type."""
    events = load_events(spark, folder)
    return linear_credit(clean_events(events), load_impressions(spark, folder), raw_events=events)


def run_time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Credit that halves for every 168 hours between impression and event."""
    return time_decay_credit(clean_events(load_events(spark, folder)), load_impressions(spark, folder))


def run_heavy_click_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 1% of logged click rows, found in one pass."""
    clicks = filter_clicks(load_events(spark, folder))
    return heavy_hitters(clicks, "user_id", share=0.01, lower_share=0.009, estimate_name="clicks_estimate")


# --- Raw feed lines


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name).select("file_path", "line_no", "received_at", "line")


def run_load_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from raw event lines, written as a table and read back."""
    path = fresh_dir(spark, "load_events_csv")
    write_table(parse_feed_lines(_feed(spark, folder, "event_feed"), EVENT_FEED_LAYOUT), path)
    return spark.read.parquet(path)


def run_load_impressions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed impressions from raw impression lines, written as a table and read back."""
    path = fresh_dir(spark, "load_impressions_csv")
    write_table(parse_feed_lines(_feed(spark, folder, "impression_feed"), IMPRESSION_FEED_LAYOUT), path)
    return spark.read.parquet(path)


def run_event_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bad event lines with a reason, written to a quarantine table and read back."""
    path = fresh_dir(spark, "event_line_rejects")
    write_table(reject_feed_lines(_feed(spark, folder, "event_feed"), EVENT_FEED_LAYOUT), path)
    return spark.read.parquet(path)


def run_impression_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bad impression lines with a reason, written to a quarantine table and read back."""
    path = fresh_dir(spark, "impression_line_rejects")
    write_table(reject_feed_lines(_feed(spark, folder, "impression_feed"), IMPRESSION_FEED_LAYOUT), path)
    return spark.read.parquet(path)


def run_feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, lateness, header and blank lines per delivered file."""
    ev = file_inventory(_feed(spark, folder, "event_feed"), EVENT_FEED_LAYOUT)
    im = file_inventory(_feed(spark, folder, "impression_feed"), IMPRESSION_FEED_LAYOUT)
    return ev.unionByName(im)


# --- Whole jobs


def run_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on the typed logs; both reports written and read back."""
    return run(spark, load_events(spark, folder), load_impressions(spark, folder), fresh_dir(spark, "attribution_job"))


def run_attribution_job_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on raw CSV lines of both feeds; reports written and read back."""
    return run_from_feeds(
        spark, _feed(spark, folder, "event_feed"), _feed(spark, folder, "impression_feed"), fresh_dir(spark, "job_csv")
    )


def run_launch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The command line run on the typed logs; published files read back."""
    out = fresh_dir(spark, "launch_attribution")
    argv = [
        "--events", os.path.join(folder, "ad_events.parquet"),
        "--impressions", os.path.join(folder, "ad_impressions.parquet"),
        "--output-dir", out,
        "--partitions", str(spark.sparkContext.defaultParallelism),
        "--input-format", "parquet",
    ]
    status = command_line(argv, spark)
    if status != 0:
        raise RuntimeError(f"attribution command failed with status {status}")
    return read_published(spark, out)


# --- Models

# Rows of March 2026 UTC train on days before the 24th and are tested after.
MARCH_2026_START = 1772323200
MARCH_24_2026 = 1774310400
APRIL_2026_START = 1775001600


def run_conversion_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase propensity of impressions: train, save the model, score later
    days, and report the test AUC."""
    imps = load_impressions(spark, folder)
    attributed = _attributed(spark, folder)
    base = fresh_dir(spark, "conversion_propensity_model")
    return models.propensity(
        imps, attributed, MARCH_24_2026, MARCH_2026_START, APRIL_2026_START, f"{base}/model", f"{base}/scores"
    )


def run_markov_removal_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Creative credit from Markov-chain removal effects."""
    return models.markov_removal(_clean(spark, folder), load_impressions(spark, folder))


def run_shapley_creative_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Creative credit as Shapley values of the purchase rate."""
    return models.shapley_credit(_clean(spark, folder), load_impressions(spark, folder))


# --- Single steps of the whole job: input scans, click split, typing, report sinks


def run_filter_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows whose type is exactly 'click'."""
    return filter_clicks(load_events(spark, folder))


def run_filter_non_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows whose type is present and not exactly 'click'."""
    return filter_non_clicks(load_events(spark, folder))


def run_conform_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event log projected and cast to the fixed event schema."""
    return conform_events(read_table(spark, folder, "ad_events"))


def run_sink_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The events report written as header CSV and read back unchanged."""
    path = fresh_dir(spark, "sink_csv_roundtrip")
    write_report(reports.count_of_events(_attributed(spark, folder)), path, reports.REPORT_KEYS)
    return read_report(spark, path, REPORT_SCHEMA)


def run_sink_single_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """The users report delivered as one sorted CSV file and read back from
    that single file."""
    path = fresh_dir(spark, "sink_single_file_report")
    write_report(reports.count_of_users(_attributed(spark, folder)), path, reports.REPORT_KEYS)
    return read_report(spark, single_part_file(spark, path), REPORT_SCHEMA)


def run_attribution_window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Events and users per advertiser and type under 1, 7, 14 and 30 day
    lookbacks side by side, from one last-touch pass written once."""
    events = load_events(spark, folder)
    last_touch = materialize(
        attr.latest_impression_per_event(clean_events(events), load_impressions(spark, folder), raw_events=events)
    )
    return reports.lookback_sensitivity(last_touch)


def run_click_repeat_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Removed repeat clicks per advertiser by delay behind the kept click."""
    events = load_events(spark, folder)
    return reports.click_repeat_delays(filter_clicks(events), dedupe_clicks(events), CLICK_KEYS)


def run_position_based_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """U-shaped credit: 40% first touch, 40% last, 20% over the ones between."""
    events = load_events(spark, folder)
    return position_based_credit(clean_events(events), load_impressions(spark, folder), raw_events=events)


def run_frequency_response(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rate per advertiser by impressions seen before the first purchase."""
    return reports.frequency_response(load_impressions(spark, folder), _clean(spark, folder))


# --- Users after their first impression, and repaired logs


def run_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users reached, then clicking, visiting and purchasing, per advertiser."""
    return audience.conversion_funnel(_clean(spark, folder), load_impressions(spark, folder))


def run_conversion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users reached in March 2026 who purchase within 1 to 30 days."""
    return audience.conversion_curve(load_events(spark, folder), load_impressions(spark, folder), MARCH_2026_START, APRIL_2026_START)


def run_exposure_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers among exposed users against those expected from similar users."""
    return audience.exposure_lift(load_events(spark, folder), load_impressions(spark, folder))


def run_attribution_on_repaired_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution report after and before repair; the repaired logs are
    written as typed tables first."""
    base = fresh_dir(spark, "repaired_logs")
    write_table(repair(load_events(spark, folder)), f"{base}/ad_events.parquet")
    write_table(repair(load_impressions(spark, folder)), f"{base}/ad_impressions.parquet")
    return compare_reports(run_attribution_report(spark, base), run_attribution_report(spark, folder))


def run_attribution_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed events and persons per advertiser and type, with the user ids
    of one person joined; the map of ids and both logs are written as tables."""
    base = fresh_dir(spark, "by_person")
    events = load_events(spark, folder)
    write_table(persons.person_ids(events), f"{base}/person_ids.parquet")
    people = read_table(spark, base, "person_ids")
    write_table(persons.by_person(events, people), f"{base}/ad_events.parquet")
    write_table(persons.by_person(load_impressions(spark, folder), people), f"{base}/ad_impressions.parquet")
    return run_attribution_report(spark, base).withColumnRenamed("users", "persons")


def run_restate_report_after_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report published from the files that landed on time, then
    restated with the late ones: the groups that change."""
    base = fresh_dir(spark, "restated_report")
    for name, layout in [("event_feed", EVENT_FEED_LAYOUT), ("impression_feed", IMPRESSION_FEED_LAYOUT)]:
        write_table(restate.delivered_rows(_feed(spark, folder, name), layout), f"{base}/{name}.parquet")
    events, impressions = read_table(spark, base, "event_feed"), read_table(spark, base, "impression_feed")

    def daily(files: str) -> DataFrame:
        logged = events.where(files).drop("late")
        return reports.events_per_day(attr.attribute(clean_events(logged), impressions.where(files), raw_events=logged))

    restate.publish_days(daily("NOT late"), f"{base}/report")
    return restate.restate_days(daily("true"), f"{base}/report")


# --- Certainty of figures, ads with ids, and orders of creatives


def run_rate_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95 % intervals of the attribution rates and exposure lifts."""
    events, impressions = load_events(spark, folder), load_impressions(spark, folder)
    users = confidence.count_users(events, impressions)
    clean = materialize(clean_events(events))
    attributed = attr.attribute(clean, impressions, raw_events=events)
    rates = confidence.attribution_rate_intervals(clean, attributed, users)
    return rates.unionByName(confidence.exposure_lift_intervals(events, impressions, users))


def run_attribution_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Last-touch credit against the ads whose links users followed."""
    return served.attribution_accuracy(read_table(spark, folder, "served_ads"), read_table(spark, folder, "tracked_actions"))


def run_ad_return_report(spark: SparkSession, folder: str) -> DataFrame:
    """Price and credited purchase value per creative, delivered as one sorted
    CSV file and read back from it."""
    path = f"{fresh_dir(spark, 'reports')}/ad_return"
    report = served.ad_return(read_table(spark, folder, "served_ads"), read_table(spark, folder, "tracked_actions"))
    write_report(report, path, ["advertiser_id", "creative_id"])
    return spark.read.schema(served.AD_RETURN_SCHEMA).option("header", True).csv(path)


def run_creative_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of creatives that many buyers saw, with their purchase rates."""
    return sequences.creative_sequences(sequences.creative_paths(load_events(spark, folder), load_impressions(spark, folder)))


def run_lockstep_users(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of user ids whose ads were served in the same hours."""
    return lockstep.lockstep_users(read_table(spark, folder, "served_ads"))

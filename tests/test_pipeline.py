import glob
import os
import tempfile

import pytest

from creditflow.cli import main, parse_args, ArgumentError
from creditflow.plans import jobs
from creditflow.plans.pipeline import input_fingerprint, run, run_resumable
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA


def _logs(spark):
    events = [
        (130, "a", 2, "u1", "visit"),
        (140, "b", 1, "u1", "purchase"),
        (150, "c", 1, "u2", "click "),
        (151, "d", 1, "u2", ""),
        (155, "e", 1, "u2", 'odd,"text"'),
    ]
    imps = [(100, 2, 5, "u1"), (100, 1, 5, "u1"), (120, 1, 6, "u2")]
    return spark.createDataFrame(events, EVENT_SCHEMA), spark.createDataFrame(imps, IMPRESSION_SCHEMA)


def test_reports_are_single_sorted_header_files(spark):
    out = tempfile.mkdtemp(prefix="cf-job-")
    ev, im = _logs(spark)
    got = run(spark, ev, im, f"{out}/r")
    rows = sorted(map(tuple, got.collect()))
    assert rows == [(1, "", 1, 1), (1, "click ", 1, 1), (1, 'odd,"text"', 1, 1), (1, "purchase", 1, 1), (2, "visit", 1, 1)]
    parts = glob.glob(f"{out}/r/count_of_events/part-*.csv")
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read().splitlines()
    assert text[0] == "advertiser_id,event_type,count"
    assert text[1:] == ['1,"",1', "1,click ,1", '1,"odd,""text""",1', "1,purchase,1", "2,visit,1"]
    with pytest.raises(FileExistsError):
        run(spark, ev, im, f"{out}/r")


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["--events", "e", "--impressions", "i", "--output-dir", "o", "--partitions", "0"],
        ["--events", "e", "--impressions", "i", "--output-dir", "o", "--partitions", "x"],
        ["--events", "", "--impressions", "i", "--output-dir", "o", "--partitions", "2"],
    ],
)
def test_bad_arguments_fail_before_reading(argv):
    with pytest.raises(ArgumentError):
        parse_args(argv)
    assert main(argv, spark=None) == 2


def test_command_line_publishes_two_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="cf-cli-")
    argv = ["--events", f"{folder}/ad_events.parquet", "--impressions", f"{folder}/ad_impressions.parquet",
            "--output-dir", out, "--partitions", "3", "--input-format", "parquet"]
    assert main(argv, spark) == 0
    assert sorted(os.listdir(out)) == ["count_of_events.csv", "count_of_users.csv"]
    lines = open(f"{out}/count_of_users.csv", encoding="utf-8").read().splitlines()
    assert lines[0] == "advertiser_id,event_type,count"
    # A second run into the same folder fails and leaves the files alone.
    assert main(argv, spark) == 1
    other = tempfile.mkdtemp(prefix="cf-cli-")
    argv2 = argv[:]
    argv2[argv2.index(out)] = other
    argv2[argv2.index("3")] = "11"
    assert main(argv2, spark) == 0
    assert open(f"{other}/count_of_users.csv").read() == open(f"{out}/count_of_users.csv").read()


def test_resumable_skips_partial_and_keeps_complete(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ev, im = jobs.load_events(spark, folder), jobs.load_impressions(spark, folder)
    out = tempfile.mkdtemp(prefix="cf-rerun-")
    partial = f"{out}/count_of_events/{input_fingerprint(spark, ev, im)}-stopped"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.csv", "w") as f:
        f.write("advertiser_id,event_type,count\n1,click,999999\n")  # left by a stopped run, no marker
    first = sorted(map(tuple, run_resumable(spark, ev, im, out).collect()))
    fresh = sorted(map(tuple, jobs.run_attribution_report(spark, folder).collect()))
    assert first == fresh
    attempts = sorted(os.listdir(f"{out}/count_of_users"))
    again = sorted(map(tuple, run_resumable(spark, ev, im, out).collect()))
    assert again == fresh
    assert sorted(os.listdir(f"{out}/count_of_users")) == attempts  # nothing written twice
    assert os.path.exists(f"{partial}/part-00000.csv")  # partial output is ignored, not deleted

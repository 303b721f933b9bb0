import os
import tempfile

import pytest

from creditflow.cli import main
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA, schema_for
from creditflow.sources.csv_files import read_events_csv, read_impressions_csv


def test_schema_lookup():
    assert schema_for("event") == EVENT_SCHEMA and schema_for("impression") == IMPRESSION_SCHEMA
    with pytest.raises(ValueError):
        schema_for("click")


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_headerless_csv_binds_by_position_and_nulls_bad_fields(spark):
    d = tempfile.mkdtemp(prefix="cf-csv-")
    # Made-up log lines, including a malformed time and advertiser.
    _write(f"{d}/ev", "part-0.csv", ["100,e1,7,u1,click", "x,e2,7,u2,visit", "130,e3,y,u3,purchase"])
    _write(f"{d}/im", "part-0.csv", ["90,7,5,u1", "95,7,,u2"])
    ev = read_events_csv(spark, f"{d}/ev")
    assert ev.schema == EVENT_SCHEMA
    assert sorted(map(tuple, ev.collect()), key=repr) == sorted(
        [(100, "e1", 7, "u1", "click"), (None, "e2", 7, "u2", "visit"), (130, "e3", None, "u3", "purchase")], key=repr
    )
    im = read_impressions_csv(spark, f"{d}/im")
    assert im.columns == ["impression_timestamp", "advertiser_id", "creative_id", "user_id"]
    assert sorted(map(tuple, im.collect())) == [(90, 7, 5, "u1"), (95, 7, None, "u2")]


def test_command_line_on_csv_logs(spark):
    d = tempfile.mkdtemp(prefix="cf-csvjob-")
    # Made-up logs: u1 clicks twice within 60 s (one kept) after an impression.
    _write(f"{d}/ev", "a.csv", ["100,e1,7,u1,click", "130,e1,7,u1,click", "200,e2,7,u1,purchase", "50,e3,8,u9,visit"])
    _write(f"{d}/im", "a.csv", ["90,7,5,u1", "150,7,6,u1"])
    argv = ["--events", f"{d}/ev", "--impressions", f"{d}/im", "--output-dir", f"{d}/out", "--partitions", "2"]
    assert main(argv, spark) == 0
    events = open(f"{d}/out/count_of_events.csv", encoding="utf-8").read().splitlines()
    users = open(f"{d}/out/count_of_users.csv", encoding="utf-8").read().splitlines()
    assert events == ["advertiser_id,event_type,count", "7,click,1", "7,purchase,1"]
    assert users == ["advertiser_id,event_type,count", "7,click,1", "7,purchase,1"]

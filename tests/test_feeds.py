import csv
import datetime as dt

from creditflow.plans.feeds import file_inventory
from creditflow.sources.feeds import EVENT_FEED_LAYOUT, IMPRESSION_FEED_LAYOUT, parse_feed_lines, reject_feed_lines

FEED = "file_path STRING, line_no INT, received_at TIMESTAMP, line STRING"
AT = dt.datetime(2026, 3, 2, 5, 30)

# Made-up feed lines covering the malformed shapes the parser must survive.
EVENT_LINES = [
    "1772343358,e1,16090,u1,click",
    "1772343358,e1,16090,u1,click\r",
    '1772343358,e2,16090,u2,"click,promo"',
    '"1772343358","e3",16090,"u3","visit"',
    "timestamp,event_id,advertiser_id,user_id,event_type",
    "",
    "\r",
    "1772343358.0,e4,16090,u4,click",
    "2026-03-19T07:51:00Z,e5,16090,u5,click",
    "1772343358,e6,advX,u6,click",
    "1772343358,e7,99999999999,u7,click",
    "1772343358,e8,16090,u8",
    "1772343358,e9,16090,u9,click,extra",
    ",,,,",
    "-5,e10,-3, u10 ,Click ",
    "+5,e11,3,u11,visit",
    '1,"a""b",2,u,"x"',
]


def _python_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    return next(csv.reader([text]))


def _number(text, lo, hi):
    if text is None or text == "":
        return None
    body = text[1:] if text.startswith("-") else text
    if not body.isdigit() or not body.isascii():
        return None
    v = int(text)
    return v if lo <= v <= hi else None


def _expected_event_row(fields):
    f = (fields + [None] * 5)[:5]
    f = [None if x == "" else x for x in f]
    return (
        _number(f[0], -(2**63), 2**63 - 1), f[1], _number(f[2], -(2**31), 2**31 - 1), f[3], f[4],
    )


def _feed(spark, lines, path="landing/events/dt=2026-03-02/hr=04/collector-000.csv"):
    return spark.createDataFrame([(path, i + 1, AT, line) for i, line in enumerate(lines)], FEED)


def test_parse_matches_python_csv(spark):
    got = sorted(map(tuple, parse_feed_lines(_feed(spark, EVENT_LINES), EVENT_FEED_LAYOUT).collect()), key=repr)
    expected = sorted(
        (_expected_event_row(f) for f in map(_python_fields, EVENT_LINES) if f is not None), key=repr
    )
    assert got == expected


def test_rejects_reasons(spark):
    rej = {r.line: r.reason for r in reject_feed_lines(_feed(spark, EVENT_LINES), EVENT_FEED_LAYOUT).collect()}
    assert rej[""] == "blank" and rej["\r"] == "blank"
    assert rej["timestamp,event_id,advertiser_id,user_id,event_type"] == "bad_number"
    assert rej["1772343358,e8,16090,u8"] == "field_count"
    assert rej["1772343358,e9,16090,u9,click,extra"] == "field_count"
    assert rej["1772343358,e7,99999999999,u7,click"] == "bad_number"
    assert rej["+5,e11,3,u11,visit"] == "bad_number"
    for ok in ['1772343358,e2,16090,u2,"click,promo"', ",,,,", "-5,e10,-3, u10 ,Click ", "1772343358,e1,16090,u1,click\r"]:
        assert ok not in rej


def test_impression_layout_renames_time(spark):
    lines = ["1772343358,16090,7,u1", "1772343358,2147483648,7,u1", '1,2,3,"a,b"']
    df = parse_feed_lines(_feed(spark, lines, "landing/impressions/dt=2026-03-02/hr=04/c.csv"), IMPRESSION_FEED_LAYOUT)
    assert df.columns == ["impression_timestamp", "advertiser_id", "creative_id", "user_id"]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        [(1772343358, 16090, 7, "u1"), (1772343358, None, 7, "u1"), (1, 2, 3, "a,b")], key=repr
    )


def test_inventory_first_delivery_and_lateness(spark):
    path = "landing/events/dt=2026-03-02/hr=04/collector-000.csv"
    late = dt.datetime(2026, 3, 2, 7, 10)
    rows = [
        (path, 1, AT, "timestamp,event_id,advertiser_id,user_id,event_type\r"),
        (path, 2, AT, ""),
        (path, 3, AT, "1,a,2,u,click"),
        (path, 1, late, "1,a,2,u,click"),
    ]
    inv = file_inventory(spark.createDataFrame(rows, FEED), EVENT_FEED_LAYOUT).collect()
    assert len(inv) == 1
    r = inv[0]
    assert (r.deliveries, r.lines, r.blank_lines, r.has_header, r.hours_late) == (2, 3, 1, True, 0)
    assert r.first_received == AT and r.last_received == late


def test_stray_and_many_quotes_split_like_csv(spark):
    import csv

    from pyspark.sql import functions as F

    from creditflow.functions.csv_fields import csv_fields

    # Deliberately odd lines, made up for the test.
    lines = ['5,e1,7,u"1,click', '"a"b,c', 'x,"a,""b"",c",,"",z', ',,', '"', '""', '"open,to the end', '"' * 100_000 + ",x", "a," * 5_000]
    got = spark.createDataFrame([(x,) for x in lines], "line STRING").select(csv_fields(F.col("line"))).collect()
    csv.field_size_limit(1 << 20)
    assert [r[0] for r in got] == [[f or None for f in next(csv.reader([x]))] for x in lines]

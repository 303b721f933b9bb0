import base64
import gzip
import hashlib
import io
from hashlib import sha1

import pyarrow as pa
import pytest

from creditflow.llm import quoting, url_filter, warc


def test_archives_return_the_pages(spark):
    rows = [
        (3, "http://a/é\r\nx", "<p>same</p>"), (1, "http://b", "<p>same</p>"), (2, None, None), (4, "u", ""), (5, "v", "long " * 50_000),
        (None, "w", "<p>same</p>"),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id LONG, url STRING, html STRING, digest STRING")
    folder = warc.write_warc(pages.repartition(3))
    found = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        got = found[page_id]
        assert (got.url, got.payload_bytes) == (url, len(payload))
        assert got.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got.payload is None if got.record_type == "revisit" else bytes(got.payload) == payload
    assert {k: r.refers_to for k, r in found.items()} == {3: 1, 1: None, 2: None, 4: 2, 5: None, None: 1}
    assert warc.read_warc(spark, warc.write_warc(pages.limit(0))).collect() == []
    all_responses = warc.read_warc(spark, warc.write_warc(pages, least_bytes=100)).where("record_type = 'revisit'")
    assert all_responses.count() == 0


def test_header_predicates_reach_the_reader(spark, capsys):
    pages = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "page_id LONG, url STRING, html STRING")
    revisits = warc.read_warc(spark, warc.write_warc(pages), payload=False).where("record_type = 'revisit'")
    revisits.explain("formatted")
    assert "PushedFilters: [EqualTo(record_type,revisit)]" in capsys.readouterr().out
    assert [r.page_id for r in revisits.collect()] == [2]


def test_reads_archives_of_other_writers():
    # A made-up page.
    page = {"record_type": "response", "payload_bytes": 5, "payload": b"hello", "page_id": 9, "url": "u", "refers_to": None, "digest": sha1(b"hello").digest()}
    record = warc.record(page, "2026-03-01T00:00:00Z")
    foreign = record.replace(b"WARC-Target-URI: u", b'WARC-Target-URI: http://a/"b\\')
    archive = gzip.compress(record) + warc.member(record) + gzip.compress(foreign * 3 + b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 40000\r\n\r\n" + bytes(40000) + warc.END + record) + gzip.compress(record)
    rows = list(warc.read_archive(pa.PythonFile(io.BytesIO(archive), mode="r"), lambda row: row["record_type"] == "response", True))
    assert [r["payload"] for r in rows] == [b"hello"] * 7
    assert [r["url"] for r in rows] == ["u", "u", *['http://a/"b\\'] * 3, "u", "u"]
    damaged = pa.PythonFile(io.BytesIO(gzip.compress(record.replace(b"hello", b"hallo"))), mode="r")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_archive(damaged, lambda row: True, True))


def test_longest_rule_decides(spark):
    rules = spark.sql("SELECT * FROM VALUES ('com', '/', 'allow'), ('bad.com', '/x/', 'block'), ('ok.bad.com', '/x/', 'allow') AS r(host, path, verdict)")
    urls = [
        ("http://Site.COM/a?q#f", "site.com", "/a", "com/", "allow"), ("https://bad.com/x/1", "bad.com", "/x/1", "bad.com/x/", "block"),
        ("https://ok.bad.com/x/1", "ok.bad.com", "/x/1", "ok.bad.com/x/", "allow"), ("https://notbad.com/x/1", "notbad.com", "/x/1", "com/", "allow"),
        ("http://bare.com", "bare.com", "", None, "allow"), ("mailto:x", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("a://b?c://d/e", "b", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], None, "clash") for i, u in enumerate(urls)], "page_id LONG, url STRING, html STRING, verdict STRING")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_scores_follow_links(spark):
    links = spark.createDataFrame([("good", "friend", 3), ("friend", "far", 1), ("shill", "bad", 2), ("good", "shill", 1)], "source STRING, target STRING, n LONG")
    seeds = spark.createDataFrame([("good", "trust"), ("bad", "distrust")], "host STRING, kind STRING")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.spread_scores(links, seeds).collect()}
    step = 0.85
    assert got["friend"][0] == pytest.approx(0.15 * step * 0.75) and got["far"][0] == pytest.approx(0.15 * step * step * 0.75)
    assert got["shill"] == (pytest.approx(0.15 * step * 0.25), pytest.approx(0.15 * step))
    assert got["good"][1] == pytest.approx(0.15 * step * step)


def test_scores_reach_far_hosts_from_many_seeds(spark):
    links = spark.range(9).selectExpr("concat('h', id + 1) AS source", "concat('h', id) AS target", "1L AS n")
    seeds = spark.range(1_000_000).selectExpr("IF(id = 0, 'h0', concat('other', id)) AS host", "'distrust' AS kind")
    far = url_filter.spread_scores(links, seeds).where("host = 'h9'").collect()
    assert [r.distrust for r in far] == [pytest.approx(0.15 * 0.85**9 / 1_000_000, rel=1e-6, abs=0)]


def test_links_between_hosts(spark):
    html = """<a href="http://B.org/x">b</a> <a HREF='//c.org'>c</a> <a href="/local">l</a> <a href=http://a.org>a</a> <a href="https://b.org">"""
    pages = spark.createDataFrame([("a.org", html), ("a.org", None), ("", html)], "host STRING, html STRING")
    assert sorted(map(tuple, url_filter.host_links(pages).collect())) == [("a.org", "b.org", 2), ("a.org", "c.org", 1)]


def test_conversations_follow_their_quotes(spark):
    # A made-up exchange.
    rows = [
        (1, 0, "user", "Where shall we meet on Friday?\nI am free after noon."),
        (1, 1, "assistant", "At the harbour.\n\nOn Monday the user wrote:\n> Where shall we meet\n> on Friday? I am free after noon."),
        (1, 2, "user", "Fine!\n> At the harbour.\n>> where shall we meet on friday?\n>> I am free after noon."),
        (1, 3, "user", "Another matter altogether"),
        (1, 4, "assistant", "Noon it is\n> > I am free after noon."),
        (2, 0, "user", None),
        (2, 1, "user", "> never written by anyone here"),
        (None, 1, "user", "lost"),
        (1, 3, "user", "Another matter altogether"),
    ]
    messages = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id LONG, turn LONG, role STRING, text STRING, thread STRING")
    got = [tuple(r) for r in quoting.reply_ordered(messages).select("conv_id", "thread", "depth", "turn", "reply_to", "text").collect()]
    assert got == [
        (None, None, 0, 1, None, "lost"),
        (1, 0, 0, 0, None, "Where shall we meet on Friday?\nI am free after noon."),
        (1, 0, 1, 1, 0, "At the harbour."),
        (1, 0, 1, 4, 0, "Noon it is"),
        (1, 0, 2, 2, 1, "Fine!"),
        (1, 3, 0, 3, None, "Another matter altogether"),
        (1, 3, 0, 3, None, "Another matter altogether"),
        (2, 0, 0, 0, None, ""),
        (2, 1, 0, 1, None, "> never written by anyone here"),
    ]
    assert quoting.reply_ordered(messages.limit(0)).collect() == []


def test_quotes_link_to_the_latest_turn_that_wrote_them(spark):
    # A made-up exchange.
    texts = [
        "Which day?", "Thanks, that works.", "Shall we say noon?\nOr one?\nYes\nThe harbour is open all day.", "Something else", "Yes", "Thanks, that works.",
        "Good.\n> Thanks, that works.", "The second.\n> Or one?", "Fine.\n> Or one?\n> Yes\n> The harbour is open all day.", "Thanks, that works.",
    ]
    messages = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(texts)], "conv_id LONG, turn LONG, role STRING, text STRING")
    got = {r.turn: r.reply_to for r in quoting.reply_ordered(messages).collect()}
    assert got == dict.fromkeys(range(10)) | {6: 5, 7: 2, 8: 2}


def test_long_threads_keep_their_depth(spark):
    replies = spark.range(150).selectExpr("1L AS conv_id", "id AS turn", "CASE WHEN id % 100 > 0 THEN id - 1 END AS reply_to")
    got = {r.turn: (r.thread, r.depth) for r in quoting.thread_places(replies).collect()}
    assert got == {i: (i // 100 * 100, i % 100) for i in range(150)}

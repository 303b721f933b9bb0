import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from creditflow.llm import resampling

SCHEMA = "doc_id LONG, text STRING, features INT, row STRING"


def features(text, pairs):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if pairs else [])
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def brute_force(docs, target, pairs):
    found = [(i, *features(t, pairs)) for i, t in docs]
    s, t = Counter(b for f in found for b in f[2]), Counter(b for x in target for b in features(x, pairs)[1])
    S, T = s.total(), t.total()
    gain = {b: floor(1000 * log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in s}
    rows = []
    for i, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * 10 // 100]):
        row[4] = rank + 1
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("pairs", [False, True])
def test_draw_equals_brute_force(spark, monkeypatch, pairs):
    monkeypatch.setattr(resampling, "HEAD", 30)
    # Made-up texts with odd characters, copies and repeated rows.
    docs = [(i, " ".join(f"{'Ünï' if k % 3 else 'Word'}{k * i % 37}\x1c'é x" for k in range(i % 50))) for i in range(400)]
    docs += [(i, docs[77][1]) for i in range(500, 900)] + [docs[49]] * 5 + [(None, docs[49][1]), (901, None), (902, ""), (903, "a")]
    target = ["Word3 x x Word5", None, "ünï7"]
    rows = spark.createDataFrame([(*d, 1, "r") for d in docs], SCHEMA).repartition(5)
    got = resampling.draw_documents(rows, spark.createDataFrame([(t,) for t in target], "text STRING"), with_pairs=pairs)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(brute_force(docs, target, pairs), key=repr)


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([(1, "word " * 30, 1, "r")], SCHEMA)
    assert resampling.draw_documents(docs.limit(0), docs).collect() == []
    assert resampling.draw_documents(docs, docs.limit(0)).first().rank is None


def test_frequent_words_come_from_all_documents(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'w' || id AS text")
    assert set(resampling.frequent(docs, False)[0]) == {f"w{i}".encode() for i in range(6000)}

import os
from collections import Counter

import duckdb
import numpy as np

from creditflow.llm import simhash
from creditflow.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, merge_runs, text_digests
from creditflow.operators.components import connected_components

DOCS = "doc_id LONG, text STRING, digest STRING, simhash STRING"


def test_exact_duplicates_match_sql(spark, data_dir):
    path = os.path.join(data_dir, "odd", "documents.parquet")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    expected = connection.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert Counter(map(tuple, exact_duplicates(spark.read.parquet(path)).collect())) == Counter(expected)


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(5, "a  b"), (3, "a\n\tb"), (None, "a b"), (7, None), (6, ""), (9, "x"), (9, "x"), (None, "only"), (1, " a b")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS).repartition(5)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == Counter([
        (5, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False), (7, 6, 2, False), (6, 6, 2, True),
        (9, 9, 2, True), (9, 9, 2, False), (None, None, 1, True), (1, 1, 1, True),
    ])
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_many_runs_merge_to_one_entry_per_text(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 7 AS STRING) AS text").repartition(40)
    merged = merge_runs(text_digests(docs), fan_in=3).collect()
    assert sorted((r.keep.doc_id, r.group_size) for r in merged) == [(i, 43 if i < 6 else 42) for i in range(7)]


def smallest_reachable(values, distance):
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= distance
    first = np.arange(len(values))
    while True:
        reached = np.where(near, first[None, :], len(values)).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def test_every_close_pair_shares_an_index_list():
    draw = np.random.default_rng(1)
    for distance in range(5):
        masks = np.array(simhash.index_masks(distance))
        for _ in range(300):
            flips = draw.choice(64, distance, replace=False)
            difference = np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0)).view(np.int64)
            assert (masks & difference == 0).any()


def test_links_connect_what_brute_force_connects(spark):
    draw = np.random.default_rng(2)
    centres = draw.integers(-(2**63), 2**63, 12)
    # Dense clouds of near copies around some centres, and lone values.
    values = [c ^ (np.int64(1) << np.int64(b)) ^ (np.int64(1) << np.int64(d)) for c in centres[:4] for b in range(0, 62, 3) for d in range(0, 62, 7)]
    values = np.unique(np.array([*values, *centres], np.int64))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "simhash LONG"), 3, block=16)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = values[smallest_reachable(values, 3)]
    assert [roots.get(int(v), int(v)) for v in values] == expected.tolist()


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(4, long), (2, long + " end"), (8, None), (6, " \n"), (None, ""), (3, "One two"), (3, "one  TWO"), (1, "é two")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter([(4, 2), (2, 2), (8, 6), (6, 6), (None, 6), (3, 3), (3, 3), (1, 1)])
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 7919) % 200 AS a", "((id * 7919) % 200 + 1) % 200 AS b").where("a <> 199")
    assert {r.root for r in connected_components(chain).collect()} == {0}

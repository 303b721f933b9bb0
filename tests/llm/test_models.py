import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.llm.kd_search import quantised, top_products
from creditflow.llm.quality import classify_quality


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    points = draw.integers(-40, 40, (700, 6))
    points[100:350] = points[100]  # a third of the vectors are one and the same
    ids = draw.permutation(700)
    vectors = spark.createDataFrame([(int(i), p.tolist()) for i, p in zip(ids, points)], "vec_id LONG, parts ARRAY<LONG>")
    expected = []
    for at in np.flatnonzero(ids % 50 == 0):
        scores = points @ points[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        expected += [(int(ids[at]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    for sizes in ({}, {"shard_rows": 90, "leaf_rows": 7, "block_queries": 4}):
        assert sorted(map(tuple, top_products(vectors, F.col("vec_id") % 50 == 0, **sizes).collect())) == sorted(expected)


def test_queries_repeated_for_every_shard_are_not_broadcast(spark):
    vectors = quantised(spark.range(400).selectExpr("id AS vec_id", "array(cast(id % 7 AS float), cast(id % 11 AS float)) AS embedding"))
    found = top_products(vectors, F.col("vec_id") % 50 == 0, shard_rows=40, leaf_rows=8)
    assert found.count() == 40
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "BroadcastHashJoin [shard" not in plan


def test_top_products_of_odd_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [1.0, 1.0]), (None, [1.0, 1.0])]
    vectors = quantised(spark.createDataFrame([(*r, 1) for r in rows], "vec_id LONG, embedding ARRAY<FLOAT>, parts INT"))
    assert {r.vec_id: r.parts for r in vectors.collect()} == {0: [128, -1], 5: [256, 256]}
    assert [tuple(r) for r in top_products(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 128 * 256 - 256)]
    assert top_products(vectors.limit(0), F.col("vec_id") == 0).collect() == []


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = classify_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("doc_id % 2 = 0"))
    row = judged.select("doc_id", "keep").join(labels.where("doc_id % 2 = 1"), "doc_id").agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("double"))).first()
    assert row[0] > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1), (2, "text", "s", "en", 2), (2, "text", "s", "en", 2), (None, "", "s", None, 3)], "doc_id LONG, text STRING, source STRING, lang STRING, features INT")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id LONG, quality INT")
    got = classify_quality(docs, labels)
    assert got.count() == 4 and got.where("quality IS NULL").count() == 0
    assert classify_quality(docs.limit(0), labels).collect() == []


def test_sparse_sites_shrink_towards_the_mean(spark):
    # Invented prose and junk.
    good, bad = "The boat left the harbour early and nobody saw it go.", "BUY!! NOW!! $$$ %%% NOW!! BUY!!"
    rows = [(i, good if i % 4 else bad, "large", "a") for i in range(400)] + [(400 + i, bad, "bad", "a") for i in range(100)] + [(900, bad, "new", "a")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, lang STRING")
    labels = docs.select("doc_id", (F.col("text") == good).cast("int").alias("quality"))
    scores = {r.host: r.host_score for r in classify_quality(docs, labels).select("host", "host_score").distinct().collect()}
    assert scores["bad"] < scores["new"] < scores["large"]


def test_pipeline_stages_keep_clean_documents(spark, data_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == names and 0 < kept.count() < docs.count() + 1
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()

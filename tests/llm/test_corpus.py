from collections import Counter

import corpus_pipeline
from creditflow.llm import quality
from creditflow.llm.storage import with_row_ids, without


def test_repeated_and_missing_ids_lose_no_text(spark, tmp_path, monkeypatch):
    # Made-up texts; the last column tells the rows apart.
    rows = [
        (9, "alpha beta gamma", 0), (9, "alpha beta gamma", 1), (12, "alpha beta gamma", 2),
        (None, "delta epsilon zeta", 3), (None, "delta epsilon zeta", 4), (None, "ALPHA beta gamma", 5),
        (5, "spam", 6), (5, "eta theta iota", 7), (None, "spam", 8),
    ]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, n INT").coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(5, 1)], "doc_id LONG, quality INT").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(quality, "classify_quality", lambda docs, labels: docs.selectExpr("doc_id", "text <> 'spam' AS keep"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        left.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    good = Counter((i, t) for i, t, _ in rows if t != "spam")
    distinct = Counter([(9, "alpha beta gamma"), (None, "delta epsilon zeta"), (None, "ALPHA beta gamma"), (5, "eta theta iota")])
    assert left == [good, distinct, distinct - Counter([(None, "ALPHA beta gamma")])]


def test_rows_are_dropped_by_their_place(spark, tmp_path):
    spark.range(70_000).selectExpr("id % 10 AS doc_id", "id").coalesce(1).write.parquet(str(tmp_path / "rows"))
    docs = spark.read.parquet(str(tmp_path / "rows"))
    left = without(docs, with_row_ids(docs).where("id % 3 = 0 OR id > 69000"))
    assert sorted(r.id for r in left.collect()) == [i for i in range(69_001) if i % 3]


def test_rows_of_many_files_are_dropped_in_groups(spark, tmp_path):
    rows = spark.range(900).selectExpr("id % 10 AS doc_id", "id", "id AS file", "id AS at", "'x' AS document", "id AS bits")
    rows.repartitionByRange(9, "id").write.parquet(str(tmp_path / "rows"))
    docs = spark.read.parquet(str(tmp_path / "rows"))
    left = without(docs, with_row_ids(docs).where("id < 700 AND id % 3 = 0"), most_blocks=2)
    assert left.columns == docs.columns
    assert sorted(r.id for r in left.collect()) == [i for i in range(900) if i >= 700 or i % 3]


def test_labels_reach_repeated_documents(spark, tmp_path):
    # Made-up texts: numbers are labelled bad, words good.
    rows = [(i % 40, "1234 5678 90" if i % 2 else "some plain words", "a", "b") for i in range(80)]
    spark.createDataFrame([*rows, (None, "1234 5678 90", "a", "b")], "doc_id LONG, text STRING, source STRING, lang STRING").write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(40).selectExpr("id AS doc_id", "1 - id % 2 AS quality").write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.good_documents(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert Counter(r.text for r in good.collect()) == {"some plain words": 40}

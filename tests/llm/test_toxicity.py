import os
from creditflow.llm.toxicity import PATTERNS, Reader, score_toxicity


def found(text):
    """Patterns that a text matches, with 'dolt' as the only insult."""
    return {p for p, e in zip(PATTERNS, Reader({"dolt": 2.0}).evidence(text)) if e}


def test_patterns_of_clauses():
    assert found("What a dolt.") == {"insult"}
    assert found("You are DOLTS!") == {"targeted insult"}
    assert found("He is not a dolt") == {"targeted negated insult"}
    assert found("Not now, dolt") == {"insult"}
    assert found("Someone wrote: a dolt. A dolt.") == {"reported insult", "insult"}
    assert found("we will hurt you") == {"threat"}
    assert found("it can hurt. You know") == set()
    assert found("") == found("plain words") == set()


def test_odd_rows_are_scored(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(i, f"dolt number {i}" if i % 2 else f"fine thing {i}", 1) for i in range(40)] + [(None, "dolt", 1), (50, None, 1), (50, None, 1)], "doc_id LONG, text STRING, score INT")
    labels = spark.range(40).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic")
    scores = score_toxicity(docs, labels.unionAll(labels.selectExpr("NULL", "1"))).collect()
    assert len(scores) == 43 and all(0 <= r.score <= 1 for r in scores)
    assert min(r.score for r in scores if r.doc_id is None or r.doc_id % 2) > max(r.score for r in scores if r.doc_id is not None and r.doc_id % 2 == 0)
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []

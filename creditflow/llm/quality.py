"""Document quality from the text and from the site it comes from.

A logistic model on a few properties of the text gives each document a
probability of being good. Sites and their sections get posterior means of
those probabilities by empirical Bayes: a section is shrunk towards its site
and a site towards all documents, the more so the fewer documents it has. The
document's log-odds are then shifted by how far its section lies from the
overall mean.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from creditflow.llm.storage import convert_column, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Probabilities are kept this far from 0 and 1, so no score decides alone.
MARGIN = 1e-4

BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"", b"!?", b"#$%&*+-/<=>@[\\]^_`{|}~()"]


def text_features(text: bytes) -> list[float]:
    """Shares of byte classes, variety of words and lines, and size of a text."""
    if not text:
        return [0.0] * (len(BYTE_CLASSES) + 5)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(histogram[list(c)].sum()) / len(text) for c in BYTE_CLASSES]
    words, lines = text.split(), text.split(b"\n")
    return [
        *shares,
        float(histogram[128:].sum()) / len(text),
        np.log1p(len(set(words))) / np.log1p(len(words)) if words else 0.0,
        len(set(lines)) / len(lines),
        len(text) / (len(words) + 1) / 10,
        float(np.log1p(len(text))) / 10,
    ]


def measured(docs: DataFrame, host: str, path: str) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``features`` of every row's whole text."""

    def make():
        def convert(texts: pa.Array) -> pa.Array:
            return pa.array([text_features(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

        return convert

    rows = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    return convert_column(rows, "text", "features", ArrayType(DoubleType()), make)


def text_model(features: DataFrame, labels: DataFrame) -> Column:
    """Log-odds of good quality as an expression over ``features``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); a document
    labelled more than once counts by its mean. Without labels of both kinds
    the odds are even for every text.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
    rows = stored(features.join(known, "doc_id").select(array_to_vector("features").alias("features"), "label"), "labelled")
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.0)
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(rows)
    terms = [F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)]
    return sum(terms, F.lit(float(model.intercept)))


def odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def strength(groups: DataFrame, mean: Column) -> float:
    """Prior sample size of ``groups`` (``n``, ``total``) around ``mean``.

    By moments: the variance of group means beyond what sampling explains.
    """
    share = F.col("total") / F.col("n")
    noise = mean * (1 - mean)
    row = groups.agg(
        F.sum(F.col("n") * (share - mean) * (share - mean)).alias("spread"),
        F.sum(noise).alias("sampling"),
        F.sum(F.col("n") * noise).alias("noise"),
        F.sum("n").alias("n"),
    ).first()
    if not row.n:
        return 1.0
    between = max(row.spread - row.sampling, 0.0) / row.n
    return float(min(max(row.noise / row.n / max(between, 1e-9) - 1, 1.0), 1e6))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.5) -> DataFrame:
    """Quality decision for every row of ``docs``.

    Returns ``doc_id``, ``host``, ``path``, ``text_score`` (from the text
    alone), ``host_score`` and ``path_score`` (posterior means of the site and
    its section), ``quality`` (all combined) and ``keep``. A null text counts
    as empty; documents without host or path form a site of their own; repeated
    rows are judged each time. No documents give no rows.
    """
    features = stored(measured(docs, host, path), "quality-features")
    score = 1 / (1 + F.exp(-text_model(features, labels)))
    scored = features.select("doc_id", "host", "path", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), score)).alias("text_score"))

    sections = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("total")), "quality-sections")
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    prior = strength(sites, F.lit(overall))
    sites = stored(sites.select(F.col("host").alias("site"), ((F.col("total") + prior * overall) / (F.col("n") + prior)).alias("host_score")), "quality-sites")
    inside = sections.join(sites, F.col("host").eqNullSafe(F.col("site")))
    prior = strength(inside, F.col("host_score"))
    posterior = (F.col("total") + prior * F.col("host_score")) / (F.col("n") + prior)
    known = stored(inside.select("site", F.col("path").alias("section"), "host_score", posterior.alias("path_score")), "quality-posteriors")

    combined = odds(F.col("text_score")) + odds(F.col("path_score")) - odds(F.lit(overall))
    return (
        scored.join(known, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section")))
        .withColumn("quality", 1 / (1 + F.exp(-combined)))
        .select("doc_id", "host", "path", "text_score", "host_score", "path_score", "quality", (F.col("quality") >= threshold).alias("keep"))
    )

"""Training corpus from raw documents, stage by stage.

Documents of low quality go, then exact copies, then near copies; what is left
is packed into batches. Every stage reads what the one before it wrote, so a
stopped run can go on from its last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import exact_dedup, packing, quality, simhash
from creditflow.llm.storage import from_files, stored, with_row_ids, without
from creditflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    docs = from_files(docs)
    rows = with_row_ids(docs)
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("labelled"), "quality")
    labels = labels.join(rows.select("doc_id"), F.col("labelled") == F.col("doc_id.doc_id"))
    return without(docs, quality.classify_quality(rows, labels).where("NOT keep"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = from_files(docs)
    return without(docs, exact_dedup.exact_duplicates(with_row_ids(docs)).where("NOT kept"))


def distant_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one of smallest doc_id, of each near-duplicate group."""
    docs = from_files(docs)
    return without(docs, simhash.near_duplicates(with_row_ids(docs)).where("doc_id <> component_id"))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Padded batches of the documents' token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", distant_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

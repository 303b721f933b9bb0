"""Intermediates that several branches of a job read, and task-side batching."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from creditflow.session import fresh_dir

# Functions that run in Python workers travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

T = TypeVar("T")

# Most rows and bytes of text that a Python worker converts at a time, but for
# single longer texts: one Arrow batch is never held whole in converted form.
SLICE_ROWS = 2048
SLICE_BYTES = 1 << 22


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The copy cuts lineage and, unlike a cached frame, has a known size, so
    Spark broadcasts it in later joins only when it is small enough.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Number of partitions the session shuffles to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def kept_by_worker(spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """``make`` for use in tasks, called once by each Python worker.

    A worker holds the value of a broadcast variable until it runs a task that
    does not use it, so a dictionary in one outlives the task that fills it.
    """
    kept = spark.sparkContext.broadcast({})

    def get() -> T:
        if "made" not in kept.value:
            kept.value["made"] = make()
        return kept.value["made"]

    return get


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of bounded rows and size of ``column``, which holds
    texts or lists."""
    length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        filled = int(np.searchsorted(ends, ends[start] - sizes[start] + most_bytes, "right"))
        end = max(start + 1, min(filled, start + SLICE_ROWS))
        yield batch.slice(start, end - start)
        start = end


def convert_column(
    df: DataFrame,
    source: str,
    target: str,
    kind: DataType,
    make: Callable[[], Callable[[pa.Array], pa.Array]],
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the text or list column ``source`` by ``target``, computed in slices.

    ``make`` runs once per task and returns the function from a slice of
    ``source`` to the same number of ``target`` values.
    """
    kept = [f for f in df.schema.fields if f.name != source]
    at = df.columns.index(source)
    others = [i for i in range(len(df.columns)) if i != at]
    names = [f.name for f in kept] + [target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for part in slices(batch, source, most_bytes):
                columns = [part.column(i) for i in others] + [convert(part.column(at))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, StructType([*kept, StructField(target, kind)]))


def from_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it is read straight from files, else a stored copy."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return stored(docs, "documents")
    return docs


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with an identifier of each row as ``doc_id``.

    The identifier holds the old doc_id and the row's place in the files. It is
    never null, differs between repeated rows and orders by the old doc_id,
    missing ones last.
    """
    place = docs.metadataColumn("_metadata")
    return docs.withColumn(
        "doc_id", F.struct(F.isnull("doc_id").alias("missing"), "doc_id", place["file_path"].alias("file"), place["row_index"].alias("row"))
    )


def without(docs: DataFrame, removed: DataFrame, most_blocks: int = 1 << 13) -> DataFrame:
    """Rows of ``docs``, read from files, that ``removed`` does not name.

    ``removed`` has the ``doc_id`` that :func:`with_row_ids` gives. Its rows
    become one bit per row of the files, so the texts are not shuffled. The
    bits of at most ``most_blocks`` blocks of 32,768 rows (or of one file, if
    it has more) are broadcast together, to the tasks that read those files.
    """
    row = F.col("doc_id.row")
    bits = stored(
        removed.groupBy(F.col("doc_id.file").alias("file"), F.bitmap_bucket_number(row).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("bits")
        ),
        "removed-rows",
    )
    place = docs.metadataColumn("_metadata")
    placed = docs.select(F.struct("*").alias("document"), place["file_path"].alias("path"), place["row_index"].alias("at"))

    def kept(rows: DataFrame, bits: DataFrame) -> DataFrame:
        position = F.bitmap_bit_position("at")
        octet = F.conv(F.hex(F.expr("substring(bits, CAST(bitmap_bit_position(at) DIV 8 AS INT) + 1, 1)")), 16, 10).cast("long")
        gone = F.getbit(octet, (position % 8).cast("int")) == 1
        here = (F.col("path") == F.col("file")) & (F.bitmap_bucket_number("at") == F.col("block"))
        return rows.join(F.broadcast(bits), here, "left").where(F.col("bits").isNull() | ~gone).select("document.*")

    # One number per file that loses rows.
    sizes = sorted(bits.groupBy("file").count().collect())
    groups, room = [[]], most_blocks
    for file, blocks in sizes:
        if groups[-1] and blocks > room:
            groups.append([])
            room = most_blocks
        groups[-1].append(file)
        room -= blocks
    if len(groups) == 1:
        return kept(placed, bits)
    parts = [placed.where(~F.col("path").isin([file for file, _ in sizes])).select("document.*")]
    parts += [kept(placed.where(F.col("path").isin(files)), bits.where(F.col("file").isin(files))) for files in groups]
    return reduce(DataFrame.unionAll, parts)

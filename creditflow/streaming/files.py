"""Streaming ingestion of delivered raw files.

The stream carries feed rows ``(file_path, line_no, received_at, line)`` in
arrival order. A path is taken once, at its first delivery, whose lines may
span micro-batches; later deliveries of the same path are skipped. Every micro-batch writes its
results into its own ``batch_id`` partition and reads the paths already
taken only from earlier batches, so a batch replayed after a restart
rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.columns import epoch_hour_start
from creditflow.sources.feeds import FEED_COLUMNS, FeedLayout, split_feed_lines
from creditflow.streaming.tables import BATCH, read_batches, write_batch

_TAKEN = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("received_at", T.TimestampType())])
LATE_AFTER_SECONDS = 6 * 3600


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def first_deliveries_in_batch(spark: SparkSession, batch: DataFrame, taken_path: str, batch_id: int) -> DataFrame:
    """Rows of each path's first delivery.

    A delivery is a path and its arrival time; its lines may come in several
    micro-batches. Paths first seen here are recorded under ``batch_id`` with
    the earliest arrival in the batch, and later deliveries are skipped."""
    deliveries = batch.groupBy("file_path").agg(F.min("received_at").alias("received_at"))
    earlier = read_batches(spark, taken_path, _TAKEN, below=batch_id).select("file_path", F.col("received_at").alias("_taken_at"))
    known = deliveries.join(earlier, on="file_path", how="left")
    write_batch(known.where("_taken_at IS NULL").drop("_taken_at"), taken_path, batch_id)
    first = known.select("file_path", F.coalesce("_taken_at", "received_at").alias("received_at"))
    return batch.join(first, on=["file_path", "received_at"], how="left_semi")


def ingest_schema(layout: FeedLayout) -> T.StructType:
    """Columns of an ingested table: feed position plus typed fields."""
    types = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}
    return T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("received_at", T.TimestampType()),
        ]
        + [T.StructField(name, types[t]) for name, t in layout.fields]
    )


REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def ingest_batch(batch: DataFrame, batch_id: int, layout: FeedLayout, out_dir: str) -> None:
    """Ingest one micro-batch of feed rows; replaying a batch id rewrites the
    same rows in place of the earlier attempt's."""
    spark = batch.sparkSession
    rows = first_deliveries_in_batch(spark, batch.select(*FEED_COLUMNS), f"{out_dir}/taken", batch_id)
    valid, rejects = split_feed_lines(rows, layout)
    write_batch(valid, f"{out_dir}/rows", batch_id)
    write_batch(rejects, f"{out_dir}/quarantine", batch_id)


def start_file_ingest(
    feed: DataFrame, layout: FeedLayout, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append typed rows of each first delivery to ``out_dir/rows`` and bad
    lines to ``out_dir/quarantine``, each file exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, layout, out_dir)

    return _start(feed.select(*FEED_COLUMNS), handle, checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str, layout: FeedLayout) -> DataFrame:
    """All ingested rows."""
    return read_batches(spark, f"{out_dir}/rows", ingest_schema(layout)).drop(BATCH)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines with their reasons."""
    return read_batches(spark, f"{out_dir}/quarantine", REJECT_SCHEMA).drop(BATCH)


# --- Hourly counts by event time, and lateness monitoring

_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("advertiser_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)
_ARRIVAL = T.StructType(
    [
        T.StructField("received_hour", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("future_lines", T.LongType()),
        T.StructField("max_lateness_seconds", T.LongType()),
    ]
)
_MARK = T.StructType([T.StructField("max_received", T.TimestampType())])


def _timed_lines(spark: SparkSession, batch: DataFrame, layout: FeedLayout, out_dir: str, batch_id: int) -> DataFrame:
    rows = first_deliveries_in_batch(spark, batch.select(*FEED_COLUMNS), f"{out_dir}/taken", batch_id)
    valid, _ = split_feed_lines(rows, layout)
    time_col = layout.fields[0][0]
    # Times compare in microseconds: arrival times carry fractions of a second.
    return (
        valid.where(F.col(time_col).isNotNull())
        .withColumn("_t", F.col(time_col))
        .withColumn("_t_us", F.try_multiply(F.col(time_col), F.lit(1000000)))
        .withColumn("_recv_us", F.unix_micros(F.col("received_at")))
    )


def _hour_end_us():
    return F.try_multiply(epoch_hour_start("_t") + F.lit(3600), F.lit(1000000))


_LATE_US = LATE_AFTER_SECONDS * 1000000


def start_windowed_counts(
    feed: DataFrame, layout: FeedLayout, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count valid lines per UTC hour of their time, advertiser and type.

    A line counts when its time is not after its file's arrival and its hour
    ended at most six hours before the arrival. Arrival only grows, so once
    the latest arrival passes an hour's end plus six hours that hour is final;
    each batch appends the hours that became final to ``out_dir/final``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = _timed_lines(spark, batch, layout, out_dir, batch_id).where(F.col("advertiser_id").isNotNull())
        kept = lines.where(
            (F.col("_t_us") <= F.col("_recv_us")) & (F.col("_recv_us") - _hour_end_us() <= F.lit(_LATE_US))
        )
        counts = kept.groupBy(
            F.timestamp_seconds(epoch_hour_start("_t")).alias("window_start"), "advertiser_id", "event_type"
        ).agg(F.count(F.lit(1)).alias("lines"))
        write_batch(counts, f"{out_dir}/partial", batch_id)
        before = read_batches(spark, f"{out_dir}/marks", _MARK, below=batch_id).agg(F.max("max_received")).first()[0]
        now = batch.agg(F.max("received_at")).first()[0]
        mark = max([m for m in (before, now) if m is not None], default=None)
        write_batch(spark.createDataFrame([(mark,)], _MARK), f"{out_dir}/marks", batch_id)
        if mark is None:
            return
        closed = F.col("window_start") + F.expr(f"INTERVAL {3600 + LATE_AFTER_SECONDS} SECONDS")
        partial = read_batches(spark, f"{out_dir}/partial", _COUNTS, below=batch_id + 1)
        if before is not None:
            # Hours closed before the previous mark were emitted already.
            partial = partial.where(closed >= F.lit(before))
        totals = partial.groupBy("window_start", "advertiser_id", "event_type").agg(F.sum("lines").alias("lines"))
        now_final = closed < F.lit(mark)
        was_final = closed < F.lit(before) if before is not None else F.lit(False)
        write_batch(totals.where(now_final & ~was_final), f"{out_dir}/final", batch_id)

    return _start(feed.select(*FEED_COLUMNS), handle, checkpoint, available_now)


def read_windowed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly counts over everything seen so far, final or not."""
    return (
        read_batches(spark, f"{out_dir}/partial", _COUNTS)
        .groupBy("window_start", "advertiser_id", "event_type")
        .agg(F.sum("lines").alias("lines"))
    )


def start_late_lines_report(
    feed: DataFrame, layout: FeedLayout, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per UTC hour of arrival: valid timed lines, late lines, lines from the
    future and the worst lateness, accumulated per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = _timed_lines(spark, batch, layout, out_dir, batch_id)
        future = F.col("_t_us") > F.col("_recv_us")
        late = ~future & (F.col("_recv_us") - _hour_end_us() > F.lit(_LATE_US))
        lateness = F.floor((F.col("_recv_us") - F.col("_t_us")) / F.lit(1000000)).cast("long")
        arrival_hour = F.timestamp_seconds(epoch_hour_start(F.unix_seconds(F.col("received_at"))))
        per_hour = lines.groupBy(arrival_hour.alias("received_hour")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late_lines"),
            F.count(F.when(future, 1)).alias("future_lines"),
            F.max(F.when(~future, lateness)).alias("max_lateness_seconds"),
        )
        write_batch(per_hour, f"{out_dir}/partial", batch_id)

    return _start(feed.select(*FEED_COLUMNS), handle, checkpoint, available_now)


def read_late_lines_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lateness per hour of arrival over everything seen so far."""
    return (
        read_batches(spark, f"{out_dir}/partial", _ARRIVAL)
        .groupBy("received_hour")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("late_lines").alias("late_lines"),
            F.sum("future_lines").alias("future_lines"),
            F.max("max_lateness_seconds").alias("max_lateness_seconds"),
        )
    )

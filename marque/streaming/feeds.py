"""Streaming views of the request feed: windowed counts, deduplication,
sessions per sending system, and watermarked counts.

Sessions are merged as time intervals per source in time buckets
(:mod:`marque.operators.intervals`), so a source sending a large share of
the requests is not handled by one task.

Late rows are part of this feed (some arrive up to two days behind their
neighbours). Jobs that must count late rows in their own window write
per-batch partial aggregates that are combined on read; the watermarked job
instead lets Spark's state store drop rows behind the watermark.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from marque.operators.intervals import merge_intervals
from marque.streaming.runner import read_batches, run_until_done, write_batch

WINDOW = "5 minutes"
SESSION_GAP_MINUTES = 30

WINDOW_PARTIAL_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("source", StringType()),
        StructField("request_id", StringType()),
        StructField("requests", LongType()),
    ]
)
SESSION_PARTIAL_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("first_at", TimestampType()),
        StructField("last_at", TimestampType()),
        StructField("requests", LongType()),
    ]
)
FIRST_ARRIVAL_SCHEMA = StructType(
    [
        StructField("request_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("source", StringType()),
        StructField("body", StringType()),
    ]
)
WATERMARKED_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("source", StringType()),
        StructField("requests", LongType()),
    ]
)


def _start(stream_writer, checkpoint: str):
    return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# ---- five-minute windows, late rows included ---------------------------


def window_partials(batch: DataFrame) -> DataFrame:
    """Rows per (window, source, request_id) of one batch."""
    w = F.window("received_at", WINDOW)
    return batch.groupBy(w.start.alias("window_start"), "source", "request_id").agg(
        F.count(F.lit(1)).alias("requests")
    )


def requests_per_window(stream: DataFrame, out_dir: str) -> None:
    """Stream the feed into per-batch window partials under ``out_dir``."""
    table = posixpath.join(out_dir, "window_partials")
    query = _start(
        stream.writeStream.foreachBatch(
            lambda b, i: write_batch(window_partials(b), table, i)
        ),
        posixpath.join(out_dir, "checkpoint"),
    )
    run_until_done(query)


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, window_end, source, requests, distinct_requests)."""
    parts = read_batches(spark, posixpath.join(out_dir, "window_partials"), WINDOW_PARTIAL_SCHEMA)
    if parts is None:
        parts = spark.createDataFrame([], WINDOW_PARTIAL_SCHEMA)
    per_id = parts.groupBy("window_start", "source", "request_id").agg(
        F.sum("requests").alias("requests")
    )
    return per_id.groupBy("window_start", "source").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("distinct_requests"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        "source",
        "requests",
        "distinct_requests",
    )


# ---- first arrival per request id -----------------------------------------


def first_arrivals(stream: DataFrame, out_dir: str) -> None:
    """Keep the earliest row of every request id, across restarts.

    A streaming aggregate holds the best row of each id: smallest received_at,
    then smallest source, then a null body before any body, then the smallest
    body. Each row carries the time of its micro-batch, so an id passes only
    when its best row came with the latest batch that held the id; a retry or
    repeat of a seen request never passes again.
    """
    seen = stream.withColumn("_batch_time", F.current_timestamp())
    row = F.struct("received_at", "source", F.col("body").isNotNull().alias("has_body"), "body", "_batch_time")
    best = (
        seen.groupBy("request_id").agg(F.min(row).alias("_best"), F.max("_batch_time").alias("_latest"))
        .where(F.col("_best._batch_time") == F.col("_latest"))
        .select("request_id", "_best.received_at", "_best.source", "_best.body")
    )
    table = posixpath.join(out_dir, "first_arrivals")
    query = _start(
        best.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, table, i)),
        posixpath.join(out_dir, "checkpoint"),
    )
    run_until_done(query)


def deduplicated_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted row per request id: the best seen so far."""
    rows = read_batches(spark, posixpath.join(out_dir, "first_arrivals"), FIRST_ARRIVAL_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], FIRST_ARRIVAL_SCHEMA)
    latest = rows.groupBy("request_id").agg(
        F.max_by(F.struct("received_at", "source", "body"), "batch_id").alias("_r")
    )
    return latest.select("request_id", "_r.*")


# ---- sessions per source -----------------------------------------------


def _gap():
    return F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")


def session_partials(batch: DataFrame) -> DataFrame:
    """Sessions of one batch: per source, runs of rows less than the gap
    apart. Each row is the interval [received_at, received_at + gap)."""
    events = batch.select(
        "source",
        F.col("received_at").alias("first_at"),
        (F.col("received_at") + _gap()).alias("_end"),
        F.lit(1).cast("bigint").alias("requests"),
    )
    merged = merge_intervals(events, "source", "first_at", "_end", "requests")
    return merged.select("source", "first_at", (F.col("_end") - _gap()).alias("last_at"), "requests")


def source_sessions(stream: DataFrame, out_dir: str) -> None:
    """Stream the feed into per-batch session partials under ``out_dir``."""
    table = posixpath.join(out_dir, "session_partials")
    query = _start(
        stream.writeStream.foreachBatch(lambda b, i: write_batch(session_partials(b), table, i)),
        posixpath.join(out_dir, "checkpoint"),
    )
    run_until_done(query)


def merged_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the partial sessions of all batches into final sessions.

    A partial session spans [first_at, last_at + gap); two merge when their
    spans overlap, which is exactly the gap rule for the rows inside them.
    """
    parts = read_batches(spark, posixpath.join(out_dir, "session_partials"), SESSION_PARTIAL_SCHEMA)
    if parts is None:
        parts = spark.createDataFrame([], SESSION_PARTIAL_SCHEMA)
    spans = parts.select("source", "first_at", (F.col("last_at") + _gap()).alias("_end"), "requests")
    merged = merge_intervals(spans, "source", "first_at", "_end", "requests")
    return merged.select(
        "source",
        F.col("first_at").alias("session_start"),
        F.col("_end").alias("session_end"),
        F.col("requests").cast("bigint").alias("requests"),
    )


# ---- watermarked windows --------------------------------------------------


def watermarked_windows(stream: DataFrame, out_dir: str, lateness: str = "1 hour") -> None:
    """Five-minute counts per source that ignore rows later than ``lateness``
    behind the event-time watermark; Spark evicts the state of closed
    windows. Each batch writes the windows it updated."""
    counts = (
        stream.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", WINDOW).alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "source",
            "requests",
        )
    )
    table = posixpath.join(out_dir, "watermarked")
    query = _start(
        counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, table, i)),
        posixpath.join(out_dir, "checkpoint"),
    )
    run_until_done(query)


def watermarked_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last count emitted for each (window, source)."""
    rows = read_batches(spark, posixpath.join(out_dir, "watermarked"), WATERMARKED_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], WATERMARKED_SCHEMA)
    return rows.groupBy("window_start", "window_end", "source").agg(
        F.max("requests").alias("requests")
    )

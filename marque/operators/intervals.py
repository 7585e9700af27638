"""Merging overlapping time intervals per key, without a window per key.

Two intervals of the same key belong to one island when they overlap,
directly or through a chain; an interval starting exactly where all earlier
ones end starts a new island. This is the session rule when every event is
the interval [t, t + gap).

A window partitioned by key alone would put a key holding a large share of
the rows into one task. Here rows are bucketed by their start time, the
running work happens per (key, bucket), and only one summary row per
(key, bucket) crosses buckets: the latest end reached so far, and the start
of the island still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, weight: str, bucket_seconds: int = 3600
) -> DataFrame:
    """Islands of overlapping [start, end) intervals per ``key``.

    Returns (key, start, end, weight): the island's earliest start, latest
    end and summed weight. The result does not depend on ``bucket_seconds``.
    """
    bucket = F.floor(F.unix_micros(F.col(start)) / F.lit(bucket_seconds * 1_000_000))
    rows = df.select(key, start, end, weight, bucket.alias("_b"))
    in_bucket = Window.partitionBy(key, "_b").orderBy(start, end)
    by_bucket = Window.partitionBy(key).orderBy("_b")
    earlier = Window.unboundedPreceding

    # latest end reached by all earlier buckets of the key
    reach = rows.groupBy(key, "_b").agg(F.max(end).alias("_bucket_end"))
    reach = reach.select(
        key, "_b", F.max("_bucket_end").over(by_bucket.rowsBetween(earlier, -1)).alias("_carry_end")
    )
    marked = rows.join(reach, [key, "_b"]).withColumn(
        "_reach",
        F.greatest(F.max(end).over(in_bucket.rowsBetween(earlier, -1)), F.col("_carry_end")),
    )
    marked = marked.withColumn(
        "_starts", F.col("_reach").isNull() | (F.col(start) >= F.col("_reach"))
    ).withColumn(
        "_island",
        F.last(F.when(F.col("_starts"), F.col(start)), ignorenulls=True).over(
            in_bucket.rowsBetween(earlier, 0)
        ),
    )

    # start of the island still open at the end of every earlier bucket
    opened = marked.groupBy(key, "_b").agg(
        F.max(F.when(F.col("_starts"), F.col(start))).alias("_last_start")
    )
    opened = opened.select(
        key,
        "_b",
        F.last("_last_start", ignorenulls=True)
        .over(by_bucket.rowsBetween(earlier, -1))
        .alias("_carry_island"),
    )
    labelled = marked.join(opened, [key, "_b"]).withColumn(
        "_island", F.coalesce(F.col("_island"), F.col("_carry_island"))
    )
    return labelled.groupBy(key, "_island").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(weight).alias(weight)
    ).drop("_island")

"""Order-dependent operators over a table keyed by a unique, increasing id.

File order matters to the catalog cleaning (the brand fill) and to the
surrogate keys of the normalized tables (first-seen order). A window over
the whole table would plan ``Exchange SinglePartition`` and run in one task,
so both operators work per id bucket (``id >> bits``) in parallel, reduce
each bucket to one summary row, and run the global step over the small
summary only. The carry or offset, one row for each bucket, is then broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"

#: Spark writes a shuffle of so many partitions straight to its files. For
#: more it first collects the rows of each task in memory.
DIRECT_PARTITIONS = 200


@dataclass(frozen=True)
class IdLayout:
    """How ids map to buckets: ``id >> bits``, counted from the first bucket.

    ``buckets`` bounds the number of distinct buckets, which bounds the size
    of every per-bucket summary built on this layout.
    """

    bits: int
    first_bucket: int
    last_bucket: int

    @property
    def buckets(self) -> int:
        return self.last_bucket - self.first_bucket + 1

    def bucket(self, id_col: Column) -> Column:
        return (F.shiftright(id_col, self.bits) - self.first_bucket).cast("int")

    def spread(self, df: DataFrame, id_col: Column) -> DataFrame:
        """``df`` with each row's bucket, and the buckets dealt evenly to tasks.

        A task holds one bucket, in tables of more than ``DIRECT_PARTITIONS``
        buckets a few. Hashed or merged partitions would grow with the table."""
        tasks = min(self.buckets, max(DIRECT_PARTITIONS, self.buckets // 16))
        return df.withColumn(_BUCKET, self.bucket(id_col)).repartitionById(tasks, F.col(_BUCKET))


def plan_layout(
    df: DataFrame, id_col: str, target_rows: int | None = None, max_rows: int = 1 << 17
) -> IdLayout:
    """Choose a bucket width so that a bucket holds about ``target_rows`` rows.

    Runs one small aggregate (min, max, count of the id). The default target
    gives each core a bucket, capped at ``max_rows`` so that a larger table
    has more buckets and not larger ones.
    """
    stats = df.agg(
        F.min(id_col).alias("lo"), F.max(id_col).alias("hi"), F.count(id_col).alias("n")
    ).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if not n:
        return IdLayout(0, 0, 0)
    if target_rows is None:
        try:
            cores = df.sparkSession.sparkContext.defaultParallelism
        except Exception:
            cores = int(df.sparkSession.conf.get("spark.default.parallelism", "8"))
        target_rows = min(max_rows, max(1 << 12, n // cores))
    span = hi - lo + 1
    ids_per_bucket = target_rows * span / n
    bits = max(0, int(math.floor(math.log2(max(ids_per_bucket, 1.0)))))
    return IdLayout(bits, lo >> bits, hi >> bits)


def fill_nulls_in_order(
    df: DataFrame,
    value_col: str,
    id_col: str,
    layout: IdLayout,
    direction_col: str | None = None,
) -> DataFrame:
    """Fill nulls of ``value_col`` from the nearest earlier non-null in id order,
    then fill leading nulls from the first non-null value.

    With ``direction_col`` the result also says, per row, whether the value
    was ``kept``, filled ``forward``, filled ``backward`` or left null
    (``none``). The result does not depend on partitioning.
    """
    value, order = F.col(value_col), F.col(id_col)
    keyed = layout.spread(df, order)

    # from the input, not from ``keyed``: the aggregate combines per bucket
    # before its shuffle, so only one row per task and bucket moves. It keeps
    # ids, which are updated in place; with values, often texts, each task
    # would first sort all rows it reads
    found = F.when(value.isNotNull(), order)
    ends = df.groupBy(layout.bucket(order).alias(_BUCKET)).agg(
        F.max(found).alias("_last"), F.min(found).alias("_first")
    )
    everything = Window.orderBy(_BUCKET)
    sources = ends.select(
        _BUCKET,
        F.max("_last").over(everything.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first")
        .over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_start"),
    ).select(_BUCKET, F.col("_before").isNotNull().alias("_later"), F.coalesce("_before", "_start").alias("_source"))
    values = (
        df.select(order.alias("_source"), value.alias("_carry"))
        .join(F.broadcast(sources.select("_source")), "_source", "left_semi")
        .groupBy("_source")
        .agg(F.max("_carry").alias("_carry"))
    )
    carries = sources.join(values, "_source", "left").drop("_source")

    in_bucket = Window.partitionBy(_BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = keyed.withColumn("_fwd", F.last(value, ignorenulls=True).over(in_bucket)).join(
        F.broadcast(carries), _BUCKET, "left"
    )
    if direction_col:
        # reads the original value, so it comes before the fill
        filled = filled.withColumn(
            direction_col,
            F.when(value.isNotNull(), F.lit("kept"))
            .when(F.col("_fwd").isNotNull() | F.col("_later"), F.lit("forward"))
            .when(F.col("_carry").isNotNull(), F.lit("backward"))
            .otherwise(F.lit("none")),
        )
    result = filled.withColumn(value_col, F.coalesce(value, F.col("_fwd"), F.col("_carry")))
    return result.drop(_BUCKET, "_fwd", "_carry", "_later")


def dense_keys(
    df: DataFrame,
    order_cols: list[str],
    key_col: str,
    layout: IdLayout,
    width: Column | None = None,
) -> DataFrame:
    """Number rows 1..n without gaps in the order of ``order_cols``.

    With ``width`` a row takes that many numbers and gets the first of them.

    ``order_cols[0]`` must be an id distributed like the layout's ids (for
    example the first row id of each distinct entity); later columns break
    ties. Rows are numbered inside their bucket and shifted by the row count
    of all earlier buckets.
    """
    width = F.lit(1) if width is None else width
    keyed = layout.spread(df, F.col(order_cols[0]))
    counts = df.groupBy(layout.bucket(F.col(order_cols[0])).alias(_BUCKET)).agg(
        F.sum(width).alias("_n")
    )
    offsets = counts.select(
        _BUCKET,
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    so_far = Window.partitionBy(_BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = keyed.withColumn("_rn", F.sum(width).over(so_far) - width + 1)
    return (
        numbered.join(F.broadcast(offsets), _BUCKET, "left")
        .withColumn(key_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop(_BUCKET, "_rn", "_offset")
    )

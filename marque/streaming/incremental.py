"""Incremental catalog cleaning: clean export rows as their files land.

Files arrive in row_id order. Two streams do the work:

1. Each micro-batch of export rows is cleaned like the batch job, with the
   last brand of earlier batches carried in (one row per batch in
   ``carry``), and reduced to the first of its equal rows. The rows are
   written with a SHA-256 key of their six cleaned text columns
   (``repaired``). Until the feed has brought a brand, rows are held back in
   ``held``; the first brand then fills them as in the batch job.
2. A second stream keeps the first row of each key in a streaming aggregate
   and passes on those that no earlier batch has written. All new files go
   through it at once, and its work does not grow with the rows already
   cleaned.

Both streams write each batch id once and restart from their checkpoints: a
replayed batch that was already written adds nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from marque.operators.ordered import plan_layout
from marque.plans import cleaning as C
from marque.sources.tables import SCHEMAS
from marque.streaming.runner import read_batches, run_until_done, write_batch

CLEAN_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("Brand", StringType()),
        StructField("Model", StringType()),
        StructField("Derivative", StringType()),
        StructField("Introduced", DateType()),
        StructField("Discontinued", DateType()),
        StructField("Package", StringType()),
    ]
)
HELD_SCHEMA = SCHEMAS["catalog_rows"]
CARRY_SCHEMA = StructType([StructField("last_row_id", LongType()), StructField("last_brand", StringType())])


def _row_key() -> F.Column:
    """SHA-256 of the six cleaned text columns, null-aware."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in C.CLEAN_COLUMNS]
    return F.sha2(F.concat_ws("\u0001", *[F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]), 256)


def _last_brand(spark: SparkSession, out_dir: str, batch_id: int) -> str | None:
    """The last brand that earlier batches brought."""
    carry = read_batches(spark, posixpath.join(out_dir, "carry"), CARRY_SCHEMA, before=batch_id)
    return None if carry is None else carry.select(F.max_by("last_brand", "last_row_id")).first()[0]


def clean_batch(batch: DataFrame, batch_id: int, known: C.KnownBrands, out_dir: str) -> None:
    """Clean one micro-batch of catalog rows and write its first-of-equal rows."""
    spark = batch.sparkSession
    carry = _last_brand(spark, out_dir, batch_id)
    waiting = None
    if carry is None:
        waiting = read_batches(spark, posixpath.join(out_dir, "held"), HELD_SCHEMA, before=batch_id)
    rows = batch if waiting is None else batch.unionByName(waiting.select(batch.columns))
    rows = rows.persist()
    try:
        fixed = C.fix_swapped_fields(C.prepare_rows(rows), known)
        if carry is None and fixed.where(F.col("Brand").isNotNull()).isEmpty():
            write_batch(batch, posixpath.join(out_dir, "held"), batch_id)
            return
        filled = C.fill_brand(fixed, plan_layout(fixed, "row_id"), direction_col="_dir")
        # a brand from an earlier batch is nearer than any later one
        filled = filled.withColumn(
            "Brand",
            F.when(F.col("_dir").isin("backward", "none"), F.coalesce(F.lit(carry), F.col("Brand")))
            .otherwise(F.col("Brand")),
        )
        repaired = C.clean_date_texts(C.split_packages(filled)).select("row_id", *C.CLEAN_COLUMNS).persist()
        write_batch(C.drop_duplicate_rows(repaired).withColumn("_key", _row_key()), posixpath.join(out_dir, "repaired"), batch_id)
        last = repaired.where(F.col("Brand").isNotNull()).agg(
            F.max("row_id").alias("last_row_id"),
            F.max_by("Brand", "row_id").alias("last_brand"),
        ).where(F.col("last_row_id").isNotNull())
        write_batch(last, posixpath.join(out_dir, "carry"), batch_id)
        repaired.unpersist()
    finally:
        rows.unpersist()


REPAIRED_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [StructField(c, StringType()) for c in C.CLEAN_COLUMNS]
    + [StructField("_key", StringType())]
)


def _write_first_rows(changed: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the rows of keys that are new: they come after all earlier rows."""
    table = posixpath.join(out_dir, "cleaned")
    earlier = read_batches(changed.sparkSession, table, CLEAN_SCHEMA, before=batch_id)
    highest = None if earlier is None else earlier.agg(F.max("row_id")).first()[0]
    new = changed if highest is None else changed.where(F.col("row_id") > highest)
    write_batch(C.parse_dates(new), table, batch_id)


def keep_first_rows(spark: SparkSession, out_dir: str) -> None:
    """Second stream: pass on the first row of each key, once."""
    folder = posixpath.join(out_dir, "repaired")
    if read_batches(spark, folder, REPAIRED_SCHEMA) is None:
        return
    repaired = spark.readStream.schema(REPAIRED_SCHEMA).parquet(posixpath.join(folder, "batch_id=*", "attempt=*"))
    first = repaired.groupBy("_key").agg(F.min(F.struct("row_id", *C.CLEAN_COLUMNS)).alias("_first")).select("_first.*")
    query = (
        first.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: _write_first_rows(b, i, out_dir))
        .option("checkpointLocation", posixpath.join(out_dir, "checkpoint_first"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)


def clean_incrementally(stream: DataFrame, known: C.KnownBrands, out_dir: str) -> None:
    """Clean everything available now, one micro-batch at a time."""
    query = (
        stream.writeStream.foreachBatch(lambda b, i: clean_batch(b, i, known, out_dir))
        .option("checkpointLocation", posixpath.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    keep_first_rows(stream.sparkSession, out_dir)


def cleaned_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned catalog accumulated so far."""
    rows = read_batches(spark, posixpath.join(out_dir, "cleaned"), CLEAN_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], CLEAN_SCHEMA)
    return rows.select(*CLEAN_SCHEMA.fieldNames())

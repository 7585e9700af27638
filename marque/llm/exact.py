"""Exact deduplication with streaming state that never expires.

Arriving rows are reduced to the digest of their normalised text, their id,
their length and the file that holds them. A streaming aggregate keeps one
entry for each digest in a disk-backed state store (RocksDB): the number of
rows and the id, length and file of the row to keep. Digests that occur again
are hits, and all their texts are compared in full before any row counts as
a copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.session import new_work_dir

#: State on disk. Each partition has a store of its own, mostly a small one,
#: which should not reserve disk space ahead.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), " \t\n\v\f\r", F.coalesce(text, F.lit("")))


def track_copies(arrivals: DataFrame, state: str, out: str) -> None:
    """Take in all new rows of the stream ``arrivals`` and write what they change.

    ``arrivals`` has (doc_id, digest, n_chars, file). State and progress are
    under ``state``, so that a later call goes on where this one ended. Each
    micro-batch writes the digests whose entry changed to a folder of its own
    under ``out``: (digest, keep, group_size), with the row to keep as
    (n_chars, minus_id, file). The entry with the largest group_size is the
    latest.
    """
    spark = arrivals.sparkSession
    entries = arrivals.groupBy("digest").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), "file")).alias("keep"),
        F.count(F.lit(1)).alias("group_size"),
    )
    before = {key: spark.conf.get(key, None) for key in _STORE}
    for key, value in _STORE.items():
        spark.conf.set(key, value)
    try:
        (
            entries.writeStream.outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{out}/batch={number}"))
            .start()
            .awaitTermination()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def group_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of each row of ``docs`` (doc_id, text).

    Texts are equal if they are identical without white space. Of equal texts
    the row with the most characters stays, then the one with the smallest
    ``doc_id``. Returns (doc_id, keep_id, group_size, kept, digest), the digest
    being the SHA-256 of the normalised text.

    A null text counts as empty. A row without ``doc_id`` loses ties; if it
    still is the one to keep, ``keep_id`` is null. ``doc_id`` names a row:
    rows that repeat it all count in ``group_size`` and share ``kept``.
    Further columns are ignored. Should two different texts ever have one
    digest, the job fails and drops nothing.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "copies")
    text = without_white_space(F.col("text"))
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.input_file_name().alias("file"),
    ).write.parquet(f"{work}/arrivals")
    rows = spark.read.parquet(f"{work}/arrivals")
    track_copies(spark.readStream.schema(rows.schema).parquet(f"{work}/arrivals"), f"{work}/state", f"{work}/entries")
    if rows.isEmpty():
        return rows.selectExpr("doc_id", "doc_id keep_id", "1L group_size", "true kept", "digest")
    groups = (
        spark.read.parquet(f"{work}/entries").groupBy("digest")
        .agg(F.max_by("keep", "group_size").alias("keep"), F.max("group_size").alias("group_size"))
    )
    hits = rows.join(groups.where("group_size > 1").select("digest"), "digest").select("doc_id", "digest").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    compared = (
        texts.join(hits, F.col("_id").eqNullSafe(F.col("doc_id"))).select("digest", text.alias("text"))
        .where(F.sha2("text", 256) == F.col("digest"))
        .groupBy("digest").agg((F.min("text") != F.max("text")).alias("differ"))
    )
    kept = F.coalesce(-F.col("keep.minus_id") == F.col("doc_id"), F.col("doc_id").isNull() & F.col("keep.minus_id").isNull())
    clash = F.raise_error(F.concat(F.lit("different texts have the digest "), "digest")).cast("boolean")
    return rows.join(groups.join(compared, "digest", "left"), "digest").select(
        "doc_id", (-F.col("keep.minus_id")).alias("keep_id"), "group_size", F.when(F.col("differ"), clash).otherwise(kept).alias("kept"), "digest"
    )

"""Shared pieces of the streaming jobs.

Each attempt to write a micro-batch goes to a folder of its own. When it is
complete, a record of it is added to the table's commits, and readers take
only recorded attempts. A replayed batch that has a record is left alone; one
whose earlier attempt broke off, at whatever point, is written again, and what
the broken attempt left is never read. Nothing is ever deleted.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType


def batch_path(table_dir: str, batch_id: int) -> str:
    """Folder holding one micro-batch's rows of a table."""
    return posixpath.join(table_dir, f"batch_id={batch_id}")


def _commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """(batch_id, attempt) of each complete write of a table; None before the first."""
    try:
        return spark.read.schema("batch_id bigint, attempt string").parquet(table_dir.rstrip("/") + "_commits")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_batch(
    df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None
) -> None:
    """Write one micro-batch's rows once; a replay of a recorded batch is a no-op.

    Rows pass through AQE's rebalance: clustered by the partition columns (so
    a partition value gets few files, and a hot one is split across tasks),
    and small outputs are coalesced into few files.
    """
    spark = df.sparkSession
    commits = _commits(spark, table_dir)
    if commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty():
        return
    cols, attempt = list(partition_by or []), uuid.uuid4().hex
    writer = df.hint("rebalance", *cols).write
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(posixpath.join(batch_path(table_dir, batch_id), f"attempt={attempt}"))
    record = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
    record.coalesce(1).write.mode("append").parquet(table_dir.rstrip("/") + "_commits")


def read_batches(
    spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None
) -> DataFrame | None:
    """The rows of all recorded batches of a table (only those before
    ``before``, if given), read with an explicit schema; None while there are none."""
    commits = _commits(spark, table_dir)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    places = [StructField("batch_id", LongType(), True), StructField("attempt", StringType(), True)]
    rows = spark.read.schema(StructType(list(schema.fields) + places)).option("basePath", table_dir).parquet(table_dir)
    return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

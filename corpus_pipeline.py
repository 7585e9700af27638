"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
and read again as the next stage's documents. All but the last return the
columns of the documents they got. ``root`` is the folder of the tables.

The stages that remove documents decide for each row, whether its ``doc_id``
is missing or repeated or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.llm.exact import group_copies
from marque.llm.packing import pack_report
from marque.llm.quality import judge_quality
from marque.llm.secrets import find_secrets, redact
from marque.llm.simhash import near_duplicate_groups
from marque.llm.text import read_documents
from marque.session import new_work_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number ``_row`` for each row, and (doc_id, text) with that number as ``doc_id``.

    They are written once, so that a row has the same number in every read."""
    table = new_work_dir(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(table)
    rows = docs.sparkSession.read.parquet(table)
    return rows, rows.select(F.col("_row").alias("doc_id"), "text")


def _all_but_first(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The rows in ``groups`` (_row, group) other than the first of each group.

    The first is the least by ``order``, then by ``doc_id``, nulls last."""
    rank = F.struct(*order, F.col("doc_id").isNull(), "doc_id", "_row")
    members = rows.select("_row", rank.alias("rank")).join(groups, "_row")
    first = members.groupBy("group").agg(F.min("rank").alias("rank")).select("rank._row")
    return groups.join(first, "_row", "left_anti")


def _without(rows: DataFrame, removed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` without those whose ``_row`` is in ``removed``."""
    return rows.join(removed.select("_row"), "_row", "left_anti").select(columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    rows, texts = _numbered(docs)
    return _without(rows, judge_quality(texts).where("not kept").withColumnRenamed("doc_id", "_row"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, white space aside: the longest, then the first."""
    rows, texts = _numbered(docs)
    groups = group_copies(texts).where("group_size > 1").selectExpr("doc_id _row", "keep_id group")
    return _without(rows, _all_but_first(rows, groups, -F.length(F.coalesce("text", F.lit("")))), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows, texts = _numbered(docs)
    groups = near_duplicate_groups(texts).selectExpr("doc_id _row", "component_id group")
    return _without(rows, _all_but_first(rows, groups), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of each secret; ``n_chars`` follows the new text."""
    clean = redact(find_secrets(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select([c for c in docs.columns if c in clean.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign each piece of each document to a training sequence."""
    return pack_report(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    work, docs = new_work_dir(spark, "corpus"), read_documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

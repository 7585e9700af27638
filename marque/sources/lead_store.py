"""The lead collection that ingestion adds to and the lead queries read.

Under a folder of tables it is the output ``leads`` (see
:mod:`marque.sources.releases`), each part partitioned by Brand, or the plain table
``leads.parquet`` as long as nothing was added. It can also be a catalog table.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marque.sources import releases
from marque.sources.tables import MODELS, SCHEMAS, table_path

COLUMNS = SCHEMAS["leads"].fieldNames()


def _out(root: str) -> str:
    return posixpath.join(root, "leads")


def folders(spark: SparkSession, root: str, other_than: str | None = None) -> list[str]:
    """Where the collection's documents are, without those of one writer if given."""
    parts = releases.current_parts(spark, _out(root))
    if not parts:
        return [table_path(root, "leads")]
    return [p.folder for p in parts if other_than is None or p.writer != other_than]


def read_folders(spark: SparkSession, some: list[str]) -> DataFrame:
    """The documents in some of the collection's folders."""
    if not some:
        return spark.createDataFrame([], SCHEMAS["leads"])
    # a plain table holds Brand in its files; the parts of one output are read together
    outputs: dict[str, list[str]] = {}
    for folder in some:
        outputs.setdefault("" if folder.endswith(".parquet") else posixpath.dirname(folder), []).append(folder)
    reads = []
    for out, parts in outputs.items():
        reader = spark.read.schema(SCHEMAS["leads"])
        reads.append((reader.option("basePath", out) if out else reader).parquet(*parts).select(COLUMNS))
    return reduce(DataFrame.unionByName, reads)


def read_leads(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents of the collection under ``root``."""
    return read_folders(spark, folders(spark, root))


def stored_before(spark: SparkSession, root: str, writer: str) -> DataFrame:
    """The documents that others than ``writer`` stored."""
    return read_folders(spark, folders(spark, root, other_than=writer))


def stored_by(spark: SparkSession, root: str, writer: str) -> DataFrame:
    """The documents that ``writer`` added."""
    return read_folders(spark, [p.folder for p in releases.current_parts(spark, _out(root)) if p.writer == writer])


def branch(spark: SparkSession, root: str, new_root: str) -> None:
    """Start a collection under ``new_root`` with the documents of the one under ``root``.

    Nothing is copied, and what is added to either does not show in the other."""
    releases.adopt(spark, _out(new_root), folders(spark, root))


def read_models(doc: str = "doc") -> F.Column:
    """``Models`` of a document's JSON text; absent parts are null."""
    return F.from_json(doc, StructType([StructField("Models", MODELS)]))["Models"]


def add_documents(documents: DataFrame, root: str, writer: str | None = None, batch: int | None = None) -> None:
    """Add documents to the collection under ``root``; stored ones never change.

    ``documents`` has (Brand, id, doc) and, if known, request_id, pos and stored_at.
    With ``writer`` and ``batch`` a batch is added once."""
    spark = documents.sparkSession
    branch(spark, root, root)
    releases.add(spark, _out(root), lambda folder: write_documents(documents, folder), writer, batch)


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write documents as a lead table partitioned by Brand.

    Rows are clustered by Brand first, so each partition gets few files; a
    brand with very many rows is split over tasks."""
    for field in SCHEMAS["leads"].fields:
        if field.name not in documents.columns:
            value = read_models() if field.name == "Models" else F.lit(None).cast(field.dataType)
            documents = documents.withColumn(field.name, value)
    documents.select(COLUMNS).hint("rebalance", "Brand").write.partitionBy("Brand").parquet(folder)


def replace_documents(documents: DataFrame, root: str) -> None:
    """Let ``documents`` take the place of the whole collection under ``root``."""
    releases.replace(documents.sparkSession, _out(root), lambda folder: write_documents(documents, folder))


def create_lead_table(spark: SparkSession, database: str, table: str, location: str | None = None) -> None:
    """Create the database and the Brand-partitioned lead table if absent.

    Safe to repeat: an existing database or table is left unchanged.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS["leads"].fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) "
        f"USING parquet PARTITIONED BY (Brand){where}"
    )


def append_leads(documents: DataFrame, database: str, table: str) -> None:
    """Insert documents into their Brand partitions; existing rows are never
    changed. Rows are clustered by Brand first, so each partition gets few
    files; a brand with very many rows is split over tasks."""
    target = f"`{database}`.`{table}`"
    columns = documents.sparkSession.table(target).columns
    documents.hint("rebalance", "Brand").select(*columns).write.insertInto(target, overwrite=False)

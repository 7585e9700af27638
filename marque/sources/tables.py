"""Readers for the catalog and lead tables, with their declared schemas.

Tables are Parquet, one dataset per name under a root folder. Reading with
the declared schema keeps column types stable (a partition value or an
all-digit column never turns numeric) and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


VEHICLE_INFO = _schema(("Introduced", StringType()), ("Discontinued", StringType()))
DERIVATIVE_ENTRY = _schema(("Derivative", StringType()), ("VehicleInfo", VEHICLE_INFO))
MODEL_ENTRY = _schema(("Model", StringType()), ("Derivatives", ArrayType(DERIVATIVE_ENTRY)))
MODELS = ArrayType(MODEL_ENTRY)

SCHEMAS = {
    "known_brands": _schema(("brand", StringType()), ("luxury", BooleanType())),
    "catalog_rows": _schema(
        ("row_id", LongType()),
        ("export_file", StringType()),
        ("Brand", StringType()),
        ("Model", StringType()),
        ("Derivative", StringType()),
        ("Introduced", StringType()),
        ("Discontinued", StringType()),
    ),
    "export_lines": _schema(
        ("export_file", StringType()), ("line_no", LongType()), ("line", StringType())
    ),
    "catalog_snapshot": _schema(
        ("row_id", LongType()),
        ("Brand", StringType()),
        ("Model", StringType()),
        ("Derivative", StringType()),
        ("Introduced", DateType()),
        ("Discontinued", DateType()),
        ("Package", StringType()),
    ),
    "leads": _schema(
        ("id", StringType()),
        ("Brand", StringType()),
        ("request_id", StringType()),
        ("pos", IntegerType()),
        ("stored_at", TimestampType()),
        ("Models", MODELS),
        ("doc", StringType()),
    ),
    "lead_receipts": _schema(
        ("request_id", StringType()), ("received_at", TimestampType()), ("source", StringType())
    ),
    "lead_requests": _schema(
        ("request_id", StringType()),
        ("received_at", TimestampType()),
        ("source", StringType()),
        ("body", StringType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a stream of the files that land under its name.

    The name is given as a one-character glob class (``lead_request[s]``)
    so that the file source accepts a dataset stored as a single file as
    well as a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    globbed = f"{name[:-1]}[{name[-1]}].parquet"
    return reader.parquet(posixpath.join(root.rstrip("/"), globbed))

"""CSV exchange of the cleaned catalog and the normalized tables.

Spark writes a folder of part files. Values are written exactly: no
trimming, doubled quotes inside quoted fields, and empty strings quoted so
they read back as empty rather than missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions.dates import parse_iso_date

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
CLEANED_COLUMNS = ["row_id", "Brand", "Model", "Derivative", "Introduced", "Discontinued", "Package"]


def write_cleaned_csv(clean: DataFrame, path: str) -> None:
    """Write the cleaned catalog as CSV in row_id order to a new path."""
    clean.orderBy("row_id").write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned catalog written by :func:`write_cleaned_csv`.

    Names stay text (no type inference), empty names read as missing, and
    the dates are parsed as ``YYYY-MM-DD``.
    """
    schema = ", ".join(f"`{c}` {'bigint' if c == 'row_id' else 'string'}" for c in CLEANED_COLUMNS)
    df = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}).schema(schema).csv(path)
    return df.withColumns(
        {
            "Introduced": parse_iso_date(F.col("Introduced")),
            "Discontinued": parse_iso_date(F.col("Discontinued")),
        }
    )

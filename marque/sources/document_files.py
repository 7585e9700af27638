"""Reading files that each hold a JSON array of brand documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions.json import scalar_text
from marque.sources.lead_store import read_models


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in the files of ``folder``: Brand, id, Models, doc.

    An array may span any number of lines. ``doc`` is the element as JSON text,
    equal to it as a JSON value; in ``Models`` absent parts and JSON nulls are
    null. Elements are objects. A file that is not one JSON array fails the read, and so nothing is
    loaded by half. Files are read side by side, each by one task, which holds its
    text (at most 2 GB).
    """
    files = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    text = F.regexp_replace("value", "^\ufeff", "")
    # only the outer array is parsed here; each element stays text
    elements = F.from_json(text, "array<string>")
    whole = elements.isNotNull() & F.rtrim(text, F.lit(" \t\r\n")).endswith("]")
    failed = F.raise_error(F.concat(F.lit("not a JSON array: "), "file")).cast("array<string>")
    docs = files.select(F.explode(F.when(whole, elements).otherwise(failed)).alias("doc"))
    value = F.parse_json("doc")
    return docs.select(
        scalar_text(value, "$.Brand", allow_bool=True).alias("Brand"), scalar_text(value, "$.id", allow_bool=False).alias("id"),
        read_models().alias("Models"), F.coalesce("doc", F.lit("null")).alias("doc"),
    )

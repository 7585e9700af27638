"""Brand documents: nesting the cleaned catalog and flattening it back.

A brand document is (Brand, Models[Model, Derivatives[Derivative,
VehicleInfo{Introduced, Discontinued}]]), the shape the lead store keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.functions.dates import iso_text


def document_sizes(documents: DataFrame) -> DataFrame:
    """Per brand document, its models, derivative entries and bytes as compact JSON."""
    text = F.to_json(F.struct("Brand", "Models"), {"ignoreNullFields": "false"})
    entries = F.aggregate(
        "Models", F.lit(0).cast("bigint"), lambda n, m: n + F.coalesce(F.size(m["Derivatives"]), F.lit(0))
    )
    return documents.select(
        "Brand",
        F.size("Models").cast("bigint").alias("models"),
        entries.alias("derivatives"),
        F.octet_length(text).cast("bigint").alias("json_bytes"),
    )


def nest_documents(clean: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One document per Brand (plus ``extra_keys``, if given).

    Models are ordered by their first row_id within the brand and derivative
    entries by theirs. Each level is built by its own aggregate, so only the
    distinct entries of a brand, never its raw rows, reach the final group;
    ``extra_keys`` split a very large brand into several documents.
    """
    keys = list(extra_keys or [])
    entries = (
        clean.withColumns(
            {"_intro": iso_text(F.col("Introduced")), "_disc": iso_text(F.col("Discontinued"))}
        )
        .groupBy(*keys, "Brand", "Model", "Derivative", "_intro", "_disc")
        .agg(F.min("row_id").alias("_first"))
    )
    models = entries.groupBy(*keys, "Brand", "Model").agg(
        F.min("_first").alias("_first"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("_first"),
                    F.struct(
                        F.col("Derivative"),
                        F.struct(
                            F.col("_intro").alias("Introduced"),
                            F.col("_disc").alias("Discontinued"),
                        ).alias("VehicleInfo"),
                    ).alias("_entry"),
                )
            )
        ).alias("_derivs"),
    )
    models = models.select(
        *keys,
        "Brand",
        "_first",
        F.struct(
            F.col("Model"), F.transform("_derivs", lambda e: e["_entry"]).alias("Derivatives")
        ).alias("_model"),
    )
    docs = models.groupBy(*keys, "Brand").agg(
        F.array_sort(F.collect_list(F.struct("_first", "_model"))).alias("_models")
    )
    return docs.select(
        *keys, "Brand", F.transform("_models", lambda m: m["_model"]).alias("Models")
    )


def flatten_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per derivative entry of each model entry of each document.

    Null or empty Models / Derivatives contribute no rows. ``keep`` names the
    document columns carried to every row (Brand always is).
    """
    keep = [c for c in (keep or []) if c != "Brand"]
    models = docs.select("Brand", *keep, F.posexplode("Models").alias("model_pos", "_m"))
    derivs = models.select(
        "Brand",
        *keep,
        "model_pos",
        F.col("_m.Model").alias("Model"),
        F.posexplode("_m.Derivatives").alias("derivative_pos", "_d"),
    )
    return derivs.select(
        "Brand",
        *keep,
        F.col("model_pos").cast("int").alias("model_pos"),
        F.col("derivative_pos").cast("int").alias("derivative_pos"),
        "Model",
        F.col("_d.Derivative").alias("Derivative"),
        F.col("_d.VehicleInfo.Introduced").alias("Introduced"),
        F.col("_d.VehicleInfo.Discontinued").alias("Discontinued"),
    )


def introduced_after_flat(clean: DataFrame, cutoff: str) -> DataFrame:
    """Catalog derivatives introduced after ``cutoff`` (compared as text), as
    the published documents list them.

    A document holds each distinct (Model, Derivative, Introduced,
    Discontinued) of its brand once, so flattening the published documents
    equals taking those distinct rows. This form filters before the distinct
    aggregate and never builds a whole-brand row.
    """
    intro = iso_text(F.col("Introduced"))
    rows = clean.where(intro > F.lit(cutoff)).select(
        "Brand", "Model", "Derivative", intro.alias("Introduced"),
        iso_text(F.col("Discontinued")).alias("_disc"),
    )
    return rows.distinct().drop("_disc")


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines, null fields kept as JSON null, to a new path."""
    docs.write.mode("errorifexists").option("ignoreNullFields", False).json(path)

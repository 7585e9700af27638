"""Stored lead documents with single values changed and all else left as it is.

A changed document stays equal to the stored one as a JSON value but for the value
in question: array order, JSON nulls and unknown fields survive. A document
without a change keeps its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.dates import iso_text
from marque.functions.json import text_value, with_property
from marque.operators.joins import null_safe_join
from marque.plans.audit import casefold_udf
from marque.sources.lead_store import read_models


def _member(value: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(value, path, kind)


def _absent(value: Column) -> Column:
    """Whether a VARIANT is missing or a JSON null."""
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def _lacks_launch_date(entry: Column) -> Column:
    """Whether a derivative entry has no launch date. Any value but null counts as one."""
    info = _member(entry, "$.VehicleInfo", "variant")
    is_object = F.schema_of_variant(info).startswith("OBJECT")
    return F.schema_of_variant(entry).startswith("OBJECT") & (
        _absent(info) | (is_object & _absent(_member(info, "$.Introduced", "variant")))
    )


def complete_launch_dates(leads: DataFrame, lifespans: DataFrame) -> DataFrame:
    """Fill missing launch dates in stored documents from the catalog.

    ``leads`` has (Brand, id, doc), ``lifespans`` (Brand, Model, Derivative,
    first_introduced). An entry without a launch date takes the first one of the
    same names, where there is one. Returns each stored document with ``doc`` and
    ``Models`` completed, and the numbers of entries that got a date (``filled``)
    and that still lack one (``still_missing``). Further columns stay.
    """
    documents = leads.drop("Models").withColumn("_print", F.sha2("doc", 256))
    models = documents.select(
        "Brand", "_print", F.posexplode(_member(F.try_parse_json("doc"), "$.Models", "array<variant>")).alias("_m", "_model")
    )
    entries = models.select(
        "Brand", "_print", "_m", _member(F.col("_model"), "$.Model", "string").alias("Model"),
        F.posexplode(_member(F.col("_model"), "$.Derivatives", "array<variant>")).alias("_d", "_entry"),
    ).where(_lacks_launch_date(F.col("_entry")))
    # equal documents lack the same dates
    lacking = entries.select(
        "Brand", "_print", F.concat_ws(".", "_m", "_d").alias("_place"), "Model", _member(F.col("_entry"), "$.Derivative", "string").alias("Derivative")
    ).distinct()
    dates = lifespans.where("first_introduced is not null").select(
        "Brand", "Model", "Derivative", iso_text(F.col("first_introduced")).alias("_date")
    )
    found = lacking.join(dates, ["Brand", "Model", "Derivative"], "left").groupBy("Brand", "_print").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_date").isNotNull(), F.struct("_place", "_date")))).alias("_dates"),
        F.count("_date").alias("filled"),
        F.count_if(F.col("_date").isNull()).alias("still_missing"),
    )

    def dated(entry: Column, place: Column) -> Column:
        date = F.try_element_at("_dates", place)
        info = _member(entry, "$.VehicleInfo", "variant")
        info = F.when(_absent(info), F.parse_json(F.lit("{}"))).otherwise(info)
        new = with_property(entry, "VehicleInfo", with_property(info, "Introduced", text_value(date)))
        return F.when(date.isNotNull(), new).otherwise(entry)

    def with_dates(model: Column, m: Column) -> Column:
        derivatives = _member(model, "$.Derivatives", "array<variant>")
        new = F.transform(derivatives, lambda entry, d: dated(entry, F.concat_ws(".", m, d)))
        return F.when(derivatives.isNotNull(), with_property(model, "Derivatives", F.parse_json(F.to_json(new)))).otherwise(model)

    value = F.try_parse_json("doc")
    models = F.transform(_member(value, "$.Models", "array<variant>"), with_dates)
    doc = F.when(F.col("filled") > 0, F.to_json(with_property(value, "Models", F.parse_json(F.to_json(models))))).otherwise(F.col("doc"))
    completed = documents.join(found, ["Brand", "_print"], "left").withColumn("doc", doc)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    kept = [c for c in leads.columns if c != "Models"]
    return completed.select(*kept, read_models().alias("Models"), count("filled"), count("still_missing"))


def repair_brands(leads: DataFrame, known: DataFrame) -> DataFrame:
    """Move documents to the known brand that differs only by case or edge white space.

    ``known`` has the column ``brand``; of several brands that fit the smallest is
    taken. A document stays if the known brand has its id already; of several that
    would get one (Brand, id), the one stored first moves. Returns all stored
    documents with their columns but ``Models``, and ``old_brand``.
    """
    fold = casefold_udf()
    names = known.select(F.col("brand").alias("Brand")).where("Brand is not null").distinct()
    targets = names.groupBy(fold("Brand").alias("_folded")).agg(F.min("Brand").alias("_target"))
    variants = leads.select("Brand").distinct().join(names, "Brand", "left_anti").withColumn("_folded", fold("Brand"))
    moves = variants.join(targets, "_folded").select("Brand", "_target")

    wanted = leads.select("Brand", "id", "stored_at").join(moves, "Brand")
    first = wanted.groupBy("_target", "id").agg(F.min(F.struct("stored_at", "Brand")).alias("_first"))
    taken = leads.select(F.col("Brand").alias("_target"), "id")
    moving = first.join(taken, ["_target", "id"], "left_anti").select(F.col("_first.Brand").alias("Brand"), "id", "_target")

    moved = F.col("_target").isNotNull()
    doc = F.to_json(with_property(F.parse_json("doc"), "Brand", text_value(F.col("_target"))))
    rest = [c for c in leads.columns if c not in ("Brand", "Models", "doc")]
    return leads.join(moving, ["Brand", "id"], "left").select(
        F.coalesce("_target", "Brand").alias("Brand"), *rest, F.col("Brand").alias("old_brand"), F.when(moved, doc).otherwise(F.col("doc")).alias("doc")
    )


def merge_documents(leads: DataFrame) -> DataFrame:
    """One current document for each brand: (Brand, documents, Models).

    ``documents`` counts the brand's stored documents. Each model and each of its
    derivatives comes once, sorted by name, nulls first. A derivative has the
    vehicle info of its latest entry that has any: of the document stored last,
    then with the largest id, then the last one in it."""
    models = leads.select("Brand", "stored_at", "id", F.posexplode("Models").alias("_m", "_model"))
    entries = models.select(
        "Brand", "stored_at", "id", "_m", "_model.Model", F.posexplode_outer("_model.Derivatives").alias("_d", "_entry")
    )
    info, order = F.col("_entry.VehicleInfo"), F.struct("stored_at", "id", "_m", "_d")
    latest = entries.groupBy("Brand", "Model", F.col("_d").isNotNull().alias("_any"), "_entry.Derivative").agg(
        F.max_by(info, F.when(info.isNotNull(), order)).alias("VehicleInfo")
    )
    named = lambda condition, *columns: F.array_sort(F.collect_list(F.when(condition, F.struct(*columns))))
    merged = latest.groupBy("Brand", "Model").agg(named(F.col("_any"), "Derivative", "VehicleInfo").alias("Derivatives"))
    merged = merged.groupBy("Brand").agg(named(F.lit(True), "Model", "Derivatives").alias("Models"))
    counts = leads.groupBy("Brand").agg(F.count(F.lit(1)).alias("documents"))
    none = F.array().cast(leads.schema["Models"].dataType)
    return null_safe_join(counts, merged, ["Brand"], "left").select("Brand", "documents", F.coalesce("Models", none).alias("Models"))

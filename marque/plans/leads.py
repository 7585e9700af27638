"""Queries over the stored lead collection.

The collection has one row per stored brand document: (id, Brand,
request_id, pos, stored_at, Models, doc). ``Models`` is the typed reading of
the document; ``doc`` is the document as JSON text. Only ``doc`` tells an
explicit JSON null from an absent property, so the queries that depend on
that read ``doc`` as VARIANT.

Brand is the table's partition column, so the brand filters below prune
partitions when the collection is stored partitioned by Brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marque.functions.dates import ISO_DATE_SHAPE
from marque.functions.json import canonical_without
from marque.plans.documents import flatten_documents


def flatten_leads(leads: DataFrame) -> DataFrame:
    """One row per derivative entry of each stored document (typed Models)."""
    return flatten_documents(leads.select("Brand", "id", "Models"), keep=["id"])


def _entries(v, path: str):
    return F.try_variant_get(v, path, "array<variant>")


def _is_object(v):
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def flatten_lead_docs(leads: DataFrame) -> DataFrame:
    """The typed derivative entries (as :func:`flatten_leads`), each with its
    own entry read from ``doc`` at the same positions.

    Adds ``_disc``: the entry's Discontinued property as VARIANT from
    ``doc`` (SQL null when absent, a variant null for an explicit JSON
    null). The typed and the JSON entries are paired by position in one
    pass, without a join.
    """
    parsed = leads.select(
        "Brand", "id", "Models", _entries(F.try_parse_json("doc"), "$.Models").alias("_dm")
    )
    models = parsed.select(
        "Brand", "id", "_dm", F.posexplode("Models").alias("model_pos", "_m")
    ).withColumn("_dmodel", F.get(F.col("_dm"), F.col("model_pos")))
    derivs = models.select(
        "Brand",
        "id",
        F.col("model_pos").cast("int").alias("model_pos"),
        F.col("_m.Model").alias("Model"),
        _entries(F.col("_dmodel"), "$.Derivatives").alias("_dd"),
        F.posexplode("_m.Derivatives").alias("derivative_pos", "_d"),
    )
    doc_entry = F.get(F.col("_dd"), F.col("derivative_pos"))
    return derivs.select(
        "Brand",
        "id",
        "model_pos",
        F.col("derivative_pos").cast("int").alias("derivative_pos"),
        "Model",
        F.col("_d.Derivative").alias("Derivative"),
        F.try_variant_get(doc_entry, "$.VehicleInfo.Discontinued", "variant").alias("_disc"),
    )


def _explicit_null(v):
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def leads_by_brand(leads: DataFrame, brand: str) -> DataFrame:
    """Whole documents of one brand, exact match."""
    return leads.where(F.col("Brand") == F.lit(brand)).select("Brand", "id", "doc")


def leads_by_brand_list(leads: DataFrame, known: DataFrame) -> DataFrame:
    """Whole documents whose brand is on the luxury list.

    The list is joined as data (a left-semi join), so quotes, commas and an
    empty list need no special handling; the list side is a distinct brand
    set, broadcast by Spark when small.
    """
    listed = known.where(F.col("luxury")).select(F.col("brand").alias("Brand")).distinct()
    return leads.join(listed, "Brand", "left_semi").select("Brand", "id", "doc")


def introduced_after(leads: DataFrame, cutoff: str) -> DataFrame:
    """Derivative entries whose Introduced text is greater than ``cutoff``."""
    rows = leads.select("Brand", "Models")
    flat = flatten_documents(rows)
    return flat.where(F.col("Introduced") > F.lit(cutoff)).select(
        "Brand", "Model", "Derivative", "Introduced"
    )


def currently_available(leads: DataFrame) -> DataFrame:
    """Derivative entries whose Discontinued is an explicit JSON null."""
    flat = flatten_lead_docs(leads)
    return flat.where(_explicit_null(F.col("_disc"))).select("Brand", "Model", "Derivative")


def derivatives_by_model(leads: DataFrame, model: str) -> DataFrame:
    """Derivative entries of one model name, across every brand."""
    flat = flatten_documents(leads.select("Brand", "Models"))
    return flat.where(F.col("Model") == F.lit(model)).select("Brand", "Model", "Derivative")


def lead_count_by_brand(leads: DataFrame) -> DataFrame:
    """Stored documents per brand."""
    return leads.groupBy("Brand").agg(F.count(F.lit(1)).alias("LeadCount"))


def lead_brand_share(leads: DataFrame) -> DataFrame:
    """Each brand's share of all stored documents (one row per brand)."""
    counts = lead_count_by_brand(leads)
    total = leads.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("LeadCount") / total)


def leads_top_models(leads: DataFrame, top: int = 3) -> DataFrame:
    """Per brand, the model names in the most documents, ties kept."""
    names = leads.select(
        "Brand", "id", F.explode(F.transform("Models", lambda m: m["Model"])).alias("Model")
    ).where(F.col("Model").isNotNull())
    per_doc = names.distinct()
    counts = per_doc.groupBy("Brand", "Model").agg(F.count(F.lit(1)).alias("documents"))
    ranked = counts.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("Brand").orderBy(F.col("documents").desc())).cast("int"),
    )
    return ranked.where(F.col("rank") <= top)


def lead_derivative_counts(leads: DataFrame) -> DataFrame:
    """Per (Brand, Model): documents mentioning it, derivative entries, and
    entries still available."""
    flat = flatten_lead_docs(leads)
    return flat.groupBy("Brand", "Model").agg(
        F.count_distinct("id").alias("documents"),
        F.count(F.lit(1)).alias("derivatives"),
        F.count_if(_explicit_null(F.col("_disc"))).cast("bigint").alias("available"),
    )


def leads_catalog_match(leads: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct lead (Brand, Model, Derivative) with their row counts and
    whether the cleaned catalog knows the exact path."""
    keys = ["Brand", "Model", "Derivative"]
    flat = flatten_documents(leads.select("Brand", "Models"))
    counts = flat.groupBy(*keys).agg(F.count(F.lit(1)).alias("lead_rows"))
    known = (
        clean.select(*keys)
        .where(F.col("Brand").isNotNull() & F.col("Model").isNotNull() & F.col("Derivative").isNotNull())
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    # plain equality: a triple with a null part never matches
    cond = [counts[k] == known[k] for k in keys]
    joined = counts.join(known, cond, "left")
    return joined.select(
        *[counts[k] for k in keys],
        "lead_rows",
        F.coalesce(known["in_catalog"], F.lit(False)).alias("in_catalog"),
    )


ISSUES = (
    "no_models",
    "no_derivatives",
    "no_vehicle_info",
    "no_introduced",
    "bad_introduced",
    "discontinued_absent",
)


def lead_document_issues(leads: DataFrame) -> DataFrame:
    """Structural gaps of each stored document, with how often each occurs."""
    parsed = leads.select("Brand", "id", F.try_parse_json("doc").alias("_doc"))
    models = _entries(F.col("_doc"), "$.Models")
    doc_level = parsed.where(F.coalesce(F.size(models), F.lit(0)) == 0).select(
        "Brand", "id", F.lit("no_models").alias("issue")
    )
    model_rows = parsed.select("Brand", "id", F.explode(models).alias("_m"))
    derivs = _entries(F.col("_m"), "$.Derivatives")
    model_level = model_rows.where(F.coalesce(F.size(derivs), F.lit(0)) == 0).select(
        "Brand", "id", F.lit("no_derivatives").alias("issue")
    )
    entries = model_rows.select("Brand", "id", F.explode(derivs).alias("_d")).select(
        "Brand", "id", F.try_variant_get("_d", "$.VehicleInfo", "variant").alias("_vi")
    )
    vi_ok = _is_object(F.col("_vi"))
    intro = F.try_variant_get("_vi", "$.Introduced", "variant")
    intro_kind = F.schema_of_variant(intro)
    intro_text = F.try_variant_get(intro, "$", "string")
    bad_date = ~F.coalesce(
        intro_text.rlike(ISO_DATE_SHAPE) & F.try_to_date(intro_text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
    disc = F.try_variant_get("_vi", "$.Discontinued", "variant")
    entry_issues = entries.select(
        "Brand",
        "id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(~vi_ok, F.lit("no_vehicle_info")),
                    F.when(vi_ok & (intro.isNull() | _explicit_null(intro)), F.lit("no_introduced")),
                    F.when(vi_ok & (intro_kind == "STRING") & bad_date, F.lit("bad_introduced")),
                    F.when(vi_ok & disc.isNull(), F.lit("discontinued_absent")),
                )
            )
        ).alias("issue"),
    )
    issues = doc_level.unionByName(model_level).unionByName(entry_issues)
    return issues.groupBy("Brand", "id", "issue").agg(
        F.count(F.lit(1)).cast("int").alias("occurrences")
    )


def duplicate_leads(leads: DataFrame) -> DataFrame:
    """Documents stored more than once under different ids.

    Copies are grouped by Brand and a SHA-256 of the document's canonical
    JSON without its top-level id (sorted keys, normalized numbers), so the
    shuffle carries a fixed-size key instead of the document.
    """
    keyed = leads.select(
        "Brand",
        "id",
        "stored_at",
        F.sha2(canonical_without(F.try_parse_json("doc"), "id"), 256).alias("_h"),
    )
    groups = (
        keyed.groupBy("Brand", "_h")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("stored_at", "id")).alias("_first"),
        )
        .where(F.col("copies") > 1)
    )
    return keyed.join(groups, ["Brand", "_h"]).select(
        "Brand", "id", F.col("_first.id").alias("first_id"), "copies"
    )


REPORT_COLUMNS = ["query", "Brand", "id", "Model", "Derivative", "Introduced", "LeadCount"]


def lead_report(
    leads: DataFrame, known: DataFrame, brand: str, cutoff: str, model: str
) -> DataFrame:
    """The six standard lead queries as one tagged union."""

    def shape(df: DataFrame, tag: str) -> DataFrame:
        cols = []
        for c in REPORT_COLUMNS[1:]:
            kind = "bigint" if c == "LeadCount" else "string"
            cols.append(F.col(c).cast(kind) if c in df.columns else F.lit(None).cast(kind).alias(c))
        return df.select(F.lit(tag).alias("query"), *cols)

    parts = [
        shape(leads_by_brand(leads, brand), "by_brand"),
        shape(introduced_after(leads, cutoff), "introduced_after"),
        shape(currently_available(leads), "available"),
        shape(derivatives_by_model(leads, model), "by_model"),
        shape(lead_count_by_brand(leads), "count_by_brand"),
        shape(leads_by_brand_list(leads, known), "luxury"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingestion_lag(leads: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per source and UTC hour of receipt, the seconds until documents were stored.

    A request received several times counts from its first receipt. The 95th
    percentile is the smallest delay that at least 95% do not exceed.
    """
    first = receipts.groupBy("request_id").agg(F.min(F.struct("received_at", "source")).alias("_first"))
    received = F.col("_first.received_at")
    delays = leads.select("request_id", "stored_at").join(first, "request_id").select(
        F.col("_first.source").alias("source"),
        F.timestamp_seconds(F.floor(F.unix_seconds(received) / 3600) * 3600).alias("hour_start"),
        ((F.unix_micros("stored_at") - F.unix_micros(received)) / 1e6).alias("_delay"),
    )
    return delays.groupBy("source", "hour_start").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("_delay").alias("avg_delay_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _delay)").alias("p95_delay_s"),
        F.max("_delay").alias("max_delay_s"),
    )

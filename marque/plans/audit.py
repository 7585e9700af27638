"""Audits of the catalog exports and of the cleaning.

These report what the cleaning finds and changes (footer totals, swapped
rows, filled brands, unparsable dates, duplicates), per export file where
that helps judge an export's quality.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marque.functions import text as T
from marque.functions.dates import parse_iso_date
from marque.operators.joins import null_safe_join
from marque.operators.ordered import IdLayout
from marque.plans import cleaning as C


def footer_rows_total(raw: DataFrame) -> DataFrame:
    """Sum of all stated footer row counts; 0.0 without any."""
    return raw.agg(
        F.coalesce(F.sum(T.rows_affected(F.col("Brand"))), F.lit(0.0)).alias("total")
    )


def footer_completion_times(raw: DataFrame) -> DataFrame:
    """Distinct completion times with the first row that states each."""
    return (
        raw.select("row_id", T.completion_time(F.col("Brand")).alias("completion_time"))
        .where(F.col("completion_time").isNotNull())
        .groupBy("completion_time")
        .agg(F.min("row_id").alias("first_row_id"))
    )


def footer_count_check(raw: DataFrame) -> DataFrame:
    """Per export file, the stated row count against the data rows it holds."""
    stated = T.rows_affected(F.col("Brand"))
    per_file = raw.groupBy("export_file").agg(
        F.sum(stated).alias("_stated"),
        F.count_if(~T.is_footer(F.col("Brand"))).cast("bigint").alias("data_rows"),
    )
    return per_file.select(
        "export_file",
        F.col("_stated").cast("bigint").alias("stated_rows"),
        "data_rows",
        (F.col("_stated").cast("bigint") == F.col("data_rows")).alias("matches"),
    )


SWAP_KINDS = ["both", "model", "derivative", "none"]


def swap_audit(raw: DataFrame, known: C.KnownBrands) -> DataFrame:
    """Rows whose brand sat in Model, Derivative, both, or neither."""
    flagged = C.swap_flags(C.prepare_rows(raw), known)
    kind = (
        F.when(F.col("_m") & F.col("_d"), F.lit("both"))
        .when(F.col("_m"), F.lit("model"))
        .when(F.col("_d"), F.lit("derivative"))
        .otherwise(F.lit("none"))
    )
    counts = flagged.agg(
        *[F.count_if(kind == k).cast("bigint").alias(k) for k in SWAP_KINDS]
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("rows")) for k in SWAP_KINDS])
        ).alias("_k")
    ).select("_k.*")


def brand_fill_audit(raw: DataFrame, known: C.KnownBrands, layout: IdLayout | None = None) -> DataFrame:
    """Each row whose brand was missing, with the brand it got and from where."""
    fixed = C.fix_swapped_fields(C.prepare_rows(raw), known)
    filled = C.fill_brand(fixed, layout, direction_col="direction")
    return filled.where(F.col("direction") != "kept").select(
        "row_id", "export_file", F.col("Brand").alias("filled_brand"), "direction"
    )


def date_quarantine(raw: DataFrame) -> DataFrame:
    """Raw date values that the cleaning turns into null dates."""
    rows = C.prepare_rows(raw)
    checks = [
        ("Introduced", parse_iso_date(T.clean_introduced(F.col("Introduced")))),
        ("Discontinued", parse_iso_date(T.clean_discontinued(F.col("Discontinued")))),
    ]
    # prepare_rows has nulled missing values, so a non-null raw value is one
    # that was present in the export
    stacked = rows.select(
        "row_id",
        "export_file",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(name).alias("raw_value"),
                        parsed.isNull().alias("_bad"),
                    )
                    for name, parsed in checks
                ]
            )
        ).alias("_q"),
    )
    return stacked.where(F.col("_q.raw_value").isNotNull() & F.col("_q._bad")).select(
        "row_id", "export_file", "_q.column_name", "_q.raw_value"
    )


def catalog_quality_report(
    raw: DataFrame, known: C.KnownBrands, layout: IdLayout | None = None
) -> DataFrame:
    """Per export file: footers, missing brands, swaps, bad dates, duplicates."""
    footer = T.is_footer(F.col("Brand"))
    nulled = C.null_missing_values(raw).withColumn("_footer", footer)
    flagged = C.swap_flags(nulled, known)
    fixed_brand = (
        F.when(F.col("_d"), F.col("Derivative"))
        .when(F.col("_m"), F.col("Model"))
        .otherwise(F.col("Brand"))
    )
    body = ~F.col("_footer")
    bad_intro = F.col("Introduced").isNotNull() & parse_iso_date(
        T.clean_introduced(F.col("Introduced"))
    ).isNull()
    bad_disc = F.col("Discontinued").isNotNull() & parse_iso_date(
        T.clean_discontinued(F.col("Discontinued"))
    ).isNull()
    per_file = flagged.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_footer")).cast("bigint").alias("footer_rows"),
        F.count_if(body & fixed_brand.isNull()).cast("bigint").alias("missing_brand"),
        F.count_if(body & (F.col("_m") | F.col("_d"))).cast("bigint").alias("swapped_rows"),
        F.count_if(body & bad_intro).cast("bigint").alias("bad_introduced"),
        F.count_if(body & bad_disc).cast("bigint").alias("bad_discontinued"),
    )
    # one row for each export file. With its number in place of its name the
    # first of equal rows is found by hashing; a text would have all rows sorted
    exports = raw.select("export_file").distinct().select(
        "export_file", F.row_number().over(Window.orderBy("export_file")).alias("_export")
    )
    # the first row of equal ones stays; all other data rows of a file are duplicates
    kept = (
        null_safe_join(C.repaired_rows(raw, known, layout), F.broadcast(exports), ["export_file"])
        .groupBy(*C.CLEAN_COLUMNS)
        .agg(F.min_by("_export", "row_id").alias("_export"))
        .groupBy("_export")
        .agg(F.count(F.lit(1)).alias("_kept"))
        .join(exports, "_export")
        .drop("_export")
    )
    removed = F.col("total_rows") - F.col("footer_rows") - F.coalesce("_kept", F.lit(0))
    return null_safe_join(per_file, kept, ["export_file"], "left").select(
        "export_file",
        "total_rows",
        "footer_rows",
        "missing_brand",
        "swapped_rows",
        "bad_introduced",
        "bad_discontinued",
        removed.cast("bigint").alias("duplicate_rows"),
    )


def casefold_udf():
    """Full Unicode case folding (``str.casefold``) with Unicode edge trim.

    Spark has lower and upper case but no case folding ('ß' folds to 'ss').
    Callers apply it to distinct spellings only, never per row. The UDF is
    built in a function so that it ships to the workers by value.
    """

    @pandas_udf(StringType())
    def casefold(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else v.strip().casefold())

    return casefold


def brand_name_variants(raw: DataFrame, known: C.KnownBrands) -> DataFrame:
    """Brand spellings that differ only by case or edge white space."""
    fixed = C.fix_swapped_fields(C.prepare_rows(raw), known)
    spellings = (
        fixed.where(F.col("Brand").isNotNull())
        .groupBy("Brand")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", casefold_udf()(F.col("Brand")))
    )
    variants = (
        spellings.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
        .drop("_spellings")
    )
    return spellings.join(variants, "normalized").select("normalized", "Brand", "rows")


def unknown_brands(clean: DataFrame, known_table: DataFrame) -> DataFrame:
    """Cleaned brands missing from the known-brand list, with row counts and
    whether a case or space variant of them is known."""
    known = known_table.select(F.col("brand").alias("Brand")).where("Brand IS NOT NULL").distinct()
    counts = (
        clean.where(F.col("Brand").isNotNull())
        .groupBy("Brand")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    unknown = counts.join(known, "Brand", "left_anti")
    casefold = casefold_udf()
    folded_known = known.select(casefold(F.col("Brand")).alias("_folded")).distinct()
    flagged = unknown.withColumn("_folded", casefold(F.col("Brand"))).join(
        folded_known.withColumn("known_variant", F.lit(True)), "_folded", "left"
    )
    return flagged.select(
        "Brand", "rows", F.coalesce(F.col("known_variant"), F.lit(False)).alias("known_variant")
    )


def known_brand_coverage(clean: DataFrame, leads: DataFrame, known_table: DataFrame) -> DataFrame:
    """Per known brand: cleaned catalog rows and stored lead documents with
    exactly that spelling, to find list entries that no data uses.

    Both sides are reduced to one row per brand before the joins, so the
    joins are between small per-brand tables.
    """
    known = known_table.groupBy("brand").agg(F.max("luxury").alias("luxury"))
    catalog = clean.groupBy(F.col("Brand").alias("brand")).agg(F.count(F.lit(1)).alias("catalog_rows"))
    stored = leads.groupBy(F.col("Brand").alias("brand")).agg(F.count(F.lit(1)).alias("lead_documents"))
    return (
        known.join(catalog, "brand", "left")
        .join(stored, "brand", "left")
        .select(
            "brand",
            "luxury",
            F.coalesce("catalog_rows", F.lit(0)).alias("catalog_rows"),
            F.coalesce("lead_documents", F.lit(0)).alias("lead_documents"),
        )
    )

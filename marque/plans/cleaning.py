"""Cleaning of dirty catalog exports into one typed catalog.

The job runs these steps in order over rows keyed by ``row_id`` (their
position in the concatenated exports):

1. missing-value tokens become null;
2. footer rows (``(N rows affected)``, ``Completion time: ...``) are dropped;
3. a brand exported in the Model or Derivative column is swapped back;
4. missing brands are filled from the nearest earlier row, leading gaps from
   the nearest later row;
5. bracketed option packages move out of Derivative into Package;
6. launch and end dates are reduced to one date text each;
7. rows equal in every cleaned column keep only their first occurrence;
8. date texts become dates.

Every step is a DataFrame transform, so each can be run and tested alone.
Imputing brand and model from the derivative name would come after step 4,
but by then no brand is missing, so the job skips that join; it is available
on its own as :func:`impute_brand_model`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.functions import text as T
from marque.functions.dates import parse_iso_date
from marque.operators.ordered import IdLayout, fill_nulls_in_order, plan_layout

CATALOG_TEXT = ["Brand", "Model", "Derivative", "Introduced", "Discontinued"]
CLEAN_COLUMNS = CATALOG_TEXT + ["Package"]


@dataclass(frozen=True)
class KnownBrands:
    """The job parameter ``known_brands``: exact brand spellings, given as a
    short list or as a table, which is joined."""

    values: tuple[str, ...] | None = None
    table: DataFrame | None = None

    @staticmethod
    def from_table(known: DataFrame, column: str = "brand") -> "KnownBrands":
        distinct = known.select(F.col(column).alias("_known")).where("_known IS NOT NULL").distinct()
        return KnownBrands(table=distinct)

    @staticmethod
    def of(values: list[str]) -> "KnownBrands":
        return KnownBrands(values=tuple(v for v in values if v is not None))

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``: whether ``column`` is exactly a known brand."""
        if self.values is not None:
            test = F.col(column).isin(list(self.values)) if self.values else F.lit(False)
            return df.withColumn(flag_col, F.coalesce(test, F.lit(False)))
        marks = self.table.select(F.col("_known").alias(f"_k_{flag_col}"))
        joined = df.join(marks, df[column] == marks[f"_k_{flag_col}"], "left")
        return joined.withColumn(flag_col, F.col(f"_k_{flag_col}").isNotNull()).drop(
            f"_k_{flag_col}"
        )


def null_missing_values(raw: DataFrame, columns: list[str] = CATALOG_TEXT) -> DataFrame:
    """Turn missing-value tokens in the catalog text columns into null."""
    return raw.withColumns({c: T.null_if_missing(F.col(c)) for c in columns})


def footer_markers(raw: DataFrame) -> DataFrame:
    """Stated row count and completion time of each footer row."""
    brand = F.col("Brand")
    return (
        raw.select(
            "row_id",
            "export_file",
            T.rows_affected(brand).alias("rows_affected"),
            T.completion_time(brand).alias("completion_time"),
        )
        .where(F.col("rows_affected").isNotNull() | F.col("completion_time").isNotNull())
    )


def drop_footer_rows(raw: DataFrame) -> DataFrame:
    """Drop footer rows wherever they are; keep every other row unchanged."""
    return raw.where(~T.is_footer(F.col("Brand")))


def swap_flags(df: DataFrame, known: KnownBrands) -> DataFrame:
    """Add ``_m`` / ``_d``: Model / Derivative is exactly a known brand."""
    return known.flag(known.flag(df, "Model", "_m"), "Derivative", "_d")


def fix_swapped_fields(df: DataFrame, known: KnownBrands) -> DataFrame:
    """Swap a brand found in Model or Derivative back into Brand.

    Both tests read the original row, so a row where both hold turns
    (B, M, D) into (D, B, M). A row swaps even when its Brand is known.
    """
    flagged = swap_flags(df, known)
    m, d = F.col("_m"), F.col("_d")
    b, mo, de = F.col("Brand"), F.col("Model"), F.col("Derivative")
    return flagged.withColumns(
        {
            "Brand": F.when(d, de).when(m, mo).otherwise(b),
            "Model": F.when(m, b).otherwise(mo),
            "Derivative": F.when(d & m, mo).when(d, b).otherwise(de),
        }
    ).drop("_m", "_d")


def fill_brand(
    df: DataFrame, layout: IdLayout | None = None, direction_col: str | None = None
) -> DataFrame:
    """Fill missing brands in row_id order across files: forward first, then
    leading gaps backward."""
    layout = layout or plan_layout(df, "row_id")
    return fill_nulls_in_order(df, "Brand", "row_id", layout, direction_col)


def split_packages(df: DataFrame) -> DataFrame:
    """Close an unclosed bracket, take the first package, strip all packages."""
    closed = T.close_bracket(F.col("Derivative"))
    return df.withColumns(
        {"Package": T.package_of(closed), "Derivative": T.strip_packages(closed)}
    )


def impute_brand_model(df: DataFrame) -> DataFrame:
    """Fill rows missing both Brand and Model from the first complete row
    (smallest row_id) with the same Derivative; the donor may come later.

    The donors are reduced to one row per Derivative by an aggregate (partial
    aggregation before the shuffle keeps a hot name cheap) and joined back.
    """
    complete = F.col("Brand").isNotNull() & F.col("Model").isNotNull()
    donors = (
        df.where(complete & F.col("Derivative").isNotNull())
        .groupBy("Derivative")
        .agg(F.min_by(F.struct("Brand", "Model"), F.col("row_id")).alias("_donor"))
    )
    needs = F.col("Brand").isNull() & F.col("Model").isNull()
    joined = df.join(donors, "Derivative", "left")
    return joined.withColumns(
        {
            "Brand": F.when(needs, F.col("_donor.Brand")).otherwise(F.col("Brand")),
            "Model": F.when(needs, F.col("_donor.Model")).otherwise(F.col("Model")),
        }
    ).drop("_donor")


def clean_date_texts(df: DataFrame) -> DataFrame:
    """Reduce Introduced and Discontinued to one date text each."""
    return df.withColumns(
        {
            "Introduced": T.clean_introduced(F.col("Introduced")),
            "Discontinued": T.clean_discontinued(F.col("Discontinued")),
        }
    )


def drop_duplicate_rows(df: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Keep the row with the smallest row_id of each group of equal rows.

    Grouping treats null as equal to null. ``min`` combines before the
    shuffle, so a group holding a large share of the rows costs one row per
    task in the exchange.
    """
    return df.groupBy(*columns).agg(F.min("row_id").alias("row_id")).select("row_id", *columns)


def duplicate_row_count(df: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Rows that belong to a group of two or more equal rows (a pair counts 2)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_rows")
    )


def missing_value_check(df: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Null count per column, and whether any column has a null."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns]
    )
    any_missing = F.greatest(*[F.col(c) for c in columns]) > 0
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("missing"),
                        any_missing.alias("any_missing"),
                    )
                    for c in columns
                ]
            )
        ).alias("_c")
    ).select("_c.*")


def parse_dates(df: DataFrame) -> DataFrame:
    """Date texts to dates; invalid or out-of-range text becomes null."""
    return df.withColumns(
        {
            "Introduced": parse_iso_date(F.col("Introduced")),
            "Discontinued": parse_iso_date(F.col("Discontinued")),
        }
    )


def prepare_rows(raw: DataFrame) -> DataFrame:
    """Footers dropped and missing values nulled: the input of the repairs."""
    return null_missing_values(drop_footer_rows(raw))


def repaired_rows(
    raw: DataFrame, known: KnownBrands, layout: IdLayout | None = None
) -> DataFrame:
    """Steps 1 to 6: one row per non-footer row, dates still as text."""
    fixed = fix_swapped_fields(prepare_rows(raw), known)
    return clean_date_texts(split_packages(fill_brand(fixed, layout)))


def clean_catalog(
    raw: DataFrame, known: KnownBrands, layout: IdLayout | None = None
) -> DataFrame:
    """The whole cleaning job: (row_id, Brand, Model, Derivative, Introduced,
    Discontinued, Package), with typed dates, one row per surviving row."""
    rows = repaired_rows(raw, known, layout).select("row_id", *CLEAN_COLUMNS)
    return parse_dates(drop_duplicate_rows(rows))

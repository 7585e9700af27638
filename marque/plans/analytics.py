"""Reports over the cleaned catalog: ranges, launches, lifespans, packages,
shared names, and their estimates with bounded memory.

All are aggregates. Distinct counts over (Model, Derivative) count a null
Model as a value by counting structs, which are never null themselves.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.plans.modeling import model_input


def _pair(*cols: str):
    return F.struct(*[F.col(c) for c in cols])


def models_per_brand(clean: DataFrame) -> DataFrame:
    """Per brand: rows, distinct models, distinct (Model, Derivative) pairs."""
    return clean.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Model").alias("models"),
        F.count_distinct(
            F.when(F.col("Derivative").isNotNull(), _pair("Model", "Derivative"))
        ).alias("derivatives"),
    )


def approx_distinct_derivatives_by_brand(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per brand, a HyperLogLog++ estimate of distinct (Model, Derivative)
    pairs: fixed memory per brand, mergeable across partitions."""
    return clean.groupBy("Brand").agg(
        F.approx_count_distinct(
            F.when(F.col("Derivative").isNotNull(), _pair("Model", "Derivative")), rsd
        )
        .cast("double")
        .alias("derivatives_est")
    )


def introductions_by_year(clean: DataFrame) -> DataFrame:
    """Per brand and launch year: rows and distinct (Model, Derivative)."""
    return (
        clean.where(F.col("Introduced").isNotNull())
        .groupBy("Brand", F.year("Introduced").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(_pair("Model", "Derivative")).alias("derivatives"),
        )
    )


def derivative_lifespan(clean: DataFrame) -> DataFrame:
    """Per path: first launch, last end date and the days between them."""
    spans = clean.groupBy("Brand", "Model", "Derivative").agg(
        F.min("Introduced").alias("first_introduced"),
        F.max("Discontinued").alias("last_discontinued"),
    )
    return spans.withColumn(
        "lifespan_days", F.datediff("last_discontinued", "first_introduced").cast("int")
    )


def approx_lifespan_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per brand: exact row count and estimated median and 90th-percentile
    lifespan in days, from a fixed-size quantile summary per brand."""
    days = clean.where(
        F.col("Introduced").isNotNull() & F.col("Discontinued").isNotNull()
    ).select("Brand", F.datediff("Discontinued", "Introduced").alias("_days"))
    return days.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_days", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "Brand",
        "n",
        F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"),
    )


def active_derivatives_on_date(clean: DataFrame, on: datetime.date) -> DataFrame:
    """Distinct paths with a row on sale on ``on``."""
    day = F.lit(on)
    active = (F.col("Introduced") <= day) & (
        F.col("Discontinued").isNull() | (F.col("Discontinued") > day)
    )
    # an aggregate works each date out once per row; a filter on rows would
    # take the date texts apart again wherever it names a date
    paths = clean.groupBy("Brand", "Model", "Derivative").agg(F.bool_or(active).alias("_active"))
    return paths.where("_active").drop("_active")


def shared_derivative_names(clean: DataFrame) -> DataFrame:
    """Derivative names used under two or more (Brand, Model) pairs."""
    return (
        clean.where(F.col("Derivative").isNotNull())
        .groupBy("Derivative")
        .agg(
            F.count_distinct(_pair("Brand", "Model")).alias("paths"),
            F.count_distinct("Brand").alias("brands"),
        )
        .where(F.col("paths") >= 2)
    )


def package_counts(clean: DataFrame) -> DataFrame:
    """Rows per (Brand, Package) over rows with a package."""
    return (
        clean.where(F.col("Package").isNotNull())
        .groupBy("Brand", "Package")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def frequent_derivative_names(clean: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Derivative names holding at least ``min_share`` of the named rows.

    Counts are exact: a partial count per name before the shuffle, and the
    total as a scalar subquery, so no row and no group reaches the driver.
    """
    named = clean.where(F.col("Derivative").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("Derivative").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("Derivative", (F.col("_n") / total).alias("share_est")).where(
        F.col("share_est") >= min_share
    )


def name_join_fanout(clean: DataFrame) -> DataFrame:
    """Per derivative name, the vehicle_info rows of the name-only and the
    path joins, counted without building the fan-out.

    In name mode a name X gets (distinct date triples of X) times (derivative
    rows of X), and the derivative rows of X are the sum, over the distinct
    models m carrying X, of the models named m. Null counts as a value.
    """
    cars = model_input(clean)
    models_named = cars.groupBy("Model").agg(F.count_distinct(_pair("Brand")).alias("_brands"))
    pairs = cars.select("Model", "Derivative").distinct()
    deriv_rows = (
        pairs.join(models_named, pairs["Model"].eqNullSafe(models_named["Model"]), "left")
        .groupBy("Derivative")
        .agg(F.sum("_brands").alias("_derivs"))
    )
    triples = cars.groupBy("Derivative").agg(
        F.count_distinct(_pair("Introduced", "Discontinued")).alias("_triples"),
        F.count_distinct(_pair("Brand", "Model", "Introduced", "Discontinued")).alias("path_rows"),
    )
    joined = triples.join(
        deriv_rows, triples["Derivative"].eqNullSafe(deriv_rows["Derivative"]), "left"
    )
    return joined.select(
        triples["Derivative"],
        (F.col("_triples") * F.col("_derivs")).cast("bigint").alias("name_rows"),
        F.col("path_rows").cast("bigint"),
    )


def sample_catalog_by_brand(
    clean: DataFrame, fraction: float = 0.01, min_rows: int = 20, seed: int = 7
) -> DataFrame:
    """A reproducible sample stratified by brand.

    Each row draws a uniform number from a hash of its row_id and the seed.
    A brand's rate is ``fraction``, raised to ``min_rows / rows`` for small
    brands, so every brand is expected to show at least ``min_rows`` rows.
    The rates are one row per brand, joined back; the same seed always
    gives the same sample.
    """
    u = (F.abs(F.xxhash64(F.col("row_id"), F.lit(seed))) % 1_000_000) / 1_000_000.0
    sizes = clean.groupBy("Brand").agg(F.count(F.lit(1)).alias("_rows"))
    rates = sizes.select(
        "Brand", F.greatest(F.lit(fraction), F.lit(float(min_rows)) / F.col("_rows")).alias("_rate")
    )
    drawn = clean.withColumn("_u", u)
    joined = drawn.join(rates, drawn["Brand"].eqNullSafe(rates["Brand"]), "left")
    return joined.where(F.col("_u") < F.col("_rate")).select(
        drawn["row_id"], drawn["Brand"], "Model", "Derivative", "Introduced", "Discontinued",
        "Package", F.col("_rate").alias("sample_rate"),
    )


def near_duplicate_derivatives(clean: DataFrame) -> DataFrame:
    """Derivative spellings of one model that differ only in spacing,
    punctuation or case.

    Spellings are blocked by a key made of their lower-cased letters and
    digits; a block with two or more spellings is reported, one row per
    spelling with its row count. Blocking compares each spelling with its
    key only, never all pairs.
    """
    key = F.lower(F.regexp_replace(F.col("Derivative"), r"(?U)[^\p{L}\p{Nd}]", ""))
    spellings = (
        clean.where(F.col("Derivative").isNotNull())
        .groupBy("Brand", "Model", "Derivative")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("match_key", key)
    )
    blocks = (
        spellings.groupBy("Brand", "Model", "match_key")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
        .select(
            F.col("Brand").alias("_b"), F.col("Model").alias("_m"),
            F.col("match_key").alias("_k"), "spellings",
        )
    )
    cond = (
        spellings["Brand"].eqNullSafe(blocks["_b"])
        & spellings["Model"].eqNullSafe(blocks["_m"])
        & (spellings["match_key"] == blocks["_k"])
    )
    return spellings.join(blocks, cond).select(
        "Brand", "Model", "Derivative", "match_key", "rows", "spellings"
    )

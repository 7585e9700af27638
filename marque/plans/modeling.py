"""Normalization of the cleaned catalog into keyed tables.

brands <- models <- derivatives <- vehicle_info, with dense surrogate keys
in first-seen (row_id) order, recomputed on every run.

Two key modes:

* ``name`` attaches derivatives to models by model name alone and dates to
  derivatives by derivative name alone. A name shared by several parents
  fans out to all of them. This matches the established tables.
* ``path`` joins through the full (Brand, Model, Derivative) path, so each
  derivative and date row has exactly one parent.

All joins treat null as equal to null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marque.operators.joins import null_safe_join
from marque.operators.ordered import IdLayout, dense_keys, plan_layout
from marque.session import checkpoint_root

NAME_COLUMNS = ["Brand", "Model", "Derivative"]
TABLES = ["brands", "models", "derivatives", "vehicle_info"]


def model_input(clean: DataFrame) -> DataFrame:
    """The cleaned catalog with empty names treated as missing."""
    return clean.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in NAME_COLUMNS})


def _firsts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``cols`` with the smallest row_id of each (null equals null)."""
    return df.groupBy(*cols).agg(F.min("row_id").alias("first_row_id"))


def dim_brands(cars: DataFrame, layout: IdLayout) -> DataFrame:
    """(BrandID, Brand, first_row_id): one row per distinct brand."""
    return dense_keys(_firsts(cars, ["Brand"]), ["first_row_id"], "BrandID", layout)


def dim_models(cars: DataFrame, brands: DataFrame, layout: IdLayout) -> DataFrame:
    """(ModelID, Model, BrandID, Brand, first_row_id) per distinct pair."""
    pairs = _firsts(cars, ["Brand", "Model"])
    keyed = null_safe_join(pairs, brands.select("Brand", "BrandID"), ["Brand"], "left")
    return dense_keys(keyed, ["first_row_id"], "ModelID", layout)


def dim_derivatives_by_name(cars: DataFrame, models: DataFrame, layout: IdLayout) -> DataFrame:
    """(DerivativeID, Derivative, ModelID, first_row_id): distinct (Model,
    Derivative) pairs matched to every model with that name."""
    pairs = _firsts(cars, ["Model", "Derivative"])
    sizes = models.groupBy("Model").agg(F.count(F.lit(1)).alias("_models"))
    # numbered before the fan-out: a pair takes one key for each of its models
    keyed = dense_keys(
        null_safe_join(pairs, sizes, ["Model"]), ["first_row_id"], "_first_key", layout, F.col("_models")
    )
    place = F.row_number().over(Window.partitionBy("Model").orderBy("ModelID"))
    matched = null_safe_join(keyed, models.select("Model", "ModelID", place.alias("_place")), ["Model"])
    return matched.withColumn("DerivativeID", F.col("_first_key") + F.col("_place") - 1).drop(
        "_models", "_first_key", "_place"
    )


def vehicle_info_by_name(cars: DataFrame, derivatives: DataFrame) -> DataFrame:
    """(DerivativeID, Introduced, Discontinued, first_row_id): distinct date
    triples matched to every derivative row with that name."""
    triples = _firsts(cars, ["Derivative", "Introduced", "Discontinued"])
    return null_safe_join(
        triples, derivatives.select("Derivative", "DerivativeID"), ["Derivative"], "left"
    ).select("DerivativeID", "Introduced", "Discontinued", "first_row_id")


def dim_derivatives_by_path(cars: DataFrame, models: DataFrame, layout: IdLayout) -> DataFrame:
    """(DerivativeID, Derivative, ModelID, Brand, Model, first_row_id) per
    distinct (Brand, Model, Derivative)."""
    triples = _firsts(cars, NAME_COLUMNS)
    keyed = null_safe_join(
        triples, models.select("Brand", "Model", "ModelID"), ["Brand", "Model"], "left"
    )
    return dense_keys(keyed, ["first_row_id"], "DerivativeID", layout)


def vehicle_info_by_path(cars: DataFrame, derivatives: DataFrame) -> DataFrame:
    """(DerivativeID, Introduced, Discontinued, first_row_id) per distinct
    five-column row."""
    rows = _firsts(cars, NAME_COLUMNS + ["Introduced", "Discontinued"])
    return null_safe_join(
        rows,
        derivatives.select("Brand", "Model", "Derivative", "DerivativeID"),
        NAME_COLUMNS,
        "left",
    ).select("DerivativeID", "Introduced", "Discontinued", "first_row_id")


@dataclass
class ModelTables:
    """The four tables of ``cars``, each planned when first asked for.

    Tables that others take keys from are written once as checkpoints, so no
    later table computes them again.
    """

    cars: DataFrame
    layout: IdLayout
    by_path: bool

    @cached_property
    def brands(self) -> DataFrame:
        return dim_brands(self.cars, self.layout).checkpoint()

    @cached_property
    def models(self) -> DataFrame:
        return dim_models(self.cars, self.brands, self.layout).checkpoint()

    @cached_property
    def derivatives(self) -> DataFrame:
        build = dim_derivatives_by_path if self.by_path else dim_derivatives_by_name
        return build(self.cars, self.models, self.layout).checkpoint()

    @cached_property
    def vehicle_info(self) -> DataFrame:
        build = vehicle_info_by_path if self.by_path else vehicle_info_by_name
        return build(self.cars, self.derivatives)


def normalize(clean: DataFrame, keys: str = "name", layout: IdLayout | None = None) -> ModelTables:
    """Build the four tables in the given key mode (``name`` or ``path``)."""
    if keys not in ("name", "path"):
        raise ValueError(f"keys must be 'name' or 'path', not {keys!r}")
    checkpoint_root(clean.sparkSession)
    cars = model_input(clean)
    return ModelTables(cars, layout or plan_layout(cars, "row_id"), keys == "path")


TAGGED_SCHEMA = (
    "table string, id bigint, name string, parent_id bigint, introduced date, discontinued date"
)


def tagged(tables: ModelTables, with_order: bool = False) -> DataFrame:
    """The four tables as one tagged union (table, id, name, parent_id,
    introduced, discontinued)."""
    none_l, none_s, none_d = (F.lit(None).cast(t) for t in ("bigint", "string", "date"))
    extra = [F.col("first_row_id").alias("_order")] if with_order else []
    parts = [
        tables.brands.select(
            F.lit("brands").alias("table"), F.col("BrandID").alias("id"),
            F.col("Brand").alias("name"), none_l.alias("parent_id"),
            none_d.alias("introduced"), none_d.alias("discontinued"), *extra,
        ),
        tables.models.select(
            F.lit("models").alias("table"), F.col("ModelID").alias("id"),
            F.col("Model").alias("name"), F.col("BrandID").alias("parent_id"),
            none_d.alias("introduced"), none_d.alias("discontinued"), *extra,
        ),
        tables.derivatives.select(
            F.lit("derivatives").alias("table"), F.col("DerivativeID").alias("id"),
            F.col("Derivative").alias("name"), F.col("ModelID").alias("parent_id"),
            none_d.alias("introduced"), none_d.alias("discontinued"), *extra,
        ),
        tables.vehicle_info.select(
            F.lit("vehicle_info").alias("table"), none_l.alias("id"),
            none_s.alias("name"), F.col("DerivativeID").alias("parent_id"),
            F.col("Introduced").alias("introduced"),
            F.col("Discontinued").alias("discontinued"), *extra,
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(tables: ModelTables, n: int = 5) -> DataFrame:
    """First ``n`` rows of each table: smallest ids, and for vehicle_info the
    smallest first row_id of the source triple, then DerivativeID.

    Each part is a top-n (``orderBy`` + ``limit``), which Spark runs as a
    per-partition top-n and a small merge.
    """
    rows = tagged(tables, with_order=True)
    parts = []
    for name in ("brands", "models", "derivatives"):
        parts.append(rows.where(F.col("table") == name).orderBy("id").limit(n))
    parts.append(
        rows.where(F.col("table") == "vehicle_info").orderBy("_order", "parent_id").limit(n)
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_order")


def table_shapes(tables: ModelTables) -> dict[str, DataFrame]:
    """The four tables with their published columns."""
    return {
        "brands": tables.brands.select("BrandID", "Brand"),
        "models": tables.models.select("ModelID", "Model", "BrandID"),
        "derivatives": tables.derivatives.select("DerivativeID", "Derivative", "ModelID"),
        "vehicle_info": tables.vehicle_info.select("DerivativeID", "Introduced", "Discontinued"),
    }


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one table to a path not written before (Parquet or CSV)."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> None:
    """Write the four published tables under ``out_dir``, a path not written before."""
    for name, df in tables.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}", fmt)


def _with_new_keys(old: DataFrame, found: DataFrame, path: list[str], key: str, layout: IdLayout) -> DataFrame:
    """``old`` (path, key) and the entries of ``found`` it lacks, numbered after its largest key."""
    new = null_safe_join(found, old.select(path), path, "left_anti")
    last = old.agg(F.coalesce(F.max(key), F.lit(0)).alias("_last"))  # one row
    numbered = dense_keys(new, ["first_row_id"], key, layout).join(F.broadcast(last))
    return old.select(*path, key).unionByName(numbered.select(*path, (F.col("_last") + F.col(key)).alias(key)))


def update_tables(tables: dict[str, DataFrame], clean: DataFrame, layout: IdLayout | None = None) -> dict[str, DataFrame]:
    """Bring the four tables up to date with a newly cleaned catalog.

    ``tables`` are brands, models, derivatives and vehicle_info with their published
    columns, keyed by path. Every key handed out stays. Entries that only the
    catalog has get the keys that follow, in the order of their first row, and
    nothing is removed. Updating again with the same catalog changes nothing.
    """
    checkpoint_root(clean.sparkSession)
    cars = model_input(clean)
    layout = layout or plan_layout(cars, "row_id")
    old_models = null_safe_join(tables["models"], tables["brands"], ["BrandID"])
    old_paths = null_safe_join(tables["derivatives"], old_models, ["ModelID"])
    brands = _with_new_keys(tables["brands"], _firsts(cars, NAME_COLUMNS[:1]), NAME_COLUMNS[:1], "BrandID", layout).checkpoint()
    models = _with_new_keys(old_models, _firsts(cars, NAME_COLUMNS[:2]), NAME_COLUMNS[:2], "ModelID", layout)
    models = null_safe_join(models, brands, ["Brand"]).checkpoint()
    derivatives = _with_new_keys(old_paths, _firsts(cars, NAME_COLUMNS), NAME_COLUMNS, "DerivativeID", layout)
    derivatives = null_safe_join(derivatives, models.select("Brand", "Model", "ModelID"), ["Brand", "Model"]).checkpoint()
    dates = ["DerivativeID", "Introduced", "Discontinued"]
    new_dates = null_safe_join(cars.select(*NAME_COLUMNS, "Introduced", "Discontinued").distinct(), derivatives, NAME_COLUMNS)
    return {
        "brands": brands.select("BrandID", "Brand"),
        "models": models.select("ModelID", "Model", "BrandID"),
        "derivatives": derivatives.select("DerivativeID", "Derivative", "ModelID"),
        "vehicle_info": tables["vehicle_info"].select(dates).unionByName(new_dates.select(dates)).distinct(),
    }


def tagged_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The four published tables as one tagged union, like :func:`tagged`."""
    parts = [
        tables[table].select(F.lit(table).alias("table"), F.col(id).alias("id"), F.col(name).alias("name"), parent)
        for table, id, name, parent in (
            ("brands", "BrandID", "Brand", F.lit(None).cast("bigint").alias("parent_id")),
            ("models", "ModelID", "Model", F.col("BrandID").alias("parent_id")),
            ("derivatives", "DerivativeID", "Derivative", F.col("ModelID").alias("parent_id")),
        )
    ]
    dates = tables["vehicle_info"].select(
        F.lit("vehicle_info").alias("table"), F.col("DerivativeID").alias("parent_id"),
        F.col("Introduced").alias("introduced"), F.col("Discontinued").alias("discontinued"),
    )
    keyed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return keyed.unionByName(dates, allowMissingColumns=True).select("table", "id", "name", "parent_id", "introduced", "discontinued")

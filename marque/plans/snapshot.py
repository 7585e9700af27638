"""Comparing and merging the cleaned catalog with a prior snapshot.

Both work per (Brand, Model, Derivative) key with null equal to null, which
``groupBy`` gives for free; the diff needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["Brand", "Model", "Derivative"]
ATTRS = ["Introduced", "Discontinued", "Package"]
SNAPSHOT_COLUMNS = KEY + ATTRS


def catalog_snapshot_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys added, removed, or whose set of (Introduced, Discontinued,
    Package) differs between the new catalog and the old snapshot."""
    tagged = new.select(*SNAPSHOT_COLUMNS, F.lit(True).alias("_new"), F.lit(False).alias("_old")).unionByName(
        old.select(*SNAPSHOT_COLUMNS, F.lit(False).alias("_new"), F.lit(True).alias("_old"))
    )
    per_value = tagged.groupBy(*SNAPSHOT_COLUMNS).agg(
        F.max("_new").alias("_in_new"), F.max("_old").alias("_in_old")
    )
    per_key = per_value.groupBy(*KEY).agg(
        F.max("_in_new").alias("_any_new"),
        F.max("_in_old").alias("_any_old"),
        F.min(F.col("_in_new") & F.col("_in_old")).alias("_all_both"),
    )
    change = (
        F.when(~F.col("_any_old"), F.lit("added"))
        .when(~F.col("_any_new"), F.lit("removed"))
        .when(~F.col("_all_both"), F.lit("changed"))
    )
    return per_key.select(*KEY, change.alias("change")).where(F.col("change").isNotNull())


def merge_catalog_snapshot(snapshot: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``snapshot`` by key: the source row with the
    largest row_id wins; snapshot rows of other keys are kept unchanged."""
    latest = source.groupBy(*KEY).agg(
        F.max_by(F.struct(*ATTRS), F.col("row_id")).alias("_row")
    )
    incoming = latest.select(*KEY, "_row.*", F.lit("catalog").alias("origin"))
    keys = latest.select(*[F.col(k).alias(f"_k_{k}") for k in KEY])
    cond = None
    for k in KEY:
        term = snapshot[k].eqNullSafe(keys[f"_k_{k}"])
        cond = term if cond is None else cond & term
    kept = snapshot.join(keys, cond, "left_anti").select(
        *SNAPSHOT_COLUMNS, F.lit("snapshot").alias("origin")
    )
    return incoming.select(*SNAPSHOT_COLUMNS, "origin").unionByName(kept)


def catalog_history(rows: DataFrame, markers: DataFrame) -> DataFrame:
    """Which dates each vehicle had from which export on.

    ``rows`` are cleaned rows with their ``export_file``, repeated rows included;
    ``markers`` (row_id, export_file, completion_time) has a row for each raw row.
    Exports come in the order of their completion times, so that one sent again
    later takes its true place; an export without a time takes that of the one
    before it in the file order. A version lasts while successive exports that list the
    vehicle agree on its dates. Returns (*KEY, version, Introduced, Discontinued,
    from_export, until_export).
    """
    exports = markers.groupBy("export_file").agg(F.min("row_id").alias("_start"), F.max("completion_time").alias("_time"))
    # one row for each export file
    time = F.coalesce(F.last("_time", ignorenulls=True).over(Window.orderBy("_start")), F.lit(""))
    exports = exports.withColumn("_time", time).select(
        "export_file", F.row_number().over(Window.orderBy("_time", "_start")).alias("_export")
    )
    stated = rows.groupBy("export_file", *KEY).agg(F.max_by(F.struct("Introduced", "Discontinued"), "row_id").alias("_dates"))
    path = Window.partitionBy(*KEY).orderBy("_export")
    before = F.lag("_dates").over(path)
    versions = stated.join(exports, "export_file").withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_dates"))).where("_new")
    return versions.select(
        *KEY, F.row_number().over(path).alias("version"), "_dates.Introduced", "_dates.Discontinued",
        F.col("export_file").alias("from_export"), F.lead("export_file").over(path).alias("until_export"),
    )

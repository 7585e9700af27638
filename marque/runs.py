"""Jobs that write their results: what a scheduled run of the catalog and
lead jobs does.

Each run reads the tables under ``root``. Its results replace those of the last
run under ``out``, or are added to the lead collection under ``root``, where the lead
queries read them (see :mod:`marque.sources.releases`). Readers never see half a
result, whatever becomes of a run. Each run logs what the job reports and
lets any failure propagate so the run fails.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque import jobs
from marque.operators.ordered import plan_layout
from marque.plans import audit as A
from marque.plans import cleaning as C
from marque.plans import documents as D
from marque.plans import lead_edits as LE
from marque.plans import modeling as M
from marque.plans import requests as R
from marque.plans import snapshot as SN
from marque.session import checkpoint_root
from marque.sources import catalog_csv, lead_store
from marque.sources import export_csv as X
from marque.sources.document_files import read_document_files
from marque.sources.releases import current_parts, read_current, replace
from marque.sources.tables import read_table
from marque.streaming import ingest

log = logging.getLogger("marque")


def write_result(result: DataFrame, out: str) -> None:
    """Let a job's result replace the one under ``out``."""
    replace(result.sparkSession, out, result.write.parquet)


@dataclass(frozen=True)
class CleaningReport:
    """The figures the cleaning job reports."""

    footer_rows_total: float
    completion_times: int
    duplicate_rows: int
    missing_by_column: dict[str, int]

    @property
    def any_missing(self) -> bool:
        return any(v > 0 for v in self.missing_by_column.values())


def run_clean_catalog(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> CleaningReport:
    """Clean the catalog, write it in row_id order, and report its figures.

    Replaces ``out/cleaned`` (Parquet, or CSV with ``fmt="csv"``) and
    ``out/completion_times``. The repaired rows are checkpointed once and feed both
    the figures and the cleaned table.
    """
    checkpoint_root(spark)
    raw = read_table(spark, root, "catalog_rows")
    known = C.KnownBrands.from_table(read_table(spark, root, "known_brands"))
    repaired = (
        C.repaired_rows(raw, known, plan_layout(raw, "row_id"))
        .select("row_id", *C.CLEAN_COLUMNS)
        .checkpoint()
    )
    total = A.footer_rows_total(raw).first()["total"]
    times = A.footer_completion_times(raw)
    write_result(times, posixpath.join(out, "completion_times"))
    n_times = times.count()
    duplicates = C.duplicate_row_count(repaired).first()["duplicate_rows"]
    deduped = C.drop_duplicate_rows(repaired)
    missing = {r["column_name"]: r["missing"] for r in C.missing_value_check(deduped).collect()}

    cleaned = C.parse_dates(deduped).orderBy("row_id")
    write = cleaned.write.parquet if fmt != "csv" else lambda folder: catalog_csv.write_cleaned_csv(cleaned, folder)
    replace(spark, posixpath.join(out, "cleaned"), write)

    report = CleaningReport(total, n_times, duplicates, missing)
    log.info("footer rows total: %s", report.footer_rows_total)
    log.info("completion times: %d, listed in %s", n_times, posixpath.join(out, "completion_times"))
    log.info("duplicate rows: %d", report.duplicate_rows)
    if report.any_missing:
        log.warning("missing values remain: %s", report.missing_by_column)
    return report


def run_clean_exports(spark: SparkSession, root: str, out: str, folder: str | None = None) -> None:
    """Clean raw export CSV files and write the catalog as CSV in record order.

    The files are those in ``folder``, or the lines of the table ``export_lines``.
    Replaces ``out/cleaned``, and ``out/quarantine`` with the records that have too
    many fields."""
    checkpoint_root(spark)
    lines = X.read_export_folder(spark, folder) if folder else read_table(spark, root, "export_lines")
    lines = lines.checkpoint()
    known = C.KnownBrands.from_table(read_table(spark, root, "known_brands"))
    cleaned = jobs.clean_export_lines(lines, known).orderBy("export_file", "line_no")
    replace(spark, posixpath.join(out, "cleaned"), cleaned.write.options(**catalog_csv.CSV_OPTIONS).csv)
    refused = X.scan_raw_csv(lines).where("status != 'ok'").select("export_file", "line_no", "status")
    write_result(refused.join(lines, ["export_file", "line_no"]), posixpath.join(out, "quarantine"))


def run_normalize(spark: SparkSession, root: str, out: str, keys: str = "name", fmt: str = "parquet") -> None:
    """Replace brands, models, derivatives and vehicle_info under ``out``, all four at once."""
    checkpoint_root(spark)
    raw = read_table(spark, root, "catalog_rows")
    layout = plan_layout(raw, "row_id")
    known = C.KnownBrands.from_table(read_table(spark, root, "known_brands"))
    clean = C.clean_catalog(raw, known, layout).checkpoint()
    tables = M.table_shapes(M.normalize(clean, keys=keys, layout=layout))
    replace(spark, out, lambda folder: M.write_tables(tables, folder, fmt))


def run_update_models(spark: SparkSession, root: str, out: str) -> None:
    """Bring the four tables under ``out`` up to date with the newly cleaned
    catalog, every key kept. The first run starts from the table ``catalog_snapshot``."""
    if current_parts(spark, out):
        tables = {name: read_current(spark, out, name) for name in M.TABLES}
    else:
        tables = M.table_shapes(M.normalize(read_table(spark, root, "catalog_snapshot"), keys="path"))
    updated = M.update_tables(tables, jobs.clean_catalog(spark, root))
    replace(spark, out, lambda folder: M.write_tables(updated, folder))


def run_publish_documents(spark: SparkSession, root: str, out: str) -> None:
    """Replace the brand documents under ``out``, one JSON document per line,
    nulls kept as JSON null."""
    documents = jobs.publish_brand_documents(spark, root)
    replace(spark, out, lambda folder: D.write_documents(documents, folder))


def run_date_quarantine(spark: SparkSession, root: str, out: str) -> None:
    """Replace the side table of raw date values that clean to a null date."""
    write_result(jobs.date_parse_quarantine(spark, root), out)


def run_scan_exports(spark: SparkSession, root: str, out: str) -> None:
    """Parse raw export lines and replace the raw catalog table under ``out``."""
    write_result(jobs.scan_raw_csv(spark, root), out)


def run_merge_snapshot(spark: SparkSession, root: str, out: str) -> None:
    """Merge the newly cleaned catalog into the snapshot under ``out``, in one commit.

    The first run starts from ``root``'s catalog_snapshot. Merging the same source
    again changes nothing but the row numbers."""
    snapshot = read_current(spark, out) if current_parts(spark, out) else read_table(spark, root, "catalog_snapshot")
    merged = SN.merge_catalog_snapshot(snapshot, jobs.clean_catalog(spark, root))
    write_result(merged.select(F.monotonically_increasing_id().alias("row_id"), *SN.SNAPSHOT_COLUMNS, "origin"), out)


# ---- the lead collection --------------------------------------------------


def run_ingest(spark: SparkSession, root: str, state: str) -> None:
    """Ingest the lead requests that came since the last run into the lead collection.

    ``state`` keeps the stream's progress, outcomes and counts."""
    ingest.ingest(jobs.request_stream(spark, root), root, ingest.IngestPaths(state))


def run_load_documents(spark: SparkSession, root: str, folder: str) -> None:
    """Add the brand documents of the JSON array files in ``folder`` to the lead
    collection. Documents without a brand or id, and those whose (Brand, id) is stored
    already, are left out."""
    documents = read_document_files(spark, folder).where("Brand != '' and id is not null").dropDuplicates(["Brand", "id"])
    stored = lead_store.read_leads(spark, root).select("Brand", "id")
    lead_store.add_documents(documents.join(stored, ["Brand", "id"], "left_anti"), root)


def run_recover_leads(spark: SparkSession, root: str) -> None:
    """Add the good documents behind failed requests' first bad ones to the lead
    collection. A second run adds nothing."""
    checkpoint_root(spark)
    requests, leads = read_table(spark, root, "lead_requests"), lead_store.read_leads(spark, root)
    found = R.recover_skipped_documents(requests, leads, lambda df: df.checkpoint())
    lead_store.add_documents(found.withColumnRenamed("received_at", "stored_at"), root)


def run_complete_documents(spark: SparkSession, root: str) -> None:
    """Fill missing launch dates in the lead collection from the cleaned catalog."""
    completed = LE.complete_launch_dates(lead_store.read_leads(spark, root), jobs.derivative_lifespan(spark, root))
    lead_store.replace_documents(completed, root)


def run_repair_brands(spark: SparkSession, root: str) -> None:
    """Move documents of the lead collection to the known spelling of their brand."""
    repaired = LE.repair_brands(lead_store.read_leads(spark, root), read_table(spark, root, "known_brands"))
    lead_store.replace_documents(repaired, root)

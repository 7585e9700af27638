"""Runnable jobs: each takes a session and the folder holding the tables.

Every function reads the tables it needs from ``root`` (one Parquet
dataset per table name) and returns the result as a DataFrame; nothing is
collected. Parameters that the jobs take have defaults matching the
standard lead report.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions import text as T
from marque.operators.ordered import IdLayout, plan_layout
from marque.plans import analytics as AN
from marque.plans import audit as A
from marque.plans import cleaning as C
from marque.plans import documents as D
from marque.plans import lead_edits as LE
from marque.plans import leads as L
from marque.plans import modeling as M
from marque.plans import names as NM
from marque.plans import requests as R
from marque.plans import snapshot as SN
from marque.session import checkpoint_root, new_work_dir
from marque.sources import export_csv as X
from marque.sources import lead_store
from marque.sources.tables import read_table, stream_table
from marque.streaming import feeds as FD
from marque.streaming import incremental as INC
from marque.streaming import ingest as ING

DEFAULT_CUTOFF = "2020-01-01"
DEFAULT_ACTIVE_DATE = datetime.date(2024, 6, 30)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_rows")


def _known(spark: SparkSession, root: str) -> C.KnownBrands:
    return C.KnownBrands.from_table(read_table(spark, root, "known_brands"))


def _layout(spark: SparkSession, root: str) -> IdLayout:
    """Bucket layout of the raw row ids: one cheap scan of one column, valid
    for every table derived from the raw rows (their ids are a subset)."""
    return plan_layout(_raw(spark, root), "row_id")


def _clean(spark: SparkSession, root: str, layout: IdLayout | None = None) -> DataFrame:
    return C.clean_catalog(_raw(spark, root), _known(spark, root), layout or _layout(spark, root))


# ---- cleaning steps -------------------------------------------------------


def footer_markers(spark: SparkSession, root: str) -> DataFrame:
    """Stated row count and completion time of every footer row of the exports."""
    return C.footer_markers(_raw(spark, root))


def drop_footer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows without the footer rows that export tools append anywhere in a file."""
    return C.drop_footer_rows(_raw(spark, root))


def fix_swapped_fields(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a brand exported in the Model or Derivative column swapped
    back, using the known-brand list."""
    rows = C.prepare_rows(_raw(spark, root))
    return C.fix_swapped_fields(rows, _known(spark, root)).select(
        "row_id", "Brand", "Model", "Derivative"
    )


def fill_brand(spark: SparkSession, root: str) -> DataFrame:
    """Rows with missing brands filled from the nearest earlier row in file
    order, leading gaps from the nearest later one."""
    fixed = C.fix_swapped_fields(C.prepare_rows(_raw(spark, root)), _known(spark, root))
    return C.fill_brand(fixed.select("row_id", "Brand", "Model", "Derivative"), _layout(spark, root))


def split_packages(spark: SparkSession, root: str) -> DataFrame:
    """Derivative names with their bracketed option packages removed, and the first package on its own."""
    fixed = C.fix_swapped_fields(C.prepare_rows(_raw(spark, root)), _known(spark, root))
    filled = C.fill_brand(fixed.select("row_id", "Brand", "Model", "Derivative"), _layout(spark, root))
    return C.split_packages(filled).select(
        "row_id", "Derivative", "Package"
    )


def impute_brand_model(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing both brand and model filled from the first complete row with the same derivative name."""
    fixed = C.fix_swapped_fields(C.prepare_rows(_raw(spark, root)), _known(spark, root))
    split = C.split_packages(fixed.select("row_id", "Brand", "Model", "Derivative"))
    return C.impute_brand_model(split).select("row_id", "Brand", "Model", "Derivative")


def clean_introduced(spark: SparkSession, root: str) -> DataFrame:
    """Launch dates reduced to their first 21st-century ISO date text."""
    rows = C.clean_date_texts(C.prepare_rows(_raw(spark, root)))
    return rows.select("row_id", "Introduced")


def clean_discontinued(spark: SparkSession, root: str) -> DataFrame:
    """End dates reduced to one token, skipping a leading time token."""
    rows = C.clean_date_texts(C.prepare_rows(_raw(spark, root)))
    return rows.select("row_id", "Discontinued")


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned date texts as dates; invalid or out-of-range texts become null."""
    rows = C.clean_date_texts(C.prepare_rows(_raw(spark, root)))
    return C.parse_dates(rows).select("row_id", "Introduced", "Discontinued")


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return C.repaired_rows(_raw(spark, root), _known(spark, root), _layout(spark, root)).select(
        "row_id", *C.CLEAN_COLUMNS
    )


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first of every group of rows equal in all cleaned columns, dates still as text."""
    return C.drop_duplicate_rows(_repaired(spark, root))


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    """How many rows belong to groups of equal rows, as the cleaning logs it."""
    return C.duplicate_row_count(_repaired(spark, root))


def missing_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Nulls left per cleaned column after dedup, and whether any remain."""
    return C.missing_value_check(C.drop_duplicate_rows(_repaired(spark, root)))


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning: dirty export rows to one typed catalog."""
    return _clean(spark, root)


# ---- audits ---------------------------------------------------------------


def footer_rows_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the row counts stated in export footers."""
    return A.footer_rows_total(_raw(spark, root))


def footer_completion_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct completion times stated in export footers, with the first row stating each."""
    return A.footer_completion_times(_raw(spark, root))


def footer_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Per export file, the stated row count against the data rows it holds."""
    return A.footer_count_check(_raw(spark, root))


def swap_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many rows had their brand in the Model column, the Derivative column, both or neither."""
    return A.swap_audit(_raw(spark, root), _known(spark, root))


def brand_fill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every row whose brand was filled, with the brand it got and the fill direction."""
    return A.brand_fill_audit(_raw(spark, root), _known(spark, root), _layout(spark, root))


def date_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw date values that the cleaning turns into null dates, for review at the source."""
    return A.date_quarantine(_raw(spark, root))


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: footers, missing brands, swaps, unparsable dates and removed duplicates."""
    return A.catalog_quality_report(_raw(spark, root), _known(spark, root), _layout(spark, root))


def brand_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Brand spellings that differ only by case or edge white space."""
    return A.brand_name_variants(_raw(spark, root), _known(spark, root))


def unknown_brands(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned brands missing from the known-brand list, and whether a case or space variant is known."""
    return A.unknown_brands(_clean(spark, root), read_table(spark, root, "known_brands"))


def known_brand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per known brand, its cleaned catalog rows and stored lead documents."""
    return A.known_brand_coverage(
        _clean(spark, root), _leads(spark, root), read_table(spark, root, "known_brands")
    )


# ---- normalized tables ----------------------------------------------------


def _clean_once(spark: SparkSession, root: str, layout: IdLayout | None = None) -> DataFrame:
    """The cleaned catalog, written once as a reliable checkpoint.

    Jobs that read the cleaned catalog in several branches (the four tables,
    the fan-out sizes) read the checkpoint in the shared checkpoint folder
    instead of recomputing the cleaning per branch; a lost executor then
    re-reads it rather than re-running the cleaning.
    """
    checkpoint_root(spark)
    return _clean(spark, root, layout).checkpoint()


def _tables(spark: SparkSession, root: str, keys: str) -> M.ModelTables:
    layout = _layout(spark, root)
    return M.normalize(_clean_once(spark, root, layout), keys=keys, layout=layout)


def dim_brands(spark: SparkSession, root: str) -> DataFrame:
    """The brands table: distinct brands with dense keys in first-seen order."""
    return _tables(spark, root, "name").brands.select("BrandID", "Brand")


def dim_models(spark: SparkSession, root: str) -> DataFrame:
    """The models table: distinct brand-model pairs with dense keys and their brand's key."""
    return _tables(spark, root, "name").models.select("ModelID", "Model", "BrandID")


def dim_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """The derivatives table, attached to models by model name alone."""
    return _tables(spark, root, "name").derivatives.select("DerivativeID", "Derivative", "ModelID")


def vehicle_info(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle_info table: dates attached to derivatives by derivative name alone."""
    return _tables(spark, root, "name").vehicle_info.select(
        "DerivativeID", "Introduced", "Discontinued"
    )


def normalize_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The four normalized tables (name-only joins) as one tagged union."""
    return M.tagged(_tables(spark, root, "name"))


def normalize_catalog_by_path(spark: SparkSession, root: str) -> DataFrame:
    """The four normalized tables joined through the full brand-model-derivative path."""
    return M.tagged(_tables(spark, root, "path"))


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of each normalized table, for review."""
    return M.preview(_tables(spark, root, "name"))


def update_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """The model tables of the prior snapshot brought up to date with the newly
    cleaned catalog, every key kept, as one tagged union."""
    old = M.normalize(read_table(spark, root, "catalog_snapshot"), keys="path")
    layout = _layout(spark, root)
    return M.tagged_tables(M.update_tables(M.table_shapes(old), _clean_once(spark, root, layout), layout))


# ---- brand documents ------------------------------------------------------


def publish_brand_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested brand document per brand, as the lead store keeps them."""
    return D.nest_documents(_clean(spark, root))


def brand_document_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Models, derivative entries and JSON bytes of each published brand document."""
    return D.document_sizes(publish_brand_documents(spark, root))


def catalog_introduced_after(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """End to end: catalog derivatives that the published documents list as introduced after the cutoff."""
    return D.introduced_after_flat(_clean(spark, root), cutoff)


# ---- lead collection ------------------------------------------------------


def _leads(spark: SparkSession, root: str) -> DataFrame:
    return lead_store.read_leads(spark, root)


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored lead documents unnested to one row per model derivative."""
    return L.flatten_leads(_leads(spark, root))


def leads_by_brand(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Whole stored documents of one brand (default: the brand with most documents)."""
    leads = _leads(spark, root)
    return L.leads_by_brand(leads, brand if brand is not None else _busiest_brand(leads))


def introduced_after(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Derivatives in stored documents whose launch date text is after the cutoff."""
    return L.introduced_after(_leads(spark, root), cutoff)


def currently_available(spark: SparkSession, root: str) -> DataFrame:
    """Derivatives in stored documents whose end date is an explicit JSON null."""
    return L.currently_available(_leads(spark, root))


def derivatives_by_model(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Derivatives of one model name across all brands (default: the most frequent model name)."""
    leads = _leads(spark, root)
    return L.derivatives_by_model(leads, model if model is not None else _busiest_model(leads))


def lead_count_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents per brand."""
    return L.lead_count_by_brand(_leads(spark, root))


def leads_by_brand_list(spark: SparkSession, root: str) -> DataFrame:
    """Whole stored documents of the brands on the luxury list."""
    return L.leads_by_brand_list(_leads(spark, root), read_table(spark, root, "known_brands"))


def lead_brand_share(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of all stored documents."""
    return L.lead_brand_share(_leads(spark, root))


def leads_top_models(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, the three model names in the most documents, ties kept."""
    return L.leads_top_models(_leads(spark, root))


def lead_derivative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and model: documents, derivative entries and entries still available."""
    return L.lead_derivative_counts(_leads(spark, root))


def leads_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lead derivative paths and whether the cleaned catalog knows them."""
    return L.leads_catalog_match(_leads(spark, root), _clean(spark, root))


def lead_document_issues(spark: SparkSession, root: str) -> DataFrame:
    """Structural gaps of every stored document, with how often each occurs."""
    return L.lead_document_issues(_leads(spark, root))


def duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored more than once under different ids, with the first stored copy."""
    return L.duplicate_leads(_leads(spark, root))


def complete_lead_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents with missing launch dates filled from the cleaned catalog."""
    completed = LE.complete_launch_dates(_leads(spark, root), derivative_lifespan(spark, root))
    return completed.select("Brand", "id", "doc", "Models", "filled", "still_missing")


def merge_lead_documents(spark: SparkSession, root: str) -> DataFrame:
    """One current document for each brand, the latest vehicle info winning."""
    return LE.merge_documents(_leads(spark, root))


def repair_lead_brands(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents under their known brand where only case or edge white space differed."""
    return LE.repair_brands(_leads(spark, root), read_table(spark, root, "known_brands")).select("Brand", "id", "old_brand", "doc")


def lead_report(
    spark: SparkSession,
    root: str,
    brand: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """The six standard lead queries as one tagged union."""
    return _report(spark, root, _leads(spark, root), brand, cutoff, model)


def ingest_and_report_leads(
    spark: SparkSession,
    root: str,
    brand: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Ingest the request feed, then run the six lead queries over old and new documents."""
    collection, _ = _ingest(spark, root)
    return _report(spark, root, _leads(spark, collection), brand, cutoff, model)


def lead_ingestion_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per source and hour, the delay from receiving a request to storing its documents."""
    return L.ingestion_lag(_leads(spark, root), read_table(spark, root, "lead_receipts"))


def _report(spark: SparkSession, root: str, leads: DataFrame, brand: str | None, cutoff: str, model: str | None) -> DataFrame:
    return L.lead_report(
        leads,
        read_table(spark, root, "known_brands"),
        brand if brand is not None else _busiest_brand(leads),
        cutoff,
        model if model is not None else _busiest_model(leads),
    )


def _busiest_brand(leads: DataFrame) -> str:
    """Default brand argument: the brand with the most stored documents."""
    row = (
        L.lead_count_by_brand(leads)
        .orderBy(F.col("LeadCount").desc(), F.col("Brand"))
        .limit(1)
        .collect()
    )
    return row[0]["Brand"] if row else ""


def _busiest_model(leads: DataFrame) -> str:
    """Default model argument: the model name with the most derivative entries."""
    row = (
        D.flatten_documents(leads.select("Brand", "Models"))
        .where(F.col("Model").isNotNull())
        .groupBy("Model")
        .count()
        .orderBy(F.col("count").desc(), F.col("Model"))
        .limit(1)
        .collect()
    )
    return row[0]["Model"] if row else ""


# ---- lead requests --------------------------------------------------------


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lead_requests")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """The class of every request body: empty, malformed, not an array, or an array."""
    return R.validate_requests(_requests(spark, root))


def split_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every valid request array."""
    return R.split_documents(_requests(spark, root))


def _checkpointed(spark: SparkSession):
    """A materializer writing reliable checkpoints to the shared folder."""
    checkpoint_root(spark)
    return lambda df: df.checkpoint()


def reject_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Request documents whose (Brand, id) is already stored or claimed earlier."""
    return R.reject_id_conflicts(_requests(spark, root), _leads(spark, root), _checkpointed(spark))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The status, reason and stored count the webhook answers for every request."""
    return R.request_outcomes(_requests(spark, root), _leads(spark, root), _checkpointed(spark))


def recover_skipped_leads(spark: SparkSession, root: str) -> DataFrame:
    """Good documents that failed requests left unstored behind their first bad one."""
    return R.recover_skipped_documents(_requests(spark, root), _leads(spark, root), _checkpointed(spark))

# ---- catalog reports ------------------------------------------------------


def models_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: rows, distinct models and distinct derivatives."""
    return AN.models_per_brand(_clean(spark, root))


def approx_distinct_derivatives_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, an estimate of distinct derivatives with bounded memory."""
    return AN.approx_distinct_derivatives_by_brand(_clean(spark, root))


def introductions_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and launch year: rows and distinct derivatives."""
    return AN.introductions_by_year(_clean(spark, root))


def derivative_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Per path: first launch, last end date and the days between."""
    return AN.derivative_lifespan(_clean(spark, root))


def approx_lifespan_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, estimated median and 90th-percentile lifespan in days."""
    return AN.approx_lifespan_quantiles(_clean(spark, root))


def active_derivatives_on_date(
    spark: SparkSession, root: str, on: datetime.date = DEFAULT_ACTIVE_DATE
) -> DataFrame:
    """Derivative paths on sale on the given date."""
    return AN.active_derivatives_on_date(_clean(spark, root), on)


def shared_derivative_names(spark: SparkSession, root: str) -> DataFrame:
    """Derivative names used under several brand-model pairs."""
    return AN.shared_derivative_names(_clean(spark, root))


def package_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each option package appears per brand."""
    return AN.package_counts(_clean(spark, root))


def frequent_derivative_names(spark: SparkSession, root: str) -> DataFrame:
    """Derivative names holding at least half a percent of the catalog."""
    return AN.frequent_derivative_names(_clean(spark, root))


def name_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per derivative name, vehicle_info rows of the name-only against the path joins."""
    return AN.name_join_fanout(_clean_once(spark, root))


def sample_catalog_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of cleaned rows, stratified by brand."""
    return AN.sample_catalog_by_brand(_clean(spark, root))


def near_duplicate_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Derivative spellings of one model differing only in case, spacing or punctuation."""
    return AN.near_duplicate_derivatives(_clean(spark, root))


def model_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Brand-model pairs linked through shared derivative names, as connected components."""
    return NM.model_name_clusters(_clean_once(spark, root).select(*M.NAME_COLUMNS).distinct())


def brand_from_names(spark: SparkSession, root: str) -> DataFrame:
    """A brand predicted from model and derivative names for rows that lack one."""
    fixed = C.fix_swapped_fields(C.prepare_rows(_raw(spark, root)), _known(spark, root))
    fixed = C.split_packages(fixed)
    filled = C.fill_brand(fixed, _layout(spark, root))
    return NM.brand_from_names(fixed, filled)


# ---- prior snapshot -------------------------------------------------------


def catalog_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Paths added, removed or changed between the new catalog and the prior snapshot."""
    return SN.catalog_snapshot_diff(_clean(spark, root), read_table(spark, root, "catalog_snapshot"))


def merge_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The prior snapshot with the new catalog merged in by path, latest row winning."""
    return SN.merge_catalog_snapshot(read_table(spark, root, "catalog_snapshot"), _clean(spark, root))


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """The dates of each vehicle from export to export, by the exports' completion times."""
    raw = _raw(spark, root)
    rows = C.parse_dates(C.repaired_rows(raw, _known(spark, root), _layout(spark, root)))
    return SN.catalog_history(rows, raw.select("row_id", "export_file", T.completion_time(F.col("Brand")).alias("completion_time")))


# ---- raw export files -----------------------------------------------------


def scan_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw export CSV lines parsed into records by their file's header."""
    return X.scan_raw_csv(read_table(spark, root, "export_lines"))


def export_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per export file, header order changes, missing and extra columns."""
    return X.export_schema_drift(read_table(spark, root, "export_lines"))


def clean_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned catalog of the raw export files, each row with its file and line."""
    return clean_export_lines(read_table(spark, root, "export_lines"), _known(spark, root))


def clean_export_lines(lines: DataFrame, known: C.KnownBrands) -> DataFrame:
    """Parse export lines, once, and clean their records as one catalog."""
    checkpoint_root(lines.sparkSession)
    raw = X.raw_catalog(lines).checkpoint()
    clean = C.clean_catalog(raw.drop("line_no"), known)
    return clean.join(raw.select("row_id", "export_file", "line_no"), "row_id").select(
        "export_file", "line_no", *C.CLEAN_COLUMNS
    )


# ---- streams --------------------------------------------------------------


def request_stream(spark: SparkSession, root: str) -> DataFrame:
    """The request feed as a stream."""
    return stream_table(spark, root, "lead_requests")


def _ingest(spark: SparkSession, root: str) -> tuple[str, ING.IngestPaths]:
    """Ingest the feed into a branch of the lead collection, so that ``root`` stays as it is."""
    work = new_work_dir(spark, "ingest")
    lead_store.branch(spark, root, work)
    paths = ING.IngestPaths(f"{work}/ingestion")
    ING.ingest(request_stream(spark, root), work, paths)
    return work, paths


def ingest_lead_stream(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored by streaming the request feed into the Brand-partitioned lead table."""
    return ING.ingested_documents(spark, *_ingest(spark, root))


def lead_count_by_brand_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-brand document counts kept current while requests stream in."""
    return ING.lead_counts(spark, *_ingest(spark, root))


def hourly_brand_documents_stream(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored per brand and hour of request time, from the ingestion stream."""
    return ING.hourly_brand_documents(spark, _ingest(spark, root)[1])


def request_status_by_source_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running tally of request outcomes per sending system."""
    return ING.status_by_source(spark, _ingest(spark, root)[1])


def requests_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Requests per source in five-minute event-time windows, late rows included."""
    out = new_work_dir(spark, "windows")
    FD.requests_per_window(stream_table(spark, root, "lead_requests"), out)
    return FD.window_counts(spark, out)


def request_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """The request feed with retries and repeats dropped, first arrival kept."""
    out = new_work_dir(spark, "dedup")
    FD.first_arrivals(stream_table(spark, root, "lead_requests"), out)
    return FD.deduplicated_feed(spark, out)


def source_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each sending system's requests grouped into activity sessions."""
    out = new_work_dir(spark, "sessions")
    FD.source_sessions(stream_table(spark, root, "lead_requests"), out)
    return FD.merged_sessions(spark, out)


def late_requests_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute request counts that drop rows behind the event-time watermark."""
    out = new_work_dir(spark, "watermarked")
    FD.watermarked_windows(stream_table(spark, root, "lead_requests"), out)
    return FD.watermarked_counts(spark, out)


def clean_catalog_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning run incrementally as export files land, equal to the batch result."""
    out = new_work_dir(spark, "incremental")
    INC.clean_incrementally(stream_table(spark, root, "catalog_rows"), _known(spark, root), out)
    return INC.cleaned_rows(spark, out)

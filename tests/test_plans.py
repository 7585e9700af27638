"""Plan shapes that matter at scale."""

import os
import tempfile

import pytest

from marque import jobs
from marque.plans import leads as L
from marque.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, data_dir):
    text = plan_text(jobs.clean_catalog(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_no_single_partition_window_over_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.clean_catalog, jobs.fill_brand, jobs.dim_derivatives):
        text = plan_text(job(spark, root))
        for line in text.splitlines():
            if "Window [" in line and "partition" not in line.lower():
                assert "_bucket" in line or "first_row_id" not in line


def test_scan_prunes_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = jobs.lead_count_by_brand(spark, root)
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("doc" not in line.split("ReadSchema:")[-1] for line in scan)


def test_brand_filter_prunes_partitions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="leads-", dir="/tmp"), "leads")
    read_table(spark, root, "leads").write.partitionBy("Brand").parquet(out)
    stored = spark.read.schema(read_table(spark, root, "leads").schema).parquet(out)
    brand = stored.select("Brand").first()[0]
    text = plan_text(L.leads_by_brand(stored, brand))
    assert "PartitionFilters: [isnotnull(Brand" in text


def test_sale_dates_are_not_parsed_in_a_filter(spark, data_dir):
    df = jobs.active_derivatives_on_date(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "try_to_date" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "try_to_date" in line]


CLEANING_JOBS = [
    "drop_duplicate_rows",
    "catalog_quality_report",
    "frequent_derivative_names",
    "approx_distinct_derivatives_by_brand",
    "brand_document_sizes",
    "catalog_snapshot_diff",
    "duplicate_row_count",
    "known_brand_coverage",
    "merge_catalog_snapshot",
    "missing_value_check",
    "models_per_brand",
]


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_brand_fill_does_not_sort_whole_files(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    buckets = [line for line in text.splitlines() if "Aggregate(key" in line and "_groupingexpression" in line]
    assert buckets and all("HashAggregate" in line for line in buckets)


def test_quality_report_does_not_sort_rows_to_find_duplicates(spark, data_dir):
    text = plan_text(jobs.catalog_quality_report(spark, os.path.join(data_dir, "sf0.001")))
    by_row = [line for line in text.splitlines() if "Aggregate(key" in line and "Package" in line]
    assert by_row and all("HashAggregate" in line for line in by_row)

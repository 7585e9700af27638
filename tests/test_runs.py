"""Jobs that write: each result replaces the last one, whatever a broken run left."""

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of, spark_rows
from marque import jobs, runs
from marque.sources import lead_store
from marque.sources.catalog_csv import CSV_OPTIONS
from marque.sources.releases import current_folder, current_parts, read_current
from marque.sources.tables import SCHEMAS, read_table


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def out(spark):
    """An output folder in which a run broke off half-way."""
    folder = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    for table in ("", "cleaned", "brands"):
        spark.range(3).write.parquet(os.path.join(folder, table, "part=broken"))
    return folder


@pytest.fixture
def collection(root):
    """A folder of tables that may be written to."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in SCHEMAS:
        source, target = os.path.join(root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet")
        shutil.copytree(source, target) if os.path.isdir(source) else shutil.copyfile(source, target)
    return folder


def test_clean_run_replaces_and_reports(spark, root, out):
    report = runs.run_clean_catalog(spark, root, out)
    written = read_current(spark, os.path.join(out, "cleaned"))
    assert spark_rows(written) == spark_rows(jobs.clean_catalog(spark, root))
    ids = [r["row_id"] for r in written.collect()]
    assert ids == sorted(ids)
    assert report.footer_rows_total == jobs.footer_rows_total(spark, root).first()[0]
    assert report.duplicate_rows == jobs.duplicate_row_count(spark, root).first()[0]
    runs.run_clean_catalog(spark, root, out)
    assert read_current(spark, os.path.join(out, "cleaned")).count() == len(ids)


def test_export_files_are_cleaned_to_csv(spark, root, out):
    runs.run_clean_exports(spark, root, out)
    read = lambda: spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}).csv(current_folder(spark, os.path.join(out, "cleaned")))
    rows = [(r.export_file, int(r.line_no)) for r in read().collect()]
    wanted = jobs.clean_csv_exports(spark, root)
    assert rows == sorted((r.export_file, r.line_no) for r in wanted.collect()) and read().columns == wanted.columns

    files = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for name, text in {"b.csv": "Brand,Model\nWren,Fen\nWren,Fen,x\n", "a.csv": "Model,Brand\nFen,\nBog,\"Ro,ok\"\n"}.items():
        with open(os.path.join(files, name), "w") as file:
            file.write(text)
    runs.run_clean_exports(spark, root, out, files)
    assert [(r.export_file, r.Brand, r.Model) for r in read().collect()] == [("a.csv", "Ro,ok", "Fen"), ("a.csv", "Ro,ok", "Bog"), ("b.csv", "Wren", "Fen")]
    refused = read_current(spark, os.path.join(out, "quarantine"))
    assert [(r.export_file, r.line_no, r.line) for r in refused.collect()] == [("b.csv", 3, "Wren,Fen,x")]


def test_model_tables_change_at_once(spark, root, out):
    runs.run_normalize(spark, root, out, keys="path")
    brands = read_current(spark, out, "brands")
    assert brands.columns == ["BrandID", "Brand"]
    assert spark_rows(brands) == spark_rows(jobs.dim_brands(spark, root))
    assert len(current_parts(spark, out)) == 1


def test_model_tables_keep_their_keys(spark, root, out):
    runs.run_update_models(spark, root, out)
    tables = lambda: {name: spark_rows(read_current(spark, out, name)) for name in runs.M.TABLES}
    first = tables()
    assert rows_of(r[1:] for r in spark_rows(jobs.update_model_tables(spark, root).where("table = 'brands'").select("id", "id", "name"))) == first["brands"]
    runs.run_update_models(spark, root, out)
    assert tables() == first


def test_documents_keep_nulls(spark, root, out):
    runs.run_publish_documents(spark, root, out)
    docs = [json.loads(r.value) for r in spark.read.text(current_folder(spark, out)).collect()]
    assert len(docs) == jobs.publish_brand_documents(spark, root).count()
    infos = [d["VehicleInfo"] for doc in docs for m in doc["Models"] for d in m["Derivatives"]]
    assert all(set(i) == {"Introduced", "Discontinued"} for i in infos)
    assert any(i["Discontinued"] is None for i in infos)


def test_snapshot_is_merged_in_one_commit(spark, root, out):
    runs.run_merge_snapshot(spark, root, out)
    first = spark_rows(read_current(spark, out).drop("row_id"))
    assert first == spark_rows(jobs.merge_catalog_snapshot(spark, root))
    runs.run_merge_snapshot(spark, root, out)
    assert spark_rows(read_current(spark, out).drop("row_id")) == first
    assert read_current(spark, out).where(F.col("origin") == "catalog").count() > 0


def test_side_tables(spark, root, out):
    runs.run_date_quarantine(spark, root, out)
    assert spark_rows(read_current(spark, out)) == spark_rows(jobs.date_parse_quarantine(spark, root))
    runs.run_scan_exports(spark, root, out)
    assert read_current(spark, out).count() == jobs.scan_raw_csv(spark, root).count()


def test_lead_collection_runs(spark, collection, out):
    """Each step's documents are where the lead queries read, and a second run changes nothing."""
    leads = lambda: spark_rows(lead_store.read_leads(spark, collection).select("Brand", "id", "doc"))
    before = leads()

    def twice(run, *args):
        run(spark, collection, *args)
        after = leads()
        run(spark, collection, *args)
        assert leads() == after
        return len(after)

    ingested = twice(runs.run_ingest, out)
    assert ingested > len(before) == read_table(spark, collection, "leads").count()
    assert jobs.lead_count_by_brand(spark, collection).agg(F.sum("LeadCount")).first()[0] == ingested
    files = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    with open(os.path.join(files, "a.json"), "w") as file:
        json.dump([{"Brand": "Wren", "id": "1", "Models": [{"Model": "Fen"}]}, {"Brand": "Wren"}], file, indent=2)
    assert twice(runs.run_load_documents, files) == ingested + 1
    assert jobs.leads_by_brand(spark, collection, "Wren").count() == 1
    recovered = twice(runs.run_recover_leads)
    assert recovered >= ingested + 1
    assert twice(runs.run_complete_documents) == recovered == twice(runs.run_repair_brands)

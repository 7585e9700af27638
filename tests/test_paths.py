"""From input files to query results, and the reports on lead documents.

All documents and requests are made up for the test."""

import datetime
import json
from marque.plans import documents as D
from marque.plans import leads as L
from marque.sources import lead_store
from marque.sources.tables import SCHEMAS
from marque.streaming import ingest


def test_requests_to_lead_queries(spark, tmp_path):
    body = [{"Brand": "Corvid", "id": "9", "Models": [{"Model": "Kite", "Derivatives": [{"Derivative": "GT", "VehicleInfo": {"Introduced": "2021-02-03", "Discontinued": None}}]}]}]
    rows = [("r", datetime.datetime(2024, 1, 1), "s", json.dumps(body))]
    spark.createDataFrame(rows, SCHEMAS["lead_requests"]).write.parquet(str(tmp_path / "in"))
    paths = ingest.IngestPaths(str(tmp_path / "job"))
    collection = str(tmp_path / "collection")
    spark.createDataFrame([], SCHEMAS["leads"]).write.parquet(f"{collection}/leads.parquet")
    for _ in range(2):  # the second run finds nothing new
        ingest.ingest(spark.readStream.schema(SCHEMAS["lead_requests"]).parquet(str(tmp_path / "in")), collection, paths)
    leads = lead_store.read_leads(spark, collection)
    assert [tuple(r) for r in L.introduced_after(leads, "2020-01-01").collect()] == [("Corvid", "Kite", "GT", "2021-02-03")]
    assert [tuple(r) for r in L.currently_available(leads).collect()] == [("Corvid", "Kite", "GT")]


def test_ingestion_lag(spark):
    at = lambda *t: datetime.datetime(2024, 1, 1, *t)
    receipts = [("a", at(5, 10), "s"), ("a", at(5, 10), "t"), ("a", at(7), "a"), ("b", at(5, 59), "s"), ("c", at(1), "s")]
    leads = [(str(i), "B", r, 0, t, None, "{}") for i, (r, t) in enumerate([("a", at(5, 10, 2)), ("a", at(5, 11)), ("b", at(5, 58)), ("x", at(6))])]
    got = L.ingestion_lag(spark.createDataFrame(leads, SCHEMAS["leads"]), spark.createDataFrame(receipts, SCHEMAS["lead_receipts"])).collect()
    assert [tuple(r) for r in got] == [("s", at(5), 3, 2 / 3, 60.0, 60.0)]


def test_document_sizes(spark):
    models = [("Kité/", [("G\"T", (None, "2020-01-01")), (None, (None, None))]), (None, [])]
    docs = spark.createDataFrame([("Ä", models), (None, [])], f"Brand string, Models {SCHEMAS['leads']['Models'].dataType.simpleString()}")
    text = lambda brand, ms: json.dumps({"Brand": brand, "Models": [{"Model": m, "Derivatives": [{"Derivative": d, "VehicleInfo": {"Introduced": i, "Discontinued": e}} for d, (i, e) in ds]} for m, ds in ms]}, separators=(",", ":"), ensure_ascii=False)
    got = {r.Brand: tuple(r)[1:] for r in D.document_sizes(docs).collect()}
    assert got == {"Ä": (2, 2, len(text("Ä", models).encode())), None: (0, 0, len(text(None, []).encode()))}

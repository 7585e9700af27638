"""Streaming jobs give the batch result, whatever the batching, and a
restart or a replayed micro-batch adds nothing."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from compare import rows_of, spark_rows
from marque.plans import cleaning as C
from marque.plans import requests as R
from marque.sources import lead_store
from marque.sources.tables import SCHEMAS, read_table, stream_table
from marque.streaming import feeds, incremental, ingest
from marque.streaming.runner import read_batches, write_batch


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """sf0.001 requests and catalog rows landed as three files each, in
    event-time and row order respectively."""
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    requests = read_table(spark, src, "lead_requests").orderBy("received_at", "request_id")
    requests.repartitionByRange(3, "received_at", "request_id").write.parquet(
        os.path.join(root, "lead_requests.parquet"))
    raw = read_table(spark, src, "catalog_rows")
    raw.repartitionByRange(3, "row_id").write.parquet(os.path.join(root, "catalog_rows.parquet"))
    return src, root


def branch_of(spark, src):
    """A lead collection of its own that starts with the stored one."""
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    lead_store.branch(spark, src, root)
    return root, ingest.IngestPaths(os.path.join(root, "state"))


def test_ingestion_equals_batch(spark, landed):
    src, root = landed
    stored = read_table(spark, src, "leads")
    requests = read_table(spark, src, "lead_requests")
    collection, paths = branch_of(spark, src)
    ingest.ingest(stream_table(spark, root, "lead_requests", max_files_per_trigger=1), collection, paths)
    outcomes, docs = R.outcomes_and_documents(requests, stored)
    assert spark_rows(ingest.ingested_documents(spark, collection, paths).select("Brand", "id", "request_id", "pos")) == \
        spark_rows(docs.select("Brand", "id", "request_id", "pos"))
    assert spark_rows(ingest.outcomes(spark, paths)) == spark_rows(
        outcomes.select(*ingest.OUTCOME_SCHEMA.fieldNames()))
    assert spark.read.parquet(paths.arrived).select("batch_id").distinct().count() == 3

    # the lead queries see the new documents, and a second run adds none
    everything = rows_of(tuple(r) for r in lead_store.read_leads(spark, collection).select("Brand", "id").collect())
    assert everything == spark_rows(stored.select("Brand", "id").unionByName(docs.select("Brand", "id")))
    ingest.ingest(stream_table(spark, root, "lead_requests"), collection, paths)
    assert lead_store.read_leads(spark, collection).count() == len(everything)

    counts = rows_of(tuple(r) for r in ingest.lead_counts(spark, collection, paths).collect())
    union = stored.select("Brand").unionByName(docs.select("Brand"))
    assert counts == spark_rows(union.groupBy("Brand").count())


def test_replayed_batches_add_nothing(spark, landed):
    src, _ = landed
    collection, paths = branch_of(spark, src)
    ingest.ingest(stream_table(spark, src, "lead_requests"), collection, paths)
    first = spark_rows(lead_store.read_leads(spark, collection).select("Brand", "id", "request_id"))
    ingest.take_in(read_table(spark, src, "lead_requests"), 0, paths)
    claims = read_batches(spark, paths.claims, ingest.KEY_SCHEMA)
    claims = claims.select("Brand", "id", F.struct("arrival", *R.ORDER_FIELDS).alias("claim"))
    ingest.answer(claims, 0, collection, paths)
    assert spark_rows(lead_store.read_leads(spark, collection).select("Brand", "id", "request_id")) == first
    assert ingest.outcomes(spark, paths).count() == read_table(spark, src, "lead_requests").count()


def test_documents_that_others_store_claim_their_keys(spark, tmp_path):
    schema, collection = SCHEMAS["lead_requests"], str(tmp_path)
    spark.createDataFrame([], SCHEMAS["leads"]).write.parquet(f"{collection}/leads.parquet")
    paths = ingest.IngestPaths(f"{collection}/state")

    def arrive(request_id, body):
        row = (request_id, datetime.datetime(2024, 1, 1), "s", body)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{collection}/in")
        ingest.ingest(spark.readStream.schema(schema).parquet(f"{collection}/in"), collection, paths)
        return {r.request_id: (r.reason, r.stored) for r in ingest.outcomes(spark, paths).collect()}

    assert arrive("a", '[{"Brand": "B", "id": "1"}]') == {"a": ("ok", 1)}
    loaded = spark.createDataFrame([("B", "2", '{"Brand": "B", "id": "2"}')], "Brand string, id string, doc string")
    lead_store.add_documents(loaded, collection)
    assert arrive("b", '[{"Brand": "B", "id": "3"}, {"Brand": "B", "id": "2"}]')["b"] == ("duplicate_id", 1)
    assert arrive("c", "[]")["c"] == ("ok", 0)
    assert sorted(r.id for r in lead_store.read_leads(spark, collection).collect()) == ["1", "2", "3"]


def test_incremental_cleaning_equals_batch(spark, landed):
    src, root = landed
    known = C.KnownBrands.from_table(read_table(spark, src, "known_brands"))
    out = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    incremental.clean_incrementally(stream_table(spark, root, "catalog_rows", max_files_per_trigger=1), known, out)
    expected = C.clean_catalog(read_table(spark, src, "catalog_rows"), known)
    assert spark_rows(incremental.cleaned_rows(spark, out)) == spark_rows(expected)


def test_windows_dedup_sessions(spark, landed):
    src, root = landed
    requests = read_table(spark, src, "lead_requests")

    out = tempfile.mkdtemp(prefix="win-", dir="/tmp")
    feeds.requests_per_window(stream_table(spark, root, "lead_requests", max_files_per_trigger=1), out)
    w = F.window("received_at", "5 minutes")
    expected = requests.groupBy(w.start.alias("s"), w.end.alias("e"), "source").agg(
        F.count(F.lit(1)), F.count_distinct("request_id"))
    assert spark_rows(feeds.window_counts(spark, out)) == spark_rows(expected)

    out = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    feeds.first_arrivals(stream_table(spark, root, "lead_requests", max_files_per_trigger=1), out)
    best = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "source", F.col("body").isNotNull(), "body")).alias("b"))
    assert spark_rows(feeds.deduplicated_feed(spark, out)) == spark_rows(
        best.select("request_id", "b.received_at", "b.source", "b.body"))

    out = tempfile.mkdtemp(prefix="sess-", dir="/tmp")
    feeds.source_sessions(stream_table(spark, root, "lead_requests", max_files_per_trigger=1), out)
    whole = feeds.session_partials(requests)
    expected = whole.select("source", F.col("first_at"),
                            F.col("last_at") + F.expr("INTERVAL 30 MINUTES"), "requests")
    assert spark_rows(feeds.merged_sessions(spark, out)) == spark_rows(expected)


def test_watermark_drops_late_rows(spark):
    import datetime

    from marque.sources.tables import SCHEMAS

    t0 = datetime.datetime(2024, 3, 1, 12, 0)
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    first = [("a", t0, "s", "[]"), ("b", t0 + datetime.timedelta(hours=3), "s", "[]")]
    # the second file brings one row three hours behind the newest event
    second = [("c", t0 + datetime.timedelta(minutes=1), "s", "[]"),
              ("d", t0 + datetime.timedelta(hours=3, minutes=1), "s", "[]")]
    target = os.path.join(root, "lead_requests.parquet")
    spark.createDataFrame(first, SCHEMAS["lead_requests"]).coalesce(1).write.parquet(target)
    out = tempfile.mkdtemp(prefix="late-out-", dir="/tmp")
    feeds.watermarked_windows(stream_table(spark, root, "lead_requests"), out)
    spark.createDataFrame(second, SCHEMAS["lead_requests"]).coalesce(1).write.mode("append").parquet(target)
    feeds.watermarked_windows(stream_table(spark, root, "lead_requests"), out)
    got = {r["window_start"]: r["requests"] for r in feeds.watermarked_counts(spark, out).collect()}
    assert got == {t0: 1, t0 + datetime.timedelta(hours=3): 2}


def test_incremental_restart_and_replay(spark, landed):
    src, root = landed
    known = C.KnownBrands.from_table(read_table(spark, src, "known_brands"))
    out = tempfile.mkdtemp(prefix="incremental-replay-", dir="/tmp")
    incremental.clean_incrementally(stream_table(spark, root, "catalog_rows", max_files_per_trigger=1), known, out)
    first = spark_rows(incremental.cleaned_rows(spark, out))
    # a restart with nothing new, then a replay of the last first-stage batch
    incremental.clean_incrementally(stream_table(spark, root, "catalog_rows", max_files_per_trigger=1), known, out)
    last_batch = read_table(spark, root, "catalog_rows").orderBy(F.col("row_id").desc()).limit(50)
    incremental.clean_batch(last_batch, 2, known, out)
    incremental.keep_first_rows(spark, out)
    assert spark_rows(incremental.cleaned_rows(spark, out)) == first


def test_seen_request_ids_do_not_pass_again(spark):
    import datetime

    from marque.sources.tables import SCHEMAS

    t0 = datetime.datetime(2024, 3, 1, 12, 0)
    root = tempfile.mkdtemp(prefix="retry-", dir="/tmp")
    target = os.path.join(root, "lead_requests.parquet")
    first = [("a", t0, "s", "[]"), ("b", t0, "s", "[1]")]
    spark.createDataFrame(first, SCHEMAS["lead_requests"]).write.parquet(target)
    out = tempfile.mkdtemp(prefix="retry-out-", dir="/tmp")
    feeds.first_arrivals(stream_table(spark, root, "lead_requests"), out)
    # a retry of "a" arrives later; "b" gets an earlier row that must win
    later = [("a", t0 + datetime.timedelta(minutes=5), "s", "[]"),
             ("b", t0 - datetime.timedelta(minutes=1), "t", "[2]")]
    spark.createDataFrame(later, SCHEMAS["lead_requests"]).write.mode("append").parquet(target)
    feeds.first_arrivals(stream_table(spark, root, "lead_requests"), out)
    emitted = spark.read.parquet(os.path.join(out, "first_arrivals"))
    assert emitted.where("request_id = 'a'").count() == 1
    got = {r["request_id"]: (r["received_at"], r["source"]) for r in feeds.deduplicated_feed(spark, out).collect()}
    assert got == {"a": (t0, "s"), "b": (t0 - datetime.timedelta(minutes=1), "t")}


def test_outcomes_do_not_depend_on_the_batches(spark, tmp_path):
    """A key stays claimed by a request that failed, also in a later batch."""
    schema = SCHEMAS["lead_requests"]
    at = lambda minute: datetime.datetime(2024, 1, 1, 0, minute)
    first = ("a", at(1), "s", '[{}, {"Brand": "B", "id": "2"}]')
    second = ("b", at(2), "s", '[{"Brand": "B", "id": "2"}]')
    found = []
    for n, batches in enumerate(([[first, second]], [[first], [second]])):
        collection = str(tmp_path / f"job{n}")
        paths = ingest.IngestPaths(f"{collection}/state")
        spark.createDataFrame([], SCHEMAS["leads"]).write.parquet(f"{collection}/leads.parquet")
        for rows in batches:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"in{n}"))
            ingest.ingest(spark.readStream.schema(schema).parquet(str(tmp_path / f"in{n}")), collection, paths)
        found.append(sorted((r.request_id, r.status, r.reason, r.stored) for r in ingest.outcomes(spark, paths).collect()))
        statuses = [(r.source, r.status, r.requests, r.stored) for r in ingest.status_by_source(spark, paths).collect()]
        assert statuses == [("s", 500, 1, 0)] * 2 and ingest.hourly_brand_documents(spark, paths).collect() == []
    assert found[0] == found[1] and [f[1] for f in found[0]] == [500, 500]


def test_incremental_cleaning_equals_the_batch_job(spark, tmp_path):
    """Over three batches, of which the first has no brand and rows repeat later."""
    schema = SCHEMAS["catalog_rows"]
    row = lambda i, brand, model: (i, "f", brand, model, "d", "2020-01-01", None)
    batches = [[row(1, None, "m"), row(2, "NULL", "n")], [row(3, None, "m"), row(4, "B", "m"), row(5, None, "o")], [row(6, None, "o"), row(7, "C", "m"), row(8, "B", "m")]]
    known = C.KnownBrands.of(["B", "C"])
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        incremental.clean_incrementally(spark.readStream.schema(schema).parquet(str(tmp_path / "in")), known, str(tmp_path / "out"))
    whole = C.clean_catalog(spark.createDataFrame(sum(batches, []), schema), known)
    columns = incremental.CLEAN_SCHEMA.fieldNames()
    got = sorted(map(tuple, incremental.cleaned_rows(spark, str(tmp_path / "out")).collect()))
    assert got == sorted(map(tuple, whole.select(*columns).collect())) and [g[0] for g in got] == [1, 2, 5, 7]


def test_what_a_broken_attempt_left_is_never_read(spark, tmp_path):
    table, schema = str(tmp_path / "t"), StructType([StructField("n", LongType())])
    rows = spark.range(3).withColumnRenamed("id", "n")
    rows.write.parquet(f"{table}/batch_id=0/attempt=broken")
    assert read_batches(spark, table, schema) is None
    for _ in range(2):
        write_batch(rows, table, 0)
    assert sorted(r.n for r in read_batches(spark, table, schema).collect()) == [0, 1, 2]
    assert read_batches(spark, table, schema, before=0).isEmpty()

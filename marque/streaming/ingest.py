"""Lead ingestion with Structured Streaming, in two streams.

The first parses the request bodies that arrived, splits arrays into elements and
notes the (Brand, id) that each element claims. The second keeps the first claim
of every key in a state store on disk, stored documents counting as first of all.
A micro-batch looks up the keys it touches and no others, however large the
collection is. From their claims it answers the requests and writes:

* the accepted documents to the lead collection, where the lead queries read them
  (see :mod:`marque.sources.lead_store`);
* ``outcomes``: one response row per request row;
* ``brand_counts``, ``hourly_brand_documents``, ``status_by_source``:
  per-batch partial counts, so the running totals are a cheap sum over the
  partials and never a rescan of the documents.

Every output is written once per batch, so a replayed batch adds nothing. An
element claims its key even if its own request fails.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from marque.plans import requests as R
from marque.sources import lead_store, releases
from marque.streaming.runner import read_batches, run_until_done, write_batch

_IDENTITY_SCHEMA = [
    StructField("request_id", StringType()),
    StructField("received_at", TimestampType()),
    StructField("source", StringType()),
    StructField("_body_hash", StringType()),
    StructField("_copy", LongType()),
]
ARRIVED_SCHEMA = StructType(
    [*_IDENTITY_SCHEMA, StructField("body_class", StringType()), StructField("n_elements", IntegerType())]
)
ELEMENT_SCHEMA = StructType(
    [*_IDENTITY_SCHEMA, StructField("pos", IntegerType())] + [StructField(c, StringType()) for c in ("element", "Brand", "id")]
)
#: A key and the element that claims it. Stored documents claim theirs in arrival -1.
KEY_SCHEMA = StructType(
    [StructField("Brand", StringType()), StructField("id", StringType()), StructField("arrival", LongType()), StructField("pos", IntegerType())]
    + _IDENTITY_SCHEMA
)
OUTCOME_SCHEMA = StructType(
    [
        StructField("request_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("source", StringType()),
        StructField("status", IntegerType()),
        StructField("reason", StringType()),
        StructField("stored", IntegerType()),
    ]
)
BRAND_COUNT_SCHEMA = StructType(
    [StructField("Brand", StringType()), StructField("documents", LongType())]
)
HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampType()),
        StructField("Brand", StringType()),
        StructField("documents", LongType()),
    ]
)
STATUS_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("reason", StringType()),
        StructField("status", IntegerType()),
        StructField("requests", LongType()),
        StructField("stored", LongType()),
    ]
)


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingestion job keeps its progress, state and counts.

    ``root`` also names the job as a writer of the lead collection."""

    root: str

    @property
    def arrived(self) -> str:
        return posixpath.join(self.root, "arrived")

    @property
    def elements(self) -> str:
        return posixpath.join(self.root, "elements")

    @property
    def keys(self) -> str:
        return posixpath.join(self.root, "keys")

    @property
    def claims(self) -> str:
        return posixpath.join(self.root, "claims")

    @property
    def outcomes(self) -> str:
        return posixpath.join(self.root, "outcomes")

    @property
    def brand_counts(self) -> str:
        return posixpath.join(self.root, "brand_counts")

    @property
    def hourly(self) -> str:
        return posixpath.join(self.root, "hourly")

    @property
    def status(self) -> str:
        return posixpath.join(self.root, "status")


def _utc_hour(ts):
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def take_in(batch: DataFrame, number: int, paths: IngestPaths) -> None:
    """Parse the requests of one arrival and note the keys they claim."""
    spark = batch.sparkSession
    # copies of a request are told apart over all arrivals
    copies = R.request_copies(batch).withColumn("_copy", F.lit(number << 32) + F.col("_copy")).persist()
    elements = R.elements_of(copies).persist()
    try:
        write_batch(copies.select(ARRIVED_SCHEMA.fieldNames()), paths.arrived, number)
        write_batch(elements.select(ELEMENT_SCHEMA.fieldNames()), paths.elements, number)
        arrival = F.lit(number).cast("bigint").alias("arrival")
        claims = R.keyed_elements(elements).select("Brand", F.col("_eff_id").alias("id"), arrival, *R.ORDER_FIELDS)
        # a row without a brand tells the second stream that this arrival is due
        due = spark.range(1).select(F.lit(str(number)).alias("id"), arrival)
        rows = claims.unionByName(due, allowMissingColumns=True)
        releases.add(spark, paths.keys, rows.hint("rebalance").write.parquet, "requests", number)
    finally:
        copies.unpersist()
        elements.unpersist()


def note_stored_keys(spark: SparkSession, collection: str, paths: IngestPaths) -> None:
    """Let the documents that others stored since the last run claim their keys."""
    for folder in lead_store.folders(spark, collection, other_than=paths.root):
        keys = lead_store.read_folders(spark, [folder]).select("Brand", "id", F.lit(-1).cast("bigint").alias("arrival"))
        releases.add(spark, paths.keys, keys.write.parquet, folder, 0)


def answer(claims: DataFrame, number: int, collection: str, paths: IngestPaths) -> None:
    """Answer the requests that are due, given the first claim of each key they touch."""
    spark = claims.sparkSession
    write_batch(claims.select("Brand", "id", "claim.*"), paths.claims, number)
    claims = read_batches(spark, paths.claims, KEY_SCHEMA).where(F.col("batch_id") == number)
    due = [r.arrival for r in claims.where("Brand is null").select("arrival").collect()]  # one for each arrival
    if not due:
        return
    kept = []
    try:
        arrived, elements = (
            read_batches(spark, table, schema).where(F.col("batch_id").isin(due))
            for table, schema in ((paths.arrived, ARRIVED_SCHEMA), (paths.elements, ELEMENT_SCHEMA))
        )
        order = lambda arrival: F.struct(F.col(arrival).alias("arrival"), *R.ORDER_FIELDS)
        first = claims.select("Brand", F.col("id").alias("_eff_id"), order("arrival").alias("_claim"))
        own = R.keyed_elements(elements).withColumn("_order", order("batch_id"))
        taken = own.join(first, ["Brand", "_eff_id"]).where("_order > _claim")
        judged = R.respond(arrived, elements, taken)
        outcomes = judged.outcomes.select(*OUTCOME_SCHEMA.fieldNames(), *R.IDENTITY[3:]).persist()
        documents = replace(judged, outcomes=outcomes).stored().persist()
        kept += [outcomes, documents]
        lead_store.add_documents(documents.withColumnRenamed("received_at", "stored_at"), collection, paths.root, number)
        write_batch(outcomes.select(OUTCOME_SCHEMA.fieldNames()), paths.outcomes, number)
        count = F.count(F.lit(1))
        write_batch(documents.groupBy("Brand").agg(count.alias("documents")), paths.brand_counts, number)
        hour = _utc_hour(F.col("received_at")).alias("hour_start")
        write_batch(documents.groupBy(hour, "Brand").agg(count.alias("documents")), paths.hourly, number)
        by_status = outcomes.groupBy("source", "reason", "status")
        write_batch(by_status.agg(count.alias("requests"), F.sum("stored").cast("bigint").alias("stored")), paths.status, number)
    finally:
        for df in kept:
            df.unpersist()


def ingest(requests_stream: DataFrame, collection: str, paths: IngestPaths) -> None:
    """Ingest all requests available now into the lead collection under ``collection``.

    A later call goes on where this one ended, also where it broke off."""
    spark = requests_stream.sparkSession
    note_stored_keys(spark, collection, paths)

    def run(stream: DataFrame, name: str, step: Callable[[DataFrame, int], None]) -> None:
        writer = stream.writeStream.outputMode("update").foreachBatch(step).trigger(availableNow=True)
        run_until_done(writer.option("checkpointLocation", posixpath.join(paths.root, name)).start())

    run(requests_stream, "taking_in", lambda batch, number: take_in(batch, number, paths))
    keys = spark.readStream.schema(KEY_SCHEMA).parquet(posixpath.join(paths.keys, "part=*"))
    claims = keys.groupBy("Brand", "id").agg(F.min(F.struct("arrival", *R.ORDER_FIELDS)).alias("claim"))
    run(claims, "answering", lambda batch, number: answer(batch, number, collection, paths))


def ingested_documents(spark: SparkSession, collection: str, paths: IngestPaths) -> DataFrame:
    """Documents the ingestion stored: Brand, id, request_id, pos, received_at, doc."""
    docs = lead_store.stored_by(spark, collection, paths.root).withColumnRenamed("stored_at", "received_at")
    return docs.select("Brand", "id", "request_id", "pos", "received_at", "doc")


def outcomes(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """One outcome row per ingested request row."""
    rows = read_batches(spark, paths.outcomes, OUTCOME_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], OUTCOME_SCHEMA)
    return rows.select(*OUTCOME_SCHEMA.fieldNames())


def _partials(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    rows = read_batches(spark, path, schema)
    return rows if rows is not None else spark.createDataFrame([], schema)


def lead_counts(spark: SparkSession, collection: str, paths: IngestPaths) -> DataFrame:
    """Documents per Brand of the whole collection: those of others plus the running counts."""
    others = lead_store.stored_before(spark, collection, paths.root)
    initial = others.groupBy("Brand").agg(F.count(F.lit(1)).alias("documents"))
    added = _partials(spark, paths.brand_counts, BRAND_COUNT_SCHEMA).select("Brand", "documents")
    return (
        initial.unionByName(added)
        .groupBy("Brand")
        .agg(F.sum("documents").cast("bigint").alias("LeadCount"))
    )


def hourly_brand_documents(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Documents stored per (hour of request time, Brand)."""
    return (
        _partials(spark, paths.hourly, HOURLY_SCHEMA)
        .groupBy("hour_start", "Brand")
        .agg(F.sum("documents").cast("bigint").alias("documents"))
    )


def status_by_source(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Outcome counts and stored documents per (source, reason)."""
    return (
        _partials(spark, paths.status, STATUS_SCHEMA)
        .groupBy("source", "reason")
        .agg(
            F.first("status").alias("status"),
            F.sum("requests").cast("bigint").alias("requests"),
            F.sum("stored").cast("bigint").alias("stored"),
        )
    )

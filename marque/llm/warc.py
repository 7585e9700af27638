"""Web archives (WARC 1.1) written and read back by Spark's text source.

Reading splits the files at the magic that begins each record. A page can
hold the magic too, so each part between two of them is only a candidate.
Its header says where its successor starts. Following these pointers from the
start of each file reaches exactly the true records; what lies between them
is joined to the record it belongs to.

Nearly all candidates end where the next one begins. Only those that do not
are pointers to jump along, so the rounds depend on the number of magics
inside payloads and not on that of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marque.session import new_work_dir

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"

#: Equal payloads are stored once from this number of bytes.
REVISIT_BYTES = 1000


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC records to files under ``path``.

    Of pages with equal html of at least ``REVISIT_BYTES`` bytes the one with
    the largest ``page_id`` is stored as a response and the others as revisits
    that refer to it. A null html is an empty payload, a null url leaves its
    header out. Pages without ``page_id`` are responses without a number.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumns(
        {"size": F.octet_length("html"), "digest": F.sha2("html", 256)}
    )
    large = pages.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest")
    revisits = large.join(large.groupBy("digest").agg(F.max("page_id").alias("original")), "digest").where("page_id != original")
    # as a table its size is known, and a small one spares the pages a shuffle
    revisits.distinct().write.parquet(table := new_work_dir(pages.sparkSession, "revisits"))
    revisits, refers = pages.sparkSession.read.parquet(table), F.col("original")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.when(refers.isNull(), F.concat(head, "html")).otherwise(head)
    address = F.regexp_replace("url", r"[\x00-\x20]", "")
    fields = [
        ("WARC-Type", F.when(refers.isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers, F.lit(">"))),
        ("WARC-Profile", F.when(refers.isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("html"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    header = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    record = F.concat(F.lit(MAGIC), header, F.lit(END), block)
    pages.join(revisits, ["page_id", "digest"], "left").select(record).write.option("lineSep", END).text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic in the files under ``path``, and where it was read.

    The files are listed once here, so ``order`` numbers the parts alike each
    time the result is used."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"), "value",
    )


def _candidates(parts: DataFrame) -> DataFrame:
    """Each part as a candidate for a record, without its text.

    ``at`` is its offset in the file, ``next`` that of its successor by its
    header, and ``run`` the number of earlier parts in the file that do not
    end where the next begins; ``jumps`` is 1 for those."""
    size = F.octet_length("value") + len(MAGIC)
    head = F.substring_index("value", END, 1)
    says = F.regexp_extract(head, r"(?i)(?:^|\n)content-length:\s*(\d+)", 1).try_cast("long")
    length = F.octet_length(head) + 2 * len(END) + len(MAGIC) + says
    parts = parts.select("file", "block", "order", size.alias("size"), length.alias("length")).withColumn("jumps", (~F.col("length").eqNullSafe(F.col("size"))).cast("int"))
    # running totals within each block of a file, and over the blocks before it
    earlier = Window.partitionBy("file", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parts.groupBy("file", "block").agg(F.sum("size").alias("size"), F.sum("jumps").alias("jumps")).select(
        "file", "block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"block_{c}") for c in ("size", "jumps"))
    )
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    return (
        parts.withColumns({"at": total("size"), "run": total("jumps")}).join(blocks, ["file", "block"])
        .select("file", "order", (F.col("at") + F.col("block_size")).alias("at"), (F.col("run") + F.col("block_jumps")).alias("run"), "jumps", "length")
        .withColumn("next", F.col("at") + F.col("length"))
    )


def _reached_runs(parts: DataFrame) -> DataFrame:
    """(file, run, entry): the runs that the chain from the file's start enters, and where."""
    reached = parts.where(F.col("at") == len(MAGIC)).select("file", "run", F.col("at").alias("entry"))
    targets = parts.select("file", F.col("at").alias("next"), F.col("run").alias("to"))
    pointers = parts.where("jumps = 1").join(targets, ["file", "next"]).select("file", "run", "to", F.col("next").alias("entry")).checkpoint()
    while not pointers.isEmpty():
        steps = pointers.select("file", "run", "to", F.col("entry").alias("next_entry"))
        further = reached.join(steps, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("next_entry").alias("entry"))
        reached = reached.union(further).distinct().checkpoint()
        second = pointers.select("file", F.col("run").alias("to"), F.col("to").alias("end"), F.col("entry").alias("end_entry"))
        pointers = pointers.join(second, ["file", "to"]).select("file", "run", F.col("end").alias("to"), F.col("end_entry").alias("entry")).checkpoint()
    return reached


def _field(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)(?:^|\n){name}:\s*([^\r\n]*)", 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``.

    Returns (page_id, record_type, refers_to, url, payload, payload_bytes,
    payload_digest). A revisit has no payload; its size and digest are those
    that its headers state. Records behind a damaged one, from which no
    pointer leads on, are not returned.
    """
    parts = _parts(spark, path)
    places = _candidates(parts).checkpoint()
    reached = places.join(_reached_runs(places), ["file", "run"], "left").withColumn("reached", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
    # parts that are no record belong to the jumping record before them
    owner = F.last(F.when(F.col("reached"), F.col("at")), True).over(Window.partitionBy("file").orderBy("at"))
    split = reached.where("not reached or jumps = 1").select("order", "at", F.struct("file", owner).alias("owner"), owner.isNotNull().alias("owned"))
    split.write.parquet(table := new_work_dir(spark, "split-records"))
    split = spark.read.parquet(table)
    joined = parts.join(split.where("owned"), "order").groupBy("owner").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("value")
    )
    whole = parts.join(split, "order", "left_anti").select("value").union(joined.select("value"))
    head = F.substring_index("value", END, 1)
    records = whole.select(head.alias("head"), F.substr("value", F.length(head) + len(END) + 1).alias("block"))
    http = F.substring_index("block", END, 1)
    records = records.withColumns({
        "type": _field("WARC-Type"), "http": http,
        "payload": F.expr(f"substr(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + {len(END) + 1})"),
    })
    payload = F.when(F.col("type") == "response", F.substr("payload", F.lit(1), F.length("payload") - len(END)))
    stated = F.regexp_extract("http", r"(?i)\ncontent-length:\s*(\d+)", 1)
    number = lambda name: F.regexp_extract(_field(name), r"<urn:page:(\d+)>", 1).try_cast("long")
    return records.select(
        number("WARC-Record-ID").alias("page_id"), F.col("type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"), payload.alias("payload"), stated.alias("stated"), F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("digest"),
    ).select(
        "page_id", "record_type", "refers_to", "url", "payload",
        F.coalesce(F.octet_length("payload").cast("long"), F.col("stated").try_cast("long")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
    )

"""The jobs of this subpackage over the tables under a folder.

Each takes (spark, root), reads whole tables and returns one row for each
document or page, with digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.llm import conversations, embeddings, exact, html, packing, passages, periods, pieces, quality, rules, secrets, simhash, warc
from marque.llm.text import read_documents
from marque.session import new_work_dir


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that no earlier document holds in a passage of
    13 words: their number and digest."""
    kept = passages.remove_repeated_passages(read_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    groups = simhash.near_duplicate_groups(read_documents(spark, root))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of all with its text."""
    groups = exact.group_copies(read_documents(spark, root).select("doc_id", "text"))
    return groups.withColumnRenamed("digest", "text_sha256")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = secrets.find_secrets(read_documents(spark, root).select("doc_id", "text"))
    kinds = F.array(*(F.lit(rule.kind) for rule in secrets.RULES))
    names = F.transform("secrets", lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["stop"]))
    numbers = F.transform("secrets", lambda s: s["rule"])
    # taking a number out of the array leaves the others, so the sizes differ by its count
    counts = [(F.size(numbers) - F.size(F.array_remove(numbers, n))).cast("long").alias(f"n_{r.kind}") for n, r in enumerate(secrets.RULES)]
    return found.select("doc_id", *counts, F.array_join(names, ",").alias("spans")).withColumn("base_sha256", F.sha2("spans", 256))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and place of each piece of each document."""
    return packing.pack_report(read_documents(spark, root))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), path)
    return warc.read_archives(spark, path).drop("payload", "url")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return rules.apply_quality_rules(read_documents(spark, root))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each page."""
    return html.extract_text(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of low quality, and whether it stays."""
    return quality.judge_quality(read_documents(spark, root))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece tokens of each document and the digest of the text they decode to."""
    tokens = pieces.encode(read_documents(spark, root))
    return tokens.select("doc_id", "ids", F.sha2(pieces.decoded(F.col("ids")), 256).alias("decoded_sha256"))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of near copies of each embedding, its group, and whether it stands for the group."""
    groups = embeddings.near_vector_groups(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that repair it and the digest of the result."""
    return conversations.report_repairs(conversations.repair_conversations(turns))


def report_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the longest and
    the digests of all of them and of the text without their repeats."""
    found = periods.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

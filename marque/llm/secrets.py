"""Search for credentials in texts by regular expressions and a trigram index.

Each rule's regular expression gives a Boolean query: sets of trigrams of
which a matching text holds at least one set whole. The inverted index has a
posting for each of these trigrams and each document that holds it; joining
and counting postings intersects them. Only the documents found are matched
against the expression. A rule without mandatory trigrams matches all.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for any text, also none, between the literal parts of an expression.
GAP = "\0"


class Rule(NamedTuple):
    """A kind of secret: leftmost matches of ``pattern`` that do not overlap,
    of which those count whose ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def _literal_parts(parsed) -> set[str]:
    """The texts that a parsed expression can match, in lower case and with
    gaps for all that is not literal."""
    found = {""}
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            here = {chr(value).lower()}
        elif name == "BRANCH":
            here = set().union(*map(_literal_parts, value[1]))
        elif name == "SUBPATTERN":
            here = _literal_parts(value[-1])
        elif name.endswith("_REPEAT"):
            here = _literal_parts(value[2])
            if value[:2] == (0, 1) and here != {GAP}:
                here = here | {""}
            elif value[:2] != (1, 1):
                here = {part + GAP + part for part in here} if value[0] else {GAP}
        else:
            here = {GAP}
        found = {a + b for a, b in product(found, here)} if len(found) * len(here) <= 100 else {GAP}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; a text that matches holds one of them whole, letters
    in lower case. Empty if some match needs no trigram."""
    sets = {frozenset(part[i : i + 3] for part in parts.split(GAP) for i in range(len(part) - 2)) for parts in _literal_parts(re._parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of ``trigrams`` and each text that holds it."""
    text = F.lower("text")
    held = F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams))
    return docs.select("doc_id", F.explode(F.array_compact(held)).alias("trigram")).distinct()


def _candidates(docs: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, rules): the numbers of the rules whose query a document meets."""
    terms = [(rule, n, len(some), t) for rule, sets in queries.items() for n, some in enumerate(sets) for t in sorted(some)]
    postings = trigram_postings(docs, sorted({t[-1] for t in terms}))
    query = docs.sparkSession.createDataFrame(terms, "rule int, part int, size int, trigram string")
    return (
        postings.join(F.broadcast(query), "trigram")  # one row for each trigram of the rules
        .groupBy("doc_id", "rule", "part", "size").count().where("count = size")
        .groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))
    )


def _spans(number: int, rule: Rule) -> Column:
    """(start, rule, stop) of each match in ``text``.

    The text between the matches comes from splitting at them; adding up the
    lengths gives the positions."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        stop = start + F.length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), stop.alias("stop")))
        counts = F.length(piece["value"]) >= rule.length
        return F.struct(stop.alias("at"), F.when(counts, F.concat(so_far["found"], span)).otherwise(so_far["found"]).alias("found"))

    none = F.array().cast("array<struct<start:int,rule:int,stop:int>>")
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda x: x["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the column ``secrets``: all matches of ``rules`` in ``text``.

    ``secrets`` is an array of (start, rule, stop) in that order, with the
    rule's place in ``rules`` and positions in characters, the stop not
    included. Matches of different rules may overlap.

    All other columns stay as they are; one named ``secrets`` is replaced. A
    null text has none. Rows without ``doc_id`` and rows that repeat one are
    searched like all others.
    """
    queries = {n: query for n, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    docs = docs.drop("secrets")
    if queries:
        texts = docs.select("doc_id", "text")
        found = _candidates(texts, queries).select(F.col("doc_id").alias("_found_id"), F.col("rules").alias("_found_rules"))
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left")
    none = F.array().cast("array<struct<start:int,rule:int,stop:int>>")
    spans = [F.when(F.array_contains("_found_rules", n), _spans(n, r)).otherwise(none) if n in queries else _spans(n, r) for n, r in enumerate(rules)]
    return docs.withColumn("secrets", F.coalesce(F.array_sort(F.concat(*spans)), none)).drop("_found_id", "_found_rules")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The result of :func:`find_secrets` with ``mark`` in place of each secret
    and without the column ``secrets``. Overlapping secrets get one mark."""
    text = F.col("text")

    def cut(so_far: Column, span: Column) -> Column:
        before = F.substr(text, so_far["at"] + 1, span["start"] - so_far["at"])
        new = span["start"] >= so_far["at"]
        return F.struct(
            F.greatest(so_far["at"], span["stop"]).alias("at"),
            F.when(new, F.concat(so_far["text"], before, F.lit(mark))).otherwise(so_far["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("secrets", start, cut, lambda x: F.concat(x["text"], F.substr(text, x["at"] + 1)))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")

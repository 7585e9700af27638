"""Lead requests: validation, splitting into documents, id conflicts and the
response each request gets.

A request body must be a JSON array of brand documents. Each document is
stored under (Brand, id) as a create: a key already stored, or claimed by an
earlier document, is a conflict. A request whose documents are all good is
answered 200; the first bad document (missing brand or conflicting id)
answers 500 and the documents before it stay stored.

Equal request rows are separate requests. They are told apart by a copy
number given through an aggregate (count of equal rows, then an explode),
never by a window over a group of equal rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions import json as J

REQUEST_COLUMNS = ["request_id", "received_at", "source", "body"]
ORDER_FIELDS = ["received_at", "request_id", "pos", "source", "_body_hash", "_copy"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Class of each request body and, for arrays, the number of elements."""
    parsed = requests.withColumn("_v", J.strict_json(F.col("body")))
    cls = J.body_class(F.col("body"), F.col("_v"))
    return parsed.select(
        "request_id",
        "received_at",
        "source",
        cls.alias("body_class"),
        F.when(cls == "array", F.size(J.array_elements(F.col("_v")))).cast("int").alias("n_elements"),
    )


def request_copies(requests: DataFrame) -> DataFrame:
    """Each distinct request row with its class, element array and a copy
    number 0..k-1 for k equal rows (one output row per input row)."""
    grouped = requests.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    parsed = grouped.withColumn("_v", J.strict_json(F.col("body")))
    classified = parsed.select(
        *REQUEST_COLUMNS,
        F.sha2(F.coalesce(F.col("body"), F.lit("")), 256).alias("_body_hash"),
        J.body_class(F.col("body"), F.col("_v")).alias("body_class"),
        J.array_elements(F.col("_v")).alias("_elements"),
        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_copy"),
    )
    return classified.withColumn(
        "n_elements",
        F.when(F.col("body_class") == "array", F.size("_elements")).cast("int"),
    )


def elements_of(copies: DataFrame) -> DataFrame:
    """One row per element of each array request copy."""
    arrays = copies.where(F.col("body_class") == "array")
    exploded = arrays.select(
        "request_id", "received_at", "source", "_body_hash", "_copy",
        F.posexplode("_elements").alias("pos", "_e"),
    )
    return exploded.select(
        "request_id",
        "received_at",
        "source",
        "_body_hash",
        "_copy",
        F.col("pos").cast("int").alias("pos"),
        F.to_json("_e").alias("element"),
        J.scalar_text(F.col("_e"), "$.Brand", allow_bool=True).alias("Brand"),
        J.scalar_text(F.col("_e"), "$.id", allow_bool=False).alias("id"),
    )


def split_documents(requests: DataFrame) -> DataFrame:
    """One row per element of each valid request array, in order."""
    value = F.col("_v")
    parsed = requests.withColumn("_v", J.strict_json(F.col("body"))).select(
        "request_id", "received_at", "source", F.lit(None).alias("_body_hash"), F.lit(0).alias("_copy"),
        J.body_class(F.col("body"), value).alias("body_class"), J.array_elements(value).alias("_elements"),
    )
    return elements_of(parsed).select("request_id", "received_at", "pos", "element", "Brand", "id")


def keyed_elements(elements: DataFrame) -> DataFrame:
    """Elements with a usable Brand, their effective id and order key."""
    return elements.where(F.col("Brand").isNotNull() & (F.col("Brand") != "")).withColumns(
        {
            "_eff_id": F.coalesce(
                F.col("id"), F.concat_ws("-", F.col("request_id"), F.col("pos").cast("string"))
            ),
            "_order": F.struct(*ORDER_FIELDS),
        }
    )


def conflicts(elements: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Elements whose (Brand, effective id) is stored or claimed earlier.

    The claimant of each key is found with a ``min`` aggregate (combined
    before the shuffle, so a hot key stays cheap) and joined back.
    ``stored_keys`` holds (Brand, id) of the collection.
    """
    keyed = keyed_elements(elements)
    claims = keyed.groupBy("Brand", "_eff_id").agg(F.min("_order").alias("_claim"))
    stored = (
        stored_keys.select("Brand", F.col("id").alias("_eff_id"))
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    judged = keyed.join(claims, ["Brand", "_eff_id"]).join(stored, ["Brand", "_eff_id"], "left")
    conflict = F.when(F.col("_stored"), F.lit("stored")).when(
        F.col("_order") > F.col("_claim"), F.lit("earlier_element")
    )
    return judged.withColumn("conflict", conflict).where(F.col("conflict").isNotNull())


def reject_id_conflicts(
    requests: DataFrame,
    leads: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Conflicting elements with the kind of conflict."""
    elements = elements_of(request_copies(requests))
    if materialize is not None:
        elements = materialize(elements)
    found = conflicts(elements, leads)
    return found.select(
        "request_id", "received_at", "pos", "Brand", F.col("_eff_id").alias("id"), "conflict"
    )


IDENTITY = ["request_id", "received_at", "source", "_body_hash", "_copy"]


@dataclass(frozen=True)
class Judged:
    """Requests with their response, their elements, and the elements whose key was taken."""

    outcomes: DataFrame
    elements: DataFrame
    clashing: DataFrame

    def _documents(self, some: Column, *more: str) -> DataFrame:
        kept = self.elements.join(self.outcomes.select(*IDENTITY, "stored", *more), IDENTITY).where(some)
        own_id = F.concat_ws("-", F.col("request_id"), F.col("pos").cast("string"))
        return kept.select(
            "Brand", F.coalesce(F.col("id"), own_id).alias("id"), *IDENTITY, "pos", F.col("element").alias("doc"), *more
        )

    def stored(self) -> DataFrame:
        """The documents before each request's first bad one."""
        return self._documents(F.col("pos") < F.col("stored")).drop("source", "_body_hash", "_copy")

    def recovered(self) -> DataFrame:
        """The good documents behind it, with the reason their request failed."""
        usable = F.coalesce(F.col("Brand") != "", F.lit(False))
        skipped = self._documents((F.col("pos") > F.col("stored")) & usable, "reason")
        place = [*IDENTITY, "pos"]
        return skipped.join(self.clashing.select(place), place, "left_anti").drop("source", "_body_hash", "_copy")


def judge_requests(
    requests: DataFrame,
    stored_keys: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> Judged:
    """The response of every request row.

    The parsed requests and their elements feed several branches (missing
    brands, claims, conflicts, kept documents). ``materialize`` (for example
    a reliable checkpoint) is applied to both so the bodies are parsed once.
    """
    materialize = materialize or (lambda df: df)
    copies = materialize(request_copies(requests))
    elements = materialize(elements_of(copies))
    return respond(copies, elements, conflicts(elements, stored_keys))


def respond(copies: DataFrame, elements: DataFrame, conflicting: DataFrame) -> Judged:
    """The response of parsed requests, given their elements and those whose key was taken."""
    missing = elements.where(F.col("Brand").isNull() | (F.col("Brand") == "")).select(
        *IDENTITY, "pos", F.lit("missing_brand").alias("reason")
    )
    clashing = conflicting.select(*IDENTITY, "pos", F.lit("duplicate_id").alias("reason"))
    first_bad = (
        missing.unionByName(clashing)
        .groupBy(*IDENTITY)
        .agg(F.min(F.struct("pos", "reason")).alias("_bad"))
    )
    judged = copies.join(first_bad, IDENTITY, "left")
    cls = F.col("body_class")
    status = (
        F.when(cls == "empty", F.lit(400))
        .when(cls != "array", F.lit(500))
        .when(F.col("_bad").isNotNull(), F.lit(500))
        .otherwise(F.lit(200))
    )
    reason = (
        F.when(cls != "array", cls)
        .when(F.col("_bad").isNotNull(), F.col("_bad.reason"))
        .otherwise(F.lit("ok"))
    )
    stored = (
        F.when(cls != "array", F.lit(0))
        .when(F.col("_bad").isNotNull(), F.col("_bad.pos"))
        .otherwise(F.col("n_elements"))
    )
    outcomes = judged.select(
        *IDENTITY,
        status.cast("int").alias("status"),
        reason.alias("reason"),
        stored.cast("int").alias("stored"),
    )
    return Judged(outcomes, elements, clashing)


def outcomes_and_documents(
    requests: DataFrame,
    stored_keys: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The response of every request row and the documents it stores."""
    judged = judge_requests(requests, stored_keys, materialize)
    return judged.outcomes, judged.stored()


def recover_skipped_documents(
    requests: DataFrame,
    leads: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Good documents that failed requests left unstored behind their first bad one.

    Returns (Brand, id, request_id, pos, received_at, reason, doc). A document is good
    if it has a brand and nobody stored or claimed its (Brand, id) before, so a
    retry of a request recovers nothing more."""
    return judge_requests(requests, leads, materialize).recovered().select(
        "Brand", "id", "request_id", "pos", "received_at", "reason", "doc"
    )


def request_outcomes(
    requests: DataFrame,
    leads: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Status, reason and stored count for every request row."""
    outcomes, _ = outcomes_and_documents(requests, leads, materialize)
    return outcomes.select("request_id", "received_at", "source", "status", "reason", "stored")

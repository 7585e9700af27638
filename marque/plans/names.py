"""How model and derivative names tie brands together.

* :func:`model_name_clusters` groups (Brand, Model) pairs linked, directly
  or through chains, by shared derivative names: the reach of the name-only
  joins of the normalized tables.
* :func:`brand_from_names` learns which brand a model and derivative name
  belong to from complete rows, and predicts the brand of rows without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.operators.components import connected_components, links_through_items
from marque.operators.joins import null_safe_join


def model_name_clusters(clean: DataFrame) -> DataFrame:
    """One row per (Brand, Model) with its cluster's smallest member and size."""
    named = clean.where(F.col("Brand").isNotNull() & F.col("Model").isNotNull())
    node = F.struct(F.col("Brand"), F.col("Model")).alias("node")
    nodes = named.select(node).distinct()
    members = named.where(F.col("Derivative").isNotNull()).select(
        node, F.col("Derivative").alias("item")
    )
    labels = connected_components(nodes, links_through_items(members))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node.Brand").alias("Brand"),
        F.col("node.Model").alias("Model"),
        F.col("label.Brand").alias("cluster_brand"),
        F.col("label.Model").alias("cluster_model"),
        "cluster_size",
    )


def _name_votes(train: DataFrame, name_col: str) -> DataFrame:
    """Rows per (name, Brand) with the share of the name's rows."""
    counts = train.groupBy(name_col, "Brand").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(name_col).agg(F.sum("_n").alias("_t"))
    return counts.join(totals, name_col).select(
        name_col, "Brand", (F.col("_n") / F.col("_t")).alias(f"_p_{name_col}")
    )


def brand_scores(train: DataFrame, rows: DataFrame, smoothing: float = 0.01) -> DataFrame:
    """Predicted brand for each row of ``rows`` (row_id, Model, Derivative).

    Each candidate brand seen with the row's Model or Derivative name scores
    ``log(p_model + s) + log(p_derivative + s)``, where ``p`` is the share
    of that name's training rows carrying the brand. Candidates per row are
    bounded by the brands sharing its names; no row is paired with all
    brands. Returns (row_id, predicted_brand, confidence), confidence being
    the winner's share of the summed candidate scores in probability space.
    """
    by_model = _name_votes(train, "Model")
    by_deriv = _name_votes(train, "Derivative")
    # far fewer than rows: each pair of names is scored once
    names = rows.select("Model", "Derivative").distinct()
    candidates = (
        names.join(by_model, "Model").select("Model", "Derivative", "Brand")
        .unionByName(names.join(by_deriv, "Derivative").select("Model", "Derivative", "Brand"))
        .distinct()
    )
    scored = (
        candidates.join(by_model, ["Model", "Brand"], "left")
        .join(by_deriv, ["Derivative", "Brand"], "left")
        .withColumn(
            "_score",
            F.log(F.coalesce("_p_Model", F.lit(0.0)) + smoothing)
            + F.log(F.coalesce("_p_Derivative", F.lit(0.0)) + smoothing),
        )
    )
    best = scored.groupBy("Model", "Derivative").agg(
        F.max_by("Brand", F.struct("_score", "Brand")).alias("predicted_brand"),
        F.max("_score").alias("_best"),
        F.sum(F.exp("_score")).alias("_mass"),
    )
    return null_safe_join(rows, best, ["Model", "Derivative"]).select(
        "row_id", "predicted_brand", (F.exp("_best") / F.col("_mass")).alias("confidence")
    )


def brand_from_names(fixed: DataFrame, filled: DataFrame) -> DataFrame:
    """Predict the brand of rows whose Brand is missing after the swap repair.

    ``fixed`` holds the rows after the swap repair (Brand may be null);
    ``filled`` the same rows after the brand fill. Rows with Brand and
    Model both present train the model. Output: row_id, Model, Derivative,
    predicted_brand, confidence and filled_brand (what the positional fill
    chose), so the two methods can be compared.
    """
    train = fixed.where(F.col("Brand").isNotNull() & F.col("Model").isNotNull())
    targets = fixed.where(F.col("Brand").isNull()).select("row_id", "Model", "Derivative")
    predicted = brand_scores(train, targets)
    fill = filled.select("row_id", F.col("Brand").alias("filled_brand"))
    return (
        targets.join(predicted, "row_id", "left")
        .join(fill, "row_id", "left")
        .select("row_id", "Model", "Derivative", "predicted_brand", "confidence", "filled_brand")
    )


def held_out_accuracy(fixed: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Accuracy of :func:`brand_scores` on complete rows held out by a hash
    of row_id: one row (test_rows, predicted_rows, correct, accuracy)."""
    complete = fixed.where(F.col("Brand").isNotNull() & F.col("Model").isNotNull())
    u = (F.abs(F.xxhash64("row_id", F.lit(seed))) % 1000) / 1000.0
    split = complete.withColumn("_u", u)
    train = split.where(F.col("_u") >= test_share)
    test = split.where(F.col("_u") < test_share)
    predicted = brand_scores(train, test.select("row_id", "Model", "Derivative"))
    judged = test.select("row_id", "Brand").join(predicted, "row_id", "left")
    return judged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count("predicted_brand").alias("predicted_rows"),
        F.count_if(F.col("predicted_brand") == F.col("Brand")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))

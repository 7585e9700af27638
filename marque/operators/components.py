"""Connected components by alternating large-star and small-star steps.

Each round rewires every link towards the smallest neighbour it can see, so
that a chain of n nodes becomes a star in about log(n) rounds. All steps are
equi-joins and ``min`` aggregates that combine before the shuffle; a node
with very many links is a skewed join key, which adaptive execution splits.
Links are checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("_m"))
    return both.join(smallest, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.least("a", "_m").alias("b")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_m"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("_m")).select(
        F.col("b").alias("a"), F.col("_m").alias("b")
    )
    return moved.union(smallest.select("a", F.col("_m").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the smallest node it can reach.

    ``nodes`` has one column ``node``; ``links`` has columns ``a`` and ``b``
    of the same orderable type (a struct orders field by field). The order of
    a pair, repeated pairs and self-links do not matter. Returns
    (node, label); a node without links is its own label.
    """
    checkpoint_root(nodes.sparkSession)
    links = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _fingerprint(links)
    while now != before and now[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _fingerprint(links)
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def links_through_items(members: DataFrame) -> DataFrame:
    """Links (a, b) that join all nodes of an item, given (node, item) rows.

    Each node is linked to the smallest node of the item only, so an item
    with n nodes gives n links and not one for each pair.
    """
    hubs = members.groupBy("item").agg(F.min("node").alias("b"))
    return members.join(hubs, "item").select(F.col("node").alias("a"), "b")

"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
hashes of the document's shingles. Documents with few differing bits are
linked, and linked documents form a group.

Distances to a set of reference fingerprints (pivots) are computed once for
each fingerprint. By the triangle inequality two fingerprints differ in at
least as many bits as their distances to any pivot do, so most pairs are
discarded by their largest difference in these tables, and only the survivors
are compared bit by bit. Pairs come from cells: with the bits dealt into
groups, fingerprints that differ in at most r bits agree on all but r groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marque.llm.text import chunks, utf8
from marque.operators.components import connected_components
from marque.session import checkpoint_root

#: Reference fingerprints, the same in all tasks.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)

#: Rows of cells that one task compares, and members a cell should have at most on average.
BUCKET_ROWS, CELL_ROWS = 100_000, 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a text: A-Z in lower case, shingles of ``shingle``
    words with repeats, hashed by XXH64 with seed 42. A shorter text is one
    shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = list(accumulate(len(w) + 1 for w in words))
    pieces = [line[a : b - 1] for a, b in zip([0, *stops], stops[shingle - 1 :])] or [line]
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(42)), "<u8", len(pieces))
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.uint32)
    return int(np.packbits(2 * ones > len(pieces), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in chunks(batches):
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "fingerprint": pa.array([fingerprint(t, shingle) for t in texts], pa.int64())})


def joining_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between places in ``prints`` that join all near fingerprints.

    A search spreads from one fingerprint to its near ones among those not
    reached yet, so n of them give fewer than n links, however many pairs
    are near."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, links = np.arange(len(prints)), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.abs(table[rest] - table[here]).max(1) <= distance
            near[near] = np.bitwise_count(prints[rest[near]] ^ prints[here]) <= distance
            links += [(here, there) for there in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def _compare_cells(table: pa.Table, distance: int) -> pa.Table:
    nodes, prints, groups, keys = (table.column(n).to_numpy() for n in ("node", "fingerprint", "groups", "key"))
    order = np.lexsort((keys, groups))
    nodes, prints, groups, keys = nodes[order], prints[order].view(np.uint64), groups[order], keys[order]
    edges = np.flatnonzero(np.r_[True, (np.diff(groups) != 0) | (np.diff(keys) != 0), True])
    links = []
    for start, stop in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
        links += [(start + a, start + b) for a, b in joining_links(prints[start:stop], distance)]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    prints = prints.view(np.int64)
    return pa.table({"a": nodes[a], "a_print": prints[a], "b": nodes[b], "b_print": prints[b]})


def bit_masks(distance: int, count: int) -> list[int]:
    """Masks such that fingerprints with at most ``distance`` differing bits
    agree under at least one. More fingerprints need more bits in each mask:
    the bits are dealt into as few groups as keep cells small."""
    for groups in range(distance + 1, 33):
        if count >> (64 * (groups - distance) // groups) < CELL_ROWS:
            break
    parts = [sum(1 << bit for bit in range(64) if bit * groups // 64 == g) for g in range(groups)]
    masks = [sum(some) for some in combinations(parts, groups - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of each row of ``docs`` (doc_id, text).

    Returns (doc_id, fingerprint, component_id). Rows are linked if their
    fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the row's own included.

    A null text counts as empty, and all texts without words are linked. Rows
    that repeat an id are linked like any others. A row without ``doc_id``
    belongs to its fingerprint's group but never names or extends one; if all
    rows of a fingerprint lack ids, ``component_id`` is null. Further columns
    are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8())
    prints = docs.mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long").checkpoint()
    # rows with equal fingerprints are one node from here on
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    masks = bit_masks(distance, count := nodes.count())
    cells = nodes.select(
        "*", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("groups", "key")
    ).withColumn("bucket", F.pmod(F.xxhash64("groups", "key"), F.lit(1 + count * len(masks) // BUCKET_ROWS)))
    links = cells.groupBy("bucket").applyInArrow(lambda t: _compare_cells(t, distance), "a long, a_print long, b long, b_print long")
    # an id may stand for several fingerprints, which only links join
    both = lambda node, fingerprint: F.struct(F.col(node).alias("id"), F.col(fingerprint).alias("fingerprint"))
    labels = connected_components(
        nodes.select(both("node", "fingerprint").alias("node")), links.select(both("a", "a_print").alias("a"), both("b", "b_print").alias("b"))
    )
    named = labels.select("node.fingerprint", F.col("label.id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

"""Groups of near-duplicate vectors through an inverted multi-index.

Each half of the vectors has a codebook of its own, learned from a bounded
sample. The pairs of their codes form a grid, and every vector is filed in the
cell of its two nearest codes. A search goes through the cells in the order of
the sum of both halves' distances and stops at a limit beyond the nearest
cell. The limit is measured so that the wanted share of partners that are just
near enough is found. All vectors met in the visited cells are then compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.operators.components import connected_components
from marque.session import checkpoint_root

#: Vectors a cell should hold on average, and the most codes a half may have.
CELL_ROWS, MAX_CODES = 48, 1024

#: Vectors of a cell, and searches in it, that one task compares at once.
BLOCK_ROWS = 2048


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows of length 1 in double precision,
    shorter ones filled up with zeros. Rows that are null, zero or hold a
    missing or non-finite component are all NaN."""
    out = np.zeros((len(column), width))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
    out[np.arange(width) < sizes[:, None]] = values
    with np.errstate(all="ignore"):
        out /= np.abs(out).max(1, initial=0, keepdims=True)  # keeps squares in range
        return out / np.linalg.norm(out, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks of both halves and how far beyond the nearest cell to search."""

    codes: tuple[np.ndarray, np.ndarray]
    limit: float = 0.0

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each row's halves to each code, up to a constant of the row."""
        halves = np.split(rows, [self.codes[0].shape[1]], axis=1)
        return [(c**2).sum(1) - 2 * half @ c.T for half, c in zip(halves, self.codes)]

    def visits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each row, and the (row, cell) pairs that searches visit.

        Codes are taken by distance. With the i-th nearest code of one half
        only as many of the other are visited as keep the sum in the limit."""
        first, second = self.distances(rows)
        a, b = first.argsort(1), second.argsort(1)
        first, second = np.take_along_axis(first, a, 1), np.take_along_axis(second, b, 1)
        limit, count = first[:, 0] + second[:, 0] + self.limit, second.shape[1]
        found = []
        for i in range(first.shape[1]):
            row, j = np.nonzero(second <= (limit - first[:, i])[:, None])
            if not len(row):
                break
            found.append((row, a[row, i] * count + b[row, j]))
        row, cell = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(row, kind="stable")
        return a[:, 0] * count + b[:, 0], row[order], cell[order]


def learn_index(sample: np.ndarray, codes: int, cosine: float, recall: float) -> MultiIndex:
    """An index with ``codes`` codes for each half, learned by k-means.

    For vectors of the sample, partners are made in random directions at just
    the given cosine. The limit is the least with which the share ``recall`` of
    the partners would be found, by the search of either side."""
    rng, half = np.random.default_rng(7), (sample.shape[1] + 1) // 2
    books = []
    for rows in (sample[:, :half], sample[:, half:]):
        book = rows[rng.choice(len(rows), codes, replace=False)]
        for _ in range(12):
            code = ((book**2).sum(1) - 2 * rows @ book.T).argmin(1)
            sums, sizes = np.zeros_like(book), np.bincount(code, minlength=codes)
            np.add.at(sums, code, rows)
            book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
        books.append(book)
    index = MultiIndex(tuple(books))
    rows = sample[:4096]
    aside = rng.normal(size=rows.shape)
    aside -= (aside * rows).sum(1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    sides = [index.distances(r) for r in (rows, cosine * rows + np.sqrt(1 - cosine**2) * aside)]
    at = np.arange(len(rows))
    beyond = [
        sum(d[at, e.argmin(1)] - d.min(1) for d, e in zip(here, there)) for here, there in (sides, sides[::-1])
    ]
    return MultiIndex(index.codes, float(np.quantile(np.minimum(*beyond), recall, method="higher")) + 1e-9)


def _keys(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A digest of each vector; null for one that links with nothing."""
    for batch in batches:
        ids, vectors = batch.columns
        rows = unit_rows(vectors, width)
        keys = [None if np.isnan(row[0]) else blake2b(row.tobytes(), digest_size=16).digest() for row in rows]
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), vectors], names=["vec_id", "key", "embedding"])


def _file(batches: Iterable[pa.RecordBatch], width: int, index: MultiIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            some = batch.slice(start, 1024)
            home, row, cell = index.visits(unit_rows(some.column("embedding"), width))
            ends = np.searchsorted(row, np.arange(len(some) + 1)).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(home.astype(np.int32)), visits], names=[*some.schema.names, "home", "visits"])


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a table of which searches (rows) are near which vectors (columns):
    the column that stands for each row's and each column's connected part."""
    label, none = np.arange(near.shape[1]), near.shape[1]
    while True:
        rows = np.where(near, label, none).min(1, initial=none)
        columns = np.minimum(label, np.where(near, rows[:, None], none).min(0, initial=none))
        columns = columns[columns]
        if (columns == label).all():
            return rows, columns
        label = columns


def _compare(table: pa.Table, width: int, cosine: float) -> pa.Table:
    """Partners of each vector in one block of a cell, and links that join all of them."""
    searching = table.column("searching").to_numpy()
    vectors, homes = unit_rows(table.column("embedding").combine_chunks(), width), table.column("home").to_numpy()
    copies, visits = table.column("copies").to_numpy(), table.column("visits").combine_chunks()
    keys = table.column("key").to_pylist()
    u, v = np.flatnonzero(searching), np.flatnonzero(~searching)
    near = vectors[u] @ vectors[v].T >= cosine
    itself = {keys[i]: place for place, i in enumerate(v)}
    for place, i in enumerate(u):
        if keys[i] in itself:
            near[place, itself[keys[i]]] = False
    u, v, near = u[near.any(1)], v[near.any(0)], near[near.any(1)][:, near.any(0)]
    # a vector whose own search comes to its partner's cell counts the partner there
    places, place = np.unique(homes[u], return_inverse=True)
    comes = np.array([np.isin(places, visits[int(i)].values.to_numpy()) for i in v], bool).reshape(len(v), len(places))
    partners = np.r_[near @ copies[v], copies[u] @ (near & ~comes.T[place])]
    rows, columns = spanning_links(near)
    nodes = table.select(["vec_id", "key"])
    own, other = nodes.take(np.r_[u, v]), nodes.take(v[np.r_[rows, columns]])
    return pa.table({"a": own["vec_id"], "a_key": own["key"], "b": other["vec_id"], "b_key": other["key"], "partners": pa.array(partners, pa.int64())})


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97, sample_rows: int = 16_384
) -> DataFrame:
    """Partners and group of each row of ``vectors`` (vec_id, embedding).

    Returns (vec_id, n_links, component_id): the number of other rows found with
    a cosine of at least ``cosine``, computed in double precision, and the smallest
    ``vec_id`` reachable over such links, the row's own included. No pair below
    ``cosine`` is linked. At least the share ``recall`` of the pairs just at
    ``cosine`` is found, and more of nearer ones. Codebooks are learned from
    ``sample_rows`` vectors; every vector is indexed and searched for.

    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing, and neither does a row without ``vec_id``, whose
    ``component_id`` is null. Shorter vectors count as filled up with zeros.
    Rows that repeat an id are vectors like any others. Further columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    width = max(2, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    kind = vectors.schema["embedding"].dataType.simpleString()
    keyed = vectors.mapInArrow(partial(_keys, width=width), f"vec_id long, key binary, embedding {kind}")
    # equal vectors are one node from here on
    nodes = keyed.where("key is not null and vec_id is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")
    ).checkpoint()
    sample = nodes.orderBy(F.xxhash64("key"), "key").limit(sample_rows).select("embedding").toArrow()
    if not len(sample):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    codes = int(min(MAX_CODES, len(sample), 1 + (nodes.count() / CELL_ROWS) ** 0.5))
    index = learn_index(unit_rows(sample["embedding"].combine_chunks(), width), codes, cosine, recall)
    filed = nodes.mapInArrow(
        partial(_file, width=width, index=index), f"key binary, vec_id long, copies long, embedding {kind}, home int, visits array<int>"
    ).checkpoint()

    # a cell with many vectors or searches is dealt over a grid of blocks
    blocks = lambda n: F.ceil(F.coalesce(n, F.lit(0)) / BLOCK_ROWS).cast("int")
    sizes = filed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(blocks(F.count(F.lit(1))).alias("across")).join(
        filed.groupBy(F.col("home").alias("cell")).agg(blocks(F.count(F.lit(1))).alias("down")), "cell"
    )
    deal = lambda n: F.pmod(F.xxhash64("key"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    members = filed.withColumn("cell", F.col("home")).join(sizes, "cell").withColumns({"row": deal(F.col("down")), "searching": F.lit(False)})
    searches = filed.withColumn("cell", F.explode("visits")).withColumn("visits", F.lit(None).cast("array<int>")).join(sizes, "cell")
    searches = searches.withColumns({"column": deal(F.col("across")), "searching": F.lit(True)})
    met = members.withColumn("column", every(F.col("across"))).unionByName(searches.withColumn("row", every(F.col("down"))))
    found = met.groupBy("cell", "row", "column").applyInArrow(
        lambda table: _compare(table, width, cosine), "a long, a_key binary, b long, b_key binary, partners long"
    ).checkpoint()

    node = lambda id, key: F.struct(F.col(id).alias("id"), F.col(key).alias("key"))
    labels = connected_components(
        filed.select(node("vec_id", "key").alias("node")), found.select(node("a", "a_key").alias("a"), node("b", "b_key").alias("b"))
    ).select("node.key", F.col("label.id").alias("component_id"))
    partners = found.groupBy(F.col("a_key").alias("key")).agg(F.sum("partners").alias("partners"))
    known = nodes.select("key", "copies").join(labels, "key").join(partners, "key", "left")
    rows = keyed.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("key")).alias("key"))
    return rows.join(known, "key", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("partners", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )

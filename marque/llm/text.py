"""Words and word hashes of many texts at once, for tasks that see Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Words are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: The same characters at which ``bytes.split`` splits, for Spark's regular expressions.
WHITE_SPACE = r"[\x20\x09-\x0D]"

#: Text that a task handles at once. Bounds its memory whatever the batch size.
CHUNK_BYTES = 6 << 20


def utf8(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def chunks(batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[list, ...]]:
    """The rows of ``batches`` as lists, one for each column, with about
    ``size`` bytes of the last column in each chunk. A longer row comes alone."""
    for batch in batches:
        *others, texts = batch.columns
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield (*(c.slice(start, stop - start).to_pylist() for c in others), texts.slice(start, stop - start).to_pylist())
            start = stop


def hashed_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, a 64-bit hash of each, and the number
    of words up to each text's start (one entry more than texts)."""
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.split()
        starts[i + 1] = len(words)
    return words, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), starts


def window_hashes(hashes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` neighbours in ``hashes``.

    It is a sum with a fixed odd factor for each place. Two seeds together
    give a 128-bit hash.
    """
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    factors = np.random.default_rng(seed).integers(0, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    for place, factor in enumerate(factors):
        out += hashes[place : place + n] * factor
    return out


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")

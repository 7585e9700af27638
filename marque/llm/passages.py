"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words of one document. Windows are
compared by super-k-mers: consecutive windows that share their minimiser (the
smallest hash of two neighbouring words in the window) travel to the
minimiser's bucket as one packed string, and there all windows are sorted to
find those that several documents hold. Equal windows have the same
minimiser, so they meet in one bucket.

A task settles the windows that repeat among its own texts before anything
travels. A passage held by very many documents so reaches its bucket once for
each chunk of text and not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.text import chunks, hashed_words, utf8, window_hashes

#: Input text for each bucket. Its super-k-mers hold about three times as much.
BUCKET_BYTES = 8 << 20

_RUNS = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()), ("stops", pa.binary()), ("text", pa.binary())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("span", pa.int64())])


def in_smaller_document(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window, given as two hashes, whether a smaller id has it too."""
    if not len(ids):
        return np.zeros(0, bool)
    order = np.argsort(first, kind="stable")
    new = np.r_[True, np.diff(first[order]) != 0]
    other = np.r_[True, np.diff(second[order]) != 0]
    if (other & ~new).any():  # different windows agree in the first hash
        order = np.lexsort((second, first))
        new = np.r_[True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)]
    smallest = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    out = np.empty(len(ids), bool)
    out[order] = ids[order] > smallest[np.cumsum(new) - 1]
    return out


def covered(ids: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges (id, start, stop) that windows cover, overlaps joined.

    The windows come in the order of their starts within each id."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + width)
    last = np.roll(new, -1)
    return ids[new], starts[new], starts[last] + width


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def _pack(batches: Iterable[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for ids, texts in chunks(batches):
        words, hashes, starts = hashed_words(texts)
        if len(words) < width:
            continue
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        place = np.arange(len(words)) - starts[text]
        ids = np.array(ids, np.int64)[text]
        at = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :])
        repeated = in_smaller_document(window_hashes(hashes, width, 1)[at], window_hashes(hashes, width, 2)[at], ids[at])
        rows = []
        settled = covered(ids[at[repeated]], place[at[repeated]], width)
        if len(settled[0]):
            rows.append((int(settled[0][0] % buckets), *(x.astype(t).tobytes() for x, t in zip(settled, ("i8", "i4", "i4"))), None))
        at = at[~repeated]
        if len(at):
            minimiser = smallest_in_windows(window_hashes(hashes, 2, 3), width - 1)[at]
            new = np.r_[True, (np.diff(at) != 1) | (np.diff(minimiser) != 0)]
            first, stop = at[new], at[np.roll(new, -1)] + width
            bucket = (minimiser[new] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            for run in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                lines = b"\n".join([b" ".join(words[a:b]) for a, b in zip(first[run].tolist(), stop[run].tolist())])
                rows.append((int(bucket[run[0]]), ids[first[run]].tobytes(), place[first[run]].astype("i4").tobytes(), None, pack(lines)))
        for some in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[some : some + 1000]), _RUNS)], schema=_RUNS)


def _sort_bucket(table: pa.Table, width: int) -> pa.Table:
    unpack = zstandard.ZstdDecompressor().decompress
    first, second, ids, places, out = [], [], [], [], []
    for row in table.to_batches(max_chunksize=64):
        for owner, start, stop, text in zip(*(row.column(n) for n in ("ids", "starts", "stops", "text"))):
            owner, start = np.frombuffer(owner.as_py(), "i8"), np.frombuffer(start.as_py(), "i4")
            if not text.is_valid:
                out.append((owner, start, np.frombuffer(stop.as_py(), "i4")))
                continue
            _, hashes, starts = hashed_words(unpack(text.as_py()).split(b"\n"))
            line = np.repeat(np.arange(len(owner)), np.diff(starts))
            at = np.flatnonzero(line[: len(line) - width + 1] == line[width - 1 :])
            first.append(window_hashes(hashes, width, 1)[at])
            second.append(window_hashes(hashes, width, 2)[at])
            ids.append(owner[line[at]])
            places.append((start[line[at]] + at - starts[line[at]]).astype("i4"))
    if ids:
        ids, places = np.concatenate(ids), np.concatenate(places)
        repeated = in_smaller_document(np.concatenate(first), np.concatenate(second), ids)
        ids, places = ids[repeated], places[repeated]
        order = np.lexsort((places, ids))
        out.append(covered(ids[order], places[order], width))
    ids, starts, stops = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*out)) or [[]] * 3))
    return pa.Table.from_arrays([pa.array(ids, pa.int64()), pa.array(starts.astype("i8") << 32 | stops.astype("i8"))], schema=_SPANS)


def _keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, spans, texts in chunks(batches):
        kept, total, removed = [], [], []
        for found, text in zip(spans, texts):
            words = text.split()
            total.append(len(words))
            if found:
                stays = np.ones(len(words), bool)
                for span in found:
                    stays[span >> 32 : span & 0xFFFFFFFF] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "text": kept, "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` (doc_id, text) without the words of passages seen before.

    A word goes if it lies in a window of ``width`` words whose word sequence
    also starts in a document with a smaller ``doc_id``. Windows are judged on
    the input texts. A repeat within one document alone stays, and so does a
    text of fewer than ``width`` words.

    Returns (doc_id, text, n_words, n_removed): the words that stay, joined
    by one space, and the numbers of words before and removed. A null text
    counts as empty. A row without ``doc_id`` is returned with all its words
    and removes none elsewhere. Rows that repeat an id and its text are
    treated alike, and none removes words of the other. Further columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8())
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    runs = docs.where("doc_id is not null").mapInArrow(partial(_pack, width=width, buckets=buckets), "bucket int, ids binary, starts binary, stops binary, text binary")
    spans = runs.groupBy("bucket").applyInArrow(lambda t: _sort_bucket(t, width), "doc_id long, span long")
    spans = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "spans", "text").mapInArrow(_keep, "doc_id long, text string, n_words long, n_removed long")

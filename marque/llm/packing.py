"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut, all others stay whole. The pieces
are placed by best-fit decreasing: the longest first, each into the open
sequence with the least room that still holds it. A segment tree over the
amounts of room finds that sequence in logarithmic time. Pieces are dealt at
random into groups of equal size that are packed side by side.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marque.llm.text import chunks, utf8
from marque.session import new_work_dir

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that stand for their whole name wherever it occurs in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Pieces that are packed together in one task.
GROUP_PIECES = 100_000

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


@lru_cache(1)
def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file, with ``SPECIAL_TOKENS``."""
    with open(ranks, "rb") as lines:
        pairs = map(bytes.split, lines)
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={b64decode(a): int(b) for a, b in pairs}, special_tokens=SPECIAL_TOKENS)


@lru_cache(1)
def _patient_tokenizer(ranks: str) -> Tokenizer:
    """The same vocabulary in a library that is slower but takes any text."""
    return Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")


def token_ids(text: str, ranks: str) -> np.ndarray:
    """The tokens of a text. A run of about a million white-space characters is too
    much for the faster tokenizer, so such a text goes to the other one."""
    try:
        return tokenizer(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_tokenizer(ranks).encode(text, add_special_tokens=False).ids, np.uint32)


def _cut(batches: Iterable[pa.RecordBatch], ranks: str, end: int, capacity: int) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in chunks(batches, 1 << 20):
        rows = []
        for doc_id, text in zip(doc_ids, texts):
            ids = np.append(token_ids(text.decode("utf-8", "replace"), ranks), end).astype("<u4")
            stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            rows += [(doc_id, n, max(0, stop - capacity), min(stop, capacity), ids[max(0, stop - capacity) : stop].tobytes()) for n, stop in enumerate(stops)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)


class OpenSequences:
    """Sequences by the room they have left, for searches by a least room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node //= 2

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the least room of at least ``length``, and that room."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: what follows lies further up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for pieces of these lengths, from 1 to ``capacity``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ones, used = OpenSequences(capacity), 0
    for place in np.argsort(-lengths, kind="stable"):
        length = int(lengths[place])
        sequence, room = open_ones.take_tightest(length) or (used, capacity)
        used += sequence == used
        sequences[place], offsets[place] = sequence, capacity - room
        if room > length:
            open_ones.put(sequence, room - length)
    return sequences, offsets


def _place(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("row")
    sequences, offsets = best_fit(table.column("length").to_numpy(), capacity)
    group = table.column("group")[0].as_py() if len(table) else 0
    return pa.table({"row": table.column("row"), "sequence_id": sequences + (group << 32), "offset": offsets})


def tokenized_pieces(docs: DataFrame, ranks: str, end: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokens of ``docs`` (doc_id, text) in pieces of at most ``capacity``.

    Each text is followed by the token ``end``. Only a longer document is cut,
    into full pieces after a first one with the rest. Returns (row, doc_id,
    piece, start, length, ids): a number for the piece, its place in the
    document, the tokens before it, its tokens, and their ids as little-endian
    32-bit integers. The pieces are written to the shared work folder once.

    A null text counts as empty and gives a piece with ``end`` alone. Rows
    without ``doc_id`` and rows that repeat one are pieces of their own.
    Further columns are ignored.
    """
    table = new_work_dir(docs.sparkSession, "pieces")
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8()).mapInArrow(
        partial(_cut, ranks=ranks, end=end, capacity=capacity), "doc_id long, piece int, start long, length long, ids binary"
    )
    pieces.select(F.monotonically_increasing_id().alias("row"), "*").write.option("compression", "zstd").parquet(table)
    return docs.sparkSession.read.parquet(table)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """(row, sequence_id, offset) for each of ``pieces`` (row, length).

    The pieces of a sequence follow each other from offset 0 without gaps."""
    groups = 1 + pieces.count() // GROUP_PIECES
    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(lambda t: _place(t, capacity), "row long, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """(sequence_id, ids) with the tokens of all pieces of a sequence in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda a, part: F.concat(a, part["ids"]))
    return pieces.join(places, "row").groupBy("sequence_id").agg(ids.alias("ids"))


def pack_report(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Where each piece of each document went: (doc_id, piece, start, length,
    ids_crc32, sequence_id, offset). ``ranks`` defaults to the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = tokenized_pieces(docs, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    digests = pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(place_pieces(pieces), "row").drop("row")

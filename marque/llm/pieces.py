"""SentencePiece encoding and decoding of text columns.

The scores of a BPE model are the order of its merges and no likelihoods, so
a word's lattice is folded by the best score that joins two neighbours until
none is left, where a unigram model would add up scores. The result equals
the library's.

A text's tokens depend on that text and the fixed vocabulary alone, so each
task encodes the texts it reads and nothing is shuffled. It takes a chunk of
texts at once, folds each distinct word of the chunk once, and all words of
about the same length together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.llm.text import chunks, utf8

#: Stands for a space in pieces.
MARK = "▁"

#: No piece of the model goes beyond one of these.
WORD = rf"{MARK}*[^{MARK}\n]+|{MARK}+|\n"

#: Longer words, mostly no words, go to the library: the fold's time grows with the square of the length.
LONG_WORD = 64

#: The ids of the 256 bytes follow the three special ones.
FIRST_BYTE = 3

_NONE = np.int32(2**31 - 1)


class Merges(NamedTuple):
    """What a model joins: ``keys`` are pairs of neighbouring pieces in
    order, ``ranks`` and ``ids`` belong to the piece that each pair makes.
    Both end with an entry for pairs that make none. ``letters`` has the
    piece of each code point, or -1."""

    keys: np.ndarray
    ranks: np.ndarray
    ids: np.ndarray
    letters: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The entry of each pair of pieces."""
        pairs = left.astype(np.int64) << 32 | right
        places = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[places] == pairs, places, len(self.keys) - 1)


@lru_cache(1)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(1)
def load_merges(path: str) -> Merges:
    library = load_model(path)
    pieces = {library.id_to_piece(i): i for i in range(library.vocab_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
    pairs = sorted((pieces[p[:i]] << 32 | pieces[p[i:]], n) for p, n in pieces.items() for i in range(1, len(p)) if p[:i] in pieces and p[i:] in pieces)
    keys, ids = np.array([*pairs, (2**63 - 1, 0)], np.int64).T
    # equal scores stay equal: of these the first in the word is joined first
    ranks = np.unique([-library.get_score(int(i)) for i in ids], return_inverse=True)[1].astype(np.int32)
    ranks[-1] = _NONE
    letters = np.full(0x110000, -1, np.int32)
    for piece, n in pieces.items():
        if len(piece) == 1:
            letters[ord(piece)] = n
    return Merges(np.ascontiguousarray(keys), ranks, ids.astype(np.int32), letters)


def _fold(words: np.ndarray, merges: Merges) -> np.ndarray:
    """Join the pieces of each row of ``words`` until no two neighbours make
    a piece. Rows start and end with ``_NONE``, which also takes the place of
    pieces that were joined to the one before."""
    count, width = words.shape
    pieces = words.ravel()
    before, after = np.arange(-1, len(pieces) - 1), np.arange(1, len(pieces) + 1)
    found = np.append(merges.find(pieces[:-1], pieces[1:]), len(merges.keys) - 1)
    ranks = merges.ranks[found].reshape(count, width)
    rows = np.arange(count)
    while len(rows):
        best = ranks[rows].argmin(1) + rows * width
        more = ranks.ravel()[best] != _NONE
        rows, best = rows[more], best[more]
        gone = after[best]
        pieces[best], pieces[gone] = merges.ids[found[best]], _NONE
        ranks.ravel()[gone] = _NONE
        after[best] = after[gone]
        before[after[best]] = best
        for left in (before[best], best):
            found[left] = merges.find(pieces[left], pieces[after[left]])
            ranks.ravel()[left] = merges.ranks[found[left]]
    return pieces.reshape(count, width)


def encode_words(words: list[str], model: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all ``words``, spaces as marks, one after another,
    and the number of ids up to each word's start (one entry more than words)."""
    merges, library = load_merges(model), load_model(model)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    pieces = merges.letters[letters]
    # a character without a piece becomes its bytes
    unknown = pieces < 0
    sizes = np.where(unknown, 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000), 1)
    pieces = np.repeat(pieces, sizes)
    pieces[pieces < 0] = np.frombuffer(letters[unknown].tobytes().decode("utf-32-le").encode(), "u1") + np.int32(FIRST_BYTE)
    ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, words)])]
    starts, lengths = ends[:-1], np.diff(ends)

    counts, parts = np.zeros(len(words), np.int64), []
    widths = [0, *(2**i for i in range(2, LONG_WORD.bit_length()))]
    for shorter, width in zip(widths, widths[1:]):
        chosen = np.flatnonzero((lengths > shorter) & (lengths <= width))
        if not len(chosen):
            continue
        places = np.arange(-1, width + 1)
        inside = (places >= 0) & (places < lengths[chosen, None])
        rows = np.full(inside.shape, _NONE)
        rows[inside] = pieces[(starts[chosen, None] + places)[inside]]
        rows = _fold(rows, merges)
        counts[chosen] = (rows != _NONE).sum(1)
        parts.append((chosen, rows[rows != _NONE]))
    for word in np.flatnonzero(lengths > LONG_WORD):
        # behind a line feed nothing is put before the word; its two tokens go again
        ids = np.array(library.encode("\n" + words[word].replace(MARK, " "))[2:], np.int32)
        counts[word] = len(ids)
        parts.append((np.array([word]), ids))
    ends = np.append(0, np.cumsum(counts))
    tokens = np.zeros(ends[-1], np.int32)
    for chosen, ids in parts:
        tokens[_places(ends[chosen], counts[chosen])] = ids
    return tokens, ends


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[0]`` numbers from ``starts[0]`` on, then those of the next."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _encode(batches: Iterable[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    find = re.compile(WORD).findall
    for doc_ids, texts in chunks(batches):
        numbers, codes = WordNumbers(), []
        for text in texts:
            words = find(MARK + text.decode("utf-8", "replace").replace(" ", MARK)) if text else []
            codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        tokens, starts = encode_words(list(numbers), model)
        words = np.concatenate(codes)
        lengths = np.diff(starts)[words]
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, codes)])]
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[_places(starts[words], lengths)]))
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids], ["doc_id", "ids"])


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids) with the SentencePiece token ids of each text of ``docs``.

    ``model`` defaults to the 32k model in the folder that TOKENIZER_DIR
    names. A null or empty text has no tokens. Rows without ``doc_id`` and
    rows that repeat one are encoded like all others. Further columns are
    ignored.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8())
    return rows.mapInArrow(partial(_encode, model=model), "doc_id long, ids array<int>")


def decoded(ids: Column, model: str | None = None) -> Column:
    """The text of an array of token ids."""
    library = load_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codes = [library.id_to_piece(i)[3:5] if library.is_byte(i) else "" if library.is_control(i) else library.id_to_piece(i).replace(MARK, " ").encode().hex() for i in range(library.vocab_size())]
    table = F.from_json(F.lit(json.dumps(codes)), "array<string>")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "utf-8")
    return F.substr(text, F.lit(2))  # without the space put before each text

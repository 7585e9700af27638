"""Packed sequences hold all tokens of all documents once, and few are needed."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marque.llm.packing import best_fit, pack_report, packed_sequences, place_pieces, token_ids, tokenized_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_round_trip(spark):
    rng = random.Random(7)
    words = ["the", " Straße", "\n\n", "  ", "1234567", "don't", "😀", "<|endoftext|>", "ñandú", "!!!"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 5, 50, 300, 900])))) for i in range(80)]
    rows += [(100, None), (None, "no id"), (None, "no id"), (101, " " * 5000 + "x" * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = tokenized_pieces(docs, RANKS, capacity=256)
    places = place_pieces(pieces, 256)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packed_sequences(pieces, places).collect()}
    assert max(map(len, sequences.values())) <= 256
    found, filled = defaultdict(list), 0
    for r in pieces.join(places, "row").orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert (sequences[r.sequence_id][r.offset : r.offset + r.length] == ids).all() and len(ids) == r.length
        filled += r.length
        if r.doc_id is not None:
            assert r.start == len(found[r.doc_id]) and (r.piece == 0 or r.length == 256)
            found[r.doc_id] += ids.tolist()
    assert filled == sum(map(len, sequences.values()))
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows if i is not None}


def test_special_tokens_inside_a_text_are_single_ids(spark):
    text = "Ends with  <|endoftext|><|endoftext|> x<|endoftext|"  # made up for the test
    ids = np.frombuffer(tokenized_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).first().ids, "<u4").tolist()
    assert ids.count(50256) == 2
    assert ids == Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids + [2]


def test_long_white_space_gets_its_tokens():
    text = "a" + " " * 2_000_000 + "b\n<|endoftext|>"
    ids = token_ids(text, RANKS)
    assert len(ids) > 1_000_000 and ids[-1] == 50256
    short = token_ids("a" + " " * 1000 + "b\n<|endoftext|>", RANKS)
    assert set(ids) == set(short) and (ids[-4:] == short[-4:]).all()


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array(random.Random(8).choices(range(1, 101), k=2000))
    sequences, offsets = best_fit(lengths, 100)
    rooms, plain = [], np.zeros(len(lengths), int)
    for i in np.argsort(-lengths, kind="stable"):
        room = min((r for r in rooms if r >= lengths[i]), default=None)
        if room is None:
            rooms.append(room := 100)
        rooms[rooms.index(room)] -= lengths[i]
        plain[i] = 100 - room
    assert len(set(sequences)) == len(rooms) and (offsets == plain).all()


def test_empty_table(spark):
    assert pack_report(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []

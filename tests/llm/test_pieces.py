"""Tokens equal to the library's, and decoding gives the text back."""

import os
import random

import sentencepiece

from marque.llm.pieces import MARK, WORD, decoded, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_and_round_trip(spark, data_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(5)
    parts = ["the", "Straße", "  ", "\n", "\t", " ", "😀", "don't", "1234", "internationalization", "ñandú", MARK, "<s>", "aaaa", "x" * 90, "."]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(120)] + [(500, None), (None, "a b"), (501, "a b"), (501, "a b"), (502, "ab" * 20000)]
    rows += [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).selectExpr("doc_id + 1000", "text").limit(60).collect()]
    tokens = encode(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int"), MODEL)
    got = sorted(((r.doc_id or -1, r.ids, r.text) for r in tokens.withColumn("text", decoded(tokens["ids"], MODEL)).collect()))
    assert got == sorted((i or -1, library.encode(t or ""), (t or "").replace(MARK, " ")) for i, t in rows)


def test_no_piece_goes_beyond_a_word():
    import re

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert all(re.fullmatch(WORD, library.id_to_piece(i)) for i in range(259, library.vocab_size()))


def test_empty_table(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_nothing_is_shuffled_or_written(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    tokens = encode(docs, MODEL)
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Scan parquet" not in plan


def test_words_of_every_length(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(8)
    # made-up words around the widths that are folded together, with characters that have no piece
    words = ["".join(rng.choices("aetionsr͸😀é", weights=[9] * 8 + [1] * 3, k=k)) for k in range(1, 140)]
    rows = [(n, word) for n, word in enumerate(words)] + [(1000, " ".join(words))]
    got = {r.doc_id: r.ids for r in encode(spark.createDataFrame(rows, "doc_id long, text string"), MODEL).collect()}
    assert got == {n: library.encode(text) for n, text in rows}

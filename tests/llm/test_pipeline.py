"""The stages in a row on rows made up for the test, secrets included."""

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    prose = lambda: ". ".join(" ".join("".join(rng.choices("abcdefghik", k=rng.randint(2, 8))) for _ in range(15)) for _ in range(20)) + "."
    texts = [prose() for _ in range(60)]
    rows = list(enumerate(texts))
    rows += [(100, texts[5].replace(" ", "  ")), (101, texts[6] + " end"), (102, "BUY!! NOW!! " * 50), (103, prose() + " password=hunter2hunter2"), (104, None), (None, texts[7])]
    spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], "doc_id long, text string, n_chars long, entry string").write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
        seen.append(docs)
    assert all(d.columns == ["doc_id", "text", "n_chars", "entry"] for d in seen[:4])
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in seen]
    assert {r[0] for r in rows} - ids[0] == {102, 104}
    assert ids[0] - ids[1] == {5, None} and ids[1] - ids[2] == {101} and ids[2] == ids[3] == ids[4]
    clean = seen[3].where("doc_id = 103").first()
    assert clean.text.endswith(" [secret]") and clean.n_chars == len(clean.text)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_rows_with_missing_or_repeated_ids(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefghik", k=rng.randint(2, 8))) for _ in range(300)) + "."
    a, b, c, d = (prose() for _ in range(4))
    bad = "BUY!! NOW!! " * 50

    def left(stage, rows):
        path = str(tmp_path / stage.__name__)
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
        return sorted(((r.doc_id or 0, r.text) for r in stage(spark, spark.read.parquet(path), path).collect()))

    good = [(i, prose()) for i in range(10, 60)]
    assert left(corpus_pipeline.drop_low_quality, [*good, (1, a), (1, bad), (None, bad), (None, b)]) == sorted([*good, (1, a), (0, b)])
    copies = [(1, a), (1, a), (2, b), (2, c), (3, c + " "), (None, d), (None, d), (None, a), (5, b)]
    assert left(corpus_pipeline.drop_exact_copies, copies) == sorted([(1, a), (2, b), (3, c + " "), (0, d)])
    near = [(1, a), (1, a), (2, b), (2, c), (1, c), (None, d), (None, d), (None, a), (5, b)]
    assert left(corpus_pipeline.drop_near_copies, near) == sorted([(1, a), (2, b), (1, c), (0, d)])

"""Groups of equal texts against a plain statement of the rule."""

import hashlib
import random
import re

from marque.llm.exact import group_copies, track_copies


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def test_groups(spark):
    rng = random.Random(4)
    texts = ["", None, " \n\t\v\f\r", "a b", "ab", "a b", "é 😀", "é😀", "é\n\n😀", "x" * 30000, "x " * 30000]
    rows = [(i, rng.choice(texts)) for i in range(100)]
    docs = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, text string, digest string")
    got = group_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in got} == expected(rows) and len(got) == 100


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    got = group_copies(spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert group_copies(spark.createDataFrame([], schema)).collect() == []


def test_state_lasts_over_runs(spark, tmp_path):
    schema = "doc_id long, digest string, n_chars long, file string"
    for rows in ([(5, "d", 3, "f"), (6, "e", 1, "f")], [(2, "d", 3, "g"), (9, "d", 2, "g")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        track_copies(stream, str(tmp_path / "state"), str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out")).selectExpr("batch", "digest", "-keep.minus_id", "group_size").collect()
    assert sorted(map(tuple, got)) == [(0, "d", 5, 1), (0, "e", 6, 1), (1, "d", 2, 3)]

"""Outputs that are replaced or added to, with broken writes lying about."""

import json

import pytest

from marque.sources import lead_store, releases
from marque.sources.document_files import read_document_files
from marque.sources.tables import SCHEMAS


def numbers(spark, out):
    return sorted(r.id for p in releases.current_parts(spark, out) for r in spark.read.parquet(p.folder).collect())


def test_readers_see_whole_writes_only(spark, tmp_path):
    out = str(tmp_path / "out")
    save = lambda *some: lambda folder: spark.createDataFrame([(n,) for n in some], "id long").write.parquet(folder)

    def broken(folder):
        save(9)(folder)
        raise RuntimeError("lost")

    assert releases.current_parts(spark, out) == []
    for write in (releases.replace, releases.add):
        with pytest.raises(RuntimeError):
            write(spark, out, broken)
    assert releases.current_parts(spark, out) == []
    releases.replace(spark, out, save(1))
    releases.add(spark, out, save(2), "stream", 0)
    releases.add(spark, out, save(2), "stream", 0)  # a replay
    releases.add(spark, out, save(3), "stream", 1)
    with pytest.raises(RuntimeError):
        releases.replace(spark, out, broken)
    assert numbers(spark, out) == [1, 2, 3]
    releases.replace(spark, out, save(4, 5))
    assert numbers(spark, out) == [4, 5] and releases.read_current(spark, out).count() == 2


def test_lead_collection_grows_where_it_is_read(spark, tmp_path):
    root, docs = str(tmp_path), '{"Brand": "%s", "Models": [{"Model": "7", "Derivatives": []}]}'
    spark.createDataFrame([("1", "007", "r", 0, None, None, docs % "007")], SCHEMAS["leads"]).write.parquet(f"{root}/leads.parquet")
    new = lambda *rows: spark.createDataFrame([(b, i, docs % b) for b, i in rows], "Brand string, id string, doc string")
    lead_store.add_documents(new(("007", "2"), ("é/ =", "1")), root, "stream", 0)
    lead_store.add_documents(new(("5", "1")), root)
    read = lambda where: sorted((r.Brand, r.id) for r in lead_store.read_leads(spark, where).collect())
    assert read(root) == [("007", "1"), ("007", "2"), ("5", "1"), ("é/ =", "1")]
    assert [r.Models[0].Model for r in lead_store.stored_by(spark, root, "stream").collect()] == ["7", "7"]
    assert lead_store.stored_before(spark, root, "stream").count() == 2

    other = str(tmp_path / "other")
    lead_store.branch(spark, root, other)
    lead_store.add_documents(new(("B", "1")), other)
    assert len(read(other)) == 5 and len(read(root)) == 4
    lead_store.replace_documents(new(("C", "1")), root)
    assert read(root) == [("C", "1")] and len(read(other)) == 5


def test_document_files(spark, tmp_path):
    docs = [
        {"Brand": "Wren", "id": "1", "Models": [{"Model": "Fen", "Derivatives": [{"Derivative": "] [", "VehicleInfo": {"Introduced": None}}]}], "x": {"y": None}},
        {"Brand": "Rök\n", "id": 2, "Models": None}, {"id": "3", "Models": []},
    ]
    (tmp_path / "a.json").write_text("﻿" + json.dumps(docs[:2], indent=4), encoding="utf-8")
    (tmp_path / "b.json").write_text(json.dumps(docs[2:], ensure_ascii=False) + "\n\n", encoding="utf-8")
    (tmp_path / "c.json").write_text("[\n]")
    rows = sorted(read_document_files(spark, str(tmp_path)).collect(), key=lambda r: r.id)
    assert [json.loads(r.doc) for r in rows] == docs
    assert [(r.Brand, r.id) for r in rows] == [("Wren", "1"), ("Rök\n", "2"), (None, "3")]
    assert [r.Models for r in rows] == [[("Fen", [("] [", (None, None))])], None, []]
    for text in ('[{"a": 1},', '{"a": 1}', '[{"a": 1}] 5'):
        (tmp_path / "d.json").write_text(text)
        with pytest.raises(Exception, match="not a JSON array"):
            read_document_files(spark, str(tmp_path)).collect()

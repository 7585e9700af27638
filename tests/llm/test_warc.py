"""Archives return what was written, also if pages hold record headers.

The pages and the archive records inside them are made up for the test."""

import hashlib

from marque.llm.warc import read_archives, write_archives

INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def records(spark, rows, path, parts=2):
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts), path)
    return read_archives(spark, path).collect()


def test_round_trip(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a/\r\n", long), (2, None, long), (5, "http://b/", long), (3, "u", None), (4, "u", "x"), (6, "u", "x"), (7, "u", "\r\n\r\na\r\n\r\n")]
    rows += [(10 + i, "u", "a" * i + INNER * (i % 4) + "WARC/1.1\r\n" * (i % 3)) for i in range(40)]
    got = {r.page_id: r for r in records(spark, rows, str(tmp_path / "w"))}
    assert got.keys() == {r[0] for r in rows}
    for i, _, html in rows:
        data, row = (html or "").encode(), got[i]
        refers = 5 if i in (1, 2) else None
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload == (None if refers else html or "")


def test_small_splits(spark, tmp_path):
    rows = [(i, "u", INNER * (i % 5) + "z" * 37 * i) for i in range(30)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "777")
    try:
        got = {r.page_id: r.payload for r in records(spark, rows, str(tmp_path / "w"), 1)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {i: html for i, _, html in rows}


def test_no_id_repeated_rows_and_empty_table(spark, tmp_path):
    rows = [(None, None, "y" * 2000), (3, "u", "y" * 2000), (3, "u", "y" * 2000)]
    assert sorted((r.page_id or 0, r.record_type) for r in records(spark, rows, str(tmp_path / "a"))) == [(0, "response"), (3, "response"), (3, "response")]
    assert records(spark, [], str(tmp_path / "b")) == []

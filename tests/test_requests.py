"""Responses to request bodies, and the documents they store.

The request bodies are made up for the test.
"""

import datetime

from marque.plans import requests as R
from marque.sources.tables import SCHEMAS

T0 = datetime.datetime(2024, 1, 1, 0, 0, 0)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


CASES = [
    ("a", 1, '[{"Brand":"Aster"},{"Brand":"Aster","note":1}]', 200, "ok", 2),
    ("b", 2, "[]", 200, "ok", 0),
    ("c", 3, "", 400, "empty", 0),
    ("d", 4, "null", 400, "empty", 0),
    ("e", 5, '[{"Brand":', 500, "malformed", 0),
    ("f", 6, '{"Brand":"Aster"}', 500, "not_array", 0),
    ("g", 7, '[{"Brand":"Aster"},{},{"Brand":"Boreal"}]', 500, "missing_brand", 1),
    ("h", 8, '[{"id":"1","Brand":"Aster"},{"id":"1","Brand":"Aster"}]', 500, "duplicate_id", 1),
    ("i", 9, '[{"id":"9","Brand":"Stored"}]', 500, "duplicate_id", 0),
    ("j", 10, '[{"Brand":""}]', 500, "missing_brand", 0),
]


def requests(spark, extra=()):
    rows = [(rid, at(m), "src", body) for rid, m, body, *_ in CASES] + list(extra)
    return spark.createDataFrame(rows, SCHEMAS["lead_requests"])


def stored(spark):
    return spark.createDataFrame([("9", "Stored", "old", 0, T0, [], "{}")], SCHEMAS["leads"])


def test_outcomes(spark):
    got = {r["request_id"]: (r["status"], r["reason"], r["stored"])
           for r in R.request_outcomes(requests(spark), stored(spark)).collect()}
    assert got == {rid: (s, reason, n) for rid, _, _, s, reason, n in CASES}


def test_documents_kept(spark):
    _, docs = R.outcomes_and_documents(requests(spark), stored(spark))
    got = sorted((r["request_id"], r["pos"], r["Brand"], r["id"]) for r in docs.collect())
    assert got == [("a", 0, "Aster", "a-0"), ("a", 1, "Aster", "a-1"), ("g", 0, "Aster", "g-0"),
                   ("h", 0, "Aster", "1")]
    note = [r["doc"] for r in docs.collect() if r["id"] == "a-1"][0]
    assert '"note":1' in note


def test_repeated_rows_are_separate_requests(spark):
    row = ("z", at(20), "src", '[{"Brand":"Aster"}]')
    df = spark.createDataFrame([row, row], SCHEMAS["lead_requests"])
    got = sorted((r["status"], r["reason"], r["stored"])
                 for r in R.request_outcomes(df, stored(spark)).collect())
    assert got == [(200, "ok", 1), (500, "duplicate_id", 0)]


def test_retry_conflicts_with_first_attempt(spark):
    body = '[{"Brand":"Aster"}]'
    df = spark.createDataFrame([("r", at(30), "src", body), ("r", at(31), "src", body)], SCHEMAS["lead_requests"])
    got = {r["received_at"]: r["conflict"] for r in R.reject_id_conflicts(df, stored(spark)).collect()}
    assert got == {at(31): "earlier_element"}


def test_split_and_validate(spark):
    df = requests(spark)
    classes = {r["request_id"]: (r["body_class"], r["n_elements"]) for r in R.validate_requests(df).collect()}
    assert classes["a"] == ("array", 2) and classes["b"] == ("array", 0) and classes["e"] == ("malformed", None)
    elements = R.split_documents(df).where("request_id = 'g'").orderBy("pos").collect()
    assert [(r["pos"], r["Brand"]) for r in elements] == [(0, "Aster"), (1, None), (2, "Boreal")]

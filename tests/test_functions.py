"""Edge cases of the column functions, one table per rule."""

import datetime
from json import loads

import pytest
from pyspark.sql import functions as F

from marque.functions import dates, json, text


def one_column(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_footer_markers(spark):
    cases = [
        ("x (12 rows affected) y", 12.0, None, True),
        ("(1 row affected)", None, None, False),
        ("Completion time: 10:00 UTC", None, "10:00", True),
        ("Completion time:", None, None, False),
        (None, None, None, False),
    ]
    df = one_column(spark, [c[0] for c in cases])
    got = df.select(
        text.rows_affected(F.col("c")), text.completion_time(F.col("c")), text.is_footer(F.col("c"))
    ).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


@pytest.mark.parametrize(
    "raw, derivative, package",
    [
        ("GT", "GT", None),
        ("GT [Tech", "GT", "Tech"),
        ("GT [A] 5dr [B]", "GT 5dr", "A"),
        ("GT [A] [B", "GT [B", "A"),
        ("GT []", "GT", ""),
        ("[A]", "", "A"),
        ("GT [A [B]]", "GT]", "A [B"),
        ("GT A]", "GT A]", None),
        ("GT [A]", "GT", "A"),
        (None, None, None),
    ],
)
def test_brackets(spark, raw, derivative, package):
    closed = text.close_bracket(F.col("c"))
    row = one_column(spark, [raw]).select(text.strip_packages(closed), text.package_of(closed)).first()
    assert tuple(row) == (derivative, package)


@pytest.mark.parametrize(
    "raw, cleaned, parsed",
    [
        ("Pack] 2019-05-01 00:00:00.000", "2019-05-01", datetime.date(2019, 5, 1)),
        ("5dr 2019-05-01 2020-01-01", "2019-05-01", datetime.date(2019, 5, 1)),
        ("2019-13-45", "2019-13-45", None),
        ("1999-12-31", None, None),
        ("01/05/2019", None, None),
        (None, None, None),
    ],
)
def test_introduced(spark, raw, cleaned, parsed):
    c = text.clean_introduced(F.col("c"))
    row = one_column(spark, [raw]).select(c, dates.parse_iso_date(c)).first()
    assert tuple(row) == (cleaned, parsed)


@pytest.mark.parametrize(
    "raw, cleaned, parsed",
    [
        ("2021-06-30 00:00:00.000", "2021-06-30", datetime.date(2021, 6, 30)),
        ("00:00:00.000 2021-06-30", "2021-06-30", datetime.date(2021, 6, 30)),
        ("0 2021-06-30", "2021-06-30", datetime.date(2021, 6, 30)),
        ("1998-01-01", "1998-01-01", datetime.date(1998, 1, 1)),
        ("01/02/2020 10:00", "10:00", None),
        ("9999-12-31", "9999-12-31", None),
        ("01/02/2020", None, None),
        ("0", None, None),
        ("   ", None, None),
        ("TBC", "TBC", None),
        ("　 0 2021-06-30 ", "2021-06-30", datetime.date(2021, 6, 30)),
        (None, None, None),
    ],
)
def test_discontinued(spark, raw, cleaned, parsed):
    c = text.clean_discontinued(F.col("c"))
    row = one_column(spark, [raw]).select(c, dates.parse_iso_date(c)).first()
    assert tuple(row) == (cleaned, parsed)


@pytest.mark.parametrize(
    "raw, parsed",
    [
        ("2023-02-30", None),
        ("2019-5-1", None),
        ("1677-09-21", None),
        ("1677-09-22", datetime.date(1677, 9, 22)),
        ("2262-04-11", datetime.date(2262, 4, 11)),
        ("2262-04-12", None),
        ("2019-05-01\n", None),
        ("2019-05-01T10:00:00", None),
    ],
)
def test_parse_dates(spark, raw, parsed):
    assert one_column(spark, [raw]).select(dates.parse_iso_date(F.col("c"))).first()[0] == parsed


def test_missing_tokens(spark):
    values = list(text.MISSING_TOKENS) + [" NULL", "none", "-", None]
    got = [r[0] for r in one_column(spark, values).select(text.null_if_missing(F.col("c"))).collect()]
    assert got == [None] * len(text.MISSING_TOKENS) + [" NULL", "none", "-", None]


@pytest.mark.parametrize(
    "body, cls, n",
    [
        ('[{"Brand":"Aster"},{"Brand":"Aster","note":1}]', "array", 2),
        ("[]", "array", 0),
        ('[\n  {"Brand": "Åster"}\n]', "array", 1),
        ('["\\u00c5ster"]', "array", 1),
        ("", "empty", None),
        ("  \n", "empty", None),
        ("null", "empty", None),
        (" null ", "empty", None),
        (None, "empty", None),
        ('[{"Brand":', "malformed", None),
        ('[{"Brand":"A"},]', "malformed", None),
        ('{"a":1,"a":2}', "malformed", None),
        ("[1] [2]", "malformed", None),
        ("[1] ]", "malformed", None),
        ("[1],[2]", "malformed", None),
        ("['a']", "malformed", None),
        ("/*c*/[1]", "malformed", None),
        ('{"Brand":"Aster"}', "not_array", None),
        ('"x"', "not_array", None),
        ("42", "not_array", None),
    ],
)
def test_body_class(spark, body, cls, n):
    df = spark.createDataFrame([(body,)], "body string")
    v = json.strict_json(F.col("body"))
    row = df.select(json.body_class(F.col("body")), F.size(json.array_elements(v))).first()
    assert row[0] == cls
    if n is not None:
        assert row[1] == n


def test_scalar_text(spark):
    elements = ['{"Brand":"Aster","id":"7"}', '{"Brand":12,"id":3}', '{"Brand":true,"id":true}',
                '{"Brand":null}', '{"Brand":{"x":1}}', "[1]", '{"id":"x"}']
    df = spark.createDataFrame([(e,) for e in elements], "e string")
    v = F.parse_json("e")
    got = [tuple(r) for r in df.select(
        json.scalar_text(v, "$.Brand", allow_bool=True), json.scalar_text(v, "$.id", allow_bool=False)
    ).collect()]
    assert got == [("Aster", "7"), ("12", "3"), ("true", None), (None, None), (None, None),
                   (None, None), (None, "x")]


def test_numbers_as_plain_digits(spark):
    numbers = {"1.50": "1.5", "1e2": "100", "100.0": "100", "-0": "0", "-0e1": "0", "-2.5E-3": "-0.0025", "1e25": "1" + "0" * 25, "70": "70"}
    df = spark.createDataFrame([(n, f'{{"id": {n}}}') for n in numbers], "n string, e string")
    assert dict(df.select("n", json.scalar_text(F.parse_json("e"), "$.id", allow_bool=False)).collect()) == numbers


def test_one_property_changes_and_no_other(spark):
    doc = '{"b": null, "a": {"x": [1, null, {"y": "\\u00e9\\n"}]}, "c": 1}'
    row = spark.createDataFrame([(doc,)], "d string").select(F.to_json(json.with_property(F.parse_json("d"), "c", F.parse_json(F.lit("[2]"))))).first()
    assert loads(row[0]) == {**loads(doc), "c": [2]}


def test_canonical_without_id(spark):
    docs = ['{"id":"1","b":1,"a":{"d":1,"c":2}}', '{"a":{"c":2,"d":1},"b":1,"id":"2"}',
            '{"a":{"c":2,"d":1},"b":2,"id":"3"}']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(json.canonical_without(F.parse_json("d"), "id")).collect()]
    assert got[0] == got[1] and got[0] != got[2]

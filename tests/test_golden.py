"""A small dirty export cleaned and normalized end to end.

The rows are made up for the test: three brands, one footer pair, and one
example of every repair the cleaning makes.
"""

import datetime

import pytest

from marque.plans import audit, cleaning, modeling
from marque.plans.cleaning import KnownBrands

D = datetime.date
RAW = [
    (1, "f.csv", None, "Nova", "1.2 SE", "2018-03-01 00:00:00.000", "2021-06-30 00:00:00.000"),
    (2, "f.csv", "Aster", "Nova", "1.6 GT [Tech]", "2020-01-01", "NULL"),
    (3, "f.csv", "Nova", "Aster", "1.6 GT [Tech", "2020-01-01 00:00:00.000", ""),
    (4, "f.csv", "2.0 D", "Ridge", "Boreal", "Pack] 2021-09-15", "0 2024-02-29"),
    (5, "f.csv", None, "Nova", "1.6 GT", "1999-12-31", "9999-12-31"),
    (6, "f.csv", None, None, "1.2 SE", "2022-05-05", None),
    (7, "f.csv", "Corvid", "Kite", "EV [Long] [Heat]", "2023-02-30", "soon"),
    (8, "f.csv", "Corvid", "Kite", "EV [Long]", "2023-02-31", "soon"),
    (10, "f.csv", "(8 rows affected)", None, None, None, None),
    (11, "f.csv", "Completion time: 2024-01-02T03:04:05", None, None, None, None),
]
SCHEMA = ("row_id bigint, export_file string, Brand string, Model string, Derivative string, "
          "Introduced string, Discontinued string")
KNOWN = KnownBrands.of(["Aster", "Boreal", "Corvid"])

CLEANED = [
    (1, "Aster", "Nova", "1.2 SE", D(2018, 3, 1), D(2021, 6, 30), None),
    (2, "Aster", "Nova", "1.6 GT", D(2020, 1, 1), None, "Tech"),
    (4, "Boreal", "Ridge", "2.0 D", D(2021, 9, 15), D(2024, 2, 29), None),
    (5, "Boreal", "Nova", "1.6 GT", None, None, None),
    (6, "Boreal", None, "1.2 SE", D(2022, 5, 5), None, None),
    (7, "Corvid", "Kite", "EV", None, None, "Long"),
    (8, "Corvid", "Kite", "EV", None, None, "Long"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, SCHEMA)


def test_clean_catalog(raw):
    got = sorted(tuple(r) for r in cleaning.clean_catalog(raw, KNOWN).collect())
    assert got == CLEANED


def test_audits(raw):
    assert audit.footer_rows_total(raw).first()[0] == 8.0
    assert [tuple(r) for r in audit.footer_completion_times(raw).collect()] == [("2024-01-02T03:04:05", 11)]
    repaired = cleaning.repaired_rows(raw, KNOWN).select("row_id", *cleaning.CLEAN_COLUMNS)
    assert cleaning.duplicate_row_count(repaired).first()[0] == 2
    check = cleaning.missing_value_check(cleaning.drop_duplicate_rows(repaired)).collect()
    assert all(r["any_missing"] for r in check)
    assert {r["column_name"]: r["missing"] for r in check}["Package"] == 4


def test_fill_audit_directions(raw):
    got = {r["row_id"]: (r["filled_brand"], r["direction"]) for r in audit.brand_fill_audit(raw, KNOWN).collect()}
    assert got == {1: ("Aster", "backward"), 5: ("Boreal", "forward"), 6: ("Boreal", "forward")}


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def _table(tables, name, cols):
    return sorted((tuple(r) for r in getattr(tables, name).select(*cols).collect()), key=_key)


def test_normalize_by_name(raw):
    tables = modeling.normalize(cleaning.clean_catalog(raw, KNOWN), keys="name")
    assert _table(tables, "brands", ["BrandID", "Brand"]) == [(1, "Aster"), (2, "Boreal"), (3, "Corvid")]
    assert _table(tables, "models", ["ModelID", "Model", "BrandID"]) == [
        (1, "Nova", 1), (2, "Ridge", 2), (3, "Nova", 2), (4, None, 2), (5, "Kite", 3)]
    assert _table(tables, "derivatives", ["DerivativeID", "Derivative", "ModelID"]) == [
        (1, "1.2 SE", 1), (2, "1.2 SE", 3), (3, "1.6 GT", 1), (4, "1.6 GT", 3), (5, "2.0 D", 2),
        (6, "1.2 SE", 4), (7, "EV", 5)]
    info = _table(tables, "vehicle_info", ["DerivativeID", "Introduced", "Discontinued"])
    early, late = (D(2018, 3, 1), D(2021, 6, 30)), (D(2022, 5, 5), None)
    expected = sorted(
        [(i, *early) for i in (1, 2, 6)] + [(i, *late) for i in (1, 2, 6)]
        + [(i, D(2020, 1, 1), None) for i in (3, 4)] + [(i, None, None) for i in (3, 4)]
        + [(5, D(2021, 9, 15), D(2024, 2, 29)), (7, None, None)],
        key=_key,
    )
    assert info == expected


def test_normalize_by_path(raw):
    tables = modeling.normalize(cleaning.clean_catalog(raw, KNOWN), keys="path")
    assert tables.derivatives.count() == 6
    assert tables.vehicle_info.count() == 6
    tagged = modeling.tagged(tables)
    ids = {(r["table"], r["id"]) for r in tagged.collect()}
    for r in tagged.where("table != 'brands'").collect():
        parent = {"models": "brands", "derivatives": "models", "vehicle_info": "derivatives"}[r["table"]]
        assert (parent, r["parent_id"]) in ids


def test_preview(raw):
    tables = modeling.normalize(cleaning.clean_catalog(raw, KNOWN), keys="name")
    got = modeling.preview(tables).collect()
    counts = {}
    for r in got:
        counts[r["table"]] = counts.get(r["table"], 0) + 1
    assert counts == {"brands": 3, "models": 5, "derivatives": 5, "vehicle_info": 5}
    assert sorted(r["id"] for r in got if r["table"] == "derivatives") == [1, 2, 3, 4, 5]


def test_swap_rules(spark):
    rows = [
        (1, "Nova", "Aster", "GT"), (2, "GT", "Nova", "Aster"), (3, "Nova", "Aster", "Boreal"),
        (4, "Boreal", "Aster", "GT"), (5, None, "Aster", "GT"), (6, "Nova", "aster", "GT"),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, Brand string, Model string, Derivative string")
    got = sorted(tuple(r) for r in cleaning.fix_swapped_fields(df, KNOWN).collect())
    assert got == [
        (1, "Aster", "Nova", "GT"), (2, "Aster", "Nova", "GT"), (3, "Boreal", "Nova", "Aster"),
        (4, "Aster", "Boreal", "GT"), (5, "Aster", None, "GT"), (6, "Nova", "aster", "GT"),
    ]


def test_impute_brand_model(spark):
    rows = [
        (1, None, None, "GT"), (2, None, "Kite", "GT"), (3, "Aster", "Nova", "GT"),
        (4, "Boreal", "Ridge", "GT"), (5, None, None, "EV"), (6, "Corvid", "Kite", None),
        (7, None, None, None),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, Brand string, Model string, Derivative string")
    got = sorted(tuple(r) for r in cleaning.impute_brand_model(df).select(
        "row_id", "Brand", "Model", "Derivative").collect())
    assert got == [
        (1, "Aster", "Nova", "GT"), (2, None, "Kite", "GT"), (3, "Aster", "Nova", "GT"),
        (4, "Boreal", "Ridge", "GT"), (5, None, None, "EV"), (6, "Corvid", "Kite", None),
        (7, None, None, None),
    ]

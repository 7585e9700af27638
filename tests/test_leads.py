"""Lead queries on a few stored documents, made up for the tests."""

import json

import pytest

from marque.plans import leads as L
from marque.sources.tables import SCHEMAS


def models(**derivatives):
    """Models by name, each with its derivatives as (name, vehicle info or None)."""
    return [
        {"Model": model, "Derivatives": [{"Derivative": name} | ({} if info is None else {"VehicleInfo": info}) for name, info in entries]}
        for model, entries in derivatives.items()
    ]


# (id, Brand, Models): what each is for stands beside it
STORED = [
    # on sale means an end date that is null, not one that is absent
    ("a", "Lumo", models(Dune=[("open", {"Introduced": "2021-05-05", "Discontinued": None}), ("unknown", {"Introduced": "2012-01-31"})])),
    # the same name under another brand, and a date just at the cutoff
    ("b", "Tarn", models(Dune=[("cutoff", {"Introduced": "2020-01-01", "Discontinued": "2020-01-02"})], Moor=[("bare", None), ("late", {"Introduced": "2020-01", "Discontinued": "x"})])),
    ("c", "Tarn", models(Moor=[])),
    ("d", "Tarn", []),
    ("e", "tarn", models(Moor=[("open", {"Introduced": None, "Discontinued": None})])),
]


def row(id, brand, some, place):
    typed = [
        (m["Model"], [(d["Derivative"], (d["VehicleInfo"].get("Introduced"), d["VehicleInfo"].get("Discontinued")) if "VehicleInfo" in d else None) for d in m["Derivatives"]])
        for m in some
    ]
    return id, brand, "r", place, None, typed, json.dumps({"id": id, "Brand": brand, "Models": some})


@pytest.fixture(scope="module")
def leads(spark):
    return spark.createDataFrame([row(*doc, place) for place, doc in enumerate(STORED)], SCHEMAS["leads"])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_brand_is_matched_exactly(leads):
    ids = lambda brand: sorted(r.id for r in L.leads_by_brand(leads, brand).collect())
    assert (ids("Tarn"), ids("tarn"), ids("TARN")) == (["b", "c", "d"], ["e"], [])


def test_introduced_after_compares_text(leads):
    assert rows(L.introduced_after(leads, "2020-01-01")) == [("Lumo", "Dune", "open", "2021-05-05")]
    assert ("Tarn", "Moor", "late", "2020-01") in rows(L.introduced_after(leads, "2019-12-31"))


def test_currently_available_needs_an_explicit_null(leads):
    assert rows(L.currently_available(leads)) == [("Lumo", "Dune", "open"), ("tarn", "Moor", "open")]


def test_model_name_is_found_under_every_brand(leads):
    assert rows(L.derivatives_by_model(leads, "Dune")) == [("Lumo", "Dune", "open"), ("Lumo", "Dune", "unknown"), ("Tarn", "Dune", "cutoff")]


def test_counts_and_shares(leads):
    assert rows(L.lead_count_by_brand(leads)) == [("Lumo", 1), ("Tarn", 3), ("tarn", 1)]
    assert {r.Brand: round(r.share, 9) for r in L.lead_brand_share(leads).collect()} == {"Lumo": 0.2, "Tarn": 0.6, "tarn": 0.2}


def test_luxury_list(spark, leads):
    ids = lambda *known: sorted(r.id for r in L.leads_by_brand_list(leads, spark.createDataFrame(known, SCHEMAS["known_brands"])).collect())
    assert ids(("Lumo", True), ("Tarn", False), ("Absent", True)) == ["a"]
    assert ids(("Lumo", False)) == []


def test_document_issues(leads):
    assert rows(L.lead_document_issues(leads).select("id", "issue", "occurrences")) == [
        ("a", "discontinued_absent", 1), ("b", "bad_introduced", 1), ("b", "no_vehicle_info", 1),
        ("c", "no_derivatives", 1), ("d", "no_models", 1), ("e", "no_introduced", 1),
    ]


def test_copies_under_other_ids(spark, leads):
    again = spark.createDataFrame([row("f", *STORED[0][1:], 9), row("g", "Tarn", STORED[0][2], 10)], SCHEMAS["leads"])
    assert rows(L.duplicate_leads(leads.unionByName(again))) == [("Lumo", "a", "a", 2), ("Lumo", "f", "a", 2)]


def test_flattened_positions(leads):
    flat = L.flatten_leads(leads).where("Brand = 'Tarn'").select("model_pos", "derivative_pos", "Derivative")
    assert rows(flat) == [(0, 0, "cutoff"), (1, 0, "bare"), (1, 1, "late")]


def test_report_holds_all_six_queries(spark, leads):
    known = spark.createDataFrame([("tarn", True)], SCHEMAS["known_brands"])
    counts = L.lead_report(leads, known, "Tarn", "2020-01-01", "Moor").groupBy("query").count()
    assert dict(rows(counts)) == {"by_brand": 3, "introduced_after": 1, "available": 2, "by_model": 3, "count_by_brand": 3, "luxury": 1}


def test_numbers_compare_by_value(spark):
    docs = ['{"a": 1, "t": "x:1.0"}', '{"a": 1.0, "t": "x:1.0"}', '{"a": 1e0, "t": "x:1.0"}', '{"a": 1, "t": "x:1"}', '{"a": [100, -2.0]}', '{"a": [1e2, -2]}', '{"a": [10, -2]}']
    rows = [(str(i), "B", "r", i, None, None, d) for i, d in enumerate(docs)]
    got = L.duplicate_leads(spark.createDataFrame(rows, SCHEMAS["leads"])).collect()
    assert sorted((r[1], r[2], r[3]) for r in got) == [("0", "0", 3), ("1", "0", 3), ("2", "0", 3), ("4", "4", 2), ("5", "4", 2)]

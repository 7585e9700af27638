"""Changes to stored documents against the same changes to parsed JSON.

All documents are made up for the test.
"""

import json
import os
from datetime import date, datetime

import pytest

from marque import jobs
from marque.plans import lead_edits as LE
from marque.sources.tables import SCHEMAS, read_table

AT = datetime(2024, 1, 1)


def stored(spark, *docs):
    """Documents given as (brand, id, JSON text)."""
    return spark.createDataFrame([(i, brand, "r", 0, AT, None, doc) for brand, i, doc in docs], SCHEMAS["leads"])


def test_launch_dates_by_hand(spark):
    entry = '{"Models": [{"Model": "Fen", "n": 1.50, "Derivatives": [%s]}], "x": null, "Brand": "Wren"}'
    lifespans = spark.createDataFrame(
        [("Wren", "Fen", "f1", date(2015, 3, 2)), ("Wren", "Fen", "f2", None), ("Wren", None, "f1", date(2001, 1, 1)), ("Rook", "Fen", "f9", date(2002, 2, 2))],
        "Brand string, Model string, Derivative string, first_introduced date",
    )
    cases = {
        '{"Derivative": "f1"}': ('{"Derivative": "f1", "VehicleInfo": {"Introduced": "2015-03-02"}}', 1, 0),
        '{"Derivative": "f1", "VehicleInfo": null, "k": [1, null]}': ('{"Derivative": "f1", "VehicleInfo": {"Introduced": "2015-03-02"}, "k": [1, null]}', 1, 0),
        '{"Derivative": "f1", "VehicleInfo": {"Introduced": null, "Discontinued": null}}':
            ('{"Derivative": "f1", "VehicleInfo": {"Introduced": "2015-03-02", "Discontinued": null}}', 1, 0),
        '{"Derivative": "f1", "VehicleInfo": {"Introduced": "soon"}}': (None, 0, 0),
        '{"Derivative": "f2"}, {"Derivative": "f1"}, {"Derivative": "f9"}, {}':
            ('{"Derivative": "f2"}, {"Derivative": "f1", "VehicleInfo": {"Introduced": "2015-03-02"}}, {"Derivative": "f9"}, {}', 1, 3),
    }
    docs = [("Wren", str(i), entry % before) for i, before in enumerate(cases)]
    docs += [("Wren", "copy", docs[0][2]), ("Wren", "none", '{"Brand": "Wren"}'), ("Wren", "null", '{"Models": null}')]
    got = {r.id: r for r in LE.complete_launch_dates(stored(spark, *docs), lifespans).collect()}
    for i, (before, (after, filled, missing)) in enumerate(cases.items()):
        row = got[str(i)]
        assert json.loads(row.doc) == json.loads(entry % (after or before)) and (row.filled, row.still_missing) == (filled, missing)
    assert got["copy"].doc == got["0"].doc and got["none"].doc == '{"Brand": "Wren"}' and got["null"].filled == 0
    assert got["2"].Models[0].Derivatives[0].VehicleInfo == ("2015-03-02", None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_launch_dates_of_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    dates = {(r.Brand, r.Model, r.Derivative): r.first_introduced for r in jobs.derivative_lifespan(spark, root).collect()}
    wanted = []
    for lead in read_table(spark, root, "leads").collect():
        doc, filled, missing = json.loads(lead.doc), 0, 0
        for model in doc.get("Models") or []:
            for entry in model.get("Derivatives") or []:
                if ((entry.get("VehicleInfo") or {}).get("Introduced")) is None:
                    names = (lead.Brand, model.get("Model"), entry.get("Derivative"))
                    day = None if None in names else dates.get(names)
                    filled, missing = filled + (day is not None), missing + (day is None)
                    if day:
                        entry["VehicleInfo"] = {**(entry.get("VehicleInfo") or {}), "Introduced": day.isoformat()}
        wanted.append((lead.Brand, lead.id, json.dumps(doc, sort_keys=True), filled, missing))
    got = [(r.Brand, r.id, json.dumps(json.loads(r.doc), sort_keys=True), r.filled, r.still_missing) for r in jobs.complete_lead_documents(spark, root).collect()]
    assert sorted(got) == sorted(wanted) and sum(w[3] for w in wanted) > 0


def test_brands_move_to_the_known_spelling(spark):
    known = spark.createDataFrame([("Straße", True), ("Wren", False), ("WREN", False), ("Rook", True)], SCHEMAS["known_brands"])
    leads = spark.createDataFrame(
        [
            ("1", " STRASSE ", "r", 0, AT, None, '{"Brand": " STRASSE ", "id": "1", "x": null}'),
            ("2", "wren", "r", 1, AT, None, '{"Brand": "wren"}'),  # WREN comes before Wren
            ("3", "rook", "r", 2, AT, None, '{"Brand": "rook"}'), ("3", "Rook", "r", 3, AT, None, '{"Brand":  "Rook"}'),
            ("4", "ROOK", "r", 4, datetime(2024, 1, 2), None, '{"Brand": "ROOK"}'), ("4", "rOOK", "r", 5, AT, None, '{"Brand": "rOOK"}'),
            ("5", "Röok", "r", 6, AT, None, '{"Brand": "Röok"}'),
        ],
        SCHEMAS["leads"],
    )
    repaired = LE.repair_brands(leads, known)
    got = {(r.old_brand, r.id): (r.Brand, json.loads(r.doc)) for r in repaired.collect()}
    assert got == {
        (" STRASSE ", "1"): ("Straße", {"Brand": "Straße", "id": "1", "x": None}),
        ("wren", "2"): ("WREN", {"Brand": "WREN"}),
        ("rook", "3"): ("rook", {"Brand": "rook"}), ("Rook", "3"): ("Rook", {"Brand": "Rook"}),
        ("ROOK", "4"): ("ROOK", {"Brand": "ROOK"}), ("rOOK", "4"): ("Rook", {"Brand": "Rook"}),
        ("Röok", "5"): ("Röok", {"Brand": "Röok"}),
    }
    again = LE.repair_brands(repaired.drop("old_brand"), known)
    assert again.where("Brand != old_brand").count() == 0


def test_recovered_documents_by_hand(spark):
    at = lambda minute: datetime(2024, 1, 1, 0, minute)
    requests = [
        ("a", at(1), "s", '[{"Brand": "B", "id": "1"}, {"id": "2"}, {"Brand": "B", "id": "3", "x": null}, {"Brand": ""}, {"Brand": "B"}, {"Brand": "B", "id": "old"}]'),
        ("a", at(2), "s", '[{"Brand": "B", "id": "1"}, {"id": "2"}, {"Brand": "B", "id": "3", "x": null}, {"Brand": "B"}]'),  # position 3 now
        ("b", at(3), "s", '[{"Brand": "B", "id": "3"}, {"Brand": "B", "id": "4"}, {"Brand": "B", "id": "4"}]'),
        ("c", at(4), "s", '[{"Brand": "B", "id": "5"},'), ("d", at(5), "s", '[{"Brand": "B", "id": "6"}]'),
    ]
    requests = spark.createDataFrame(requests + requests[:1], SCHEMAS["lead_requests"])
    leads = stored(spark, ("B", "old", "{}"))
    from marque.plans.requests import recover_skipped_documents

    found = recover_skipped_documents(requests, leads)
    got = sorted((r.id, r.request_id, r.pos, r.received_at, r.reason, json.loads(r.doc)) for r in found.collect())
    assert got == [
        ("3", "a", 2, at(1), "missing_brand", {"Brand": "B", "id": "3", "x": None}),
        ("4", "b", 1, at(3), "duplicate_id", {"Brand": "B", "id": "4"}),
        ("a-3", "a", 3, at(2), "duplicate_id", {"Brand": "B"}),
        ("a-4", "a", 4, at(1), "missing_brand", {"Brand": "B"}),
    ]
    more = leads.select("Brand", "id").unionByName(found.select("Brand", "id"))
    assert recover_skipped_documents(requests, more).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    leads = read_table(spark, root, "leads").collect()
    wanted = {}
    for lead in sorted(leads, key=lambda r: (r.stored_at, r.id)):
        count, models = wanted.get(lead.Brand, (0, {}))
        wanted[lead.Brand] = count + 1, models
        for model in lead.Models or []:
            entries = models.setdefault(model.Model, {})
            for entry in model.Derivatives or []:
                entries[entry.Derivative] = entry.VehicleInfo or entries.get(entry.Derivative)
    by_name = lambda some: sorted(some.items(), key=lambda pair: (pair[0] is not None, pair[0]))
    merged = LE.merge_documents(read_table(spark, root, "leads"))
    rows = merged.collect()
    assert {r.Brand: (r.documents, r.Models) for r in rows} == {
        brand: (count, [(model, by_name(entries)) for model, entries in by_name(models)]) for brand, (count, models) in wanted.items()
    }
    again = spark.createDataFrame([("1", r.Brand, None, None, AT, r.Models, "{}") for r in rows], SCHEMAS["leads"])
    assert {r.Brand: r.Models for r in LE.merge_documents(again).collect()} == {r.Brand: r.Models for r in rows}

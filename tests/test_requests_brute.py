"""The request jobs against a plain Python statement of the same rules,
over every request row of the sample and odd tables."""

import json
import os
from collections import Counter

import pytest

from marque import jobs
from marque.sources.tables import read_table


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject(_):
    raise ValueError("non-standard number")


def strict(body):
    return json.loads(body, object_pairs_hook=_no_dupes, parse_constant=_reject)


def classify(body):
    if body is None or body.strip() == "":
        return "empty", None
    try:
        value = strict(body)
    except ValueError:
        return "malformed", None
    if value is None:
        return "empty", None
    if not isinstance(value, list):
        return "not_array", None
    return "array", value


def scalar(v, allow_bool):
    if isinstance(v, bool):
        return json.dumps(v) if allow_bool else None
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def element_fields(e):
    if not isinstance(e, dict):
        return None, None
    return scalar(e.get("Brand"), True), scalar(e.get("id"), False)


def brute(rows, stored):
    """(outcomes, conflicts) following the rules in received_at order."""
    elements = []
    ordered = sorted(range(len(rows)), key=lambda i: (rows[i]["received_at"], rows[i]["request_id"], i))
    for i in ordered:
        cls, value = classify(rows[i]["body"])
        if cls == "array":
            for pos, e in enumerate(value):
                brand, eid = element_fields(e)
                elements.append((i, pos, brand, eid))
    claimed = set()
    conflicts = {}
    for i, pos, brand, eid in sorted(elements, key=lambda x: (rows[x[0]]["received_at"], rows[x[0]]["request_id"], x[1], x[0])):
        if brand is None or brand == "":
            continue
        key = (brand, eid if eid is not None else f"{rows[i]['request_id']}-{pos}")
        if key in stored:
            conflicts[(i, pos)] = ("stored", key[1])
        elif key in claimed:
            conflicts[(i, pos)] = ("earlier_element", key[1])
        claimed.add(key)
    outcomes = Counter()
    for i, r in enumerate(rows):
        cls, value = classify(r["body"])
        if cls == "empty":
            out = (400, "empty", 0)
        elif cls != "array":
            out = (500, cls, 0)
        else:
            out = (200, "ok", len(value))
            for pos, e in enumerate(value):
                brand, _ = element_fields(e)
                if brand is None or brand == "":
                    out = (500, "missing_brand", pos)
                    break
                if (i, pos) in conflicts:
                    out = (500, "duplicate_id", pos)
                    break
        outcomes[(r["request_id"], r["received_at"], r["source"], *out)] += 1
    found = Counter(
        (rows[i]["request_id"], rows[i]["received_at"], pos, element_fields(strict(rows[i]["body"])[pos])[0], eid, kind)
        for (i, pos), (kind, eid) in conflicts.items()
    )
    return outcomes, found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_rules(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [r.asDict() for r in read_table(spark, root, "lead_requests").collect()]
    stored = {(r["Brand"], r["id"]) for r in read_table(spark, root, "leads").select("Brand", "id").collect()}
    outcomes, found = brute(rows, stored)
    got = Counter(tuple(r) for r in jobs.request_outcomes(spark, root).collect())
    assert got == outcomes
    got = Counter(tuple(r) for r in jobs.reject_id_conflicts(spark, root).collect())
    assert got == found
    classes = Counter((r["request_id"], classify(r["body"])[0]) for r in rows)
    got = Counter((r["request_id"], r["body_class"]) for r in jobs.validate_requests(spark, root).collect())
    assert got == classes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = Counter()
    for r in read_table(spark, root, "lead_requests").collect():
        cls, value = classify(r["body"])
        if cls == "array":
            for pos, e in enumerate(value):
                brand, eid = element_fields(e)
                expected[(r["request_id"], pos, brand, eid, json.dumps(e, sort_keys=True))] += 1
    got = Counter()
    for r in jobs.split_documents(spark, root).collect():
        element = json.dumps(json.loads(r["element"]), sort_keys=True)
        got[(r["request_id"], r["pos"], r["Brand"], r["id"], element)] += 1
    assert got == expected

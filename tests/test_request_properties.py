"""Generated request bodies: outcomes equal the plain Python statement of
the rules. The bodies and ids are made up by the generator."""

import datetime
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_requests_brute import brute

from marque.plans import requests as R
from marque.sources.tables import SCHEMAS

T0 = datetime.datetime(2024, 1, 1)

brand = st.one_of(
    st.sampled_from(["Aster", "Boreal", "Åster", "O'Jorami", "Haldeth, Ltd", "", " Aster"]),
    st.integers(-5, 5), st.booleans(), st.none(), st.just({"x": 1}), st.just([1]),
)
ident = st.one_of(st.sampled_from(["1", "2", "x"]), st.integers(0, 3), st.booleans(), st.none())


@st.composite
def element(draw):
    e = {}
    if draw(st.booleans()):
        e["Brand"] = draw(brand)
    if draw(st.booleans()):
        e["id"] = draw(ident)
    if draw(st.booleans()):
        e["Models"] = [{"Model": "Nova", "Derivatives": []}]
    return e if draw(st.integers(0, 9)) else draw(st.sampled_from([1, "x", None, [1]]))


@st.composite
def body(draw):
    elements = draw(st.lists(element(), max_size=4))
    text = json.dumps(elements, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    kind = draw(st.integers(0, 9))
    if kind == 0 and len(text) > 2:
        return text[: draw(st.integers(1, len(text) - 1))]
    if kind == 1:
        return text[:-1] + ",]" if len(text) > 2 else "[,]"
    if kind == 2:
        return draw(st.sampled_from(
            ["", "  ", "　", "null", " null ", "{}", '{"Brand":"Aster"}', '"x"', "42", "['a']",
             '[{"a":1,"a":2}]', "/*c*/[]", "[1] [2]", "[NaN]", None]))
    return text


rows = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r3", "r4"]), st.integers(0, 5), st.sampled_from(["s1", "s2"]), body()),
    min_size=1, max_size=8,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows, st.lists(st.tuples(st.sampled_from(["Aster", "Boreal"]), st.sampled_from(["1", "x", "r1-0"])), max_size=3))
def test_generated_requests(spark, requests, stored):
    data = [(rid, T0 + datetime.timedelta(minutes=m), src, b) for rid, m, src, b in requests]
    df = spark.createDataFrame(data, SCHEMAS["lead_requests"])
    leads = spark.createDataFrame([(i, b, "old", 0, T0, [], "{}") for b, i in stored], SCHEMAS["leads"])
    as_dicts = [dict(zip(["request_id", "received_at", "source", "body"], d)) for d in data]
    outcomes, found = brute(as_dicts, set(stored))
    assert Counter(tuple(r) for r in R.request_outcomes(df, leads).collect()) == outcomes
    assert Counter(tuple(r) for r in R.reject_id_conflicts(df, leads).collect()) == found

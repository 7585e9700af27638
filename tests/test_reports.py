"""Reports without a SQL statement, checked against brute force in Python
over the sample tables."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from marque import jobs
from marque.plans import cleaning as C
from marque.plans import names as NM
from marque.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def clean_rows(spark, root):
    return [r.asDict() for r in jobs.clean_catalog(spark, root).collect()]


def test_model_name_clusters(spark, root, clean_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for r in clean_rows:
        if r["Brand"] is not None and r["Model"] is not None:
            node = (r["Brand"], r["Model"])
            parent.setdefault(node, node)
            if r["Derivative"] is not None:
                by_name[r["Derivative"]].add(node)
    for nodes in by_name.values():
        nodes = sorted(nodes)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        # Python compares str by code point, like Spark's binary string order
        smallest = min(group)
        for n in group:
            expected[n] = (smallest, len(group))
    got = {(r["Brand"], r["Model"]): ((r["cluster_brand"], r["cluster_model"]), r["cluster_size"])
           for r in jobs.model_name_clusters(spark, root).collect()}
    assert got == expected


def test_estimates(spark, root, clean_rows):
    exact = defaultdict(set)
    days = defaultdict(list)
    for r in clean_rows:
        if r["Derivative"] is not None:
            exact[r["Brand"]].add((r["Model"], r["Derivative"]))
        if r["Introduced"] is not None and r["Discontinued"] is not None:
            days[r["Brand"]].append((r["Discontinued"] - r["Introduced"]).days)
    for r in jobs.approx_distinct_derivatives_by_brand(spark, root).collect():
        true = len(exact.get(r["Brand"], ()))
        assert abs(r["derivatives_est"] - true) <= 0.05 * true
    for r in jobs.approx_lifespan_quantiles(spark, root).collect():
        values = sorted(days[r["Brand"]])
        n = len(values)
        assert r["n"] == n
        for p, est in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            exact_v = next(v for v in values if sum(1 for x in values if x <= v) >= p * n)
            rank_est = sum(1 for x in values if x <= est)
            rank_exact = sum(1 for x in values if x <= exact_v)
            assert abs(rank_est - rank_exact) <= math.ceil(0.01 * n) or abs(est - exact_v) <= 0.05 * abs(exact_v)


def test_frequent_names(spark, root, clean_rows):
    counts = Counter(r["Derivative"] for r in clean_rows if r["Derivative"] is not None)
    total = sum(counts.values())
    got = {r["Derivative"]: r["share_est"] for r in jobs.frequent_derivative_names(spark, root).collect()}
    for name, n in counts.items():
        share = n / total
        if share >= 0.005:
            assert abs(got[name] - share) <= 0.1 * share
        if share < 0.004:
            assert name not in got


def test_spelling_variants(spark, root):
    raw = read_table(spark, root, "catalog_rows")
    known = C.KnownBrands.from_table(read_table(spark, root, "known_brands"))
    fixed = C.fix_swapped_fields(C.prepare_rows(raw), known).collect()
    spellings = Counter(r["Brand"] for r in fixed if r["Brand"] is not None)
    groups = defaultdict(set)
    for b in spellings:
        groups[b.strip().casefold()].add(b)
    expected = {(k, b, spellings[b]) for k, bs in groups.items() if len(bs) > 1 for b in bs}
    got = {tuple(r) for r in jobs.brand_name_variants(spark, root).collect()}
    assert got == expected


def test_unknown_brands(spark, root, clean_rows):
    known = [r["brand"] for r in read_table(spark, root, "known_brands").collect()]
    folded = {k.strip().casefold() for k in known}
    counts = Counter(r["Brand"] for r in clean_rows if r["Brand"] is not None and r["Brand"] not in known)
    expected = {(b, n, b.strip().casefold() in folded) for b, n in counts.items()}
    assert {tuple(r) for r in jobs.unknown_brands(spark, root).collect()} == expected


def test_near_duplicates(spark, root, clean_rows):
    import re

    def key(d):
        return re.sub(r"[^\w]|_", "", d).lower()

    spellings = Counter((r["Brand"], r["Model"], r["Derivative"]) for r in clean_rows if r["Derivative"] is not None)
    blocks = defaultdict(set)
    for (b, m, d) in spellings:
        blocks[(b, m, key(d))].add(d)
    expected = {(b, m, d, k, spellings[(b, m, d)], len(ds))
                for (b, m, k), ds in blocks.items() if len(ds) > 1 for d in ds}
    assert {tuple(r) for r in jobs.near_duplicate_derivatives(spark, root).collect()} == expected


def test_brand_prediction_accuracy(spark, root):
    raw = read_table(spark, root, "catalog_rows")
    known = C.KnownBrands.from_table(read_table(spark, root, "known_brands"))
    fixed = C.split_packages(C.fix_swapped_fields(C.prepare_rows(raw), known))
    score = NM.held_out_accuracy(fixed).first()
    assert score["test_rows"] > 0
    assert score["accuracy"] >= 0.8
    predicted = jobs.brand_from_names(spark, root)
    missing = C.fix_swapped_fields(C.prepare_rows(raw), known).where("Brand IS NULL").count()
    assert predicted.count() == missing
    assert predicted.where("predicted_brand IS NOT NULL").count() > 0.9 * missing


def test_sample_is_reproducible(spark, root):
    first = sorted(r["row_id"] for r in jobs.sample_catalog_by_brand(spark, root).collect())
    again = sorted(r["row_id"] for r in jobs.sample_catalog_by_brand(spark, root).collect())
    assert first == again and first
    brands = {r["Brand"] for r in jobs.clean_catalog(spark, root).select("Brand").distinct().collect()}
    sampled = {r["Brand"] for r in jobs.sample_catalog_by_brand(spark, root).select("Brand").distinct().collect()}
    assert len(sampled) >= 0.9 * len(brands)


def _doc_flat(doc):
    for mi, m in enumerate(doc.get("Models") or []):
        for di, d in enumerate((m or {}).get("Derivatives") or []):
            yield mi, di, m, d


def test_lead_reports(spark, root):
    leads = [r.asDict() for r in read_table(spark, root, "leads").collect()]
    docs = [(r["Brand"], r["id"], json.loads(r["doc"]), r) for r in leads]

    per_model = defaultdict(set)
    for brand, lid, doc, _ in docs:
        for m in doc.get("Models") or []:
            if m.get("Model") is not None:
                per_model[(brand, m["Model"])].add(lid)
    counts = {k: len(v) for k, v in per_model.items()}
    expected = set()
    for (brand, model), n in counts.items():
        rank = 1 + sum(1 for (b, _), c in counts.items() if b == brand and c > n)
        if rank <= 3:
            expected.add((brand, model, n, rank))
    assert {tuple(r) for r in jobs.leads_top_models(spark, root).collect()} == expected

    canon = Counter()
    keys = {}
    for brand, lid, doc, r in docs:
        body = json.dumps({k: v for k, v in doc.items() if k != "id"}, sort_keys=True)
        keys[(brand, lid)] = (brand, body)
        canon[(brand, body)] += 1
    firsts = {}
    for brand, lid, doc, r in docs:
        k = keys[(brand, lid)]
        cand = (r["stored_at"], lid)
        firsts[k] = min(firsts.get(k, cand), cand)
    expected = {(b, lid, firsts[keys[(b, lid)]][1], canon[keys[(b, lid)]])
                for (b, lid) in keys if canon[keys[(b, lid)]] > 1}
    assert {tuple(r) for r in jobs.duplicate_leads(spark, root).collect()} == expected


def test_document_issues(spark, root):
    import datetime

    def real_date(v):
        if len(v) != 10 or v[4] != "-" or v[7] != "-" or not (v[:4] + v[5:7] + v[8:]).isdigit():
            return False
        try:
            datetime.date(int(v[:4]), int(v[5:7]), int(v[8:]))
            return True
        except ValueError:
            return False

    expected = Counter()
    for r in read_table(spark, root, "leads").collect():
        doc = json.loads(r["doc"])
        models = doc.get("Models")
        if not isinstance(models, list) or not models:
            expected[(r["Brand"], r["id"], "no_models")] += 1
            continue
        for m in models:
            derivs = m.get("Derivatives") if isinstance(m, dict) else None
            if not isinstance(derivs, list) or not derivs:
                expected[(r["Brand"], r["id"], "no_derivatives")] += 1
                continue
            for d in derivs:
                vi = d.get("VehicleInfo") if isinstance(d, dict) else None
                if not isinstance(vi, dict):
                    expected[(r["Brand"], r["id"], "no_vehicle_info")] += 1
                    continue
                intro = vi.get("Introduced")
                if intro is None:
                    expected[(r["Brand"], r["id"], "no_introduced")] += 1
                elif isinstance(intro, str) and not real_date(intro):
                    expected[(r["Brand"], r["id"], "bad_introduced")] += 1
                if "Discontinued" not in vi:
                    expected[(r["Brand"], r["id"], "discontinued_absent")] += 1
    got = {(r["Brand"], r["id"], r["issue"]): r["occurrences"] for r in jobs.lead_document_issues(spark, root).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_derivative_counts(spark, data_dir, folder):
    """Entries come from the typed Models; the explicit-null flag from doc."""
    root = os.path.join(data_dir, folder)
    deriv = defaultdict(lambda: [set(), 0, 0])
    for r in read_table(spark, root, "leads").collect():
        doc = json.loads(r["doc"])
        doc_models = doc.get("Models") if isinstance(doc, dict) and isinstance(doc.get("Models"), list) else []
        for mi, m in enumerate(r["Models"] or []):
            dm = doc_models[mi] if mi < len(doc_models) else None
            doc_derivs = dm.get("Derivatives") if isinstance(dm, dict) else None
            doc_derivs = doc_derivs if isinstance(doc_derivs, list) else []
            for di, _ in enumerate(m["Derivatives"] or []):
                dd = doc_derivs[di] if di < len(doc_derivs) else None
                vi = dd.get("VehicleInfo") if isinstance(dd, dict) else None
                g = deriv[(r["Brand"], m["Model"])]
                g[0].add(r["id"])
                g[1] += 1
                g[2] += int(isinstance(vi, dict) and "Discontinued" in vi and vi["Discontinued"] is None)
    expected = {(b, m, len(ids), n, a) for (b, m), (ids, n, a) in deriv.items()}
    assert {tuple(r) for r in jobs.lead_derivative_counts(spark, root).collect()} == expected

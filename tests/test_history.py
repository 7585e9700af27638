"""Vehicle histories against a plain walk through the exports."""

import os
from datetime import date
from itertools import groupby

from marque import jobs
from marque.plans import cleaning as C
from marque.plans.snapshot import catalog_history

MARKS = "row_id long, export_file string, completion_time string"


def test_resent_exports_take_their_true_place(spark):
    a, b = date(2020, 1, 1), date(2021, 1, 1)
    rows = [
        (1, "first", "B", "M", None, a, None), (2, "first", "B", "M", "x", a, None), (3, "first", "B", "M", "x", b, None),
        (11, "late", "B", "M", None, b, None), (12, "late", "B", "M", "x", b, None),
        (21, "resent", "B", "M", None, b, a),  # ran between the two before
        (31, "unmarked", "B", "M", "x", a, None),  # comes right after it
    ]
    marks = [(0, "first", None), (4, "first", "2024-01-01"), (10, "late", "2024-03-01"), (13, "late", "2024-02-01"), (20, "resent", "2024-01-15"), (30, "unmarked", None)]
    got = catalog_history(spark.createDataFrame(rows, "row_id long, export_file string, Brand string, Model string, Derivative string, Introduced date, Discontinued date"), spark.createDataFrame(marks, MARKS))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("B", "M", None, 1, a, None, "first", "resent"), ("B", "M", None, 2, b, a, "resent", "late"), ("B", "M", None, 3, b, None, "late", None),
        ("B", "M", "x", 1, b, None, "first", "unmarked"), ("B", "M", "x", 2, a, None, "unmarked", "late"), ("B", "M", "x", 3, b, None, "late", None),
    ], key=str)


def test_history_of_whole_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw, known = jobs.read_table(spark, root, "catalog_rows"), C.KnownBrands.from_table(jobs.read_table(spark, root, "known_brands"))
    files, time = {}, ""
    times = {}
    for r in C.footer_markers(raw).collect():
        times[r.export_file] = max(times.get(r.export_file, ""), r.completion_time or "")
    starts = {r.export_file: r[1] for r in raw.groupBy("export_file").agg({"row_id": "min"}).collect()}
    for name, start in sorted(starts.items(), key=lambda pair: pair[1]):
        time = times.get(name) or time
        files[name] = (time, start)
    stated = {}
    for r in C.parse_dates(C.repaired_rows(raw, known)).orderBy("row_id").collect():
        stated.setdefault((r.Brand, r.Model, r.Derivative), {})[r.export_file] = (r.Introduced, r.Discontinued)
    wanted = []
    for path, exports in stated.items():
        runs = [(dates, next(run)) for dates, run in groupby(sorted(exports, key=files.get), key=exports.get)]
        ends = [name for _, name in runs[1:]] + [None]
        wanted += [(*path, n, *dates, name, end) for n, ((dates, name), end) in enumerate(zip(runs, ends), 1)]
    assert sorted(map(tuple, jobs.catalog_history(spark, root).collect()), key=str) == sorted(wanted, key=str)

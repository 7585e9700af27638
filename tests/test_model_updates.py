"""Model tables that keep their keys from one catalog to the next."""

import datetime
import os

from compare import spark_rows
from marque import jobs
from marque.plans import modeling as M

DAY, LATER = datetime.date(2020, 1, 1), datetime.date(2021, 1, 1)
SCHEMA = "row_id long, Brand string, Model string, Derivative string, Introduced date, Discontinued date, Package string"


def test_keys_stay_and_new_ones_follow(spark):
    old = spark.createDataFrame([(1, "Wren", "Fen", "f1", DAY, None, None), (2, "Wren", None, "f1", DAY, None, "P"), (3, "Rook", "Fen", "f1", DAY, None, None)], SCHEMA)
    new = spark.createDataFrame(
        [
            (10, "Rook", "Fen", "f1", DAY, None, None), (20, "Zeta", "Fen", "f1", DAY, LATER, None), (30, "Wren", None, "f1", LATER, None, None),
            (40, "", None, "f2", None, None, None), (50, "Rook", "Bog", "b", DAY, DAY, None), (60, "Wren", None, "f1", DAY, None, None),
        ],
        SCHEMA,
    )
    tables = M.update_tables(M.table_shapes(M.normalize(old, keys="path")), new)
    rows = {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}
    assert rows == {
        "brands": [(1, "Wren"), (2, "Rook"), (3, "Zeta"), (4, None)],
        "models": [(1, "Fen", 1), (2, None, 1), (3, "Fen", 2), (4, "Fen", 3), (5, None, 4), (6, "Bog", 2)],
        "derivatives": [(1, "f1", 1), (2, "f1", 2), (3, "f1", 3), (4, "f1", 4), (5, "f2", 5), (6, "b", 6)],
        "vehicle_info": sorted([(1, DAY, None), (2, DAY, None), (2, LATER, None), (3, DAY, None), (4, DAY, LATER), (5, None, None), (6, DAY, DAY)], key=str),
    }
    again = M.update_tables(tables, new)
    assert {name: sorted(map(tuple, df.collect()), key=str) for name, df in again.items()} == rows


def test_update_of_the_snapshot(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = jobs.update_model_tables(spark, root)
    ids = got.where("id is not null").groupBy("table").agg({"id": "max", "*": "count"}).collect()
    assert all(r["max(id)"] == r["count(1)"] for r in ids)
    paths = lambda df: df.select(*M.NAME_COLUMNS).distinct()
    both = paths(jobs.clean_catalog(spark, root)).union(paths(jobs.read_table(spark, root, "catalog_snapshot"))).distinct()
    assert got.where("table = 'derivatives'").count() == both.count()
    old = M.tagged(M.normalize(jobs.read_table(spark, root, "catalog_snapshot"), keys="path")).where("id is not null")
    assert set(spark_rows(old)) <= set(spark_rows(got.where("id is not null")))

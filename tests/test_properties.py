"""Random dirty catalogs: the Spark cleaning and normalization equal their
DuckDB statements, whatever the partitioning.

The rows are made up by the generator: brand, model and derivative names
from small pools (so duplicates, swaps and shared names are common), with
missing-value tokens, Unicode white space, brackets and footer markers.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import duck, duck_rows, spark_rows
from marque.operators.ordered import plan_layout
from marque.plans import catalog_sql, cleaning, modeling
from marque.sources.tables import read_table

BRANDS = ["Aster", "Boreal", "Corvid", "Dålent", "O'Jorami", "Haldeth, Ltd"]
names = st.sampled_from(
    BRANDS + ["Nova", "Kite", "Ridge", "aster", "Aster ", "", "NULL", "N/A", "nan", "#N/A N/A", None, None]
)
derivatives = st.sampled_from(
    ["GT", "GT [Tech]", "GT [Tech", "GT [A] 5dr [B]", "[A]", "GT []", "GT [Sport]", "EV [Long] [Heat]",
     "Aster", "Boreal", "1.2 SE", "", None]
)
introduced = st.sampled_from(
    ["2019-05-01", "2019-05-01 00:00:00.000", "Pack] 2021-09-15", "1999-12-31", "2019-13-45", "2023-02-30",
     "01/05/2019", "x 2020-01-01 2021-01-01", "NaN", "", None]
)
discontinued = st.sampled_from(
    ["2021-06-30", "0 2024-02-29", "00:00:00.000 2021-06-30", "2021-06-30 00:00:00.000", "9999-12-31",
     "TBC", "01/02/2020", "01/02/2020 10:00", "0", "　", " 2022-01-01 ", "null", None]
)
footers = st.sampled_from(["(12 rows affected)", "x (3 rows affected) y", "(1 row affected)",
                           "Completion time: 2024-01-02T03:04:05", "Completion time:"])
row = st.one_of(
    st.tuples(names, names, derivatives, introduced, discontinued),
    st.tuples(footers, st.none(), st.none(), st.none(), st.none()),
)


def write_tables(rows, gaps):
    root = tempfile.mkdtemp(prefix="prop-", dir="/tmp")
    ids, last = [], 0
    for g in gaps[: len(rows)] + [1] * max(0, len(rows) - len(gaps)):
        last += g
        ids.append(last)
    cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
    table = pa.table({
        "row_id": pa.array(ids, pa.int64()),
        "export_file": pa.array([f"f{i // 7}.csv" for i in range(len(rows))], pa.string()),
        "Brand": pa.array(cols[0], pa.string()), "Model": pa.array(cols[1], pa.string()),
        "Derivative": pa.array(cols[2], pa.string()), "Introduced": pa.array(cols[3], pa.string()),
        "Discontinued": pa.array(cols[4], pa.string()),
    })
    pq.write_table(table, os.path.join(root, "catalog_rows.parquet"))
    known = pa.table({"brand": pa.array(BRANDS[:4]), "luxury": pa.array([True, False, False, True])})
    pq.write_table(known, os.path.join(root, "known_brands.parquet"))
    return root


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.lists(row, min_size=1, max_size=40),
    st.lists(st.integers(min_value=1, max_value=5000), max_size=40),
    st.integers(min_value=1, max_value=5),
    st.integers(min_value=0, max_value=6),
)
def test_cleaning_and_tables_equal_sql(spark, rows, gaps, partitions, bits):
    root = write_tables(rows, gaps)
    raw = read_table(spark, root, "catalog_rows").repartition(partitions)
    known = cleaning.KnownBrands.from_table(read_table(spark, root, "known_brands"))
    layout = plan_layout(raw, "row_id", target_rows=1 << bits)
    clean = cleaning.clean_catalog(raw, known, layout)
    con = duck(root)
    assert spark_rows(clean) == duck_rows(con, catalog_sql.CLEAN_CATALOG)
    tables = modeling.normalize(clean, keys="name", layout=layout)
    assert spark_rows(modeling.tagged(tables)) == duck_rows(con, catalog_sql.NORMALIZE_CATALOG)

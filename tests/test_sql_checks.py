"""Each catalog job equals its DuckDB statement on the sample tables and on
the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from marque import jobs
from marque.plans import catalog_sql

CHECKED = sorted(
    name for name in dir(catalog_sql)
    if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = spark_rows(getattr(jobs, name.lower())(spark, root))
    expected = duck_rows(duck(root), getattr(catalog_sql, name))
    assert got == expected, diff(got, expected)

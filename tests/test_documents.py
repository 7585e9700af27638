"""Brand documents: nesting order, round trip, and the flat shortcut."""

import os

from pyspark.sql import functions as F

from compare import spark_rows
from marque import jobs
from marque.plans import cleaning
from marque.plans import documents as D
from test_golden import KNOWN, RAW, SCHEMA


def test_nesting_order(spark):
    clean = cleaning.clean_catalog(spark.createDataFrame(RAW, SCHEMA), KNOWN)
    docs = {r["Brand"]: r["Models"] for r in D.nest_documents(clean).collect()}
    assert [m["Model"] for m in docs["Boreal"]] == ["Ridge", "Nova", None]
    assert [m["Model"] for m in docs["Aster"]] == ["Nova"]
    assert [d["Derivative"] for d in docs["Aster"][0]["Derivatives"]] == ["1.2 SE", "1.6 GT"]
    kite = docs["Corvid"][0]["Derivatives"]
    assert len(kite) == 1 and kite[0]["VehicleInfo"].asDict() == {"Introduced": None, "Discontinued": None}


def test_flatten_undoes_nesting(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    clean = jobs.clean_catalog(spark, root)
    flat = D.flatten_documents(D.nest_documents(clean))
    distinct = clean.select(
        "Brand", "Model", "Derivative",
        F.date_format("Introduced", "yyyy-MM-dd").alias("Introduced"),
        F.date_format("Discontinued", "yyyy-MM-dd").alias("Discontinued"),
    ).distinct()
    assert spark_rows(flat.select(*distinct.columns)) == spark_rows(distinct)


def test_introduced_after_shortcut_equals_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    clean = jobs.clean_catalog(spark, root)
    flat = D.flatten_documents(D.nest_documents(clean))
    through_documents = flat.where(F.col("Introduced") > "2020-01-01").select(
        "Brand", "Model", "Derivative", "Introduced")
    assert spark_rows(D.introduced_after_flat(clean, "2020-01-01")) == spark_rows(through_documents)

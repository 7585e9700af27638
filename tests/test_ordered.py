"""The bucketed fill and dense keys equal a plain pass over the sorted rows,
whatever the bucket width."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marque.operators.ordered import IdLayout, dense_keys, fill_nulls_in_order, plan_layout


def brute_fill(rows):
    out, last = {}, None
    ordered = sorted(rows)
    first = next((v for _, v in ordered if v is not None), None)
    for i, v in ordered:
        if v is not None:
            last = v
            out[i] = (v, "kept")
        elif last is not None:
            out[i] = (last, "forward")
        elif first is not None:
            out[i] = (first, "backward")
        else:
            out[i] = (None, "none")
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.sampled_from([None, None, "A", "B", "C"]), min_size=0, max_size=60),
    st.integers(min_value=0, max_value=4),
    st.integers(min_value=0, max_value=1000),
)
def test_fill_matches_brute_force(spark, values, bits, seed):
    rnd = random.Random(seed)
    ids = sorted(rnd.sample(range(1, 500), len(values)))
    rows = list(zip(ids, values))
    df = spark.createDataFrame(rows, "row_id bigint, v string").repartition(3)
    layout = IdLayout(bits, 0, 500 >> bits)
    got = {r["row_id"]: (r["v"], r["d"]) for r in fill_nulls_in_order(df, "v", "row_id", layout, "d").collect()}
    assert got == brute_fill(rows)


@pytest.mark.parametrize("bits", [0, 2, 5, 12])
def test_dense_keys(spark, bits):
    rnd = random.Random(bits)
    firsts = rnd.sample(range(10, 5000), 200)
    rows = [(f, rnd.randint(0, 3)) for f in firsts]
    df = spark.createDataFrame(rows, "first_row_id bigint, tie int").repartition(4)
    layout = IdLayout(bits, 0, 5000 >> bits)
    got = sorted((r["first_row_id"], r["tie"], r["k"]) for r in dense_keys(df, ["first_row_id", "tie"], "k", layout).collect())
    expected = [(f, t, i + 1) for i, (f, t) in enumerate(sorted(rows))]
    assert got == expected


def test_plan_layout_bounds_buckets(spark):
    df = spark.range(0, 100_000).withColumnRenamed("id", "row_id")
    layout = plan_layout(df, "row_id", target_rows=1000)
    assert 64 <= layout.buckets <= 256


def test_tasks_keep_their_size_as_the_table_grows(spark):
    for rows in (600_000, 2_400_000):
        df = spark.range(rows).select(F.col("id").alias("row_id"), F.when(F.col("id") % 9 == 0, "a").alias("v"))
        filled = fill_nulls_in_order(df, "v", "row_id", plan_layout(df, "row_id"))
        sizes = filled.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        assert sizes[0] <= 1 << 17 and sizes[1] == rows


def test_fill_does_not_sort_the_input_to_summarise_it(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 9 == 0, "a").alias("v"))
    filled = fill_nulls_in_order(df, "v", "row_id", IdLayout(5, 0, 999 >> 5))
    plan = filled._jdf.queryExecution().executedPlan().toString().splitlines()
    # only the few values that cross a bucket's edge are aggregated by sorting
    assert not [line for line in plan if "SortAggregate" in line and "_source" not in line]

"""Interval merging equals a sorted sweep per key, whatever the bucket width."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from marque.operators.intervals import merge_intervals

T0 = datetime.datetime(2024, 1, 1)


def sweep(rows):
    out = []
    for key in sorted({k for k, _, _, _ in rows}):
        spans = sorted((s, e, w) for k, s, e, w in rows if k == key)
        cur = None
        for s, e, w in spans:
            if cur is not None and s < cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + w]
            else:
                if cur is not None:
                    out.append((key, *cur))
                cur = [s, e, w]
        out.append((key, *cur))
    return sorted(out)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 600), st.integers(1, 90), st.integers(1, 3)),
        min_size=1, max_size=40,
    ),
    st.sampled_from([60, 600, 3600, 86400]),
)
def test_merge_matches_sweep(spark, spans, bucket_seconds):
    rows = [(k, T0 + datetime.timedelta(minutes=s), T0 + datetime.timedelta(minutes=s + d), w)
            for k, s, d, w in spans]
    df = spark.createDataFrame(rows, "k string, s timestamp, e timestamp, w bigint").repartition(3)
    got = sorted(tuple(r) for r in merge_intervals(df, "k", "s", "e", "w", bucket_seconds).collect())
    assert got == sweep(rows)

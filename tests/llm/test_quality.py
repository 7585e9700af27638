"""The classifier finds bad texts among invented prose without seeing labels."""

import glob
import os
import random

import numpy as np

from marque.llm.quality import estimate_accuracies, judge_quality


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    rows = judge_quality(docs).join(labels, "doc_id").collect()
    bad, good = [r.kept for r in rows if r.quality == 0], [r.kept for r in rows if r.quality == 1]
    assert len(bad) > 20 and sum(bad) <= 0.05 * len(bad) and sum(good) >= 0.99 * len(good)


def test_odd_rows_and_empty_table(spark):
    rng = random.Random(2)
    prose = lambda: ". ".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(6)) + "."
    rows = [(i, prose() if i % 5 else "BUY!! NOW!! " * 30) for i in range(100)] + [(None, prose()), (7, prose()), (200, None), (201, ""), (202, "x" * 100000)]
    got = judge_quality(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bad int")).collect()
    assert len(got) == len(rows) and all(r.kept == bool(i % 5) for i, r in enumerate(got[:100]))
    assert got[100].kept and not got[102].kept and not got[103].kept
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_source_code_and_numbers_stay(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    files = sorted(glob.glob(os.path.join(os.path.dirname(os.__file__), "*.py")))
    code = [(10**6 + i, open(name, encoding="utf-8", errors="replace").read()) for i, name in enumerate(files)]
    code.append((2 * 10**6, "\n".join(f"{i},{i * 3.7:.2f},{i % 7}" for i in range(50))))
    got = judge_quality(docs.union(spark.createDataFrame(code, docs.schema))).where("doc_id >= 1000000").collect()
    assert len(got) == len(code) > 50 and sum(r.kept for r in got) > 0.95 * len(got) and got[-1].bad == 0


def test_accuracies_of_simulated_labellers():
    rng = np.random.default_rng(3)
    true, prior = np.array([0.95, 0.9, 0.8, 0.7, 0.85]), 0.3
    bad = rng.random(200_000) < prior
    votes = np.where(rng.random((len(bad), 5)) < true, bad[:, None], ~bad[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracy, share = estimate_accuracies(patterns, counts)
    assert np.abs(accuracy - true).max() < 0.02 and abs(share - prior) < 0.02

"""Runs against a plain search for every period."""

import random

import numpy as np

from marque.llm.periods import collapse_runs, periodic_stretches, runs_of
from marque.llm.text import hashed_words


def plain_runs(words, repeats=4, shortest=6):
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            stop = start + period
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(shortest, repeats * period):
                found.setdefault((start, stop - start), period)  # the smallest period of the stretch
            start = max(start + 1, stop - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def random_words(rng):
    """Words of a small vocabulary, with repeated stretches inside repeated stretches."""
    words = [rng.choice("abc") for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(0, 4)):
        at, size = rng.randrange(len(words) + 1), rng.randint(1, 9)
        words[at:at] = (words[at : at + size] or ["d"]) * rng.randint(2, 7)
        if rng.random() < 0.5 and words:
            words[rng.randrange(len(words))] = rng.choice("abcd")
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(8)
    total = 0
    for _ in range(1500):
        words = random_words(rng)
        total += len(plain_runs(words))
        assert runs_of(words) == plain_runs(words), words
        assert runs_of(words, 2, 2) == plain_runs(words, 2, 2), words
    assert total > 1000


def test_stretches_hold_all_runs():
    rng = random.Random(9)
    for repeats, shortest in ((4, 6), (2, 2), (3, 9)):
        texts = [" ".join(random_words(rng)).encode() for _ in range(400)]
        _, hashes, starts = hashed_words(texts)
        ranges = periodic_stretches(hashes, starts, repeats, shortest)
        for text, first in zip(texts, starts):
            for start, length, _ in plain_runs(text.decode().split(), repeats, shortest):
                assert any(a <= first + start and first + start + length <= b for a, b in ranges)
    unlike = [" ".join(f"w{rng.randrange(300)}" for _ in range(2000)).encode()]
    _, hashes, starts = hashed_words(unlike)
    assert periodic_stretches(hashes, starts, 4, 6) == []


def test_collapsed_texts(spark):
    rng = random.Random(10)
    texts = [None, "", " \n", "one two", "no " * 6, "é\tü\n" * 5 + "end"] + [" ".join(random_words(rng)) for _ in range(200)]
    long = [f"w{rng.randrange(10**6)}" for _ in range(9000)]
    texts.append(" ".join(long[:4000] * 5 + ["x"] * 100_000 + long))
    docs = spark.createDataFrame([(i % 190, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, length int")
    got = collapse_runs(docs).collect()
    wanted = []
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        wanted.append((i % 190, runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    wanted.append(((len(texts) - 1) % 190, [(0, 20_000, 4000), (20_000, 100_000, 1)], " ".join(long[:4000] + ["x"] + long)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got) == sorted(wanted)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_no_words_at_all():
    assert runs_of([]) == [] and periodic_stretches(np.zeros(0, np.uint64), np.zeros(1, np.int64), 4, 6) == []

"""A quality classifier that needs no labelled documents.

Several simple labellers vote on each document: bad, good or no opinion. From
how often they agree over all documents, expectation-maximisation estimates
how accurate each one is, and with that the probability that a document is
bad. These probabilities are the labels of a linear scorer over hashed word
shapes, which then judges every document. All of them know prose only, so source
code and tables of numbers are not judged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.text import chunks, utf8

#: Character classes of word shapes: letters a and A, digits, symbols; other ASCII stands for itself.
_SHAPES = bytes(
    ord("A") if 65 <= b < 91 else ord("a") if 97 <= b < 123 or b > 127 else ord("0") if 48 <= b < 58 else ord("#") if b in b"#*$%&|<>@^~=_\\{}[]" else b
    for b in range(256)
)

#: Hashed features of the scorer. The last two are the share of words equal to the one before, and a constant.
WIDTH = 512


#: What a line of source code often begins and ends with, and what a line of a table of numbers is made of.
_STARTS, _ENDS, _NUMBERS = b"#/*@<", b";{}[](),:\\", b"0123456789.,;:|+- \t%"


def is_structured(text: bytes) -> bool:
    """Whether over half of a text's lines, at least five, look like code or numbers."""
    lines = [line for raw in text.split(b"\n") if (line := raw.strip())]
    like = sum(
        len(line) < 200
        and (line[0] in _STARTS or line[-1] in _ENDS or b" = " in line or line.startswith((b"import ", b"from ", b"return ")) or not line.strip(_NUMBERS))
        for line in lines
    )
    return len(lines) >= 5 and 2 * like > len(lines)


def describe(text: bytes) -> tuple[Counter, float, list[bytes]]:
    """Counts of word shapes, the share of words equal to the one before, and the words."""
    words = text.split()
    return Counter(text.translate(_SHAPES).split()), sum(map(eq, words, words[1:])) / max(1, len(words)), words


def votes(text: bytes) -> tuple[int, ...]:
    """What each labeller says of a text: 1 bad, 0 good, -1 no opinion.

    All but the last only know one or two signs of bad texts, such as
    repetition or shouting. The last knows ordinary prose."""
    shapes, repeats, words = describe(text)
    n = len(words)
    if not n:
        return (1,) * 7
    share = lambda test: sum(c for shape, c in shapes.items() if test(shape)) / n
    symbols = share(lambda s: b"#" in s)
    odd = share(lambda s: not s.strip(b".,;:?\'\"()-").isalpha())
    capitals = share(lambda s: len(s) > 1 and s.strip(b".,!?").isupper())
    signs = (
        n >= 10 and repeats > 0.1, n >= 20 and len(set(words)) < 0.2 * n, symbols > 0.1, odd > 0.2,
        capitals > 0.2, share(lambda s: s.endswith(b"!!")) > 0.1,
    )
    unlike_prose = max(repeats, symbols, capitals, odd / 2)
    return (*(1 if sign else -1 for sign in signs), 0 if unlike_prose < 0.05 else 1 if unlike_prose > 0.1 else -1)


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed word shapes, long runs in a shape cut to three."""
    shapes, repeats, words = describe(text)
    out = np.zeros(WIDTH, np.float32)
    for shape, count in shapes.items():
        short = shape[:1] + bytes(c for a, b, c in zip(shape, shape[1:], shape[2:]) if not a == b == c) + shape[-1:] if len(shape) < 40 else b"long"
        out[crc32(short) % (WIDTH - 2)] += count
    out /= max(1, len(words))
    out[-2:] = repeats, 1
    return np.sqrt(out)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Expectation-maximisation over patterns of votes and how many documents have each.

    Returns how often each labeller is right when it has an opinion, and the
    share of bad documents. No labeller counts as worse than a guess."""
    accuracy, prior = np.full(patterns.shape[1], 0.8), 0.1
    for _ in range(rounds):
        bad = probability_bad(patterns, accuracy, prior)
        prior = float(np.clip(bad @ counts / counts.sum(), 0.001, 0.5))
        right = np.where(patterns == 1, bad[:, None], np.where(patterns == 0, 1 - bad[:, None], 0))
        accuracy = np.clip((counts @ right + 0.8) / (counts @ (patterns >= 0) + 1), 0.5, 0.999)
    return accuracy, prior


def probability_bad(patterns: np.ndarray, accuracy: np.ndarray, prior: float) -> np.ndarray:
    """The posterior probability of bad for each row of votes."""
    signs = np.where(patterns == 1, 1, np.where(patterns == 0, -1, 0))
    return 1 / (1 + np.exp(-(signs @ np.log(accuracy / (1 - accuracy)) + np.log(prior / (1 - prior)))))


def fit_scorer(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-4, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression on labels between 0 and 1, by Newton's method.

    ``ridge`` is the penalty for each row, so that few rows are fitted as closely as many."""
    ridge *= len(rows)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        said = 1 / (1 + np.exp(-rows @ weights))
        curve = (rows * (said * (1 - said))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, rows.T @ (said - labels) + ridge * weights)
    return weights


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in chunks(batches):
        found = Counter(votes(t) for t in texts if not is_structured(t))
        yield pa.RecordBatch.from_pydict({"votes": pa.array(map(list, found), pa.list_(pa.int32())), "n": pa.array(found.values(), pa.int64())})


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in chunks(batches):
        texts = [t for t in texts if not is_structured(t)]
        yield pa.RecordBatch.from_pydict({"votes": pa.array([list(votes(t)) for t in texts], pa.list_(pa.int32())), "features": pa.array([features(t).tobytes() for t in texts], pa.binary())})


def _score(batches: Iterable[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, texts in chunks(batches):
        scores = np.array([np.inf if not t.strip() else -np.inf if is_structured(t) else features(t) @ weights for t in texts])
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "bad": 1 / (1 + np.exp(-scores))})


def judge_quality(docs: DataFrame, train_rows: int = 8000, reject_from: float = 0.8) -> DataFrame:
    """(doc_id, bad, kept) for each row of ``docs`` (doc_id, text).

    ``bad`` is the scorer's probability that the text is of low quality;
    ``kept`` is whether it is below ``reject_from``, which leaves texts in doubt
    alone. The accuracies of the labellers
    come from all documents, the scorer from a random sample of about
    ``train_rows``.

    Source code and tables of numbers are not judged: they stay, with ``bad`` 0.
    A null or empty text counts as bad. Rows without ``doc_id`` and rows that
    repeat one are judged like all others. Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8())
    # at most 3 * 2^6 patterns, whatever the number of documents
    found = docs.mapInArrow(_vote, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not found:
        return docs.selectExpr("doc_id", "0D bad", "true kept")
    counts = np.array([r.n for r in found], float)
    accuracy, prior = estimate_accuracies(np.array([r.votes for r in found]), counts)
    sample = docs.sample(min(1.0, train_rows / counts.sum()), seed=1)
    examples = sample.mapInArrow(_examples, "votes array<int>, features binary").toPandas()
    weights = np.zeros(WIDTH)
    if len(examples):
        rows = np.frombuffer(b"".join(examples["features"]), np.float32).reshape(-1, WIDTH)
        weights = fit_scorer(rows.astype(float), probability_bad(np.stack(examples["votes"]), accuracy, prior))
    scored = docs.mapInArrow(partial(_score, weights=weights), "doc_id long, bad double")
    return scored.withColumn("kept", F.col("bad") < reject_from)

"""Quality rules in a short-circuit cascade.

Every text is measured, and one that fails the base limits is settled. The
others go through further rules, of which the first that rejects a text ends
its checks. The order of these rules comes from a sample: for each rule the
share of texts it rejects and the time it takes are estimated, and the rules
with the most rejections for their time come first. The order changes how
much work is done and never which texts stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.text import chunks, hashed_words, utf8, window_hashes

SYMBOLS = [bytes([c]) for c in b"#*$%&|<>"]
_SPACES = [bytes([c]) for c in b" \t\n\v\f\r"]
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + _UPPER.lower()


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def _shouts(text: bytes, measures: Measures) -> bool:
    """Over half of the letters A-Z are capitals."""
    return 2 * (len(text) - len(text.translate(None, _UPPER))) > len(text) - len(text.translate(None, _LETTERS))


def _repeats_lines(text: bytes, measures: Measures) -> bool:
    """Over half of at least four lines with words repeat an earlier one."""
    lines = sum(1 for line in text.split(b"\n") if line.strip())
    return lines >= 4 and 2 * measures.n_dup_lines > lines


#: Rules beyond the base limits: each says whether it rejects a text.
RULES: dict[str, Callable[[bytes, Measures], bool]] = {
    "symbols": lambda text, m: 5 * m.n_symbols > m.n_words,
    "word length": lambda text, m: not 2 <= m.word_chars / m.n_words <= 20,
    "capitals": _shouts,
    "repeated lines": _repeats_lines,
}


def measure(texts: list[bytes], width: int = 5) -> list[Measures]:
    """The measures of each text. ``n_repeat_words`` counts the words in
    windows of ``width`` words that the text holds at least twice."""
    _, hashes, starts = hashed_words(texts)
    windows, out = window_hashes(hashes, width, 5), []
    for text, start, stop in zip(texts, starts.tolist(), starts[1:].tolist()):
        repeated = np.zeros(stop - start, bool)
        if stop - start > width:
            _, which, counts = np.unique(windows[start : stop - width + 1], return_inverse=True, return_counts=True)
            for place in np.flatnonzero(counts[which] > 1).tolist() if len(counts) < len(which) else ():
                repeated[place : place + width] = True
        lines = [line for line in text.split(b"\n") if line.strip()]
        chars = len(text.decode("utf-8", "replace")) - sum(map(text.count, _SPACES))
        out.append(Measures(stop - start, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum())))
    return out


def fails_base(m: Measures) -> bool:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words


def _try_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in chunks(batches):
        left = [(t, m) for t, m in zip(texts, measure(texts)) if not fails_base(m)]
        rows = []
        for name, rule in RULES.items():
            began = perf_counter()
            rejected = sum(rule(t, m) for t, m in left)
            rows.append((name, rejected, perf_counter() - began))
        yield pa.RecordBatch.from_pydict(dict(zip(("rule", "rejected", "seconds"), map(list, zip(*rows)))))


def rule_order(docs: DataFrame, sample_rows: int = 2000) -> list[str]:
    """The rules by rejections for their time over about ``sample_rows`` texts."""
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    tried = docs.sample(fraction, seed=1).mapInArrow(_try_rules, "rule string, rejected long, seconds double")
    gain = dict(tried.groupBy("rule").agg(F.sum("rejected") / F.sum("seconds")).collect())
    return sorted(RULES, key=lambda name: -(gain.get(name) or 0))


def _apply(batches: Iterable[pa.RecordBatch], order: list[str]) -> Iterator[pa.RecordBatch]:
    for ids, texts in chunks(batches):
        measures = measure(texts)
        failed = [fails_base(m) for m in measures]
        kept = [not f and not any(RULES[name](t, m) for name in order) for f, t, m in zip(failed, texts, measures)]
        columns = {name: pa.array(c, pa.int64()) for name, c in zip(Measures._fields, zip(*measures))}
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), **columns, "base_failed": failed, "kept": kept})


def apply_quality_rules(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text).

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept). A null or empty text has no words and
    fails. Rows without ``doc_id`` and rows that repeat one are judged like
    all others. Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8())
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in Measures._fields) + ", base_failed boolean, kept boolean"
    return docs.mapInArrow(partial(_apply, order=rule_order(docs, sample_rows)), schema)

"""Runs of words that repeat periodically in a text, such as a looping passage.

A run is a stretch in which words a fixed distance apart are equal, with the
smallest such distance as its period, that no neighbouring word extends.

Stretches of text that could hold a run are found first, in whole batches: in
a run every three neighbouring words were seen at most one period before. In
such a stretch all runs are found by its suffix automaton. Each state stands
for substrings that end at the same places, and the suffix links form a tree.
Appending a word visits the path from its prefix's state to the root and
recolours it with the new end (a link-cut tree's access). Each segment that
had one colour tells the longest suffix that last ended there. If it is longer
than the distance to that end, the suffix and its last copy form a square,
which is extended to a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.text import chunks, hashed_words, utf8, window_hashes


def suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest lengths, and the state of each prefix."""
    steps, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            old = steps[state][word]
            if length[old] > length[state] + 1:  # only its shorter strings end here too
                part = len(steps)
                steps.append(steps[old].copy())
                link.append(link[old])
                length.append(length[state] + 1)
                link[old] = part
                while state >= 0 and steps[state].get(word) == old:
                    steps[state][word] = part
                    state = link[state]
                old = part
            link[new] = old
        prefixes.append(new)
        last = new
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top of each state's path, where a path goes on to the child with most states below."""
    order = np.argsort(length, kind="stable").tolist()
    below, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        below[link[state]] += below[state]
    for state in order[1:]:
        if below[state] > below[heavy[link[state]]] or not heavy[link[state]]:
            heavy[link[state]] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in ``words`` of at least ``repeats``
    periods, at least 2, and ``shortest`` words, by start, then period."""
    link, length, prefixes = suffix_tree(words)
    top = heavy_paths(link, length)
    # for each path its colours from the top down: longest length and last end of each segment
    colours: dict[int, list[tuple[int, int]]] = {}
    found, reached = [], {}
    for end, state in enumerate(prefixes):
        while state > 0:
            here, path = length[state], colours.setdefault(top[state], [])
            while path:
                longest, before = path[-1]
                period, suffix = end - before, min(longest, here)
                if suffix >= (repeats - 1) * period and suffix + period >= shortest and reached.get(period, -1) < end:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    start = end - suffix - period + 1
                    reached[period] = stop - 1
                    found.append((start, stop - start, period))
                if longest <= here:
                    path.pop()
                if longest >= here:  # what is left lies below this state
                    break
            path.append((here, end))
            state = link[top[state]]
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_stretches(hashes: np.ndarray, starts: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int]]:
    """Word ranges that hold all runs of the texts whose words ``hashes`` lists.

    ``starts`` has each text's first word and the end. Three words (one, if
    runs may be of fewer than four periods) that begin in a run's second period or later
    were seen at most a period before. For periods up to 1, 2, 4, ... all stretches of
    such places that are long enough are taken, with room for the first period."""
    more = 2 if repeats > 3 else 0
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: max(0, len(hashes) - more)]
    key = window_hashes(hashes, 1 + more, 5) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    seen = np.zeros(len(key), np.int64)
    seen[order[again + 1]] = order[again + 1] - order[again]
    places = np.flatnonzero((seen > 0) & (np.arange(len(key)) + more < starts[text + 1]))
    seen, marks = seen[places], np.zeros(len(hashes) + 1, np.int64)
    period = 1
    while len(places):
        near = places[seen <= period]
        # the shortest run of a period above half of this one
        least = period // 2 + 1
        enough = max(shortest - more - period, (repeats - 1) * least - more, 1)
        if len(near):
            new = np.flatnonzero(np.r_[True, (np.diff(near) > 1) | (np.diff(text[near]) > 0)])
            count = np.diff(np.r_[new, len(near)])
            first, count = near[new[count >= enough]], count[count >= enough]
            np.add.at(marks, np.maximum(first - (count + more) // (repeats - 1), starts[text[first]]), 1)
            np.add.at(marks, first + count + more, -1)
        if enough > len(hashes):
            break
        period *= 2
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(marks) > 0, 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(batches: Iterable[pa.RecordBatch], repeats: int, shortest: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in chunks(batches):
        words, hashes, starts = hashed_words(texts)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        stays = np.ones(len(words), bool)
        for first, stop in periodic_stretches(hashes, starts, repeats, shortest):
            cuts = np.searchsorted(starts, [first, stop - 1], "right") - 1  # neighbouring texts may touch
            for text in range(cuts[0], cuts[1] + 1):
                low, high = max(first, starts[text]), min(stop, starts[text + 1])
                for start, length, period in runs_of(words[low:high], repeats, shortest):
                    runs[text].append((int(low - starts[text]) + start, length, period))
                    stays[low + start + period : low + start + length] = False
        kept = []
        for text in range(len(texts)):
            own = words[starts[text] : starts[text + 1]]
            if runs[text]:
                own = [own[i] for i in np.flatnonzero(stays[starts[text] : starts[text + 1]])]
            kept.append(b" ".join(own).decode("utf-8", "replace"))
        lists = pa.array([[dict(zip(("start", "length", "period"), run)) for run in some] for some in runs], pa.list_(_RUN))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists, pa.array(kept)], names=["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Find the periodic runs of each text and keep the first period of each.

    ``docs`` has (doc_id, text). Runs of at least ``repeats`` periods and
    ``shortest`` words count. Returns (doc_id, runs, text): the runs as
    (start, length, period) in words, by start, then period, and the words that stay,
    joined by one space. A word goes if any run holds it after the run's
    first period.

    A null text counts as empty. Rows are judged one by one, so repeated and
    missing ids do not matter. Further columns are ignored. A task needs about half a
    kilobyte for each word of the longest stretch that repeats.
    """
    if repeats < 2:
        raise ValueError("a run has at least two periods")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8()).mapInArrow(
        partial(_collapse, repeats=repeats, shortest=shortest),
        "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string",
    )

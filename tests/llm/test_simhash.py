"""Fingerprints and groups against a plain statement of the rules."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from marque.llm.simhash import bit_masks, fingerprint, joining_links, near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance=3):
    left, out = dict(prints), {}
    while left:
        todo, group = [min(left)], []
        while todo:
            i = todo.pop()
            if i in left:
                p = left.pop(i)
                group.append(i)
                todo += [j for j, q in left.items() if (p ^ q).bit_count() <= distance]
        out |= dict.fromkeys(group, min(group))
    return out


def test_groups_match_plain_rules(spark):
    rng = random.Random(1)
    words = [f"Wört{i}" for i in range(60)]
    rows = [(5, None), (3, ""), (11, " \n"), (12, "Ein"), (13, "ein  WORT")]
    for i in range(20, 80):
        base = rows[rng.randrange(5, len(rows))][1].split() if i > 30 and rng.random() < 0.6 else [rng.choice(words) for _ in range(120)]
        base[rng.randrange(len(base))] = rng.choice(words)
        rows.append((i, "\t".join(base)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == groups_of(prints)
    assert len(set(groups_of(prints).values())) < 50


def test_links_join_exactly_the_near_ones():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 40, np.uint64)
    for _ in range(3):
        prints = np.r_[prints, prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints), np.uint64))]
    label = {i: i for i in range(len(prints))}
    for a, b in joining_links(prints, 3):
        old, new = label[a], label[b]
        label = {i: new if v == old else v for i, v in label.items()}
    plain = groups_of(dict(enumerate(prints.tolist())))
    assert len({(label[i], plain[i]) for i in plain}) == len(set(plain.values())) == len(set(label.values()))


def test_masks_keep_near_prints_together_at_any_size():
    rng = random.Random(3)
    for count in (10, 10**7, 10**10):
        masks = bit_masks(3, count)
        for _ in range(200):
            flips = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(flips & (m % 2**64) == 0 for m in masks)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "only here x y z")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_an_id_with_several_texts(spark):
    rows = [(7, "a b c"), (7, "x y z"), (7, "k l m"), (9, "x y z"), (3, "k l m")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (7, 3), (7, 7), (7, 7), (9, 7)]


def test_fingerprint_of_few_words():
    assert fingerprint(b"") == 0 and fingerprint(b"A b") % 2**64 == xxh64_intdigest(b"a b", 42)

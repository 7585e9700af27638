"""Measures against a plain statement, and texts that the rules should drop or keep."""

import random
import re

from marque.llm.rules import RULES, apply_quality_rules, rule_order


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures(spark):
    rng = random.Random(9)
    parts = ["eins", "zwei", "drei", "über", "#", "a|b", "\n", "\n\n", " \n", "😀"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.choice([0, 4, 5, 9, 12, 60])))) for i in range(150)]
    rows += [(900, None), (None, "eins zwei"), (901, "la " * 3000), (901, "la " * 3000)]
    got = apply_quality_rules(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")).collect()
    assert sorted((r[0] or -1, *r[1:7]) for r in got) == sorted((i or -1, *expected(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_verdicts(spark):
    rng = random.Random(1)
    plain = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(40)) for _ in range(3)]
    rows = [(0, plain[0]), (1, plain[1].upper()), (2, plain[2].replace(" ", "## ")), (3, "\n".join([plain[0][:40]] * 5 + [plain[1]] * 1))]
    got = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}


def test_order_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert apply_quality_rules(docs).collect() == []
    assert sorted(rule_order(docs.selectExpr("doc_id", "cast(text as binary) text"))) == sorted(RULES)


def test_the_rule_that_rejects_comes_first(spark):
    """Whatever the place of a rule in the list, it is tried first if it alone rejects."""
    words = "a plain row of words that no other rule would ever reject at all"
    texts = {"symbols": words.replace(" ", " # "), "capitals": words.upper(), "word length": words.replace(" ", "a" * 40 + " "), "repeated lines": None}
    texts["repeated lines"] = "\n".join(["ab cd"] * 5 + [*(f"w{i} x{i} y{i} z{i}" for i in range(2))]) + " " + " ".join(f"v{i}" for i in range(60))
    for name, text in texts.items():
        docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id long, text string")
        assert rule_order(docs.selectExpr("doc_id", "cast(text as binary) text"))[0] == name

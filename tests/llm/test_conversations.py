"""Repairs against all possible edits of short conversations, and against a
plain program over audit strings for longer ones. All turns are made up."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product

import numpy as np

from marque.llm.conversations import EDITS, USER, cheapest_edits, repair_conversations, report_repairs

SPACE = " \t\n\v\f\r"


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        words = text.rstrip(SPACE)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "fine" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def by_all_edits(turns):
    """The least cheapest audit by trying every edit, with up to two insertions in a gap."""
    gaps = [(2 * len(g), "I" * len(g), g) for g in ("", "u", "a", "ua", "au")]
    options = [gaps]
    for (role, _), fault in zip(turns, faults_of(turns)):
        own = [(3, "D", "")]
        if fault in ("fine", "truncated"):
            more = fault == "truncated"
            own += [(more, "K", role[0]), (2 + more, "R", "u"), (2 + more, "R", "a")]
        options += [own, gaps]
    sound = re.compile("(s?(ua)+)?")
    return min((sum(e[0] for e in some), "".join(e[1] for e in some)) for some in product(*options) if sound.fullmatch("".join(e[2] for e in some)))


def by_strings(turns):
    """The same with a memory of the state, for longer conversations."""
    faults, n = faults_of(turns), len(turns)

    @cache
    def best(i, last, inserted=False):
        end = [(0, "")] if i == n and last in ("", "a") else []
        steps = [] if inserted else [(2, "I", i, r, True) for r in ("u", "a") if (last + r) in ("u", "su", "ua", "au")]
        if i < n:
            steps.append((3, "D", i + 1, last, False))
            if faults[i] in ("fine", "truncated"):
                for letter, role, cost in (("K", turns[i][0][0], 0), ("R", "u", 2), ("R", "a", 2)):
                    if last + role in ("s", "u", "su", "ua", "au"):
                        steps.append((cost + (faults[i] == "truncated"), letter, i + 1, role, False))
        rest = [((tail := best(j, r, again))[0] + cost, letter + tail[1]) for cost, letter, j, r, again in steps]
        return min(end + rest, default=(10**9, ""))

    return best(0, "")


def edits_of(turns):
    kinds = [4 * ["fine", "truncated", "duplicate", "blank"].index(f) + "sua?".index(r[0]) for (r, _), f in zip(turns, faults_of(turns))]
    return np.array(kinds)


def random_turns(rng, count):
    roles = ["system", "user", "assistant", "user", "assistant", "?tool"]
    return [(rng.choice(roles), rng.choice(["One.", "Two!", "Is it?", "cut off", "More. ", " \n", f"Only {rng.random()}."])) for _ in range(count)]


def test_audits_are_the_least_of_the_cheapest():
    rng = random.Random(4)
    many = [random_turns(rng, rng.randint(1, 3)) for _ in range(40)]
    wanted = [by_all_edits(t) for t in many]
    assert wanted == [by_strings(t) for t in many]
    more = [random_turns(rng, rng.randint(1, 40)) for _ in range(400)]
    many, wanted = many + more, wanted + [by_strings(t) for t in more]
    edit, before, after = cheapest_edits(np.concatenate([edits_of(t) for t in many]), np.array([len(t) for t in many]))
    place = 0
    for turns, (_, audit) in zip(many, wanted):
        mine = edit[place : place + len(turns)]
        place += len(turns)
        assert "".join(EDITS[e] for e in mine) + "I" * int(after[place - 1] == USER) == audit


def test_reports_match_plain_rules(spark):
    rng = random.Random(6)
    rows, wanted = [], {}
    for conversation in range(60):
        turns = sorted((rng.randint(0, 9), *t) for t in random_turns(rng, rng.randint(1, 12)))
        rows += [(conversation, *t, "x", 1) for t in turns]
        numbers, turns = [t[0] for t in turns], [t[1:] for t in turns]
        faults, (cost, audit) = faults_of(turns), by_strings(turns)
        spoken, i = [], 0
        for letter in audit:
            role = "user" if not spoken or spoken[-1][0] in "sa" else "assistant"
            if letter == "I":
                spoken.append(f"{role}:")
                continue
            if letter in "KR":
                spoken.append(f"{turns[i][0] if letter == 'K' else role}:{turns[i][1]}")
            i += 1
        wanted[conversation] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)), faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit, sha256("\n".join(spoken).encode()).hexdigest(),
        )
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int")
    got = {r.conv_id: tuple(r)[1:] for r in report_repairs(repair_conversations(turns)).collect()}
    assert got == wanted


def test_nulls_long_conversations_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "Hello."), (1, 0, None, None), (2, None, "", "Text."), (None, 3, "user", "Hi."), (None, 4, "assistant", "Yes.")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3001)]
    got = {r.conv_id: r for r in report_repairs(repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (got[1].audit, got[1].blank, got[1].gaps, got[1].illegal) == ("KDI", 1, 0, 1)
    assert got[2].audit == "D" and got[None].audit == "KK" and got[None].gaps == 0
    assert got[3].audit == "K" * 3001 + "I" and got[3].cost == 2
    assert report_repairs(repair_conversations(spark.createDataFrame([], schema))).collect() == []

"""Repair of the turn structure of conversations at the least cost.

A sound conversation has turns whose roles begin with the letters
``(s?(ua)+)?``: perhaps a system turn, then user and assistant by turns, ending
with the assistant. The edits are, by their letters:

* D deletes a turn for 3, as blank and repeated turns must be;
* I inserts an empty user or assistant turn for 2;
* K keeps a turn as it is, R makes it a user's or an assistant's for 2; either
  costs 1 more if the text is truncated.

The letters in order are the audit of a conversation. Of the cheapest audits
the least in ASCII order is taken. A dynamic program finds the least cost from
each turn on. The optimal edits then lead from node to node (a turn and what may
follow it), and nodes are ranked by what they spell over 1, 2, 4, ... turns, each
rank from the two halves' ranks and pointers. The ranks pick the least
start, and the pointers lead from it to the edit of every turn.

Each turn is a few bytes in these steps. Texts join their edits afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marque.session import new_work_dir

FAULTS = ["fine", "truncated", "duplicate", "blank"]

#: What one edit does with a turn: delete it, or keep or rerole it, perhaps after an
#: insertion. In ASCII order, and none begins another. An insertion before a
#: deletion is never least, as the deletion can come first.
EDITS = ["D", "IK", "IR", "K", "R"]

#: Where a conversation stands: all turns go, a system turn is to come, a user
#: turn is to come first, after a user turn, after an assistant turn.
NOTHING, SYSTEM, FIRST, USER, ASSISTANT = range(5)
_NEVER = 1 << 40


def _arcs() -> tuple[np.ndarray, np.ndarray]:
    """Next state and cost by kind of turn (4 * fault + role), state and edit."""
    after = {FIRST: USER, USER: ASSISTANT, ASSISTANT: USER}
    to, cost = np.zeros((16, 5, 5), np.int8), np.full((16, 5, 5), _NEVER)
    for kind in range(16):
        fault, role = divmod(kind, 4)
        for state in range(5):
            to[kind, state, 0], cost[kind, state, 0] = state, 3
            if fault > 1:
                continue
            if state == SYSTEM and role == 0:
                to[kind, state, 3], cost[kind, state, 3] = FIRST, fault
            for inserted in (0, 1) if state in after else ():
                new = after[after[state]] if inserted else after[state]
                keep, rerole = (1, 2) if inserted else (3, 4)
                to[kind, state, rerole], cost[kind, state, rerole] = new, 2 + fault + 2 * inserted
                if role == (1 if new == USER else 2):
                    to[kind, state, keep], cost[kind, state, keep] = new, fault + 2 * inserted
    return to, cost


_TO, _COST = _arcs()
#: Cost and rank of what follows the last turn: nothing, or an inserted assistant turn.
_END_COST, _END_RANK = np.array([0, _NEVER, _NEVER, 2, 0]), np.array([0, 0, 0, 1, 0], np.int8)


def cheapest_edits(kinds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least cheapest audit of each of many conversations at once.

    ``kinds`` holds their turns one conversation after the other, ``sizes``
    the number of turns of each, none empty. Returns for each turn its edit, the state
    before it and the state after it."""
    starts = np.cumsum(sizes) - sizes
    edit, to = np.zeros((len(kinds), 5), np.int8), np.zeros((len(kinds), 5), np.int8)
    # cost from each turn on, for all conversations that are long enough, last turns first
    longest = np.argsort(-sizes, kind="stable")
    ends, cost = (starts + sizes)[longest], np.tile(_END_COST, (len(sizes), 1))
    count = np.searchsorted(-sizes[longest], -np.arange(sizes.max(initial=0)))
    for back, some in enumerate(count):
        turn = ends[:some] - 1 - back
        next_state = _TO[kinds[turn]]
        total = _COST[kinds[turn]] + np.take_along_axis(cost[:some], next_state.reshape(some, 25).astype(int), 1).reshape(some, 5, 5)
        best = total.argmin(2)  # the first of the cheapest is the least
        edit[turn] = best
        to[turn] = np.take_along_axis(next_state, best[:, :, None], 2)[:, :, 0]
        cost[:some] = np.minimum(np.take_along_axis(total, best[:, :, None], 2)[:, :, 0], _NEVER)
    # ranks and pointers over 1, 2, 4, ... turns; what follows the last turn is one more step
    blocks, at = sizes + 1, np.arange(len(kinds)) + np.repeat(np.arange(len(sizes)), sizes)
    rank, jump = np.tile(_END_RANK, (blocks.sum(), 1)), np.tile(np.arange(5, dtype=np.int8), (blocks.sum(), 1))
    rank[at], jump[at] = edit, to
    levels = []
    while blocks.max(initial=0) > 1:
        levels.append((blocks, jump))
        halves = (blocks + 1) // 2
        place = np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves)
        left = np.repeat(np.cumsum(blocks) - blocks, halves) + 2 * place
        paired = 2 * place + 1 < np.repeat(blocks, halves)
        right = np.where(paired, left + 1, left)
        way = jump[left].astype(int)
        spelt = rank[left] * 8 + np.where(paired[:, None], np.take_along_axis(rank[right], way, 1), 0)
        jump = np.where(paired[:, None], np.take_along_axis(jump[right], way, 1), jump[left])
        rank = (spelt[:, :, None] > spelt[:, None, :]).sum(2).astype(np.int8)
        blocks = halves
    first = np.empty_like(cost)
    first[longest] = cost
    first[:, [USER, ASSISTANT]] = _NEVER
    state = (first * 8 + rank).argmin(1) if len(sizes) else np.zeros(0, int)
    for blocks, jump in reversed(levels):
        halves = (blocks + 1) // 2
        place = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        here = state[np.repeat(np.cumsum(halves) - halves, blocks) + place // 2]
        odd = np.flatnonzero(place % 2)
        here[odd] = jump[odd - 1, here[odd - 1]]
        state = here
    before = state[at]
    return edit[np.arange(len(kinds)), before], before, to[np.arange(len(kinds)), before]


def _whole(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted ``batches``, cut only where the first column changes."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if held and (last or held[-1][0][-1] != columns[0][0]):
            yield tuple(np.concatenate(x) for x in zip(*held, [c[:last] for c in columns]))
            held = []
        elif last:
            yield tuple(c[:last] for c in columns)
        held.append([c[last:] for c in columns])
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, row, kind in _whole(batches):
        starts = np.flatnonzero(np.r_[True, conversation[1:] != conversation[:-1]])
        sizes = np.diff(np.r_[starts, len(row)])
        edit, before, after = cheapest_edits(kind, sizes)
        last = np.zeros(len(row), bool)
        last[starts + sizes - 1] = True
        columns = {
            "row": row,
            "place": np.arange(len(row)) - np.repeat(starts, sizes),
            "fault": kind // 4,
            "edit": edit,
            "cost": _COST[kind, before, edit],
            "after": after,
            "last": last,
        }
        yield pa.RecordBatch.from_pydict({n: pa.array(c) if c.dtype == bool else pa.array(c, pa.int64()) for n, c in columns.items()})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with the edits that repair it.

    ``turns`` has (conv_id, turn, role, text). Turns come in the order of
    ``turn``, nulls first, then of role and text. A turn's fault is the first
    that applies of blank (no character but white space), duplicate (role
    and text of an earlier turn) and truncated (its last such character is not
    one of ``.!?``); otherwise it is fine.

    Returns a row for each turn, deleted ones too, and for each inserted turn:
    (conv_id, place, turn, old_role, role, text, fault, edit, cost), with
    ``place`` increasing along a conversation. Inserted turns have null
    ``turn``, ``old_role`` and ``fault``; deleted ones a null ``role``. The
    repaired conversation is the rows that have a ``role``.

    A null role or text counts as one space, an empty role too. Rows without
    ``conv_id`` are one conversation. Further columns are ignored.
    """
    table = new_work_dir(turns.sparkSession, "turns")
    turns.select(
        F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.when(F.length("role") > 0, F.col("role")).otherwise(" ").alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).write.option("compression", "zstd").parquet(table)
    rows = turns.sparkSession.read.parquet(table)

    words = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    known = F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))).cast("int")
    skeleton = rows.select(
        F.coalesce("conv_id", F.lit(-(2**63))).alias("conversation"), "row", "turn", "role", F.left("text", F.lit(32)).alias("start"), F.md5("text").alias("digest"),
        F.when(known > 0, known - 1).otherwise(3).alias("initial"),
        F.when(words == "", 3).when(F.right(words, F.lit(1)).isin(*".!?"), 0).otherwise(1).alias("fault"),
    ).repartition("conversation")
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn", "row")) > 1
    fault = F.when(earlier & (F.col("fault") < 3), 2).otherwise(F.col("fault"))
    ordered = skeleton.withColumn("kind", (4 * fault + F.col("initial")).cast("long")).sortWithinPartitions(
        "conversation", "turn", "role", "start", "digest", "row"
    )
    edits = ordered.select("conversation", "row", "kind").mapInArrow(
        _edit, "row long, place long, fault long, edit long, cost long, after long, last boolean"
    )

    names = {USER: "user", ASSISTANT: "assistant"}
    role_after = lambda state: F.when(state == USER, names[USER]).otherwise(names[ASSISTANT])
    letter = F.get(F.array(*map(F.lit, "DKRKR")), F.col("edit").cast("int"))
    inserted = F.col("edit").isin(1, 2)
    none = lambda kind: F.lit(None).cast(kind)
    record = lambda place, turn, old, role, text, fault, edit, cost: F.struct(
        (3 * F.col("place") + place).alias("place"), turn.alias("turn"), old.alias("old_role"), role.alias("role"),
        text.alias("text"), fault.alias("fault"), edit.alias("edit"), cost.cast("long").alias("cost"),
    )
    empty = lambda place, role: record(place, none("long"), none("string"), role, F.lit(""), none("string"), F.lit("I"), F.lit(2))
    closing = F.col("last") & (F.col("after") == USER)
    own = record(
        1, F.col("turn"), F.col("role"), F.when(letter == "K", F.col("role")).when(letter == "R", role_after(F.col("after"))), F.col("text"),
        F.get(F.array(*map(F.lit, FAULTS)), F.col("fault").cast("int")), letter, F.col("cost") - 2 * inserted.cast("int"),
    )
    # an inserted turn is the other speaker's than the one that follows it
    before = F.when(inserted, empty(0, role_after(F.lit(USER + ASSISTANT) - F.col("after"))))
    after = F.when(closing, empty(2, F.lit(names[ASSISTANT])))
    return rows.join(edits, "row").select("conv_id", F.inline(F.array_compact(F.array(before, own, after))))


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, now = [], None
    for batch in batches:
        for conversation, turn, old, role, text, fault, edit, cost in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conversation != now["conv_id"]:
                done += [now] if now else []
                now = {"conv_id": conversation, "turns": [], "faults": dict.fromkeys(FAULTS, 0), "illegal": 0, "cost": 0, "audit": [], "digest": sha256(), "old": None, "first": True}
            now["audit"].append(edit)
            now["cost"] += cost
            if old is not None:
                now["faults"][fault] += 1
                now["illegal"] += now["old"] is not None and now["old"] + old[0] not in ("su", "ua", "au")
                now["old"] = old[0]
            if turn is not None:  # turns come in order: the least, the greatest and how many
                seen = now["turns"]
                now["turns"] = [seen[0], turn, seen[2] + (turn != seen[1])] if seen else [turn, turn, 1]
            if role is not None:
                now["digest"].update(f"{'' if now['first'] else chr(10)}{role}:{text}".encode())
                now["first"] = False
        yield _reported(done)
        done = []
    yield _reported([now] if now else [])


def _reported(done: list[dict]) -> pa.RecordBatch:
    rows = [
        {
            "conv_id": c["conv_id"], "gaps": c["turns"][1] - c["turns"][0] + 1 - c["turns"][2] if c["turns"] else 0,
            **{fault: c["faults"][fault] for fault in ("blank", "duplicate", "truncated")},
            "illegal": c["illegal"], "cost": c["cost"], "audit": "".join(c["audit"]), "repaired_sha256": c["digest"].hexdigest(),
        }
        for c in done
    ]
    kinds = [part.split() for part in _REPORT.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in kinds]))


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256): missing numbers between the first and last turn, turns by
    fault, neighbours whose roles may not follow each other, total cost, the
    edits' letters, and the digest of the repaired turns as ``role:text`` lines.
    Texts pass by one at a time, so a conversation may be of any length."""
    columns = ["conv_id", "turn", "old_role", "role", "text", "fault", "edit", "cost"]
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select(columns).mapInArrow(_report, _REPORT)

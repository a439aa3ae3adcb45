"""Conversations made to alternate: the cheapest edits of damaged turns.

A repaired conversation is an optional system turn, then pairs of a user and an
assistant turn. Turns are kept (0), given the other role (1), deleted (2; blank and
repeated ones always are) or inserted with empty text (5); a truncated turn that
stays costs 5 more. Of equally cheap repairs the one whose edits, written D, I, K
and R, come first in ASCII order is taken.

What the rest of a conversation costs depends on the last role kept, so each
place has a vector of four costs. Less their minimum there are few such vectors,
and a table holds, for every vector and every block of ``BLOCK`` turns, the vectors
before each of the block's turns. Conversations are read backward, a block per
lookup, and then forward to choose the edits. Both passes are streams over sorted
partitions that remember one vector or one role, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The last role kept: none, system, user or assistant; the end's cost after each.
STATES = ("", "s", "u", "a")
AT_END = (0, 2 * INSERT, INSERT, 0)
#: What a rerole or insertion makes next after each.
FOLLOWS = (2, 2, 3, 2)
#: Kinds of turns: past the end, to be deleted, then each initial, whole or truncated.
PAST_END, DELETED = 0, 1
INITIALS = "sua"
KINDS = 2 + 2 * (len(INITIALS) + 1)

REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, was string"
SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _options(kind: int, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit that uses up a turn."""
    if kind == DELETED:
        return {"D": (DELETE, state)}
    initial, cut = divmod(kind - 2, 2)
    extra, after = TRUNCATED * cut, FOLLOWS[state]
    out = {"D": (DELETE, state), "R": (RELABEL + extra, after)}
    if initial + 1 == after or (initial == 0 and state == 0):
        out["K"] = (extra, initial + 1)
    return out


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a turn on, by state, from the costs after it."""
    if kind == PAST_END:
        return after
    costs = [min(cost + after[to] for cost, to in _options(kind, state).values()) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def tables() -> tuple[np.ndarray, list[list[list[tuple[str, int]]]]]:
    """For each vector and block of kinds, last turn first, the vectors before each
    of its turns; and for each vector, kind and state the edits and next state."""
    vectors, steps = {AT_END: 0}, []
    for vector in (queue := [AT_END]):
        steps.append([])
        for kind in range(KINDS):
            costs = _before(kind, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in vectors:
                vectors[costs] = len(vectors)
                queue.append(costs)
            steps[-1].append(vectors[costs])
    step = np.array(steps, np.int16)
    codes = np.array(list(product(range(KINDS), repeat=BLOCK)))
    blocks, now = np.empty((len(step), len(codes), BLOCK), np.int16), np.arange(len(step))[:, None]
    for i in range(BLOCK):
        blocks[:, :, i] = now = step[now, codes[:, i]]
    return blocks, [[[_choose(kind, state, vector) for state in range(4)] for kind in range(KINDS)] for vector in queue]


def _choose(kind: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits up to and including a turn's own."""
    if kind == PAST_END:
        return "", state
    edits, costs = "", _before(kind, after)
    while True:
        fits = {e: to for e, (cost, to) in _options(kind, state).items() if cost + after[to] == costs[state]}
        if INSERT + costs[FOLLOWS[state]] == costs[state]:
            fits["I"] = FOLLOWS[state]
        edit = min(fits)
        edits, state = edits + edit, fits[edit]
        if edit != "I":
            return edits, state


def _runs(ids: pa.Array) -> np.ndarray:
    """Where each run of equal ids starts, and the end."""
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    values, null = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
    new = np.flatnonzero((values[1:] != values[:-1]) | (null[1:] != null[:-1])) + 1
    return np.concatenate(([0], new, [len(ids)]))


def look_ahead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of turns, each conversation's last turn first, with the vector that
    follows each turn."""
    blocks, last = tables()[0], ("none", 0)
    weights = KINDS ** np.arange(BLOCK - 1, -1, -1)
    for batch in batches:
        if not batch.num_rows:
            continue
        kinds, at = batch["kind"].to_numpy(), _runs(batch["conv_id"])
        start, stop = at[:-1], at[1:]
        vector = np.zeros(len(start), np.int16)
        if last[0] == batch["conv_id"][0].as_py():
            vector[0] = last[1]
        after, going = np.empty(len(kinds), np.int16), np.arange(len(start))
        while len(going):
            place = start[going, None] + np.arange(BLOCK)
            inside = place < stop[going, None]
            code = np.where(inside, kinds[np.minimum(place, len(kinds) - 1)], PAST_END) @ weights
            before = blocks[vector[going], code]
            follows = np.concatenate((vector[going, None], before[:, :-1]), axis=1)
            after[place[inside]] = follows[inside]
            vector[going] = before[:, -1]
            start = start.copy()
            start[going] += BLOCK
            going = going[start[going] < stop[going]]
        last = batch["conv_id"][-1].as_py(), vector[-1]
        yield batch.append_column("after", pa.array(after))


def choose_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of turns in order, with what :func:`look_ahead` found, as edited."""
    choices, names = tables()[1], {2: "user", 3: "assistant"}
    current, state, out = "none", 0, []

    def end():
        if state in (1, 2):
            out.extend((current, None, names[to], "", None, "I", None) for to in ((2, 3) if state == 1 else (3,)))

    def packed():
        schema = _arrow_schema(REPAIRED)
        columns = zip(*out, strict=True) if out else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        for conv, turn, role, text, fault, kind, after in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "kind", "after")), strict=True):
            if conv != current:
                end()
                current, state = conv, 0
            edits, to = choices[after][kind][state]
            for edit in edits[:-1]:
                state = FOLLOWS[state]
                out.append((conv, None, names[state], "", None, edit, None))
            out.append((conv, turn, names[to] if edits[-1] == "R" else role, text, fault, edits[-1], role))
            state = to
        yield packed()
        out = []
    end()
    yield packed()


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation of ``turns (conv_id, turn, role, text)``.

    Turns are taken by number, those without one first, equal ones by role and text;
    NULL roles and texts count as one space. Returns conv_id, turn, role and text
    after the edit, the turn's fault (blank, duplicate, truncated or NULL), the edit
    and the role before it. Rows whose edit is not D are the repaired conversation, inserted turns
    have no number. The rows of a conversation follow each other in order within
    one partition. Other columns are left out."""
    text, blanks = F.col("text"), r"[\x20\x09-\x0D]"
    turns = turns.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    turns = turns.withColumn("copy", F.row_number().over(same)).withColumn("place", F.row_number().over(order))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~text.rlike(rf"[.!?]{blanks}*+\z"), "truncated")
    )
    initial = F.coalesce(*[F.when(F.col("role").startswith(c), i) for i, c in enumerate(INITIALS)], F.lit(len(INITIALS)))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), DELETED).otherwise(
        2 + 2 * initial + F.col("fault").isNotNull().cast("int")
    )
    turns = turns.withColumn("fault", fault).withColumn("kind", kind.cast("short")).drop("copy")
    schema = turns.schema.add("after", "short")
    seen = turns.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(look_ahead, schema)
    return seen.sortWithinPartitions("conv_id", "place").mapInArrow(choose_edits, REPAIRED)


def _arrow_schema(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))])


class _Summary:
    """What :func:`summarise` says of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.edits, self.text = conv_id, [], hashlib.sha256()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first = self.last = self.before = None
        self.numbers, self.joint = 0, ""

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edit: str, was: str | None) -> None:
        if edit != "D":
            self.text.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"
        self.edits.append(edit)
        self.counts["cost"] += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
        self.before = was[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.counts | {"conv_id": self.conv_id, "gaps": min(gaps, 2**63 - 1), "audit": "".join(self.edits), "repaired_sha256": self.text.hexdigest()}


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, schema = None, _arrow_schema(SUMMARY)
    for batch in batches:
        rows = []
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or conv != now.conv_id:
                rows += [now.row()] if now else []
                now = _Summary(conv)
            now.add(*turn)
        yield pa.RecordBatch.from_pylist(rows, schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema)


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`repair` returned: missing turn
    numbers, turns with each fault, neighbours whose roles do not follow each other,
    the cost, all edits, and a digest of the repaired ``role:text`` lines."""
    return repaired.mapInArrow(_summaries, SUMMARY)

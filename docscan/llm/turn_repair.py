"""Faults in the turns of conversations, and the cheapest edits that give every conversation a proper structure.

A proper conversation is empty, or it has pairs of a user and an assistant turn after at most one system
turn. The edits are found row by row. After each row, the cheapest way to each state is kept, and all
those ways share their beginnings: an edit is a node that points to the edit before it. Where two ways
cost the same, the one whose letters come first wins. Hashes of whole beginnings and a pointer far back
in each node find the first difference without reading what both have in common.

Texts are read twice and never held: once for their digests, which the edits are found from, and once
while the edits are applied. An open conversation takes about 30 bytes of memory for each of its turns.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docscan.llm.windows import write_and_read

KEEP, REROLE, DELETE, INSERT = b"KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)  # what stands before the next turn
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {("s", START): SYSTEM, ("a", USER): ASSISTANT, **{("u", s): USER for s in (START, SYSTEM, ASSISTANT)}}
PROPER_PAIRS = {"su", "ua", "au"}
WHITE = " \t\n\x0b\f\r"
MODULUS, BASE = (1 << 61) - 1, 0x2545F4914F6CDD1D
MANY_NODES = 1 << 20


class EditPaths:
    """Sequences of edits that share their beginnings. Node 0 is the empty sequence."""

    def __init__(self):
        self.edit, self.parent, self.far, self.depth, self.hash = bytearray(1), array("i", [0]), array("i", [0]), array("i", [0]), array("Q", [0])
        self.limit = MANY_NODES

    def add(self, before: int, edit: int) -> int:
        """The sequence of node ``before`` and then ``edit``."""
        far, depth = self.far, self.depth
        jump = far[before]
        # Two jumps of equal length become one of twice the length, so that every depth is few jumps away.
        doubled = depth[before] - depth[jump] == depth[jump] - depth[far[jump]]
        far.append(far[jump] if doubled else before)
        self.edit.append(edit)
        self.parent.append(before)
        depth.append(depth[before] + 1)
        self.hash.append((self.hash[before] * BASE + edit) % MODULUS)
        return len(self.edit) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth spell the same sequence. Equal hashes are verified."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        while not self.same(self.parent[x], self.parent[y]):
            step = self.parent if self.same(self.far[x], self.far[y]) else self.far
            x, y = step[x], step[y]
        return self.edit[x] < self.edit[y]

    def letters(self, node: int) -> str:
        found = bytearray()
        while node:
            found.append(self.edit[node])
            node = self.parent[node]
        return found[::-1].decode()

    def keep_only(self, tips: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        """Frees the nodes that no way in ``tips`` goes through, once there are many."""
        if len(self.edit) < self.limit:
            return tips
        used = np.zeros(len(self.edit), bool)
        used[0] = True
        for _, node in tips.values():
            while not used[node]:
                used[node] = True
                node = self.parent[node]
        names = np.cumsum(used, dtype=np.int32) - np.int32(1)
        self.edit = bytearray(np.frombuffer(self.edit, np.uint8)[used].tobytes())
        self.parent, self.far = (array("i", names[np.frombuffer(a, np.int32)[used]].tobytes()) for a in (self.parent, self.far))
        self.depth, self.hash = (array(a.typecode, np.frombuffer(a, a.typecode)[used].tobytes()) for a in (self.depth, self.hash))
        self.limit = max(MANY_NODES, 2 * len(self.edit))
        return {state: (cost, int(names[node])) for state, (cost, node) in tips.items()}


class Conversation:
    """Counts the faults of one conversation and finds its cheapest edits, turn by turn."""

    def __init__(self):
        self.paths, self.tips = EditPaths(), {START: (0, 0)}
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.before = None

    def _offer(self, tips, state: int, cost: int, before: int, edit: int) -> None:
        """Takes a way to ``state`` if it is cheaper than the one known, or costs the same and comes first."""
        known = tips.get(state)
        if known is None or cost < known[0]:
            tips[state] = (cost, self.paths.add(before, edit))
        elif cost == known[0]:
            node = self.paths.add(before, edit)
            if self.paths.less(node, known[1]):
                tips[state] = (cost, node)

    def _insert(self) -> None:
        """Ways with new turns at this place. More than two in a row never pay."""
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self.tips:
                cost, node = self.tips[state]
                self._offer(self.tips, NEXT[state], cost + INSERT_COST, node, INSERT)

    def add(self, turn: int | None, role: str | None, blank: bool, duplicate: bool, truncated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        role = role or "?"
        self.illegal += self.before is not None and self.before + role not in PROPER_PAIRS
        self.before = role
        duplicate &= not blank
        truncated &= not (blank or duplicate)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        self._insert()
        after, extra = {}, TRUNCATED_COST * truncated
        for state, (cost, node) in self.tips.items():
            if not (blank or duplicate):
                if (role, state) in KEPT:
                    self._offer(after, KEPT[role, state], cost + extra, node, KEEP)
                self._offer(after, NEXT[state], cost + REROLE_COST + extra, node, REROLE)
            self._offer(after, state, cost + DELETE_COST, node, DELETE)
        self.tips = self.paths.keep_only(after)

    def result(self) -> tuple:
        """The values of ``FOUND``."""
        self._insert()
        ends = [self.tips[state] for state in (START, ASSISTANT) if state in self.tips]
        cost, node = ends[0]
        for other, way in ends[1:]:
            if other < cost or other == cost and self.paths.less(way, node):
                cost, node = other, way
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, self.paths.letters(node)


FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_NAMES = [c.split()[0] for c in FOUND.split(", ")]


def _in_order(rows: DataFrame) -> DataFrame:
    """Whole conversations in a task, their turns in order; those of equal turns by role and then by digest."""
    return rows.sortWithinPartitions("conv_id", "kind", "turn", "role", "digest", "repeats")


def audit_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits, as ``conv_id`` and the columns of ``FOUND``.

    ``rows`` has ``conv_id, turn, role, text``. Turns are taken in order, null ones first. Only the first
    fault of a turn counts: ``blank`` (white space only, or null), ``duplicate`` (role and text came earlier)
    or ``truncated`` (doesn't end in a full stop, exclamation or question mark). ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles can't follow each other. Roles are known by their first
    letter; a null or empty one fits nowhere. ``audit`` has one letter for each edit, in order: K keeps a turn,
    R gives it the fitting role, D deletes it, I inserts an empty one. Null ids are one conversation.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), F.lit(1))
    thin = rows.select(
        "conv_id", F.lit(1).alias("kind"), "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"),
    )
    # Partitioned by conversation, both the window and the order need no further shuffle.
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    thin = thin.repartition("conv_id").withColumn("repeats", F.row_number().over(earlier) > 1)

    def audit(batches):
        current, open_one = None, None
        for batch in batches:
            keys, found = [], []
            for key, turn, role, blank, duplicate, truncated in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one is None or key != current:
                    if open_one:
                        keys.append(current)
                        found.append(open_one.result())
                    current, open_one = key, Conversation()
                open_one.add(turn, role, blank, duplicate, truncated)
            if found:
                yield _results(keys, found, batch.schema.field(0).type)
            key_type = batch.schema.field(0).type
        if open_one:
            yield _results([current], [open_one.result()], key_type)

    columns = _in_order(thin).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "blank", "repeats", "truncated")
    return columns.mapInArrow(audit, f"conv_id {kind}, {FOUND}")


def _results(keys: list, found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = {n: pa.array(v, pa.string() if n == "audit" else pa.int64()) for n, v in zip(_NAMES, zip(*found))}
    return pa.RecordBatch.from_pydict({"conv_id": pa.array(keys, kind), **columns})


def repair_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits in ``audits`` leave: ``conv_id, position, role, text``, positions from 0.

    ``rows`` must be those that :func:`audit_turns` read. A conversation's turns stand together and in order.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    nothing = lambda name, source: F.lit(None).cast(source.schema[name].dataType).alias(name)
    texts = rows.select("conv_id", F.lit(1).alias("kind"), "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    # The edits of a conversation come before its turns.
    edits = audits.select(
        "conv_id", F.lit(0).alias("kind"), nothing("turn", rows), nothing("role", rows), F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text")
    )

    def repair(batches):
        edits, at, position, before, current, kind = "", 0, 0, "", None, None

        def added(role, text):
            nonlocal position, before
            role = role or ("assistant" if before == "u" else "user")
            made.append((current, position, role, text))
            position, before = position + 1, role[0]

        for batch in batches:
            made, kind = [], batch.schema.field(0).type
            for key, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if is_turn:
                    while edits[at] == "I":
                        added(None, "")
                        at += 1
                    if edits[at] != "D":
                        added(role if edits[at] == "K" else None, text)
                    at += 1
                else:
                    for _ in edits[at:]:
                        added(None, "")
                    edits, at, position, before, current = text, 0, 0, "", key
            if made:
                yield _turns(made, kind)
        made = []
        for _ in edits[at:]:
            added(None, "")
        if made:
            yield _turns(made, kind)

    both = texts.unionByName(edits).withColumn("repeats", F.lit(False)).repartition("conv_id")
    return _in_order(both).select("conv_id", F.col("kind") == 1, "role", "text").mapInArrow(repair, f"conv_id {kind}, position long, role string, text string")


def _turns(made: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = {"conv_id": kind, "position": pa.int64(), "role": pa.string(), "text": pa.string()}
    return pa.RecordBatch.from_pydict({n: pa.array(v, k) for (n, k), v in zip(kinds.items(), zip(*made))})


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: the digest of each conversation's lines ``role:text``.

    ``turns`` must come straight from :func:`repair_turns`, so that a conversation's turns stand together.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        current, running, key_type = None, None, None
        for batch in batches:
            done, key_type = [], batch.schema.field(0).type
            for key, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256()
                running.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
            if done:
                keys, values = zip(*done)
                yield pa.RecordBatch.from_pydict({"conv_id": pa.array(keys, key_type), "repaired_sha256": pa.array(values, pa.string())})
        if running:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], key_type), "repaired_sha256": [running.hexdigest()]})

    return turns.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """What :func:`audit_turns` finds, with the digest of the repaired turns, for every conversation in ``ids`` (``conv_id``).

    A conversation without turns has no faults, no edits and the digest of an empty text.
    """
    audits = write_and_read(audit_turns(rows), "turn-audits")
    digests = digest_turns(repair_turns(rows, audits))
    same = lambda other: F.col("wanted").eqNullSafe(F.col(f"{other}.conv_id"))
    joined = ids.select(F.col("conv_id").alias("wanted")).distinct().join(audits.alias("a"), same("a"), "left").join(digests.alias("d"), same("d"), "left")
    counts = [F.coalesce(f"a.{n}", F.lit("" if n == "audit" else 0)).alias(n) for n in _NAMES]
    return joined.select(F.col("wanted").alias("conv_id"), *counts, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

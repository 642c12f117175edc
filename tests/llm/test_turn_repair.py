"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

import pytest

from docscan.llm import turn_repair
from docscan.llm.turn_repair import EditPaths

ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
TEXTS = ["Fine.", "Why?", "cut off", "", " \n", None, "Fine.", "No!  ", "　", "a. b"]


def plain(turns):
    """Every edit sequence of a short conversation, the cheapest and then ASCII-least one, without any sharing."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None and hashlib.sha256(t[2].encode()).digest() or b""))
    seen, faults = set(), []
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(r or "?")[0] for _, r, _ in turns]
    best = None
    choices = [("K", "R", "D") if f in ("", "truncated") else ("D",) for f in faults]
    for edits in itertools.product(*choices):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost = 5 * sum(inserts) + sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (f == "truncated" and e != "D") for e, f in zip(edits, faults))
            if best and cost > best[0]:
                continue
            audit, line, lines = "", "", []
            for i, n in enumerate(inserts):
                for edit in "I" * n + (edits[i] if i < len(edits) else ""):
                    audit += edit
                    if edit == "D":
                        continue
                    role = turns[i][1] if edit == "K" else "assistant" if line[-1:] == "u" else "user"
                    line += initials[i] if edit == "K" else role[0]
                    lines.append(f"{role}:{'' if edit == 'I' else turns[i][2]}")
            if re.fullmatch("(s?(ua)+)?", line):
                best = min(best or (cost, audit, lines), (cost, audit, lines))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


def test_report_equals_a_search_through_all_edits(spark):
    rng = random.Random(4)
    made = {i: [(rng.choice([None, *range(6)]) if rng.random() < 0.3 else t, rng.choice(ROLES[: rng.choice((3, 8))]), rng.choice(TEXTS)) for t in range(rng.randint(1, 5))] for i in range(150)}
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    rows = [(i, *t, "x") for i, turns in made.items() for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*made, 999, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table, ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: plain(turns) for i, turns in made.items()}


def test_repaired_turns_are_texts_in_order(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 3, "user", "Hello."), (1, 4, "user", "Well?"), (2, 0, "user", " ")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turn_repair.repair_turns(table, turn_repair.audit_turns(table)).orderBy("conv_id", "position").collect()
    assert [tuple(t) for t in turns] == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Well?")]


@pytest.mark.parametrize("base", [turn_repair.BASE, 0])
def test_sequences_compare_like_their_letters(monkeypatch, base):
    """With the base 0, sequences that end alike have equal hashes, so collisions must be noticed."""
    monkeypatch.setattr(turn_repair, "BASE", base)
    rng, paths, words = random.Random(1), EditPaths(), {0: ""}
    for _ in range(600):
        before = rng.choice([*words][-20:])
        edit = rng.choice("DK")
        if words[before] + edit not in words.values():
            words[paths.add(before, ord(edit))] = words[before] + edit
    for _ in range(3000):
        a, b = rng.choices([*words], k=2)
        assert paths.letters(a) == words[a] and paths.less(a, b) == (words[a] < words[b])


def test_long_conversation_frees_what_no_way_uses(monkeypatch):
    rng = random.Random(2)
    turns = [(t, rng.choice("uuaas"), rng.random() < 0.1, rng.random() < 0.1, rng.random() < 0.2) for t in range(3000)]
    results = []
    for limit in (1 << 20, 50):
        monkeypatch.setattr(turn_repair, "MANY_NODES", limit)
        talk = turn_repair.Conversation()
        for turn in turns:
            talk.add(*turn)
        results.append(talk.result())
    assert results[0] == results[1] and len(talk.paths.edit) < 10_000


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(table, table.select("conv_id")).count() == 0

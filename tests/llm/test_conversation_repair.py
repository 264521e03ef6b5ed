"""Conversation repair against all possible edits; the chat turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from demandcast.llm import conversation_repair
from demandcast.llm.conversation_repair import Edits, repair_conversations

ROLES = {"u": "user", "a": "assistant"}
TEXTS = ("Yes.", "No!", "so what", " \n", "", "Why? ")


def first_faults(rows):
    seen, out = set(), []
    for row in rows:
        text = row[1].strip(" \t\n\x0b\f\r")
        out.append("blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    return out


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit of every row, with up to two new turns at each place."""
    new = [((2 * len(r), "I" * len(r), [(ROLES[c], "") for c in r])) for r in ("", "u", "a", "ua", "au")]
    options = [new]
    for (role, text), fault in zip(rows, first_faults(rows), strict=True):
        own = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            own += [(more, "K", [(role, text)])] + [(2 + more, "R", [(r, text)]) for r in ROLES.values()]
        options += [own, new]
    best = None
    for choice in product(*options):
        lines = [line for _, _, own in choice for line in own]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
            found = (sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), lines)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("segment", [2, 4096])
def test_equals_all_possible_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rng = random.Random(11)
    roles = ("user", "assistant", "system", "tool", "")
    talks = {i: [(rng.choices(roles, (5, 5, 2, 1, 1))[0], rng.choice(TEXTS)) for _ in range(i % 5 + (i % 9 == 0))] for i in range(90)}
    rows = [(i, 2 * turn, *row) for i, talk in talks.items() for turn, row in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    for row in repair_conversations(table, ids).collect():
        talk = talks[row.conv_id]
        cost, audit, lines = cheapest(talk)
        faults = first_faults(talk)
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(talk, talk[1:], strict=False)]
        assert (row.cost, row.audit) == (cost, audit), talk
        assert row.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs) and row.gaps == max(0, len(talk) - 1)


def test_lists_of_edits_are_ordered_like_strings(monkeypatch):
    rng = random.Random(5)
    for base in (conversation_repair.HASH_BASE, 0):  # with 0, lists that end alike have equal hashes
        monkeypatch.setattr(conversation_repair, "HASH_BASE", base)
        lists = [Edits()]
        for _ in range(400):
            lists.append(Edits(rng.choice(lists[-20:]), rng.choice("DI")))
        for _ in range(3000):
            a, b = rng.choice(lists), rng.choice(lists)
            assert (a < b) == (str(a) < str(b))


def test_odd_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (None, 1, "user", "Hi."), (None, None, "assistant", "Ho.")]
    rows += [(2, t, ("user", "assistant")[t % 2], f"{t}. " + "long " * 20 + "!") for t in range(9000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps, found[1].blank, found[1].duplicate) == ("DKDI", 8, 0, 1, 1)
    assert found[2].audit == "K" * 9000 and found[2].cost == 0
    assert found[None].cost == 4
    assert repair_conversations(table.limit(0)).count() == 0

"""Conversation repair equals trying every way to edit a conversation. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from vitrine.llm import repair

COLUMNS = "conv_id long, turn long, role string, text string"


def _every_repair(rows):
    """(cost, audit, repaired turns) of the best of all edit sequences with up to two insertions in a row."""
    seen, options = set(), []
    for role, text in rows:
        last = re.findall(r"[^ \t-\r]", text)[-1:]
        must_go = not last or (role, text) in seen
        truncated = bool(last) and last[0] not in ".!?"
        seen.add((role, text))
        here = [("D", 2, [])]
        if not must_go:
            here.append(("K", 5 * truncated, [(role, text)]))
            here += [("R", 1 + 5 * truncated, [(new, text)]) for new in ("user", "assistant")]
        options.append(here)
    new = [(r, "") for r in ("user", "assistant")]
    inserts = [("", 0, [])] + [("I", 5, [x]) for x in new] + [("II", 10, [x, y]) for x in new for y in new]
    steps = [inserts]
    for here in options:
        steps += [here, inserts]
    best = None
    for way in product(*steps):
        cost = sum(w[1] for w in way)
        if best and cost > best[0]:
            continue
        left = [t for w in way for t in w[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
            found = (cost, "".join(w[0] for w in way), left)
            best = min(best, found, key=lambda x: x[:2]) if best else found
    return best


ROLES = ["user", "assistant", "system", "user", "assistant", "", "User", "usher"]
TEXTS = ["Yes.", "No!", "Why?", "So", "And", "", " \t", "Fine. \n", "a ", "Ok..."]


def _random_rows(rng, count):
    return [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(count)]


def _added(rows):
    conversation, seen = repair._Conversation(), set()
    for i, row in enumerate(rows):
        conversation.add(i, *row, row in seen)
        seen.add(row)
    return conversation.report()


@pytest.mark.parametrize("stretch", [1, 2, 500])
def test_repair_is_the_best_of_all(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for case in range(60):
        rows = _random_rows(rng, case % 4)
        cost, audit, left = _every_repair(rows)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert _added(rows)[-3:] == (cost, audit, digest), rows


def test_long_conversations_are_searched_in_stretches(monkeypatch):
    rng = random.Random(7)
    for rows in ([("user", f"{i}.") for i in range(301)], [(rng.choice(ROLES), f"{i}{rng.choice('.!x')}") for i in range(400)]):
        whole = _added(rows)
        monkeypatch.setattr(repair, "STRETCH", 7)
        assert _added(rows) == whole
        monkeypatch.undo()


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 3, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 8, "user", "Hi."), (1, None, "system", "Be kind."),
        (2, 1, "assistant", "So"), (2, 1, "assistant", "So"), (3, None, None, None), (3, None, "user", "Why?"),
    ]
    turns = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS cost", "2 AS audit")
    reports = repair.repair(turns)
    got = {r.conv_id: tuple(r)[1:9] for r in reports.collect()}
    assert got == {
        1: (4, 3, 0, 1, 0, 0, 2, "KKKD"),
        2: (2, 0, 0, 1, 1, 1, 4, "DD"),
        3: (2, 0, 1, 0, 0, 1, 4, "DD"),
    }
    left = sorted(map(tuple, repair.repaired_turns(turns, reports).collect()))
    assert left == [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello.")]
    texts = "\n".join(f"{r}:{t}" for _, _, r, t in left)
    digests = {r.conv_id: r.repaired_sha256 for r in reports.collect()}
    assert digests[1] == hashlib.sha256(texts.encode()).hexdigest()
    assert digests[2] == hashlib.sha256(b"").hexdigest() == repair.NOTHING["repaired_sha256"]
    assert repair.repair(turns.limit(0)).collect() == []

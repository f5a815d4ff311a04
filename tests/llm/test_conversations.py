"""Conversation operators against brute force; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starmart.llm.conversation_repair import (
    ASSISTANT, FINAL, NEXT, ROLES, START, Repair, repair_edits, repair_report,
)
from starmart.llm.conversation_trie import conversation_trie

# "node", "depth" and "Words" are names that the operators use themselves.
SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, Words int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text))


def random_turns(seed: int, convs: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["a b.", "c", "", None, " \t", "d e f!", "x " * 40 + "."]
    rows = []
    for conv in range(convs):
        for turn in range(rng.choice([1, 1, 2, 3, 5])):
            rows.append((conv * 3 % convs, rng.choice([turn, turn, turn, None]),
                         rng.choice(["user", "assistant", "system", None]), rng.choice(texts[:2 + conv % 6])))
    copies = [(1000 + i, t, "user", f"same {t}.") for i in range(150) for t in range(2)]
    return rows + rows[:5] + copies + [(None, 1, "user", "nobody's")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "n", 1, 2) for r in rows], SCHEMA)


def sequences(rows, extra_ids) -> dict[int, list[tuple[str, str]]]:
    convs = defaultdict(list, {i: [] for i in extra_ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(turns)] for c, turns in convs.items()}


def trie_by_hand(convs: dict[int, list]) -> dict[tuple, tuple]:
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in below if m)]
        ends = sorted(c for c in ids if len(convs[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids),
            sum(n[:-1] == node and n != node for n in below), len(childless),
            sum((len(members[n]) - 1) * words(n[-1][1]) for n in below if n), sha(",".join(map(str, ends))))
    return out


@pytest.mark.parametrize("forest_items", [7, 60, 100_000])
def test_trie_equals_brute_force(spark, forest_items):
    # Ties on the turn number have an order of their own, so equal ones aren't part of this test.
    rows = [(c, t, r, x) for c, t, r, x in {(c, t): (c, t, r, x) for c, t, r, x in random_turns(1, 80)}.values()]
    extra = [5000, 5001]
    ids = spark.createDataFrame([(i,) for i in [*extra, 1000]], "conv_id long")
    got = conversation_trie(table(spark, rows), ids, forest_items).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == trie_by_hand(sequences(rows, extra))
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_trie_of_no_conversations_is_empty(spark):
    assert conversation_trie(table(spark, [])).count() == 0


def cheapest(turns: list[tuple]) -> tuple:
    """Try every repair of ``turns`` (role, text, fault)."""
    found = []

    def go(i: int, place: int, cost: int, audit: str, out: tuple) -> None:
        if i == len(turns) and place in FINAL:
            found.append((cost, audit, out))
        if not audit.endswith("II"):
            for r, to in NEXT[place].items():
                if r in ROLES:
                    go(i, to, cost + 5, audit + "I", (*out, (ROLES[r], "")))
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, place, cost + 2, audit + "D", out)
            stays = 5 * (fault == "truncated")
            for r, to in NEXT[place].items() if fault not in ("blank", "duplicate") else ():
                if role[:1] == r:
                    go(i + 1, to, cost + stays, audit + "K", (*out, (role, text)))
                if r in ROLES:
                    go(i + 1, to, cost + stays + 1, audit + "R", (*out, (ROLES[r], text)))

    go(0, START, 0, "", ())
    return min(found)


def test_repair_equals_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        turns = [(rng.choice(["user", "assistant", "system", " ", "user", "assistant"]), str(i),
                  rng.choice([None, None, None, "truncated", "blank"])) for i in range(rng.randint(0, 5))]
        repair = Repair()
        steps = [step for turn in turns for step in repair.add(*turn)] + [*repair.finish()]
        assert (sum(s[1] for s in steps), "".join(s[0] for s in steps),
                tuple(s[2:] for s in steps if s[0] != "D")) == cheapest(turns)


def test_a_long_conversation_is_decided_on_the_way():
    repair = Repair()
    held = decided = 0
    for i in range(3000):
        decided += len([*repair.add("ua"[i % 2] + "...", f"turn {i}", None)])
        decided += len([*repair.add("user", "", "blank")])
        held = max(held, 2 * (i + 1) - decided)
    assert held < 40 and decided + len([*repair.finish()]) == 6000
    assert set(repair.ways) <= {START, ASSISTANT, *NEXT}


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for i, (role, text) in enumerate(turns):
        solid = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in turns[:i]
                   else None if solid[-1] in ".!?" else "truncated")
    return out


def test_report_equals_brute_force(spark):
    rows = random_turns(3, 60)
    ids = spark.createDataFrame([(i,) for i in [*range(60), *range(1000, 1150), 7777, 7777]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table(spark, rows), ids).collect()}
    convs = sequences(rows, [*range(60), 7777])
    assert got.keys() == convs.keys()
    for conv, turns in convs.items():
        found = faults(turns)
        numbers = {t for c, t, *_ in rows if c == conv and t is not None}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        cost, audit, out = cheapest([(*t, f) for t, f in zip(turns, found)]) if len(turns) < 7 else (None,) * 3
        want = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(p not in ("su", "ua", "au") for p in pairs))
        assert got[conv][:5] == want
        if audit is not None:
            assert got[conv][5:] == (cost, audit, sha("\n".join(map(":".join, out))))


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "user", "Hi!"), (1, 2, "assistant", ""), (2, 0, "system", "Be kind.")]
    got = [tuple(r) for r in repair_edits(table(spark, rows)).orderBy("conv_id").collect()]
    assert got == [(1, "K", 0, "user", "Hello there."), (1, "R", 1, "assistant", "Hi!"),
                   (1, "D", 2, None, None), (2, "D", 2, None, None)]

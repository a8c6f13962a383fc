"""Conversation repair against a search through all edit sequences. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from larder.llm import conversation_repair
from larder.llm.conversation_repair import conversation_digests, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string, place string"


def brute_force(rows):
    """The cheapest edits of rows of (role, text, must go, breaks off), letters least in ASCII order: cost, audit, turns."""
    def step(state, role):
        return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}.get((state, role[:1]))

    best = {"": (0, "", ())}
    for row in [*rows, None]:
        for _ in range(3):
            for state, (cost, audit, turns) in list(best.items()):
                for role in ("user", "assistant"):
                    if (to := step(state, role)) is not None:
                        way = (cost + 5, audit + "I", (*turns, (role, "")))
                        best[to] = min(best.get(to, way), way, key=lambda found: found[:2])
        if row is None:
            break
        role, text, gone, truncated = row
        following = defaultdict(list)
        for state, (cost, audit, turns) in best.items():
            following[state].append((cost + 2, audit + "D", turns))
            for letter, price, to in () if gone else (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                if (after := step(state, to)) is not None:
                    following[after].append((cost + price + 5 * truncated, audit + letter, (*turns, (to, text))))
        best = {state: min(ways, key=lambda found: found[:2]) for state, ways in following.items()}
    return min((best[state] for state in ("", "a") if state in best), key=lambda found: found[:2])


def expected(rows):
    seen, marked, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = role or "", text or ""
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    roles = [(role or " ")[0] for _, role, _ in rows]
    turns = [turn for turn, _, _ in rows if turn is not None]
    cost, audit, repaired = brute_force(marked)
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, **counts,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit,
            "sha256": hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()}


def compare(spark, conversations):
    rows = [(conv, *row, "x", "y") for conv, own in conversations.items() for row in own]
    repairs = repair_conversations(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), TURNS))
    digests = {row.conv_id: row.sha256 for row in conversation_digests(repairs.turns).collect()}
    found = {row.conv_id: row.asDict() | {"sha256": digests.get(row.conv_id, hashlib.sha256().hexdigest())}
             for row in repairs.report.collect()}
    assert found == {conv: {"conv_id": conv} | expected(own) for conv, own in conversations.items()}


def conversations(chance, number, longest):
    """Random turns with gaps, nulls, blanks, copies and texts that break off; no two different rows share a turn."""
    texts = ["Yes.", "No!", "Why?", "Because", "Well. \n", "", " ", None, "One.", "Two.", "Three.", "Four", "Five.", "Six."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    found = {}
    for conv in [None, *range(number)]:
        turn, own = chance.choice([None, 0, 3]), []
        for _ in range(chance.randint(1, longest)):
            row = (turn, chance.choice(roles), chance.choice(texts))
            own += [row] * chance.choice([1] * 8 + [2, 3])
            turn = (-1 if turn is None else turn) + chance.choice([1, 1, 1, 2])
        found[conv] = own
    return found


def test_repairs_match_brute_force(spark):
    compare(spark, conversations(random.Random(11), 150, 8))


def test_conversations_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", 4)
    compare(spark, conversations(random.Random(12), 30, 40))


def test_cheaper_inserts_are_used(monkeypatch):
    """Where other edits cost more, missing turns are put in, also between blocks."""
    for name, cost in (("INSERT_COST", 1), ("DELETE_COST", 9), ("REROLE_COST", 9)):
        monkeypatch.setattr(conversation_repair, name, cost)
    conversation_repair._block_paths.cache_clear()
    block = conversation_repair._block_paths((("u", 0), ("u", 0)))
    assert conversation_repair.cheapest_edits([block]) == (2, [(conversation_repair.START, "KIKI")])
    assert conversation_repair.cheapest_edits([conversation_repair._block_paths((("u", 0),))] * 2) == (
        2, [(conversation_repair.START, "K"), (conversation_repair.USER, "IKI")])
    conversation_repair._block_paths.cache_clear()


def test_very_long_conversation_with_many_copies(spark):
    """100,000 copies of one row and 20,000 other turns."""
    rows = [(1, 0, "user", "Hello.", "", "")] + [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.", "", "") for i in range(1, 20_000)]
    copies = spark.range(100_000).selectExpr("1L", "0L", "'user'", "'Hello.'", "''", "''")
    repairs = repair_conversations(spark.createDataFrame(rows, TURNS).union(copies))
    report = repairs.report.first()
    assert (report.duplicate, report.illegal, report.cost) == (100_000, 100_000, 200_000)
    assert report.audit == "K" + "D" * 100_000 + "K" * 19_999
    assert repairs.turns.count() == 20_000


def test_empty_table(spark):
    repairs = repair_conversations(spark.createDataFrame([], TURNS))
    assert repairs.report.count() == repairs.turns.count() == conversation_digests(repairs.turns).count() == 0

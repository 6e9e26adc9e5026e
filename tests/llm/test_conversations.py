"""Conversation repair against all possible edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import pytest

from downfield.llm import conversations
from downfield.session import run_dir

SYMBOLS = "xsuaoSUAO" + "uaua" * 2


def best_of_all_edits(symbols, start, ends):
    """The least `(cost, letters)` among all edits that end in one of `ends`, by trying them all."""
    best = math.inf, ""

    def go(row, role, cost, letters):
        nonlocal best
        if cost > min(best[0], 3 * len(symbols) + 4):
            return
        if row == len(symbols) and role in ends:
            best = min(best, (cost, letters))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[role]
        for new in set(following) & set("ua"):
            go(row, new, cost + 2, letters + "I")
        if row < len(symbols):
            symbol = symbols[row]
            go(row + 1, role, cost + 3, letters + "D")
            for new in following if symbol != "x" else "":
                if new in "ua":
                    go(row + 1, new, cost + 2 + symbol.isupper(), letters + "R")
                if new == symbol.lower():
                    go(row + 1, new, cost + symbol.isupper(), letters + "K")

    go(0, start, 0, "")
    return best


def test_search_finds_the_best_of_all_edits():
    rng = random.Random(4)
    for _ in range(1500):
        symbols = "".join(rng.choice(SYMBOLS) for _ in range(rng.randrange(6)))
        start = rng.choice(["", "", "s", "u", "a"])
        ends = rng.choice([conversations.COMPLETE, ("",), ("s",), ("u",), ("a",)])
        assert conversations.cheapest(symbols, start, ends) == best_of_all_edits(symbols, start, ends)


def test_chained_stretches_equal_one_search():
    rng = random.Random(6)
    for _ in range(800):
        symbols = "".join(rng.choice(SYMBOLS) for _ in range(rng.randrange(1, 40)))
        size = rng.randrange(1, 12)
        parts = [symbols[at:at + size] for at in range(0, len(symbols), size)]
        assert conversations.cheapest_chain(parts) == conversations.cheapest(symbols, "", conversations.COMPLETE)


def repaired_plainly(rows):
    """The expected result for the rows `(turn, role, text)` of one conversation."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    symbols, seen = "", set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else "")
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        symbols += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    turns = {t for t, _, _ in rows if t is not None}
    cost, edits = conversations.cheapest(symbols, "", conversations.COMPLETE)
    lines, left = [], iter(rows)
    for letter in edits:
        due = "assistant" if lines and lines[-1].startswith("user:") else "user"
        _, role, text = (None, due, "") if letter == "I" else next(left)
        if letter != "D":
            lines.append(f"{due if letter == 'R' else role}:{text}")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [3, 512])
def test_repair_matches_plain_version(spark, stretch):
    rng = random.Random(8)
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    texts = [f"Line {i}." for i in range(40)] + ["cut off", " \n", "", None, "Why?", "é!\t", "x " * 20_000 + "."]
    talks = {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
                 for _ in range(rng.randrange(1, 14))] for c in range(120)}
    # One conversation holds a third of all rows and spans several tasks.
    talks[7] = [(i // 2, rng.choice(roles), rng.choice(texts)) for i in range(400)]
    rows = [(c, *row, False, "clash", 1) for c, talk in talks.items() for row in talk]
    rows += [(c, 3, "user", "Gone.", True, "clash", 1) for c in (5, 500)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, lost boolean, digest string, place int")
    found = conversations.repair(turns, run_dir(spark, "talks"), lost="lost", stretch=stretch).collect()
    assert len(found) == len(talks) + 1
    for row in found:
        assert tuple(row)[1:] == repaired_plainly(talks.get(row["conv_id"], [])), row["conv_id"]


def test_repair_by_hand(spark):
    talk = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "And you")]
    found = conversations.repair(
        spark.createDataFrame(talk, "conv_id int, turn int, role string, text string"), run_dir(spark, "talks")).first()
    assert found["audit"] == "KKDR"
    assert (found["gaps"], found["duplicate"], found["truncated"], found["illegal"], found["cost"]) == (2, 1, 1, 2, 6)
    assert found["repaired_sha256"] == hashlib.sha256(
        b"system:Be kind.\nuser:Hello.\nassistant:And you").hexdigest()


def test_rows_without_a_conversation_and_empty_table(spark):
    schema = "conv_id string, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 2, "user", "Hi."), ("b", 1, None, None)]
    found = {r["conv_id"]: r for r in conversations.repair(
        spark.createDataFrame(rows, schema), run_dir(spark, "talks")).collect()}
    assert (found[None]["duplicate"], found[None]["audit"]) == (1, "KDI")
    assert (found["b"]["blank"], found["b"]["audit"]) == (1, "D")
    empty = conversations.repair(spark.createDataFrame([], schema), run_dir(spark, "talks"))
    assert empty.collect() == []

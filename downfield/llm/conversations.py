"""Repair of damaged conversations by the cheapest edits that restore their structure.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Its rows and the role last written span a lattice, on which keeping, reroling, deleting and
inserting turns are priced steps. One search runs from the first row and one from the last; they
meet in the middle and go on until every way of the same cost is crossed, and the one whose edits
read first in the alphabet is taken.

Rows are sorted by range, so a conversation of any length is spread over tasks. A stretch of rows
that holds a whole conversation is repaired on the spot. Of the others, each stretch is searched
between every pair of roles, and the stretches are chained in order.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import os.path
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downfield.llm.frames import written

SPACES = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
# Initials that may follow the last role written; "" is the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Rows searched together, and searches that one worker remembers.
STRETCH = 512
REMEMBERED = 20_000

FOUND = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string, repaired_sha256 string")
PART = ("symbols string, blank long, duplicate long, truncated long, illegal long, first_role string, "
        "last_role string, turns long, first_turn long, last_turn long")


def _steps() -> dict[str, tuple[dict[str, list[tuple[int, str, int, str]]], ...]]:
    """For each symbol and role, the steps onward and the steps that lead there.

    A step is the rows it takes, the role at its other end, its cost and its letter. A symbol is
    `x` for a row that must go, else the initial of its role, or `o`; upper case if truncated. The
    empty symbol stands past the last row.
    """
    table = {}
    for symbol in ["", *"xsuaoSUAO"]:
        onward: dict[str, list[tuple[int, str, int, str]]] = {role: [] for role in FOLLOWING}
        toward: dict[str, list[tuple[int, str, int, str]]] = {role: [] for role in FOLLOWING}
        extra = TRUNCATED if symbol.isupper() else 0
        for role, following in FOLLOWING.items():
            steps = [(0, new, INSERT, "I") for new in following if new in NAMES]
            if symbol:
                steps.append((1, role, DELETE, "D"))
            if symbol not in ("", "x"):
                steps += [(1, new, REROLE + extra, "R") for new in following if new in NAMES]
                steps += [(1, new, extra, "K") for new in following if new == symbol.lower()]
            onward[role] = steps
            for rows, new, cost, letter in steps:
                toward[new].append((rows, role, cost, letter))
        table[symbol] = onward, toward
    return table


STEPS = _steps()


@lru_cache(REMEMBERED)
def cheapest(symbols: str, start: str, ends: tuple[str, ...]) -> tuple[float, str]:
    """Cost and edits of the cheapest way through rows from one role to one of `ends`.

    Of equally cheap ways, the one whose letters come first is taken; the cost is infinite where no
    way exists. Nodes leave a heap by cost, then by rows passed, then by letters: all steps into a
    node come from nodes that left before it, so its letters are final when it leaves.
    """
    size = len(symbols)
    rows_of = symbols, symbols[::-1]
    heaps = [(0, 0, "", start)], [(0, 0, "", end) for end in ends]
    final: tuple[dict[tuple[int, str], tuple[int, str]], ...] = {}, {}
    best: tuple[float, str] = (0, "") if not size and start in ends else (math.inf, "")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        back = int(len(final[1]) <= len(final[0]))
        cost, passed, letters, role = heapq.heappop(heaps[back])
        if (passed, role) in final[back]:
            continue
        final[back][passed, role] = cost, letters
        for rows, other, price, letter in STEPS[rows_of[back][passed:passed + 1]][back][role]:
            way = letter + letters if back else letters + letter
            heapq.heappush(heaps[back], (cost + price, passed + rows, way, other))
            met = final[1 - back].get((size - passed - rows, other))
            if met and cost + price + met[0] <= best[0]:
                best = min(best, (cost + price + met[0], met[1] + way if back else way + met[1]))
    return best


def cheapest_chain(stretches: list[str]) -> tuple[int, str]:
    """Cost and edits for a conversation whose rows come in several stretches."""
    done, reached = [], {"": (0.0, "")}
    for number, symbols in enumerate(stretches, 1):
        ends = [COMPLETE] if number == len(stretches) else [(role,) for role in FOLLOWING]
        found: dict[str, tuple[float, str]] = {}
        for end in ends:
            ways = ((start, cheapest(symbols, start, end)) for start in reached)
            best = min((reached[start][0] + cost, reached[start][1] + edits) for start, (cost, edits) in ways)
            if best[0] < math.inf:
                found[end[0]] = best
        # What all ways still open have in common is settled, which keeps comparisons short.
        shared = os.path.commonprefix([edits for _, edits in found.values()])
        done.append(shared)
        reached = {role: (cost, edits[len(shared):]) for role, (cost, edits) in found.items()}
    (cost, edits), = reached.values()
    return int(cost), "".join(done) + edits


def repaired_lines(rows: Iterable[tuple[str, str]], edits: str) -> Iterator[str]:
    """The repaired conversation as `role:text` lines, from its rows and their edits."""
    left, last = iter(rows), ""
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        last = role[:1] if letter == "K" else FOLLOWING[last][-1]
        yield f"{role if letter == 'K' else NAMES[last]}:{text}"


def describe(rows: Iterable[tuple[Any, str, str, bool]]) -> dict[str, Any]:
    """Faults, roles and turn numbers of consecutive rows `(turn, role, text, seen earlier)`."""
    symbols, initials, turns = [], [], []
    for turn, role, text, repeated in rows:
        shown = text.rstrip(SPACES)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not shown:
            symbols.append("b")
        elif repeated:
            symbols.append("d")
        else:
            symbols.append(initial if shown[-1] in ".!?" else initial.upper())
        initials.append(initial)
        if turn is not None and turn not in turns[-1:]:
            turns.append(turn)
    faults = "".join(symbols)
    return {
        "symbols": faults.replace("b", "x").replace("d", "x"), "blank": faults.count("b"),
        "duplicate": faults.count("d"), "truncated": sum(map(str.isupper, symbols)),
        "illegal": sum(a + b not in LEGAL for a, b in itertools.pairwise(initials)),
        "first_role": initials[0] if initials else None, "last_role": initials[-1] if initials else None,
        "turns": len(turns), "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None}


def conclude(parts: list[dict[str, Any]], rows: Iterable[tuple[str, str]]) -> dict[str, Any]:
    """The result for one conversation from its described stretches and, read once, its rows."""
    filled = [p for p in parts if p["symbols"]]
    dated = [p for p in parts if p["turns"]]
    cost, edits = cheapest_chain([p["symbols"] for p in filled] or [""])
    gaps = 0
    if dated:
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in itertools.pairwise(dated))
        distinct = sum(p["turns"] for p in dated) - shared
        gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct
    digest = hashlib.sha256()
    for number, line in enumerate(repaired_lines(rows, edits)):
        digest.update(("\n" * (number > 0) + line).encode())
    return {
        "gaps": gaps, "cost": cost, "audit": edits, "repaired_sha256": digest.hexdigest(),
        "illegal": sum(p["illegal"] for p in filled) + sum(
            a["last_role"] + b["first_role"] not in LEGAL for a, b in itertools.pairwise(filled)),
        **{fault: sum(p[fault] for p in filled) for fault in ("blank", "duplicate", "truncated")}}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[dict[str, Any]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in itertools.batched(rows, 64):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def stretches(rows: Iterable[tuple[Any, ...]], size: int) -> Iterator[tuple[Any, tuple[Any, ...], bool]]:
    """Consecutive rows of one conversation, and whether they are surely all of it.

    That is so if other conversations stand before and after them in the same partition.
    """
    waiting: tuple[Any, tuple[Any, ...], bool] | None = None
    for name, group in itertools.groupby(rows, itemgetter(0)):
        begun = waiting is not None
        for number, some in enumerate(itertools.batched(group, size)):
            if waiting:
                yield *waiting[:2], waiting[2] and number == 0
            waiting = name, some, begun and number == 0
    if waiting:
        yield *waiting[:2], False


def sorted_rows(turns: DataFrame, lost: str | None) -> DataFrame:
    """Rows in order, each with a digest and whether its role and text stand at an earlier turn."""
    gone = F.col(lost) if lost else F.lit(False)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.coalesce(gone, F.lit(False)).alias("lost"))
    rows = rows.withColumn("digest", F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary")))
    first = rows.where(~F.col("lost")).groupBy("digest").agg(
        F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), "digest"]
    return (rows.join(first, "digest", "left")
            .select("conv_id", "turn", "role", "text", "lost", "digest",
                    F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeated"))
            .repartitionByRange(*order).sortWithinPartitions(*order))


def repair(turns: DataFrame, folder: str, lost: str | None = None, stretch: int = STRETCH) -> DataFrame:
    """Faults and cheapest repair of every conversation in `turns` (`conv_id, turn, role, text`).

    Returns `conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`.
    `gaps` counts turn numbers missing between the first and the last. Each row counts for its
    first fault: blank, a role and text seen earlier, or a text that ends without `.`, `!` or `?`.
    `illegal` counts neighbours whose roles may not follow each other. Keeping a turn is free,
    reroling or inserting one costs 2, deleting one 3, and a truncated turn that stays 1; blank
    and repeated turns must go. `audit` holds the initials of the edits in order.

    Rows are taken by turn, those without one first, then by role and text. A missing role or text reads as
    one space. Rows where the boolean column `lost` is true stand for turns that are gone: they
    only name their conversation, which has zeros and an empty repair if nothing else is left of
    it. Rows without `conv_id` form one conversation. Other columns are ignored, and an empty table
    gives no rows. Unfinished stretches are written under `folder`.
    """
    ordered = sorted_rows(turns, lost)
    name = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    step = f"{name}, place long, found struct<{FOUND}>, part struct<{PART}>, lines array<struct<role string, text string>>"
    step_schema = to_arrow_schema(StructType.fromDDL(step))
    result_schema = to_arrow_schema(StructType.fromDDL(f"{name}, {FOUND}"))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33

        def marked() -> Iterator[tuple[Any, ...]]:
            before = None
            for conv, turn, role, text, gone, digest, repeated in _rows(batches):
                # Equal rows of one turn are neighbours.
                yield conv, gone, turn, role, text, repeated or (turn, digest) == before
                before = before if gone else (turn, digest)

        def steps() -> Iterator[dict[str, Any]]:
            for place, (conv, some, whole) in enumerate(stretches(marked(), stretch), first):
                kept = [row[2:] for row in some if not row[1]]
                part, lines = describe(kept), [row[1:3] for row in kept]
                if whole:
                    yield {"conv_id": conv, "found": conclude([part], lines)}
                else:
                    yield {"conv_id": conv, "place": place, "part": part}
                    yield {"conv_id": conv, "place": place, "lines": [
                        {"role": role, "text": text} for role, text in lines]}

        return _batches(steps(), step_schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[dict[str, Any]]:
            for conv, group in itertools.groupby(_rows(batches), itemgetter(0)):
                # All descriptions of a conversation come before its texts, which are read once.
                kinds = itertools.groupby(group, lambda row: row[1] is None)
                parts = [row[1] for row in next(kinds)[1]]
                lines = ((line["role"], line["text"]) for _, rest in kinds for row in rest for line in row[2])
                yield {"conv_id": conv, **conclude(parts, lines)}

        return _batches(results(), result_schema)

    steps = written(ordered.mapInArrow(begin, step), f"{folder}/stretches")
    unfinished = (steps.where("found IS NULL").repartition("conv_id")
                  .sortWithinPartitions("conv_id", F.col("part").isNull(), "place")
                  .select("conv_id", "part", "lines"))
    return steps.where("found IS NOT NULL").select("conv_id", "found.*").unionByName(
        unfinished.mapInArrow(finish, f"{name}, {FOUND}"))

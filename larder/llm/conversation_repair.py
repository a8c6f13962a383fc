"""Repair the structure of conversations with the cheapest edits.

A conversation should be an optional system turn, then user and assistant turns by turns. Rows can be kept, given another role or
deleted, and empty turns inserted, each at a cost; of equally cheap repairs the one whose edit letters come first in ASCII order wins.

A repair is one integer. Its high digits are the cost; below them stand the edits' letters in a fixed number of places, the first
letter in the highest place, and zeros after the last. The smaller integer is therefore the better repair, and the lightest path
through the graph of (row, role before it) settles everything at once.

Rows are worked on in blocks of at most BLOCK_ROWS different rows, so that a conversation of any length spreads over tasks: a block
yields the lightest path between every two states, and a conversation puts its blocks' paths together. Until the edits are
known, texts are represented by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# States name the turn before: none, a system, a user or an assistant turn. NEXT tells where a role's initial leads.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDS = (START, ASSISTANT)
# Digits in ASCII order of the letters: Delete, Insert, Keep, Rerole. Octal digits, as 0 is the padding.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = str.maketrans("1234", "DIKR")
MOST_INSERTS = 3
_PLACES = BLOCK_ROWS * (MOST_INSERTS + 1) + MOST_INSERTS + 1

_NO_VALUE = -(1 << 63)
_SUMMARY_TYPE = ("conv long, block long, blank long, duplicate long, truncated long, first_turn long, last_turn long, turns long, "
                 "illegal long, width long, ends string, paths array<string>")


class Repairs(NamedTuple):
    """``report``: one row per conversation; ``turns``: the repaired conversations' turns."""

    report: DataFrame
    turns: DataFrame


def _longer(weight: int | None, width: int, cost: int, digit: int, times: int = 1) -> int | None:
    """The weight of a path with ``times`` edits of one kind put before it."""
    if weight is None or not times:
        return weight
    low = weight & ((1 << 3 * width) - 1)
    letters = digit * (((1 << 3 * times) - 1) // 7)
    return (((weight >> 3 * width) + cost * times) << 3 * width) + (letters << 3 * (width - times)) + (low >> 3 * times)


def _lightest(ways) -> int | None:
    return min((way for way in ways if way is not None), default=None)


def _with_inserts(after: list[int | None], width: int) -> list[int | None]:
    """The lightest paths from each state if turns may be inserted first; going round in circles never pays."""
    for _ in range(MOST_INSERTS):
        after = [_lightest([after[state], *(_longer(after[NEXT[state, role]], width, INSERT_COST, INSERT)
                                            for role in "ua" if (state, role) in NEXT)]) for state in STATES]
    return after


def _before_row(after: list[int | None], width: int, mark: str, surplus: int) -> list[int | None]:
    """The lightest paths from before a row, given those from behind it; ``surplus`` more rows after it must go."""
    after = [_longer(weight, width, DELETE_COST, DELETE, surplus) for weight in after]
    if mark:
        role, extra = mark.lower(), TRUNCATED_COST if mark.isupper() else 0
        edits = [(KEEP, extra, role), (REROLE, REROLE_COST + extra, "u"), (REROLE, REROLE_COST + extra, "a")]
        after = [_lightest([_longer(after[state], width, DELETE_COST, DELETE),
                            *(_longer(after[NEXT[state, to]], width, cost, digit)
                              for digit, cost, to in edits if (state, to) in NEXT)]) for state in STATES]
    return _with_inserts(after, width)


@lru_cache(maxsize=4096)
def _block_paths(rows: tuple[tuple[str, int], ...]) -> tuple[int, list[int | None]]:
    """The weights' width and the lightest path through a block from each state (outer) to each state (inner)."""
    width = sum(bool(mark) + surplus + MOST_INSERTS for mark, surplus in rows)
    columns = []
    for end in STATES:
        after = [0 if state == end else None for state in STATES]
        for mark, surplus in reversed(rows):
            after = _before_row(after, width, mark, surplus)
        columns.append(after)
    return width, [columns[end][start] for start in STATES for end in STATES]


def _letters(weight: int, width: int) -> str:
    return f"{weight & ((1 << 3 * width) - 1):o}".zfill(width).rstrip("0").translate(LETTERS)


def _joined(one: int, width: int, other: int, other_width: int) -> int:
    """The weight of one path followed by another, whose letters move up to the first one's last."""
    low = one & ((1 << 3 * width) - 1)
    free = width - len(f"{low:o}".zfill(width).rstrip("0"))
    cost = (one >> 3 * width) + (other >> 3 * other_width)
    return (cost << 3 * (width + other_width)) + (low << 3 * other_width) + ((other & ((1 << 3 * other_width) - 1)) << 3 * free)


def cheapest_edits(blocks: list[tuple[int, list[int | None]]]) -> tuple[int, list[tuple[int, str]]]:
    """A conversation's lowest cost and, for each block, the state before it and its edit letters."""
    width = MOST_INSERTS
    end = after = _with_inserts([0 if state in ENDS else None for state in STATES], width)
    exits = []
    for own, paths in reversed(blocks):
        best = [_lightest((_joined(paths[4 * start + to], own, after[to], width), to) for to in STATES
                          if paths[4 * start + to] is not None and after[to] is not None) or (None, 0) for start in STATES]
        after, width = [weight for weight, _ in best], width + own
        exits.append([to for _, to in best])
    cost, state, edits = after[START] >> 3 * width, START, []
    for (own, paths), to in zip(blocks, reversed(exits), strict=True):
        edits.append((state, _letters(paths[4 * state + to[state]], own)))
        state = to[state]
    edits[-1] = (edits[-1][0], edits[-1][1] + _letters(end[state], MOST_INSERTS))
    return cost, edits


def _filled(column: str) -> Column:
    """A number in whose place null has a value of its own, below all others, so that it joins and sorts."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NO_VALUE))


def _restored(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(_NO_VALUE))


def _keyed(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(_filled("conv_id").alias("conv"), _filled("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.xxhash64(text).alias("text_key"), text.alias("text"))


def _blocks(keyed: DataFrame) -> DataFrame:
    """Every conversation's different rows in order, in blocks: conv, block, rows.

    A row's mark is its role's initial, x for an unknown one, in capitals if its text breaks off; it is empty if the row must go.
    """
    rows = (keyed.withColumn("blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("truncated", ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"))
            .groupBy("conv", "turn", "role", "text_key", "blank", "truncated").agg(F.count("*").alias("copies")).checkpoint())
    first = rows.groupBy("conv", "role", "text_key").agg(F.min("turn").alias("first_turn"))
    initial = F.substring("role", 1, 1)
    mark = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    gone = F.expr("blank or turn > first_turn")
    ordered = (rows.join(first, ["conv", "role", "text_key"])
               .withColumn("mark", F.when(gone, "").when(F.col("truncated"), F.upper(mark)).otherwise(mark))
               .withColumn("surplus", F.col("copies") - (~gone).cast("long"))
               .repartitionByRange("conv", "turn", "role", "text_key").sortWithinPartitions("conv", "turn", "role", "text_key")
               .withColumn("place", F.monotonically_increasing_id()))
    row = F.struct("place", "turn", "role", "text_key", "mark", "surplus")
    return (ordered.groupBy("conv", F.expr(f"place div {BLOCK_ROWS}").alias("block"))
            .agg(F.sort_array(F.collect_list(row)).alias("rows"),
                 F.sum(F.expr("if(blank, copies, 0)")).alias("blank"), F.sum(F.expr("if(blank, 0, surplus)")).alias("duplicate"),
                 F.sum(F.expr("int(mark <> '' and truncated)")).alias("truncated"), F.min(_restored("turn")).alias("first_turn"),
                 F.max(_restored("turn")).alias("last_turn"), F.count_distinct(_restored("turn")).alias("turns")).checkpoint())


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _summaries(batches) -> Iterator[pa.RecordBatch]:
    """Each block's lightest paths, its pairs of neighbours in the wrong order, and the initials of its first and last role."""
    for batch in batches:
        found = {"illegal": [], "ends": [], "width": [], "paths": []}
        for rows in batch.column("rows").to_pylist():
            initials = [(row["role"] or " ")[0] for row in rows]
            copies = sum(row["surplus"] - (not row["mark"]) for row in rows)
            found["illegal"].append(copies + sum(map(_illegal, initials, initials[1:])))
            found["ends"].append(initials[0] + initials[-1])
            width, paths = _block_paths(tuple((row["mark"], row["surplus"]) for row in rows))
            found["width"].append(width)
            found["paths"].append([None if path is None else f"{path:x}" for path in paths])
        kept = [name for name in batch.schema.names if name != "rows"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), *(pa.array(found[name], pa.int64()) for name in ("illegal", "width")),
             pa.array(found["ends"], pa.string()), pa.array(found["paths"], pa.list_(pa.string()))],
            [*kept, "illegal", "width", "ends", "paths"])


def _rows_of(batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_PLAN = pa.schema([("conv", pa.int64()), ("block", pa.int64()), ("state", pa.int32()), ("edits", pa.string()), ("report", pa.struct([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]))])
_PLAN_TYPE = ("conv long, block long, state int, edits string, report struct<gaps: long, blank: long, duplicate: long, "
              "truncated: long, illegal: long, cost: long, audit: string>")


def _plans(batches) -> Iterator[pa.RecordBatch]:
    """The edits of every block; the conversation's report stands beside those of its first."""
    def planned():
        for conv, blocks in groupby(_rows_of(batches), lambda row: row["conv"]):
            blocks = list(blocks)
            cost, edits = cheapest_edits([
                (own["width"], [None if path is None else int(path, 16) for path in own["paths"]]) for own in blocks])
            report = {name: sum(own[name] for own in blocks) for name in ("blank", "duplicate", "truncated", "illegal")}
            report["illegal"] += sum(_illegal(a["ends"][1], b["ends"][0]) for a, b in zip(blocks, blocks[1:]))
            numbered = [own for own in blocks if own["turns"]]
            turns = sum(own["turns"] for own in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
            report["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0
            report |= {"cost": cost, "audit": "".join(letters for _, letters in edits)}
            for own, (state, letters) in zip(blocks, edits):
                yield {"conv": conv, "block": own["block"], "state": state, "edits": letters, "report": report}
                report = None
    yield from _batches(planned(), _PLAN)


_KEPT = pa.schema([("conv", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text_key", pa.int64()),
                   ("place", pa.int64()), ("new_role", pa.string()), ("edit", pa.string())])
_KEPT_TYPE = "conv long, turn long, role string, text_key long, place long, new_role string, edit string"


def _edited(batches) -> Iterator[pa.RecordBatch]:
    """The turns that each block's edits leave or insert; the latter have no text_key."""
    def turns():
        for own in _rows_of(batches):
            state, letters, at, place = own["state"], own["edits"], 0, own["block"] * _PLACES
            for row in [*own["rows"], None]:
                while letters[at:at + 1] == "I":
                    role = "assistant" if state == USER else "user"
                    state, at, place = NEXT[state, role[0]], at + 1, place + 1
                    yield {"conv": own["conv"], "place": place, "new_role": role, "edit": "insert"}
                if row is None:
                    continue
                if row["mark"]:
                    if letters[at] != "D":
                        kept = letters[at] == "K"
                        role = row["role"] if kept else "assistant" if state == USER else "user"
                        state, place = NEXT[state, role[0]], place + 1
                        yield {"conv": own["conv"], "turn": row["turn"], "role": row["role"], "text_key": row["text_key"],
                               "place": place, "new_role": role, "edit": "keep" if kept else "rerole"}
                    at += 1
                at += row["surplus"]
    yield from _batches(turns(), _KEPT)


def repair_conversations(turns: DataFrame) -> Repairs:
    """Find faults in conversations (conv_id, turn, role, text) and repair them at the lowest cost.

    Rows are taken by turn, nulls first; rows of the same turn by role and a hash of the text. Each row's first fault counts: blank,
    duplicate (the conversation had this role and text before) or truncated (the text's last character is none of ``.!?``). Blank
    and duplicate rows must be deleted. Null roles and texts count as empty; a null conv_id is a conversation of its own.

    ``report`` has conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles are out of
    order), cost and audit, the letters of all edits: D, I, K and R for delete, insert, keep and rerole. ``turns`` has conv_id, place
    (rising within a conversation), role, text and edit.
    """
    keyed = _keyed(turns)
    blocks = _blocks(keyed)
    plans = (blocks.mapInArrow(_summaries, _SUMMARY_TYPE)
             .repartition("conv").sortWithinPartitions("conv", "block").mapInArrow(_plans, _PLAN_TYPE).checkpoint())
    report = plans.where("report is not null").select(_restored("conv").alias("conv_id"), "report.*")

    edited = (blocks.select("conv", "block", "rows").join(plans.select("conv", "block", "state", "edits"), ["conv", "block"])
              .mapInArrow(_edited, _KEPT_TYPE).checkpoint())
    names = ["conv", "turn", "role", "text_key"]
    kept = (keyed.join(edited.where("text_key is not null"), names).groupBy(*names)
            .agg(F.first("text").alias("text"), *(F.first(name).alias(name) for name in ("place", "new_role", "edit"))))
    columns = [_restored("conv").alias("conv_id"), "place", F.col("new_role").alias("role"), "text", "edit"]
    inserted = edited.where("text_key is null").withColumn("text", F.lit(""))
    return Repairs(report, kept.select(*columns).union(inserted.select(*columns)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line feeds: conv_id, sha256.

    ``turns`` has conv_id, place, role and text. A task reads a conversation's turns one after the other and holds none.
    """
    def digest(batches):
        def digests():
            for conv, rows in groupby(_rows_of(batches), lambda row: row["conv_id"]):
                total, between = hashlib.sha256(), b""
                for row in rows:
                    total.update(between + f"{row['role']}:{row['text']}".encode())
                    between = b"\n"
                yield {"conv_id": conv, "sha256": total.hexdigest()}
        yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))
    return (turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(digest, "conv_id long, sha256 string"))

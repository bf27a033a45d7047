"""Find faults in conversations and repair them with the cheapest edits.

A sound conversation may open with a system turn and then alternates between user and assistant, each
user turn answered. Rows without text and repeated rows have to go; of all other rows the repair keeps
the role, changes it, or deletes them, and it may insert empty turns anywhere. Every edit has a cost, and the
audit spells the edits in order, one letter each; of equally cheap repairs, the one whose audit comes first is taken.

The search is a lightest derivation. An item is a stretch of rows together with the states of the dialogue
before and after it, and its value is (cost, audit). Single rows are axioms, one per way to edit them; two
neighbouring stretches that agree in the state between them derive the stretch that they make up. The agenda pops the
lightest item first. No derivation is lighter than its parts, so a popped item is final, and so is the
repair once the goal, the whole conversation in a closing state, is popped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States of the dialogue: the role of the turn before, by its initial; "" is the start.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
CLOSING = ("", "a")
TURN_AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

WORD = "[^\\x20\\x09-\\x0D]"
FAULTS = ["blank", "duplicate", "truncated"]
_DELETED = "d"


def _single(letter: str) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest way to edit one row for each state before and after it, up to two turns inserted before it.

    ``letter``: the initial of the row's role, upper-case for a truncated text; ``d`` for a row that must go.
    Turns are inserted before rows and at the end only, so two audits of the same rows never
    differ by letters at their ends alone, and their order holds whatever precedes or follows.
    """
    best: dict[tuple[str, str], tuple[int, str]] = {}
    cut = TRUNCATED_COST if letter.isupper() else 0
    for before in TURN_AFTER:
        state = before
        for inserted in range(3):
            ways = [(state, DELETE_COST, DELETE)]
            if letter != _DELETED:
                ways.append((TURN_AFTER[state], REROLE_COST + cut, REROLE))
                if kept := NEXT.get((state, letter.lower())):
                    ways.append((kept, cut, KEEP))
            for after, cost, edit in ways:
                value = inserted * INSERT_COST + cost, INSERT * inserted + edit
                best[before, after] = min(value, best.get((before, after), value))
            state = TURN_AFTER[state]
    return best


_SINGLE = {letter: _single(letter) for letter in "suaxSUAXd"}


def _closed(state: str) -> str:
    """The turns to insert at the end, so that the dialogue may stop there."""
    return "" if state in CLOSING else INSERT if state == "u" else INSERT * 2


@lru_cache(maxsize=1 << 16)
def lightest_repair(rows: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given one letter per row as in ``_single``.

    Stretches are halves of halves, so a conversation of n rows has fewer than 2 n of them, and an audit is
    copied once per halving.
    """
    if not rows:
        return 0, ""
    agenda: list[tuple[int, int, str, int, int, str, str]] = []
    parent: dict[tuple[int, int], tuple[int, int, int]] = {}
    spans = [(0, len(rows))]
    while spans:
        first, last = spans.pop()
        if last - first == 1:
            for (before, after), (cost, audit) in _SINGLE[rows[first]].items():
                heappush(agenda, (cost, 1, audit, first, last, before, after))
            continue
        middle = (first + last) // 2
        parent[first, middle] = parent[middle, last] = (first, middle, last)
        spans += [(first, middle), (middle, last)]
    final: dict[tuple[int, int], dict[tuple[str, str], tuple[int, str]]] = {}
    while True:
        # Equally cheap items are popped by their number of rows, so that keeping a row for nothing weighs something too.
        cost, count, audit, first, last, before, after = heappop(agenda)
        if first < 0:
            return cost, audit
        known = final.setdefault((first, last), {})
        if (before, after) in known:
            continue
        known[before, after] = cost, audit
        if count == len(rows):
            if before == "":
                end = _closed(after)
                heappush(agenda, (cost + INSERT_COST * len(end), count + 1, audit + end, -1, -1, before, after))
            continue
        start, middle, stop = parent[first, last]
        left = first == start
        for (opens, closes), (more, edits) in list(final.get((middle, stop) if left else (start, middle), {}).items()):
            if left and opens == after:
                heappush(agenda, (cost + more, stop - start, audit + edits, start, stop, before, closes))
            elif not left and closes == before:
                heappush(agenda, (cost + more, stop - start, edits + audit, start, stop, opens, after))


def find_faults(conversations: DataFrame) -> DataFrame:
    """The rows (conv_id, turn, role, text) with their ``place`` in the conversation, from 0, and ``fault``.

    Rows are ordered by turn, nulls first, then by role and text. A row's fault is the first that holds:
    ``blank`` (no word), ``duplicate`` (role and text stand in an earlier row), ``truncated`` (the last character
    that is no space doesn't end a sentence), else null. Null texts count as empty, null roles as an empty
    role. ``misplaced`` tells whether the role may not follow the one before it.
    """
    rows = conversations.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    inside = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(inside)
    return (rows.withColumn("nth", F.row_number().over(same))
            .withColumn("place", F.row_number().over(inside) - 1)
            .withColumn("misplaced", before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"))
            .withColumn("fault", fault).drop("nth"))


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when(F.col("fault").isin("blank", "duplicate"), _DELETED)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solved = [lightest_repair(letters) for letters in batch.column("letters").to_pylist()]
        costs, audits = pa.array([cost for cost, _ in solved], pa.int64()), pa.array([audit for _, audit in solved], pa.string())
        yield batch.append_column("cost", costs).append_column("audit", audits)


def plan_repairs(faulty: DataFrame) -> DataFrame:
    """One row per conversation of ``find_faults``: gaps in its turns, counts of faults, cost and audit of its repair.

    Only one letter per row (``letters``) is gathered for a conversation; its texts stay where they are.
    """
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in FAULTS]
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    letters = F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter"))))
    plans = faulty.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"), *counts, F.count_if("misplaced").alias("illegal"),
        F.array_join(letters["letter"], "").alias("letters"))
    return plans.mapInArrow(_solve, f"{_ddl(plans)}, cost long, audit string")


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in frame.dtypes)


def turns_of(letters: str, audit: str) -> Iterator[tuple[int, int, str, str | None]]:
    """(place, part, edit, role) of each turn that the edits leave; the role is null where a row keeps its own.

    ``place`` is the row that the edit belongs to, the number of rows for turns inserted at the end, and ``part`` the
    order of the turns there.
    """
    place, part, state = 0, 0, ""
    for edit in audit:
        if edit == KEEP:
            state = letters[place].lower()
            yield place, part, edit, None
        elif edit != DELETE:
            state = TURN_AFTER[state]
            yield place, part, edit, ROLES[state]
        place, part = (place, part + 1) if edit == INSERT else (place + 1, 0)


def _list_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, turns = batch.column("conv_id"), []
        for row, (letters, audit) in enumerate(zip(batch.column("letters").to_pylist(), batch.column("audit").to_pylist())):
            turns += [(row, *turn) for turn in turns_of(letters, audit)]
        row, place, part, edit, role = zip(*turns) if turns else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row, pa.int64())), pa.array(place, pa.int64()), pa.array(part, pa.int64()), pa.array(edit, pa.string()),
             pa.array(role, pa.string())], ["conv_id", "place", "part", "edit", "new_role"])


def repaired_turns(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, part, role, text) of the repaired conversations, in order of ``place`` and ``part``.

    Edits meet their rows by conversation and place, so a very long conversation is no single group.
    """
    kind = dict(plans.dtypes)["conv_id"]
    edits = (plans.select("conv_id", "letters", "audit")
             .mapInArrow(_list_turns, f"conv_id {kind}, place long, part long, edit string, new_role string"))
    rows = faulty.select(F.col("conv_id").alias("of"), F.col("place").cast("long").alias("at"), "role", "text")
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
    return (edits.join(rows, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left")
            .select("conv_id", "place", "part", F.coalesce("new_role", "role").alias("role"), text.alias("text")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the sorted turns conversation by conversation; only one batch is held."""
    current, digest = None, None
    for batch in batches:
        found = []
        for conversation, role, text in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "role", "text")]):
            if digest is None or conversation != current:
                if digest is not None:
                    found.append((current, digest.hexdigest()))
                current, digest = conversation, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        kind = batch.schema.field("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], kind), pa.array([d for _, d in found], pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by line ends."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
    return ordered.mapInArrow(_digest, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of ``plan_repairs`` and the turns of ``repaired_turns`` for ``conversations``.

    Other columns are not read. An empty table gives no plans and no turns; rows with a null conv_id make one
    conversation. Both tables are read from one stored copy of the rows with their faults.
    """
    faulty = stored(find_faults(conversations))
    plans = stored(plan_repairs(faulty))
    return plans, repaired_turns(faulty, plans)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, cost and audit of the repair, and a digest of the repaired turns."""
    plans, turns = repair(conversations)
    digests = conversation_digests(turns).withColumnRenamed("conv_id", "of")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit",
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))

"""Periodic runs against a plain search over all periods, on made-up words."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from martlet.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    size, found = len(words), []
    for period in range(1, size // 3 + 1):
        start = 0
        while start < size - period:
            stop = start
            while stop < size - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(24, 3 * period) and not any(
                    words[start:start + length - less] == words[start + less:start + length] for less in range(1, period)):
                found.append((start, length, period))
            start = max(stop, start) + 1
    return sorted(found)


def texts() -> list[str | None]:
    draw = random.Random(5)
    made: list[str | None] = [None, "", " \n", "a", "a " * 23, "a " * 24, "é " * 30 + "ü", "a b " * 11 + "a", "x" * 9_000]
    for alphabet in ("ab", "abcdef"):
        for _ in range(40):
            block = draw.choices(alphabet, k=draw.randint(1, 40))
            words = draw.choices(alphabet, k=draw.randint(0, 30)) + block * draw.randint(1, 9) + draw.choices(alphabet, k=draw.randint(0, 30))
            made.append(draw.choice([" ", "\n", "  "]).join(words))
    # A period of eight blocks in which every pair of neighbouring blocks occurs twice.
    one, two = (" ".join(draw.choices("abcdefgh", k=20)) for _ in range(2))
    made.append(" ".join([one, one, one, two, two, two, one, two] * 4))
    return made


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    made = texts()
    table = spark.createDataFrame([(k, text, 1, "z") for k, text in enumerate(made)], "doc_id long, text string, runs int, collapsed string")
    found = {row.doc_id: row for row in periodic_runs.periodic_runs(table.repartition(2)).collect()}
    digests = {row.doc_id: row for row in periodic_runs.run_digest(periodic_runs.periodic_runs(table)).collect()}
    assert len(found) == len(made)
    for k, text in enumerate(made):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words)
        assert [tuple(run) for run in found[k].runs] == runs, text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[k].collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        top = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        milli = None if top[0] is None else 1000 * top[1] // top[2]
        assert tuple(digests[k]) == (k, len(runs), *top, milli, sha256(listed.encode()).hexdigest(),
                                     sha256(found[k].collapsed.encode()).hexdigest())


def test_no_documents_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert periodic_runs.periodic_runs(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(None, "a " * 30)] * 2, schema)
    assert [tuple(row.runs[0]) for row in periodic_runs.periodic_runs(twice).collect()] == [(0, 30, 1)] * 2

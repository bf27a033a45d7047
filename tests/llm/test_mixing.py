"""Mixes of sources: targets against plain water-filling, and the words taken against the targets."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from martlet.llm import mixing
from martlet.llm.storage import stored

SCHEMA = "doc_id long, text string, source string, size int, target string, passes int"


def plain_targets(sizes: dict, weights: dict, total: float, bound: float) -> dict:
    full: set = set()
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(bound * sizes[s] for s in full)
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s for s, share in shares.items() if share > bound * sizes[s]}
        if not over:
            return {s: bound * sizes[s] if s in full else shares[s] for s in weights}
        full |= over


@pytest.fixture(scope="module")
def documents(spark):
    """Sources of very different sizes, null and empty texts, one long text, and repeated rows."""
    rows = [(k, "w " * (k % 7), source) for k in range(300) for source in ("b", "a")[:1 + k % 2]]
    rows += [(1000 + k, "x y", None) for k in range(5)] + [(2000, "one " * 4000, "é"), (2001, "two", "é")]
    rows += [(3000, None, "Z"), (3001, "", "Z"), (None, "no id", "a"), (7, "same row", "a"), (7, "same row", "a"), (4000, " ", "z")]
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("share", [0.3, 1.5, 1.99, 2.0, 5.0])
def test_sources_meet_their_targets(documents, share):
    sizes = stored(mixing.measured(documents))
    plan = mixing.plan_mix(sizes, mixing.cycled_weights(sizes, [3, 1, 2]), share)
    words = Counter()
    for row in documents.collect():
        words[row.source] += len(re.findall("[^\x20\x09-\x0d]+", row.text or ""))
    order = ["Z", "a", "b", "z", "é", None]
    total = min(share, 2) * sum(words.values())
    wanted = plain_targets({s: words[s] for s in order}, dict(zip(order, [3, 1, 2] * 2)), total, 2)
    rows = mixing.taken_words(sizes, plan).collect()
    assert len(rows) == documents.count()
    taken = Counter()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        assert row.source_size == words[row.source]
        assert row.target == pytest.approx(wanted[row.source])
        taken[row.source] += row.taken
    for source in order:
        assert taken[source] == pytest.approx(wanted[source], abs=1.5), source


def test_the_mix_holds_the_taken_words(documents):
    sizes = stored(mixing.measured(documents))
    plan = mixing.plan_mix(sizes, mixing.cycled_weights(sizes, [3, 1, 2]), 1.5)
    taken, found = Counter(), Counter()
    for row in mixing.taken_words(sizes, plan).collect():
        taken[row.doc_id, row.source] += row.taken
    mix = mixing.mixed(documents, plan)
    assert mix.columns == [*documents.columns, "pass"]
    for row in mix.collect():
        found[row.doc_id, row.source] += len((row.text or "").split())
    assert +found == +taken


def test_other_seeds_take_other_documents_and_reruns_agree(documents):
    def taken(seed):
        sizes = stored(mixing.measured(documents, seed))
        plan = mixing.plan_mix(sizes, mixing.cycled_weights(sizes, [3, 1, 2]), 0.5)
        return sorted((row.doc_id or 0, row.source or "", row.taken) for row in mixing.taken_words(sizes, plan).collect())

    assert taken(1) == taken(1) != taken(2)


def test_no_documents(spark):
    sizes = stored(mixing.measured(spark.createDataFrame([], SCHEMA)))
    plan = mixing.plan_mix(sizes, mixing.cycled_weights(sizes, [1]), 1.5)
    assert mixing.taken_words(sizes, plan).collect() == []

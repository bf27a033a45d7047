"""Benchmark passages in documents. Items, texts and edits are made up for the tests."""

from __future__ import annotations

import random

import pytest

from martlet.llm import decontamination

SYLLABLES = ["ka", "lo", "mi", "ten", "sur", "a", "ver", "ob", "qui", "dra"]


def _prose(draw: random.Random, size: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(size))


def _edited(draw: random.Random, text: str, share: float) -> str:
    letters = list(text)
    for _ in range(int(share * len(letters))):
        place = draw.randrange(len(letters))
        letters[place] = draw.choice(["", "z", letters[place] + "y"])
    return "".join(letters)


def _leaks(spark, rows, items):
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string, start long"),
                                  spark.createDataFrame(items, "item_id long, text string, doc_id int"))
    return {(row.doc_id, row.item_id): (row.start, row.edits) for row in found.collect()}


@pytest.mark.parametrize("share,recall", [(0.0, 1.0), (0.08, 0.97), (0.12, 0.9)])
def test_edited_copies_are_found(spark, share, recall):
    draw = random.Random(11)
    items = [(k, _prose(draw, draw.choice([12, 30, 60])), 0) for k in range(150)]
    rows = [(k, f"{_prose(draw, 80)} {_edited(draw, text, share)} {_prose(draw, 40)}", "x", 0) for k, text, _ in items]
    rows += [(1000 + k, _prose(draw, 200), "x", 0) for k in range(100)]
    found = _leaks(spark, rows, items)
    assert all(document == item for document, item in found)
    assert len(found) >= recall * len(items)


def test_items_without_spaces_and_at_the_edges_of_texts(spark):
    draw = random.Random(4)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(120))
    link = "https://example.org/" + "".join(draw.choices("abcdef0123456789/", k=90))
    words = "One Two three four five six seven"
    items = [(1, chinese, 0), (2, link, 0), (3, words, 0), (4, None, 0), (5, " ", 0), (6, "short", 0), (7, words, 0)]
    rows = [(1, f"前文。{chinese}后文", "x", 0), (2, link, "x", 0), (3, f"é {words.upper()}", "x", 0), (4, None, "x", 0), (5, "", "x", 0),
            (None, words, "x", 0), (None, words, "x", 0), (8, "short", "x", 0), (9, "x" * 20_000, "x", 0)]
    assert _leaks(spark, rows, items) == {(1, 1): (3, 0), (2, 2): (0, 0), (3, 3): (2, 0), (3, 7): (2, 0), (None, 3): (0, 0), (None, 7): (0, 0)}

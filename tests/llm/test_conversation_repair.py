"""Repairs of conversations against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import re
from hashlib import sha256

import pytest

from martlet.llm import conversation_repair
from martlet.llm.conversation_repair import lightest_repair, turns_of

SCHEMA = "conv_id long, turn long, role string, text string, letters string, place int, fault string"


def cheapest_by_search(letters: str) -> tuple[int, str]:
    """All edits of each row, with up to two turns inserted in every gap."""
    def inserted():
        return [(2 * n, "I" * n, "".join(turns)) for n in range(3) for turns in itertools.product("ua", repeat=n)]

    def edited(letter):
        cut = 1 if letter.isupper() else 0
        kept = [] if letter == "d" else [(cut, "K", letter.lower()), (2 + cut, "R", "u"), (2 + cut, "R", "a")]
        return [(3, "D", ""), *kept]

    places = [inserted()] + [part for letter in letters for part in (edited(letter), inserted())]
    found = []
    for ways in itertools.product(*places):
        if re.fullmatch("(s?(ua)+)?", "".join(turns for _, _, turns in ways)):
            found.append((sum(cost for cost, _, _ in ways), "".join(audit for _, audit, _ in ways)))
    return min(found)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_repairs_equal_an_exhaustive_search(size):
    for letters in itertools.product("suaxSUAXd", repeat=size):
        assert lightest_repair("".join(letters)) == cheapest_by_search("".join(letters)), letters


def test_longer_repairs_equal_an_exhaustive_search():
    for letters in ["uua", "saU", "dda", "Aau", "xsu", "sua", "uuu", "aaa", "sss"]:
        assert lightest_repair(letters) == cheapest_by_search(letters), letters


def test_long_conversations_are_repaired():
    cost, audit = lightest_repair("ua" * 5_000 + "u")
    assert (cost, audit) == (2, "K" * 10_001 + "I")


def test_left_turns_make_a_sound_dialogue():
    for letters in ["saud", "xxsUA", "aus", "uuaad", "s"]:
        initials = "".join(role[0] if role else letters[place].lower() for place, _, _, role in turns_of(letters, lightest_repair(letters)[1]))
        assert re.fullmatch("(s?(ua)+)?", initials), letters


def test_faults_costs_and_digests_of_made_up_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes. "),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "cut of"),
        (3, None, "user", None), (3, 7, None, "Who?"),
        (4, 1, "user", " \t"), (4, 2, "user", ""),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None?"),
    ]
    table = spark.createDataFrame([(*row, "x", 9, "y") for row in rows], SCHEMA).repartition(3)
    found = {row.conv_id: row for row in conversation_repair.repair_report(table).collect()}

    def check(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, text):
        assert tuple(found[conversation])[1:] == (
            gaps, blank, duplicate, truncated, illegal, cost, audit, sha256(text.encode()).hexdigest())

    check(1, 0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.\nuser:Hello?\nassistant:Yes. ")
    check(2, 3, 0, 1, 1, 1, 4, "KDK", "user:One.\nassistant:cut of")
    check(3, 0, 1, 0, 0, 1, 6, "DD", "")
    check(4, 0, 2, 0, 0, 1, 6, "DD", "")
    check(None, 0, 0, 0, 0, 0, 0, "KK", "user:No id.\nassistant:None?")
    assert len(found) == 5


def test_no_conversations(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []

"""Repairs against a search through all audits. Turns and texts are made up for the tests."""

import itertools

import pytest

from tracecost.llm.conversation_repair import apply_audit, cheapest_repair, repair, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def every_audit(turns: str, longest: int):
    """All audits of sound repairs with their costs, by trying every string of edits."""
    for length in range(longest + 1):
        for audit in itertools.product("DIKR", repeat=length):
            if sum(e != "I" for e in audit) != len(turns):
                continue
            left, last, cost = iter(turns), "", 0
            for edit in audit:
                if edit == "I":
                    cost, last = cost + 2, NEXT[last]
                    continue
                turn = next(left)
                if edit == "D":
                    cost += 3
                    continue
                if turn == "x":
                    break
                cost += turn.isupper()
                if edit == "R":
                    cost, last = cost + 2, NEXT[last]
                elif turn.lower() == NEXT[last] or (turn.lower() == "s" and not last):
                    last = turn.lower()
                else:
                    break
            else:
                if last in ("", "a"):
                    yield cost, "".join(audit)


@pytest.mark.parametrize("length", range(4))
def test_cheapest_repair_is_the_least_of_all_audits(length):
    symbols = "suaoxSUAO" if length < 3 else "suaxUA"
    for turns in itertools.product(symbols, repeat=length):
        assert cheapest_repair("".join(turns)) == min(every_audit("".join(turns), length + 3)), turns


def test_long_conversation():
    cost, audit = cheapest_repair("s" + "ua" * 3000 + "u" + "ua" * 3000)
    assert cost == 2 and len(audit) == 12_003 and audit.count("I") == 1


def test_faults_figures_and_repaired_turns():
    turns = [(None, "system", "Be brief."), (1, "user", "Hello?"), (1, "user", "Hello?"), (4, "assistant", "So I"), (5, "user", " \n"), (6, "tool", "done.")]
    found = repair(turns)
    assert [found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] == [2, 1, 1, 1, 2, 3 + 3 + 1 + 3]
    assert found["audit"] == "KKDKDD"
    assert found["repaired"] == [{"role": r, "text": t} for r, t in [("system", "Be brief."), ("user", "Hello?"), ("assistant", "So I")]]
    assert apply_audit([("assistant", "Yes.")], "IK") == [("user", ""), ("assistant", "Yes.")]


def test_odd_rows(spark):
    schema = "audit int, conv_id long, turn long, role string, text string"
    rows = [(1, 7, 0, "user", "a" * 300_000), (1, 7, 1, None, "Yes."), (1, 7, 2, "assistant", None), (1, None, None, "user", "Hm."), (1, None, None, "assistant", "Hm.")]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert found[7]["audit"] == "KRD" and found[7]["cost"] == 1 + 2 + 3 and found[7]["repaired"][1]["role"] == "assistant"
    assert found[None]["audit"] == "IKKI" and found[None]["gaps"] == 0
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []

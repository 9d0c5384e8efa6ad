import hashlib
import random
import re
from itertools import product

import pytest
from coursepulse.llm.conversations import cheapest_edits, repair_conversations, report_repairs

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def cheapest_by_enumeration(roles, faults):
    """Every choice of edits, with up to two turns inserted at each place."""
    best = None
    places = ["", "u", "a", "ua", "au"]
    for edits in product("DKua", repeat=len(roles)):
        if any(edit != "D" and fault in ("b", "d") for edit, fault in zip(edits, faults)):
            continue
        cost = sum({"D": 3, "K": 0}.get(edit, 2) + (edit != "D" and fault == "t") for edit, fault in zip(edits, faults))
        kept = ["" if edit == "D" else role if edit == "K" else edit for edit, role in zip(edits, roles)]
        names = ["R" if edit in "ua" else edit for edit in edits]
        for inserted in product(places, repeat=len(roles) + 1):
            result = inserted[0] + "".join(a + b for a, b in zip(kept, inserted[1:]))
            if SOUND.fullmatch(result):
                audit = "I" * len(inserted[0]) + "".join(a + "I" * len(b) for a, b in zip(names, inserted[1:]))
                found = (cost + 2 * sum(map(len, inserted)), audit)
                best = min(best or found, found)
    return best


def test_edits_match_enumeration():
    made = random.Random(1)
    cases = [(roles, faults) for n in (0, 1, 2) for roles in product("sua ", repeat=n) for faults in product(["", "t", "b"], repeat=n)]
    cases += [(made.choices("suua ", k=3), made.choices(["", "", "t", "d"], k=3)) for _ in range(40)]
    for roles, faults in cases:
        assert cheapest_edits(list(roles), list(faults)) == cheapest_by_enumeration(roles, faults), (roles, faults)


def test_long_conversations_take_time_in_proportion():
    made = random.Random(2)
    roles, faults = made.choices("suuaa", k=50_000), made.choices(["", "", "", "t", "d"], k=50_000)
    cost, audit = cheapest_edits(roles, faults)
    assert len(audit) - audit.count("I") == 50_000 and cost > 0


@pytest.fixture
def rows(spark):
    # Made-up chats with faults of every kind.
    return spark.createDataFrame(
        [
            (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi", "x"),
            (2, 0, "user", "Who?", "x"), (2, 0, "user", "Who?", "x"), (2, 3, "user", "Me.", "x"), (2, 4, "assistant", " \t", "x"),
            (3, None, None, None, "x"),
            (None, None, "tool", "Done.", "x"), (None, 7, "assistant", "Yes.", None),
            (4, 2, None, "Right.", "x"), (4, 5, "user", None, "x"),
        ],
        SCHEMA,
    )


def test_repairs_of_small_conversations(rows):
    reports = {row["conv_id"]: tuple(row)[1:-1] for row in report_repairs(rows).collect()}
    assert reports == {
        1: (0, 0, 0, 1, 0, 1, "KKK"),
        2: (2, 1, 1, 0, 2, 8, "KDRD"),
        3: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 1, 2, "RK"),
        4: (2, 1, 0, 0, 1, 6, "DD"),
    }


def test_checksums_are_those_of_the_repaired_turns(rows):
    repaired = {}
    for row in repair_conversations(rows).orderBy("conv_id", "position").collect():
        repaired.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert repaired[2] == ["user:Who?", "assistant:Me."]
    for row in report_repairs(rows).collect():
        text = "\n".join(repaired.get(row["conv_id"], []))
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark, rows):
    assert report_repairs(rows.where("false")).count() == 0

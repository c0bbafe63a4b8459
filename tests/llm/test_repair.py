import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from recaudo.llm import repair

LETTERS = "suaxSUAX-"


def by_table(rows):
    """The least (cost, edits) over all states, place by place: another way to the same answer."""
    best = {0: (0, "")}

    def insert(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                to = repair.AFTER[repair.EXPECTED[state]]
                best[to] = min(best.get(to, (cost + 5, edits + "I")), (cost + 5, edits + "I"))
        return best

    for row in rows:
        after = {}
        for state, (cost, edits) in insert(best).items():
            expected, late = repair.EXPECTED[state], 5 * row.isupper()
            ways = [(state, 2, "D")]
            if row != "-":
                ways.append((repair.AFTER[expected], 1 + late, "R"))
                if row.lower() == expected or row.lower() == "s" and state == 0:
                    ways.append((repair.AFTER[row.lower()], late, "K"))
            for to, more, edit in ways:
                after[to] = min(after.get(to, (cost + more, edits + edit)), (cost + more, edits + edit))
        best = after
    return min(way for state, way in insert(best).items() if state in repair.ENDS)


def test_short_conversations_get_the_cheapest_edits():
    for n in range(5):
        for rows in map("".join, product("suaxU-", repeat=n)):
            assert repair.repair_edits(rows) == by_table(rows), rows


@pytest.mark.parametrize("stretch", [1, 3, 7, 64])
def test_long_conversations_are_repaired_as_a_whole(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    for n in [1, 2, 6, 7, 8, 20, 65, 130]:
        for weights in ([1] * 9, [1, 40, 40, 1, 0, 3, 3, 0, 5]):
            rows = "".join(draw.choices(LETTERS, weights, k=n))
            assert repair.repair_edits(rows) == by_table(rows), rows


def test_the_bound_is_never_above_the_cost():
    draw = random.Random(2)
    for _ in range(500):
        rows = "".join(draw.choices(LETTERS, k=draw.randint(0, 12)))
        assert repair.least_cost(rows)[0] <= by_table(rows)[0]


SCHEMA = "conv_id long, turn long, role string, text string"
#: Chat turns made up for these tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "assistant", "Cut off"), (2, 2, "assistant", "Cut off"),
    (3, None, "assistant", "First?"), (3, 5, "user", " \t\n"),
    (4, 0, "user", None), (5, 0, None, "No role."), (None, 0, "user", "No id."), (None, 1, "assistant", "Either."),
    (6, 0, "", "Empty role."), (6, 0, "assistant", "é漢🙂."),
]


def test_each_conversation_is_told_and_repaired(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumns({"found": F.lit(1), "row": F.lit("x")})
    ids = spark.createDataFrame([(1,), (1,), (7,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_conversations(turns.repartition(4), ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi.\nassistant:Hello!")),
        2: (0, 0, 1, 1, 2, 5, "KRDD", sha("user:One.\nassistant:Two.")),
        3: (0, 1, 0, 0, 0, 4, "DD", sha("")),
        4: (0, 1, 0, 0, 0, 2, "D", sha("")),
        5: (0, 0, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id.\nassistant:Either.")),
        6: (0, 0, 0, 0, 1, 1, "RK", sha("user:Empty role.\nassistant:é漢🙂.")),
        7: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_no_conversations_give_none(spark):
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repaired_roles_take_turns(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["user", "assistant", "system", "tool"]), f"{k}.") for k in range(40)]
    _, edits = repair.repair_edits("".join(r[0][0] if r[0] != "tool" else "x" for r in rows))
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repair.repaired_lines(edits, iter(rows))))

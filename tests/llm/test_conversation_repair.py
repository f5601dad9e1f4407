"""All chat turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from newslex.llm.conversation_repair import CUT_OFF, USELESS, WHOLE, Lattice, find_repairs, repaired_turns


def by_trying_all(turns):
    """The cheapest edits, first in ASCII order, among all with up to two inserted turns in one place."""
    best = (10**9, "")
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]

    def options(initial, condition):
        extra = condition == CUT_OFF
        yield 3, "D", ""
        if condition != USELESS:
            yield extra, "K", initial
            yield 2 + extra, "R", "u"
            yield 2 + extra, "R", "a"

    places = [[(2 * len(i), "I" * len(i), "".join(i)) for i in inserts]]
    for turn in turns:
        places += [list(options(*turn)), places[0]]
    for way in product(*places):
        if re.fullmatch("(s?(ua)+)?", "".join(w[2] for w in way)):
            best = min(best, (sum(w[0] for w in way), "".join(w[1] for w in way)))
    return best


def test_equals_trying_all_edits():
    draw = random.Random(3)
    for _ in range(150):
        turns = [(draw.choice(["s", "u", "u", "a", "a", ""]), draw.choice([WHOLE, WHOLE, CUT_OFF, USELESS]))
                 for _ in range(draw.randint(0, 3))]
        # An unknown speaker can't be kept; "x" stands for one in the pattern.
        assert Lattice(turns).edits() == by_trying_all([(i or "x", c) for i, c in turns])


def by_dynamic_programming(turns):
    """Least cost and letters by need, from the last turn to the first."""
    after = {0: 1, 1: 2, 2: 1, 9: 1}  # 0 start, 1 an assistant is due, 2 a user may follow, 9 a user is due
    best = {0: (0, ""), 1: (2, "I"), 2: (0, ""), 9: (4, "II")}
    for initial, condition in reversed(turns):
        now = {}
        for state in best:
            extra = condition == CUT_OFF
            ways = [(3 + best[state][0], "D" + best[state][1])]
            if condition != USELESS:
                ways.append((2 + extra + best[after[state]][0], "R" + best[after[state]][1]))
                if (initial, state) in {("u", 0), ("u", 2), ("u", 9), ("a", 1)}:
                    ways.append((extra + best[after[state]][0], "K" + best[after[state]][1]))
                if (initial, state) == ("s", 0):
                    ways.append((extra + best[9][0], "K" + best[9][1]))
            now[state] = min(ways)
        for _ in range(3):  # inserted turns
            now = {s: min(now[s], (2 + now[after[s]][0], "I" + now[after[s]][1])) for s in now}
        best = now
    return best[0]


def test_long_conversations_equal_dynamic_programming():
    draw = random.Random(5)
    for n in (15, 16, 17, 40, 700):
        for _ in range(15):
            turns = [(draw.choice("uauauas"), draw.choice([WHOLE] * 4 + [CUT_OFF, USELESS])) for _ in range(n)]
            assert Lattice(turns).edits() == by_dynamic_programming(turns)


def test_very_long_conversation_takes_time_in_proportion():
    cost, edits = Lattice([("u", WHOLE)] * 100_000).edits()
    assert cost == 100_000 and edits == "KR" * 50_000


SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, cost string"


def rows(*turns):
    return [(*t, "clash", "clash") for t in turns]


def test_counts_faults_and_mends(spark):
    turns = spark.createDataFrame(rows(
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 3, "user", "One?"), (2, 4, "assistant", "Tw"), (2, 5, "assistant", " \t"),
        (3, None, None, None), (4, None, "user", None), (4, 7, None, "What."),
        (None, 1, "assistant", "Yes."), (None, 0, "user", "Well?")), SCHEMA)
    got = {r.conv_id: r for r in find_repairs(turns).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(got[2])[1:8] == (2, 1, 1, 1, 2, 7, "KDKD")
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[4])[1:8] == (0, 1, 0, 0, 1, 6, "DD")
    assert got[None].audit == "KK"
    assert got[2].repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:Tw").hexdigest()
    mended = sorted(map(tuple, repaired_turns(turns.where("conv_id = 2")).collect()))
    assert mended == [(2, 0, "user", "One?"), (2, 1, "assistant", "Tw")]
    assert find_repairs(turns.limit(0)).collect() == []


def test_inserted_and_changed_speakers(spark):
    turns = spark.createDataFrame(rows((1, 0, "user", "Go on."), (2, 0, "user", "A."), (2, 1, "user", "B.")), SCHEMA)
    mended = sorted(map(tuple, repaired_turns(turns).collect()))
    assert mended == [(1, 0, "user", "Go on."), (1, 1, "assistant", ""), (2, 0, "user", "A."), (2, 1, "assistant", "B.")]


def test_one_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                           "concat('Turn ', id, '.') text")
    (row,) = find_repairs(turns).collect()
    assert row.cost == 0 and row.audit == "K" * 60_000

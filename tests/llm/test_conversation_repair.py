"""Conversation repair against every possible sequence of edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from basketry.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault int, place string, conversation int"


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        words = text.strip(cr.SPACE)
        out.append(1 if not words else 2 if (role, text) in seen else 3 if words[-1] not in ".!?" else 0)
        seen.add((role, text))
    return out


def _choices(role, text, fault):
    """(cost, letter, turn left) of everything one turn can become."""
    yield 2, "D", None
    if fault not in (1, 2):
        more = 5 * (fault == 3)
        yield more, "K", (role, text)
        for other in {"user", "assistant"} - {role}:
            yield more + 1, "R", (other, text)


def _all_edits(turns, inserts=3):
    """The best (cost, letters, turns left) among all, with up to so many inserted turns."""
    steps = [list(_choices(*turn, fault)) for turn, fault in zip(turns, _faults(turns), strict=True)]
    new = [(5, "I", ("user", "")), (5, "I", ("assistant", ""))]
    best = None
    for n in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
            slots = []
            for k in range(len(turns) + 1):
                slots += [new] * places.count(k) + steps[k:k + 1]
            for way in itertools.product(*slots):
                left = [t for _, _, t in way if t]
                if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in left)):
                    found = sum(w[0] for w in way), "".join(w[1] for w in way), left
                    best = min(best or found, found, key=lambda f: f[:2])
    return best


def _repaired(turns):
    edits = []
    repair = cr.Repair(edits.append)
    for (role, text), fault in zip(turns, _faults(turns), strict=True):
        repair.turn(role, text, fault)
    cost = repair.end()
    return cost, "".join(e.letter for e in edits), [(e.role, e.text) for e in edits if e.letter != "D"]


def test_cheapest_edits_match_all_sequences():
    rng = random.Random(4)
    for _ in range(400):
        turns = [(rng.choice(["user", "assistant", "system", " "]), rng.choice(["", "no end", "A.", "B.", "C!", "D?"]))
                 for _ in range(rng.randrange(5))]
        assert _repaired(turns) == _all_edits(turns), turns


def _whole(turns):
    """The same choice without giving out or dropping anything early."""
    ways = {"": (0, "")}

    def inserted(ways):
        for _ in range(2):
            for state, (cost, letters) in list(ways.items()):
                for new in cr.FOLLOWERS[state].replace("s", ""):
                    ways[new] = min(ways.get(new, (10**9, "")), (cost + 5, letters + "I"))
        return ways

    for (role, text), fault in zip(turns, _faults(turns), strict=True):
        after = {}
        for state, (cost, letters) in inserted(ways).items():
            for more, letter, left in _choices(role, text, fault):
                to = left[0][0] if left else state
                if not left or to in cr.FOLLOWERS[state]:
                    after[to] = min(after.get(to, (10**9, "")), (cost + more, letters + letter))
        ways = after
    return min(v for k, v in inserted(ways).items() if k in ("", "a"))


def test_long_conversations_and_bounded_memory():
    rng = random.Random(9)
    for blank in (0.02, 0.5, 0.97):
        turns = [(rng.choice(["user", "assistant", "assistant", "system"]), "" if rng.random() < blank else f"{k}.")
                 for k in range(1500)]
        assert _repaired(turns)[:2] == _whole(turns)
    given = []
    repair = cr.Repair(given.append)
    for k in range(100_000):
        repair.turn(("user", "assistant")[k % 2], "x.", 0)
        assert k - len(given) < 200


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Good day"),
    (1, 5, "assistant", "Good day!"), (2, None, None, None), (3, None, "user", "a."), (3, None, "assistant", "b."),
    (None, 1, "user", "no conversation."), (4, 2, "user", "né.\n"), (4, 9, "assistant", "long. " * 50_000),
]


def test_report_and_turns_of_odd_rows(spark):
    turns = spark.createDataFrame([(*r, 1, "p", 2) for r in ROWS], SCHEMA)
    index = spark.createDataFrame([(1,), (7,), (7,)], "conv_id bigint")
    found = {r["conv_id"]: r for r in cr.repair_report(turns, index).collect()}
    assert set(found) == {1, 2, 3, 4, 7, None}
    digest = hashlib.sha256("system:Be kind.\nuser:Hello?\nassistant:Good day!".encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 0, 1, 1, 2, 4, "KKDDK", digest)
    assert tuple(found[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert tuple(found[2])[1:-1] == (0, 1, 0, 0, 0, 2, "D")
    assert (found[3]["audit"], found[3]["illegal"]) == ("RR", 0)
    assert found[None]["audit"] == "D" and found[4]["gaps"] == 6
    left = cr.repaired_turns(turns).where("conv_id in (1, 2)").orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in left] == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hello?", "K"),
                                        (1, 2, "assistant", "Good day!", "K")]
    assert cr.repair_report(turns.limit(0)).collect() == cr.repaired_turns(turns.limit(0)).collect() == []


def test_report_matches_plain_repair(spark):
    rng = random.Random(2)
    talks = {k: [(rng.choice(["user", "assistant"]), rng.choice(["A.", "B", "C?", f"{n}!"])) for n in range(k)]
             for k in range(40)}
    rows = [(k, n, *turn, 0, "", 0) for k, turns in talks.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in cr.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k in range(1, 40):
        cost, letters, left = _repaired(talks[k])
        text = "\n".join(f"{role}:{text}" for role, text in left)
        assert (found[k]["cost"], found[k]["audit"]) == (cost, letters)
        assert found[k]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()

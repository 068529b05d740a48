"""Dialogue repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from lendlake.llm import dialogue_repair
from lendlake.llm import turn_edits as E

SOUND = re.compile(r"(s?(ua)+)?")


def slow_edits(rows):
    """(cost, audit, roles) of the least cheapest edits; rows are (initial, unusable, cut)."""
    step = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    best = {(0, 0): (0, "", "")}  # (turns used, state): smallest so far
    for used in range(len(rows) + 1):
        for _ in range(3):  # added turns
            for state in range(4):
                if (used, state) in best:
                    cost, audit, roles = best[used, state]
                    for role in "ua":
                        if role in step[state]:
                            key, new = (used, step[state][role]), (cost + 2, audit + "I", roles + role)
                            best[key] = min(best.get(key, new), new)
        if used == len(rows):
            break
        initial, unusable, cut = rows[used]
        for state in range(4):
            if (used, state) not in best:
                continue
            cost, audit, roles = best[used, state]
            ways = [(state, cost + 3, audit + "D", roles)]
            if not unusable:
                to = state if initial == "" else step[state].get(initial)
                if to is not None:
                    ways.append((to, cost + cut, audit + "K", roles + initial))
                ways += [(step[state][r], cost + 2 + cut, audit + "R", roles + r) for r in "ua" if r in step[state]]
            for to, *new in ways:
                key = (used + 1, to)
                best[key] = min(best.get(key, tuple(new)), tuple(new))
    return min(best[len(rows), s] for s in (0, 3) if (len(rows), s) in best)


def as_kinds(rows):
    codes = {"s": E.SYSTEM, "u": E.USER, "a": E.ASSISTANT, "": E.NO_ROLE, "x": E.OTHER}
    return E.kind(np.array([codes[r] for r, _, _ in rows], int), np.array([u for _, u, _ in rows], int), np.array([c for _, _, c in rows], int))


def random_dialogue(rnd, most):
    return [(rnd.choice(["s", "u", "u", "a", "a", "x", ""]), int(rnd.random() < 0.2), int(rnd.random() < 0.2)) for _ in range(rnd.randrange(1, most))]


def test_edits_match_a_plain_search():
    rnd = random.Random(4)
    dialogues = [random_dialogue(rnd, 12) for _ in range(3000)] + [random_dialogue(rnd, 300) for _ in range(5)]
    first = np.cumsum([0] + [len(d) for d in dialogues[:-1]])
    found = E.Paths(as_kinds([r for d in dialogues for r in d]), first).edits()
    for i, d in enumerate(dialogues):
        mine = found["dialogue"] == i
        cost, audit, roles = slow_edits(d)
        assert SOUND.fullmatch(roles)
        assert ("".join(E.LETTERS[found["edit"][mine]]), found["cost"][mine].sum()) == (audit, cost), d


def slow_report(rows):
    """All columns of one conversation's report; rows are (turn, role, text) after damage."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    cost, audit, roles = slow_edits([(i if i in "sua" else "x", f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults, strict=True)])
    lines, at = [], 0
    state = iter(roles)
    for edit in audit:
        if edit == "I":
            lines.append({"u": "user:", "a": "assistant:"}[next(state)])
            continue
        _, role, text = rows[at]
        at += 1
        if edit == "K":
            lines.append(f"{role}:{text}")
            if role:
                next(state)
        elif edit == "R":
            lines.append({"u": "user:", "a": "assistant:"}[next(state)] + text)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_report_matches_plain_python(spark):
    rnd = random.Random(6)
    role = lambda: rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
    text = lambda: rnd.choice([f"Point {rnd.randrange(30)}.", "Why?", "No end", "", " \n", "Yes! ", None, "日。"])
    turn = lambda t: rnd.choice([t, t, t, t, None, t + 1])
    talks = {i: [(turn(t), role(), text()) for t in range(rnd.randrange(9))] for i in range(60)}
    talks[70] = [(t, ("user", "assistant")[t % 2] if rnd.random() < 0.9 else role(), f"Line {t}." if rnd.random() < 0.9 else text()) for t in range(900)]
    talks[80] = [(3, "user", "Same.")] * 200
    rows = [(i, *t, 1) for i, talk in talks.items() for t in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(8)
    ids = spark.createDataFrame([(i,) for i in talks] * 2, "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in dialogue_repair.repair_report(turns, ids).collect()}
    assert got == {i: slow_report(talk) for i, talk in talks.items()}


def test_report_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue_repair.repair_report(none, none).count() == 0
    one = dialogue_repair.repair_report(none, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]

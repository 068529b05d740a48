"""Holds against a model that makes every call and hold one at a time."""

import datetime as dt
import random

import pytest

from lendlake.operators import holds
from lendlake.sources.schema import BOOKS, CIRCULATION_CALLS, EMPLOYEES, HOLDS, ISSUED_STATUS, MEMBERS, RETURN_STATUS
from lendlake.sources.tables import tables_from_frames

T0 = dt.datetime(2026, 7, 1)


def model(books, loans, members, employees, calls, asked):
    """({hold id: (isbn, outcome, ahead, seq, time)}, last statuses, ids and books of the new loans)."""
    status, lines, found, made, of = dict(books), {}, {}, [], {}
    for loan, isbn in loans:
        of.setdefault(loan, set()).add(isbn)
    due = {}
    for hold in sorted(set(asked), key=lambda h: (h[1], h[0])):
        due.setdefault(min((c["seq"] for c in calls if c["call_time"] > hold[1]), default=None), []).append(hold)

    def ask(turn):
        for hold, _, member, isbn in due.get(turn, []):
            if isbn not in books or member not in members:
                found[hold] = (isbn, "invalid", None, None, None)
            elif status[isbn] == "yes":
                found[hold] = (isbn, "on_shelf", None, None, None)
            else:
                line = lines.setdefault(isbn, [])
                found[hold] = (isbn, "waiting", len(line), None, None)
                line.append(hold)

    fits = lambda value, n: value is None or len(value.rstrip(" ")) <= n
    for c in sorted(calls, key=lambda c: c["seq"]):
        ask(c["seq"])
        loan, isbn = c["issued_id"], c["isbn"]
        if c["action"] == "issue":
            known = c["member_id"] in members | {None} and c["emp_id"] in employees | {None}
            if status.get(isbn) == "yes" and loan is not None and fits(loan, 10) and loan not in of and known:
                status[isbn], of[loan] = "no", {isbn}
                made.append((loan, isbn))
        elif fits(loan, 10) and fits(c["return_id"], 10) and fits(c["book_quality"], 10):
            for isbn in sorted(i for i in of.get(loan, ()) if i in books):
                status[isbn] = "yes"
                if lines.get(isbn):
                    hold = lines[isbn].pop(0)
                    found[hold] = (isbn, "served", found[hold][2], c["seq"], c["call_time"])
                    status[isbn] = "no"
                    of.setdefault(hold, set()).add(isbn)
                    made.append((hold, isbn))
    ask(None)
    return found, status, made


def _check(db, calls, asked, entries):
    found, status, made = model(
        {r.isbn: r.status for r in db.books.collect()},
        [(r.issued_id, r.issued_book_isbn) for r in db.loans.collect()],
        {r.member_id for r in db.members.collect()},
        {r.emp_id for r in db.employees.collect()},
        [r.asDict() for r in calls.collect()],
        [tuple(r) for r in asked.collect()],
    )
    rows = holds.queue(entries).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == found and len(rows) == len(found)
    changed = {r.isbn: r.id for r in entries.where("kind = 'status'").collect()}
    assert {r.isbn: r.status for r in db.books.collect()} | changed == status
    loans = holds.new_loans(entries, calls, asked).collect()
    assert sorted((r.issued_id, r.issued_book_isbn) for r in loans) == sorted(made)
    return {r.outcome for r in rows}


@pytest.mark.parametrize("seed", range(5))
def test_random_calls_and_holds(spark, seed):
    """Made-up books, calls and holds: ids shared by loans and holds, repeated and unknown ones, equal times."""
    rnd = random.Random(seed)
    isbns, ids = ["A", "B", "C"], ["L1", "L2", "N1", "N2", "H1", "H2", "H3", None, "TOO-LONG-ID"]
    when = lambda: T0 + dt.timedelta(hours=rnd.randrange(30))
    calls = []
    for seq in range(1, 60):
        out = rnd.random() < 0.5
        calls.append((
            seq, "issue" if out else "return", when(), T0, rnd.choice(ids + [f"N{seq}"]), None if out else "R",
            rnd.choice(["M1", "M9", None]) if out else None, rnd.choice([*isbns, "X", None]) if out else None, "E1" if out else None, None,
        ))
    asked = [(f"H{i}", when(), rnd.choice(["M1", "M1", "M1", "M9", None]), rnd.choice([*isbns, *isbns, "X", None])) for i in range(14)]
    db = tables_from_frames(
        spark,
        books=spark.createDataFrame([(i, "t", "c", None, rnd.choice(["yes", "no", "Yes", None]), "a", "p") for i in isbns], BOOKS.schema),
        issued_status=spark.createDataFrame([("L1", "M1", "t", T0.date(), "A", "E1"), ("L2", "M1", "t", T0.date(), "B", "E1"), ("L2", "M1", "t", T0.date(), "C", "E1")], ISSUED_STATUS.schema),
        return_status=spark.createDataFrame([], RETURN_STATUS.schema),
        members=spark.createDataFrame([("M1", "n", "a", None)], MEMBERS.schema),
        employees=spark.createDataFrame([("E1", "n", "Clerk", None, "B1")], EMPLOYEES.schema),
    )
    calls, asked = spark.createDataFrame(calls, CIRCULATION_CALLS.schema), spark.createDataFrame(asked + asked[:4], HOLDS.schema)
    _check(db, calls, asked, holds.serve_holds(db, calls, asked))

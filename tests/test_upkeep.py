"""Notices, charges, return curves, merges, archives and repairs on made-up loans."""

import datetime as dt
from decimal import Decimal

import pytest
from lendlake.operators import follow_up, upkeep
from lendlake.sources.schema import BOOKS, ISSUED_STATUS, MEMBERS, RETURN_STATUS
from lendlake.sources.tables import tables_from_frames

D = dt.date


def _db(spark, loans, returns=(), members=("C1",), books=(("B1", "One", "Art"),)):
    """Loans are (id, member, date, isbn); returns (loan id, date)."""
    return tables_from_frames(
        spark,
        issued_status=spark.createDataFrame([(i, m, "t", d, b, "E1") for i, m, d, b in loans], ISSUED_STATUS.schema),
        return_status=spark.createDataFrame([("R", i, None, d, None, None) for i, d in returns], RETURN_STATUS.schema),
        members=spark.createDataFrame([(m, "n", "a", None) for m in members], MEMBERS.schema),
        books=spark.createDataFrame([(b, t, c, Decimal(1), "yes", "a", "p") for b, t, c in books], BOOKS.schema),
    )


def test_notice_on_the_first_overdue_day_only(spark):
    db = _db(spark, [("L1", "C1", D(2024, 1, 1), "B1"), ("L2", "C1", D(2024, 1, 1), "B1"), ("L3", "C1", D(2024, 1, 1), "B1"),
                     ("L4", "C9", D(2024, 1, 1), "B1"), ("L5", "C1", D(2024, 1, 2), "B1")],
             [("L2", D(2024, 2, 1)), ("L3", None)])
    day = lambda as_of, after=None: [(r.notice_date, [x.issued_id for x in r.loans])
                                     for r in follow_up.overdue_notices(db, as_of, after).orderBy("notice_date").collect()]
    assert day(D(2024, 1, 31)) == []
    assert day(D(2024, 2, 1)) == [(D(2024, 2, 1), ["L1", "L2", "L3"])]
    assert day(D(2024, 2, 9), after=D(2024, 2, 1)) == [(D(2024, 2, 2), ["L5"])]


def test_charges_end_with_the_return(spark):
    db = _db(spark, [("L1", "C1", D(2024, 1, 1), "B1"), ("L2", "C1", D(2024, 1, 1), "B1")], [("L1", D(2024, 2, 2))])
    got = follow_up.monthly_fine_statements(db, D(2024, 3, 1)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        ("C1", D(2024, 2, 1), 2, 31, Decimal("15.50")), ("C1", D(2024, 3, 1), 1, 1, Decimal("0.50"))]


def test_open_loans_leave_the_curve_at_their_age(spark):
    first = D(2024, 1, 1)
    db = _db(spark, [(f"L{i}", "C1", first, "B1") for i in range(3)] + [("L3", "C1", D(2024, 1, 7), "B1")],
             [("L0", D(2024, 1, 3)), ("L1", D(2024, 1, 6))])
    got = follow_up.return_time_curve(db, D(2024, 1, 10)).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("Art", 2, 4, 1, 0.75), ("Art", 5, 2, 1, 0.375)]


def test_isbn_found_by_title(spark):
    db = _db(spark, [], books=[("B1", "Café  Noir!", "Art"), ("B2", "Twice", "Art"), ("B3", "TWICE", "Art"), ("B4", None, "Art"), ("B5", "?", "Art")])
    keyed = [("L1", "B1", "Twice"), ("L2", None, "café noir"), ("L3", "X", "twice."), ("L4", None, None), ("L5", None, "!"), ("L6", "X", "gone")]
    db = db.with_tables(issued_status=spark.createDataFrame([(i, "C1", t, None, b, "E1") for i, b, t in keyed], ISSUED_STATUS.schema))
    got = {r.issued_id: (r.candidates, r.new_isbn) for r in upkeep.loans_with_found_isbns(db).collect()}
    assert got == {"L1": (None, None), "L2": (1, "B1"), "L3": (2, None), "L4": (0, None), "L5": (0, None), "L6": (0, None)}

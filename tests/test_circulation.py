"""The bulk circulation engine equals applying the calls one at a time."""

import datetime as dt
import random
import re
from lendlake.plans import jobs
from lendlake.sources.schema import BOOKS, CIRCULATION_CALLS, EMPLOYEES, ISSUED_STATUS, MEMBERS, RETURN_STATUS
from lendlake.sources.tables import load_tables, tables_from_frames

from .sequential import circulation as model


def _model_from_tables(db, calls_df):
    books = {r.isbn: r.status for r in db.books.select("isbn", "status").collect()}
    loans = [(r.issued_id, r.issued_book_isbn, r.issued_book_name) for r in db.loans.collect()]
    members = {r.member_id for r in db.members.select("member_id").collect()}
    emps = {r.emp_id for r in db.employees.select("emp_id").collect()}
    calls = sorted((r.asDict() for r in calls_df.collect()), key=lambda c: c["seq"])
    return model(books, loans, members, emps, calls)


def test_split_into_seq_ranges_gives_same_outcomes(spark, sf0001, tmp_path):
    whole = {tuple(r) for r in jobs.apply_circulation(spark, sf0001, str(tmp_path / "one")).collect()}
    split = {tuple(r) for r in jobs.apply_circulation(spark, sf0001, str(tmp_path / "four"), chunks=4).collect()}
    assert whole == split


def test_rerun_after_stop_applies_each_call_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = {tuple(r) for r in jobs.apply_circulation(spark, sf0001, out, chunks=3).collect()}
    again = {tuple(r) for r in jobs.apply_circulation(spark, sf0001, out, chunks=3).collect()}
    assert first == again
    loans = jobs.circulation_state(spark, sf0001, out).loans
    assert loans.count() == load_tables(spark, sf0001).loans.count() + sum(
        1 for r in first if r[2] == "issued"
    )


def _random_batch(spark, seed):
    """Made-up catalog, loans and calls: a few copies, reused and overlong
    loan ids, unknown members and books, NULLs."""
    rnd = random.Random(seed)
    isbns = [f"978-{i}" for i in range(4)]
    books = [(i, "t", "c", None, rnd.choice(["yes", "yes", "no", "Yes", None]), "a", "p") for i in isbns]
    loans = [("L1", "M1", "t", dt.date(2024, 1, 1), isbns[0], "E1"), ("L2", "M1", None, dt.date(2024, 1, 2), isbns[1], "E1")]
    calls = []
    ids = ["L1", "L2", "N1", "N2", "N3", None, "TOO-LONG-ID-X"]
    t0 = dt.datetime(2026, 7, 1)
    for seq in range(1, 25):
        action = rnd.choice(["issue", "issue", "return"])
        calls.append(
            (
                seq * 10,
                action,
                t0 + dt.timedelta(hours=seq),
                t0 + dt.timedelta(hours=seq, minutes=5),
                rnd.choice(ids),
                "R" + str(seq) if action == "return" else None,
                rnd.choice(["M1", "M9", None]) if action == "issue" else None,
                rnd.choice(isbns + ["978-X"]) if action == "issue" else None,
                rnd.choice(["E1", "E9", None]) if action == "issue" else None,
                "Good" if action == "return" else None,
            )
        )
    db = tables_from_frames(
        spark,
        books=spark.createDataFrame(books, BOOKS.schema),
        issued_status=spark.createDataFrame(loans, ISSUED_STATUS.schema),
        return_status=spark.createDataFrame([], RETURN_STATUS.schema),
        members=spark.createDataFrame([("M1", "n", "a", None)], MEMBERS.schema),
        employees=spark.createDataFrame([("E1", "n", "Clerk", None, "B1")], EMPLOYEES.schema),
    )
    return db, spark.createDataFrame(calls, CIRCULATION_CALLS.schema)

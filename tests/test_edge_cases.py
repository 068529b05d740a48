"""Small hand-made tables for the rules the generated data rarely exercises.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.operators import activity, changes, checks, integrity
from lendlake.sources.schema import BOOKS, BRANCH, EMPLOYEES, ISSUED_STATUS, LOAN_VOIDS, MEMBERS, RETURN_STATUS
from lendlake.sources.tables import tables_from_frames

AS_OF = dt.date(2024, 5, 1)
D = dt.date


def _db(spark, books=(), loans=(), returns=(), members=(), employees=(), branch=(), voids=()):
    return tables_from_frames(
        spark,
        books=spark.createDataFrame(list(books), BOOKS.schema),
        issued_status=spark.createDataFrame(list(loans), ISSUED_STATUS.schema),
        return_status=spark.createDataFrame(list(returns), RETURN_STATUS.schema),
        members=spark.createDataFrame(list(members), MEMBERS.schema),
        employees=spark.createDataFrame(list(employees), EMPLOYEES.schema),
        branch=spark.createDataFrame(list(branch), BRANCH.schema),
        loan_voids=spark.createDataFrame(list(voids), LOAN_VOIDS.schema),
    )


def _book(isbn, price="5.00", status="yes", category="Classic", title=None):
    return (isbn, title or f"T{isbn}", category, None if price is None else Decimal(price), status, "A", "P")


def _loan(lid, member="C1", day=None, isbn="B1", emp="E1", title="T"):
    return (lid, member, title, day, isbn, emp)


@pytest.fixture(scope="module")
def aging(spark):
    loans = [
        _loan("L29", day=AS_OF - dt.timedelta(days=29)),
        _loan("L30", day=AS_OF - dt.timedelta(days=30)),
        _loan("L31", day=AS_OF - dt.timedelta(days=31)),
        _loan("LNULL", day=None),
        _loan("L60R", day=AS_OF - dt.timedelta(days=60)),
        _loan("LNOID", day=AS_OF - dt.timedelta(days=40)),
        _loan("LNODATE", day=AS_OF - dt.timedelta(days=40)),
    ]
    returns = [
        ("R1", "L60R", None, AS_OF - dt.timedelta(days=1), None, "Good"),
        (None, "LNOID", None, AS_OF - dt.timedelta(days=2), None, "Good"),
        ("R3", "LNODATE", None, None, None, None),
        ("R4", "UNKNOWN", None, AS_OF, None, "Fair"),
    ]
    return _db(spark, books=[_book("B1")], loans=loans, returns=returns, members=[("C1", "Ann", "Addr", D(2024, 1, 1))])


def test_checks_flag_planted_violations(spark):
    db = _db(
        spark,
        loans=[_loan("L1", member="CX"), _loan("L1", member="C1"), _loan(None), _loan("L2", member=None),
               _loan("L3" + "x" * 20)],
        members=[("C1", "Ann", "A", None)],
        books=[_book("B1")],
        employees=[("E1", "n", "Clerk", None, None)],
        branch=[],
    )
    pk = {(r.table_name, r.key_value, r.row_count) for r in checks.check_primary_keys(db).collect()}
    assert ("issued_status", "L1", 2) in pk and ("issued_status", None, 1) in pk
    fk = {(r.link, r.missing_value) for r in checks.check_foreign_keys(db).collect()}
    assert fk == {("issued_status.issued_member_id", "CX")}
    long = {(r.column_name, r.char_length) for r in checks.check_column_types(db).collect()}
    assert long == {("issued_id", 22)}
    reasons = {r.issued_id: r.reasons for r in checks.quarantine_invalid_loans(db).collect()}
    assert reasons["L3" + "x" * 20] == ["too_long"]


def test_trailing_blanks_are_not_too_long(spark):
    padded, leading = "C1" + " " * 20, " " * 10 + "x"
    db = _db(spark, members=[(padded, "n", "a", None), (leading, "n", "a", None)])
    bad = [(r.bad_value, r.char_length) for r in checks.check_column_types(db).collect()]
    assert bad == [(leading, 11)]  # leading blanks count, trailing ones do not


def test_delete_voids_matching_nothing_is_a_success(spark):
    db = _db(spark, loans=[_loan("L1"), _loan("L1"), _loan("L2")],
             voids=[("L1", dt.datetime(2024, 1, 1), None), ("NOPE", dt.datetime(2024, 1, 1), "x")])
    remaining, unmatched = changes.delete_voided_loans(db)
    assert [r.issued_id for r in remaining.collect()] == ["L2"]
    assert [r.issued_id for r in unmatched.collect()] == ["NOPE"]


def test_title_mismatch_kinds(spark):
    db = _db(
        spark,
        books=[_book("B1", title="The Book"), _book("B2", title="Other")],
        loans=[_loan("L1", isbn="B1", title="the book "), _loan("L2", isbn="B2", title=None),
               _loan("L3", isbn="B2", title="Else"), _loan("L4", isbn="B1", title="The Book")],
    )
    kinds = {r.issued_id: r.kind for r in integrity.loan_title_mismatch(db).collect()}
    assert kinds == {"L1": "case_or_blanks", "L2": "missing", "L3": "different"}


def test_daily_circulation_counts_early_returns_on_their_day(spark):
    db = _db(
        spark,
        loans=[_loan("L1", day=D(2024, 1, 2)), _loan("L2", day=D(2024, 1, 3))],
        returns=[("R1", "L1", None, D(2024, 1, 4), None, None), ("R2", "L2", None, D(2024, 1, 1), None, None)],
    )
    got = [(r.day, r.issued, r.returned, r.out_at_end) for r in activity.daily_circulation(db).orderBy("day").collect()]
    # L2 came back on Jan 1, before its own issue and before any other loan.
    assert got == [
        (D(2024, 1, 1), 0, 1, 0),
        (D(2024, 1, 2), 1, 0, 1),
        (D(2024, 1, 3), 1, 0, 1),
        (D(2024, 1, 4), 0, 1, 0),
    ]


def _calls(spark, rows):
    from lendlake.sources.schema import CIRCULATION_CALLS

    t = dt.datetime(2026, 7, 1, 9)
    full = []
    for seq, action, lid, isbn in rows:
        full.append((seq, action, t, t, lid, "R%d" % seq if action == "return" else None,
                     "C1" if action == "issue" else None, isbn, "E1" if action == "issue" else None, None))
    return spark.createDataFrame(full, CIRCULATION_CALLS.schema)


def test_csv_reader_keeps_values_and_types(spark, tmp_path):
    from lendlake.sources.exports import read_csv_table
    from lendlake.sources.schema import BRANCH, EMPLOYEES

    # A made-up export: CRLF line ends, quoted commas and quotes, a bare NULL token.
    (tmp_path / "branch.csv").write_bytes(
        b'branch_id,manager_id,branch_address,contact_no\r\n'
        b'"B901","E777","7 Quince Row, Floor 2","+15550002"\r\n'
        b'"B002",NULL," say ""hi"" ","+15550001"\r\n'
    )
    rows = read_csv_table(spark, str(tmp_path / "branch.csv"), BRANCH).collect()
    assert [tuple(r) for r in rows] == [
        ("B901", "E777", "7 Quince Row, Floor 2", "+15550002"),
        ("B002", None, ' say "hi" ', "+15550001"),
    ]
    (tmp_path / "emp.csv").write_bytes(b'emp_id,emp_name,position,salary,branch_id\r\n"E1","A","Clerk","45000.50","B1"\r\n')
    emp = read_csv_table(spark, str(tmp_path / "emp.csv"), EMPLOYEES).first()
    assert emp.salary == Decimal("45000.50")
    (tmp_path / "bad.csv").write_bytes(b'emp_id,name,position,salary,branch_id\r\n"E1","A","Clerk","1.00","B1"\r\n')
    with pytest.raises(Exception):
        read_csv_table(spark, str(tmp_path / "bad.csv"), EMPLOYEES).collect()


def test_csv_files_are_read_in_splits_unless_values_hold_line_ends(spark, tmp_path):
    from lendlake.sources.exports import read_csv_table
    from lendlake.sources.schema import BRANCH

    # Made-up exports: one plain, one with line ends inside values, in a folder with a blank in its name.
    folder = tmp_path / "branch exports"
    folder.mkdir()
    head = b"branch_id,manager_id,branch_address,contact_no\r\n"
    plain = [(f"P{i}", None, f'{i} "Main", Road ', "+1") for i in range(20_000)]
    (folder / "plain one.csv").write_bytes(head + b"".join(f'"{a}",NULL,"{c.replace(chr(34), chr(34) * 2)}","{d}"\r\n'.encode() for a, _, c, d in plain))
    maxima = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split = read_csv_table(spark, str(folder), BRANCH)
        assert split.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, split.collect())) == sorted(plain)
        (folder / "broken.csv").write_bytes(head + b'"B1","E1","2 Hill\nTop ""x""\n","+2"\r\n"B2",NULL,"\n,","+3"\r\n')
        both = read_csv_table(spark, str(folder), BRANCH)
        assert both.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, both.collect()), key=str) == sorted([*plain, ("B1", "E1", '2 Hill\nTop "x"\n', "+2"), ("B2", None, "\n,", "+3")], key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", maxima)


def test_csv_exports_are_compared_in_one_reading(spark, tmp_path, monkeypatch):
    from lendlake.sources import exports
    from lendlake.sources.schema import BRANCH

    rows = [("B1", None, ' "Hill", 2 ', "+1"), ("B1", None, ' "Hill", 2 ', "+1"), ("B2", "E1", "é", None)]
    source = spark.createDataFrame(rows, BRANCH.schema)
    folder = str(tmp_path / "branch")
    exports.write_csv_export(source.coalesce(1), folder, BRANCH)
    parsed, read = spark.sparkContext.accumulator(0), exports.read_csv_table

    def counted(*args):
        seen = F.udf(lambda _: parsed.add(1) or True, "boolean")
        return read(*args).where(seen("branch_id"))

    monkeypatch.setattr(exports, "read_csv_table", counted)
    compare = lambda src: tuple(exports.verify_csv_round_trip(spark, {"branch": folder}, {"branch": src}, {"branch": BRANCH}).first())
    assert compare(source) == ("branch", 3, 2 + 1, True)
    assert parsed.value == 3
    assert compare(source.distinct()) == ("branch", 3, 3, False)
    assert compare(source.unionByName(source.limit(1))) == ("branch", 3, 3, False)

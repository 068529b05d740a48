"""Row changes keep the declared constraints; catalog tables round-trip.

Rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.operators.rows import ConstraintViolation, delete_rows, insert_rows, update_rows
from lendlake.sources import catalog
from lendlake.sources.schema import BOOKS, EMPLOYEES, ISSUED_STATUS, MEMBERS, RETURN_STATUS
from lendlake.sources.tables import tables_from_frames


@pytest.fixture()
def db(spark):
    return tables_from_frames(
        spark,
        books=spark.createDataFrame([("B1", "t", "Classic", Decimal("6.00"), "yes", "a", "p")], BOOKS.schema),
        members=spark.createDataFrame([("C1", "Ann", "1 Road", dt.date(2024, 1, 1))], MEMBERS.schema),
        employees=spark.createDataFrame([("E1", "n", "Clerk", None, None)], EMPLOYEES.schema),
        issued_status=spark.createDataFrame([("L1", "C1", "t", dt.date(2024, 2, 1), "B1", "E1")], ISSUED_STATUS.schema),
        return_status=spark.createDataFrame([], RETURN_STATUS.schema),
    )


def test_insert_by_name_with_missing_columns(spark, db):
    rows = spark.createDataFrame([("B2", "New")], "isbn string, book_title string")
    out = insert_rows(db, "books", rows).books
    assert {r.isbn: r.status for r in out.collect()} == {"B1": "yes", "B2": None}


def test_insert_refused_as_a_whole(spark, db):
    rows = spark.createDataFrame([("B3", "ok"), ("B1", "dup")], "isbn string, book_title string")
    with pytest.raises(ConstraintViolation):
        insert_rows(db, "books", rows)


def test_update_reads_pre_update_values_and_skips_null_predicates(db):
    out = update_rows(db, "members", F.col("member_id") == "C1", {"member_address": F.lit("125 Oak St")})
    assert out.members.first().member_address == "125 Oak St"
    same = update_rows(db, "members", F.lit(None).cast("boolean"), {"member_address": F.lit("x")})
    assert same.members.first().member_address == "1 Road"
    with pytest.raises(ConstraintViolation):
        update_rows(db, "members", F.col("member_id") == "C1", {"member_address": F.lit("y" * 31)})


def test_delete_missing_row_is_a_success_and_parents_are_protected(db):
    assert delete_rows(db, "issued_status", F.col("issued_id") == "IS104").loans.count() == 1
    assert delete_rows(db, "issued_status", F.col("issued_id") == "L1").loans.count() == 0
    with pytest.raises(ConstraintViolation):
        delete_rows(db, "members", F.col("member_id") == "C1")


def test_catalog_tables(spark, tmp_path, db):
    catalog.drop_table(spark, "books_tmp")
    catalog.create_table(spark, BOOKS, str(tmp_path / "books"), "books_tmp")
    assert catalog.scan_table(spark, "books_tmp").count() == 0
    catalog.drop_table(spark, "books_tmp")
    catalog.drop_table(spark, "books_tmp")  # missing: nothing happens
    catalog.create_table_as(db.books, "book_copy", str(tmp_path / "copy"))
    assert catalog.scan_table(spark, "book_copy").schema == db.books.schema
    with pytest.raises(Exception):
        catalog.create_table_as(db.books, "book_copy", str(tmp_path / "copy2"))
    catalog.drop_table(spark, "book_copy")

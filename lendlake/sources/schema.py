"""Declared schemas of the lending tables.

Every table is read with the schema declared here, never with inferred types.
Spark has no length-checked VARCHAR for files, so each string column keeps its
declared length in ``max_length``; the checks in ``lendlake.operators.checks``
enforce it (characters counted after trailing blanks are removed).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    # (child column, parent table, parent key) for links the schema declares.
    references: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


def _s(name: str, n: int) -> Column:
    return Column(name, T.StringType(), n)


BRANCH = TableSpec(
    "branch",
    (_s("branch_id", 10), _s("manager_id", 10), _s("branch_address", 30), _s("contact_no", 15)),
    key="branch_id",
)

EMPLOYEES = TableSpec(
    "employees",
    (
        _s("emp_id", 10),
        _s("emp_name", 30),
        _s("position", 30),
        Column("salary", MONEY),
        _s("branch_id", 10),
    ),
    key="emp_id",
    references=(("branch_id", "branch", "branch_id"),),
)

MEMBERS = TableSpec(
    "members",
    (
        _s("member_id", 10),
        _s("member_name", 30),
        _s("member_address", 30),
        Column("reg_date", T.DateType()),
    ),
    key="member_id",
)

BOOKS = TableSpec(
    "books",
    (
        _s("isbn", 50),
        _s("book_title", 80),
        _s("category", 30),
        Column("rental_price", MONEY),
        _s("status", 10),
        _s("author", 30),
        _s("publisher", 30),
    ),
    key="isbn",
)

ISSUED_STATUS = TableSpec(
    "issued_status",
    (
        _s("issued_id", 10),
        _s("issued_member_id", 30),
        _s("issued_book_name", 80),
        Column("issued_date", T.DateType()),
        _s("issued_book_isbn", 50),
        _s("issued_emp_id", 10),
    ),
    key="issued_id",
    references=(
        ("issued_member_id", "members", "member_id"),
        ("issued_emp_id", "employees", "emp_id"),
        ("issued_book_isbn", "books", "isbn"),
    ),
)

# return_status has no key; book_quality is the column the return procedure
# records, which the original table definition lacks.
RETURN_STATUS = TableSpec(
    "return_status",
    (
        _s("return_id", 10),
        _s("issued_id", 10),
        _s("return_book_name", 50),
        Column("return_date", T.DateType()),
        _s("return_book_isbn", 50),
        _s("book_quality", 10),
    ),
    key=None,
    references=(("return_book_isbn", "books", "isbn"),),
)

CIRCULATION_CALLS = TableSpec(
    "circulation_calls",
    (
        Column("seq", T.LongType()),
        Column("action", T.StringType()),
        Column("call_time", T.TimestampNTZType()),
        Column("received_at", T.TimestampNTZType()),
        Column("issued_id", T.StringType()),
        Column("return_id", T.StringType()),
        Column("member_id", T.StringType()),
        Column("isbn", T.StringType()),
        Column("emp_id", T.StringType()),
        Column("book_quality", T.StringType()),
    ),
    key="seq",
)

BOOK_CHANGES = TableSpec(
    "book_changes",
    (
        Column("change_id", T.LongType()),
        Column("op", T.StringType()),
        Column("changed_at", T.TimestampNTZType()),
        Column("isbn", T.StringType()),
        Column("book_title", T.StringType()),
        Column("category", T.StringType()),
        Column("rental_price", MONEY),
        Column("status", T.StringType()),
        Column("author", T.StringType()),
        Column("publisher", T.StringType()),
        Column("set_columns", T.ArrayType(T.StringType())),
    ),
)

MEMBER_CHANGES = TableSpec(
    "member_changes",
    (
        Column("change_id", T.LongType()),
        Column("op", T.StringType()),
        Column("changed_at", T.TimestampNTZType()),
        Column("member_id", T.StringType()),
        Column("member_name", T.StringType()),
        Column("member_address", T.StringType()),
        Column("reg_date", T.DateType()),
        Column("set_columns", T.ArrayType(T.StringType())),
    ),
)

LOAN_VOIDS = TableSpec(
    "loan_voids",
    (
        Column("issued_id", T.StringType()),
        Column("voided_at", T.TimestampNTZType()),
        Column("reason", T.StringType()),
    ),
)

HOLDS = TableSpec(
    "holds",
    (
        Column("hold_id", T.StringType()),
        Column("requested_at", T.TimestampNTZType()),
        Column("member_id", T.StringType()),
        Column("isbn", T.StringType()),
    ),
)

BASE_TABLES: tuple[TableSpec, ...] = (BRANCH, EMPLOYEES, MEMBERS, BOOKS, ISSUED_STATUS, RETURN_STATUS)
FEED_TABLES: tuple[TableSpec, ...] = (CIRCULATION_CALLS, BOOK_CHANGES, MEMBER_CHANGES, LOAN_VOIDS, HOLDS)
SPECS: dict[str, TableSpec] = {s.name: s for s in BASE_TABLES + FEED_TABLES}

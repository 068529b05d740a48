"""Keeping the lending tables tidy: members entered twice, loans closed long
ago, and loans whose ISBN was lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date_literal, normal_form
from lendlake.operators.matching import member_keys
from lendlake.operators.reports import AS_OF_SQL
from lendlake.sources.tables import Tables


# ---------------------------------------------------------------- members
def merged_members(db: Tables) -> DataFrame:
    """member_id, kept_id: members that are another id's person, with the smallest id of that person.

    Members are one person when their normalised name and address are equal,
    so a person is a group of equal keys and no pairs are formed.
    """
    keyed = member_keys(db)
    kept = keyed.groupBy("name_key", "address_key").agg(F.min("member_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    return (
        keyed.join(kept.where("n > 1"), ["name_key", "address_key"])
        .where(F.col("member_id") != F.col("kept_id"))
        .select("member_id", "kept_id")
    )


def without_merged(members: DataFrame, merged: DataFrame) -> DataFrame:
    return members.join(merged, "member_id", "left_anti").select(*members.columns)


def under_kept_ids(loans: DataFrame, merged: DataFrame) -> DataFrame:
    """The loans with every merged member replaced by the kept one."""
    moves = merged.select(F.col("member_id").alias("issued_member_id"), "kept_id")
    return loans.join(moves, "issued_member_id", "left").select(
        *[F.coalesce("kept_id", c).alias(c) if c == "issued_member_id" else F.col(c) for c in loans.columns]
    )


def loans_moved(loans: DataFrame, merged: DataFrame) -> DataFrame:
    """Loan rows that named each merged member, 0 included."""
    counts = loans.groupBy(F.col("issued_member_id").alias("member_id")).agg(F.count(F.lit(1)).alias("n"))
    return merged.join(counts, "member_id", "left").select(
        "member_id", "kept_id", F.coalesce("n", F.lit(0)).cast("long").alias("loans_moved")
    )


# ---------------------------------------------------------------- closed loans
def closed_loans(db: Tables, as_of: dt.date | str, keep_days: int = 730) -> DataFrame:
    """Loan ids whose returns are all dated before the days to keep.

    One undated or recent return keeps a loan, with all its rows, where it is.
    """
    back = (
        db.returns.where(F.col("issued_id").isNotNull())
        .groupBy("issued_id")
        .agg(
            F.count(F.lit(1)).alias("return_rows"),
            F.count("return_date").alias("dated"),
            F.max("return_date").alias("last_return_date"),
        )
        .where((F.col("dated") == F.col("return_rows")) & (F.col("last_return_date") < F.date_sub(as_date_literal(as_of), keep_days)))
    )
    rows = db.loans.groupBy("issued_id").agg(F.count(F.lit(1)).alias("loan_rows"))
    return rows.join(back, "issued_id").select("issued_id", "loan_rows", "return_rows", "last_return_date")


ARCHIVE_CLOSED_LOANS_SQL = f"""
SELECT issued_id, loan_rows, count(*) AS return_rows, max(return_date) AS last_return_date
FROM return_status JOIN (SELECT issued_id, count(*) AS loan_rows FROM issued_status GROUP BY ALL) USING (issued_id)
GROUP BY issued_id, loan_rows
HAVING bool_and(return_date IS NOT NULL AND return_date < {AS_OF_SQL} - 730)
"""


# ---------------------------------------------------------------- lost ISBNs
def loans_with_found_isbns(db: Tables) -> DataFrame:
    """Every loan row with ``candidates`` and ``new_isbn``.

    A loan whose ISBN is missing or in no catalog row has as candidates the
    books with the title keyed at the desk, up to case, blanks, punctuation
    and Unicode form; ``new_isbn`` is set if there is exactly one.  Other
    loans have NULL in both columns.
    """
    known = db.books.select(F.col("isbn").alias("issued_book_isbn"), F.lit(True).alias("known"))
    loans = db.loans.join(known, "issued_book_isbn", "left")
    lost = F.col("known").isNull()
    books = (
        db.books.select("isbn", normal_form(F.col("book_title")).alias("key"))
        .where(F.col("key") != "")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("found"), F.min("isbn").alias("only"))
    )
    # Titles repeat across loans: each is normalised and looked up once.
    titles = loans.where(lost & F.col("issued_book_name").isNotNull()).select("issued_book_name").distinct()
    answers = titles.withColumn("key", normal_form(F.col("issued_book_name"))).join(books, "key").drop("key")
    return loans.join(answers, "issued_book_name", "left").select(
        *db.loans.columns,
        F.when(lost, F.coalesce("found", F.lit(0)).cast("long")).alias("candidates"),
        F.when(lost & (F.col("found") == 1), F.col("only")).alias("new_isbn"),
    )

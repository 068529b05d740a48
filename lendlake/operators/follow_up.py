"""Following up on loans that stay out: notices, monthly charges and how long
loans of a category take to come back."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date_literal, money
from lendlake.operators.activity import agreed_loans, first_return_per_loan
from lendlake.operators.reports import AS_OF_SQL
from lendlake.sources.tables import Tables


def _one_row_per_loan(db: Tables) -> DataFrame:
    """Dated loan ids with their earliest date, smallest member and ISBN, and earliest return."""
    loans = (
        db.loans.groupBy("issued_id")
        .agg(
            F.min("issued_date").alias("issued"),
            F.min("issued_member_id").alias("member_id"),
            F.min("issued_book_isbn").alias("isbn"),
        )
        .where(F.col("issued").isNotNull())
    )
    return loans.join(first_return_per_loan(db), "issued_id", "left")


def overdue_notices(db: Tables, as_of: dt.date | str, after: dt.date | str | None = None, loan_days: int = 30) -> DataFrame:
    """One notice per member and day for the loans whose first overdue day it is.

    Covers the days after ``after`` (None: all) up to ``as_of``.  A loan is in
    the notice of one day only, so consecutive ranges never repeat a notice.
    """
    day = F.date_add("issued", loan_days + 1)
    due = _one_row_per_loan(db).withColumn("notice_date", day).where(
        (F.col("notice_date") <= as_date_literal(as_of)) & (F.col("ret").isNull() | (F.col("ret") >= F.col("notice_date")))
    )
    if after is not None:
        due = due.where(F.col("notice_date") > as_date_literal(after))
    return (
        due.join(db.books.select("isbn", "book_title"), "isbn")
        .groupBy("member_id", "notice_date")
        .agg(F.array_sort(F.collect_list(F.struct("issued_id", "book_title"))).alias("loans"))
        .join(db.members.select("member_id", "member_name"), "member_id")
        .select("member_id", "notice_date", "member_name", "loans")
    )


OVERDUE_NOTICES_SQL = f"""
WITH one AS (SELECT issued_id, min(issued_date) + 31 AS due, min(issued_member_id) AS member_id,
                    min(issued_book_isbn) AS isbn FROM issued_status GROUP BY ALL),
back AS (SELECT issued_id, min(return_date) AS ret FROM return_status GROUP BY ALL)
SELECT member_id, due AS notice_date, any_value(member_name),
       list({{'issued_id': issued_id, 'book_title': book_title}} ORDER BY issued_id) AS loans
FROM one LEFT JOIN back USING (issued_id) JOIN members USING (member_id) JOIN books USING (isbn)
WHERE due <= {AS_OF_SQL} AND (ret IS NULL OR ret >= due)
GROUP BY member_id, due
"""


def monthly_fine_statements(
    db: Tables, as_of: dt.date | str, loan_days: int = 30, daily_fine: Decimal = Decimal("0.50")
) -> DataFrame:
    """Late days and charges per member and calendar month, for open and returned loans."""
    late = (
        _one_row_per_loan(db)
        .select(
            "member_id",
            F.date_add("issued", loan_days + 1).alias("first"),
            F.least("ret", as_date_literal(as_of)).alias("last"),  # least() skips NULLs
        )
        .where(F.col("first") <= F.col("last"))
    )
    by_month = late.withColumn(
        "month", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")))
    )
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    return (
        by_month.groupBy("member_id", "month")
        .agg(F.count(F.lit(1)).alias("late_loans"), F.sum(days).alias("late_days"))
        .join(db.members.select("member_id"), "member_id", "left_semi")
        .withColumn("charge", (F.col("late_days").cast("decimal(18,0)") * money(daily_fine)).cast("decimal(20,2)"))
    )


MONTHLY_FINE_STATEMENTS_SQL = f"""
WITH back AS (SELECT issued_id, min(return_date) AS ret FROM return_status GROUP BY ALL),
spans AS (SELECT issued_id, min(issued_member_id) AS member_id, min(issued_date) + 31 AS first,
                 least(min(ret), {AS_OF_SQL}) AS last
          FROM issued_status LEFT JOIN back USING (issued_id) GROUP BY issued_id),
days AS (SELECT member_id, issued_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
         FROM spans SEMI JOIN members USING (member_id) WHERE first <= last)
SELECT member_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT issued_id) AS late_loans,
       count(*) AS late_days, CAST(count(*) * 0.50 AS DECIMAL(20, 2)) AS charge
FROM days GROUP BY 1, 2
"""


def return_time_curve(db: Tables, as_of: dt.date | str) -> DataFrame:
    """Share of loans still out after each number of days, per category.

    Kaplan-Meier estimate: an open loan counts as at risk up to its present
    age and says nothing about later days, so recent loans do not bias it.
    """
    ages = (
        agreed_loans(db)
        .join(first_return_per_loan(db), "issued_id", "left")
        .select(
            "isbn",
            F.datediff(F.coalesce("ret", as_date_literal(as_of)), "issued").alias("day"),
            F.col("ret").isNotNull().alias("back"),
        )
        .where(F.col("day") >= 0)
        .groupBy("isbn", "day")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("back").alias("returned"))
    )
    per_day = (
        ages.join(db.books.select("isbn", "category"), "isbn")
        .groupBy("category", "day")
        .agg(F.sum("loans").alias("loans"), F.sum("returned").alias("returned"))
    )
    # One row per category and day count is left, so these windows stay small.
    w = Window.partitionBy("category")
    later = w.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = w.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("at_risk", F.sum("loans").over(later))
        .where(F.col("returned") > 0)
        .withColumn("still_out", F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier))
        .select("category", "day", "at_risk", "returned", "still_out")
    )


RETURN_TIME_CURVE_SQL = f"""
WITH ids AS (SELECT issued_id, min(issued_book_isbn) AS isbn, min(issued_date) AS issued FROM issued_status GROUP BY ALL
             HAVING count(issued_book_isbn) = count(*) AND count(DISTINCT issued_book_isbn) = 1
                AND count(issued_date) = count(*) AND count(DISTINCT issued_date) = 1),
back AS (SELECT issued_id, min(return_date) AS ret FROM return_status GROUP BY ALL),
ages AS (SELECT category, coalesce(ret, {AS_OF_SQL}) - issued AS day, ret IS NOT NULL AS back
         FROM ids LEFT JOIN back USING (issued_id) JOIN books USING (isbn)),
steps AS (SELECT e.category, e.day, count(*) AS at_risk, count(*) FILTER (WHERE a.day = e.day AND a.back) AS returned
          FROM (SELECT DISTINCT category, day FROM ages WHERE back AND day >= 0) e
          JOIN ages a ON a.category IS NOT DISTINCT FROM e.category AND a.day >= e.day GROUP BY ALL)
SELECT category, CAST(day AS INTEGER), at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY day) AS still_out
FROM steps
"""

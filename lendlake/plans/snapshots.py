"""Saving report snapshots as tables that are never overwritten."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import reports
from lendlake.sources import sinks
from lendlake.sources.tables import Tables

SNAPSHOT_NAMES = ("book_cnts", "performance_report", "active_members", "fines")


def report_snapshots(db: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    """The four standing reports under the names they are saved as."""
    return {
        "book_cnts": reports.book_issue_counts(db),
        "performance_report": reports.branch_performance(db),
        "active_members": reports.active_members(db, as_of, 18),
        "fines": reports.member_fines(db, as_of),
    }


def other_reports(db: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    """The standing reports that are not among the snapshots."""
    return {
        "loans_by_employee": reports.loans_by_employee(db),
        "frequent_issuers": reports.frequent_issuers(db),
        "available_books": reports.available_books(db),
        "category_income": reports.category_income(db),
        "new_active_members": reports.new_active_members(db, as_of),
        "employee_managers": reports.employee_managers(db),
        "premium_book_popularity": reports.premium_book_popularity(db),
        "unreturned_titles": reports.unreturned_titles(db),
        "overdue_loans": reports.overdue_loans(db, as_of),
        "top_employees": reports.top_employees(db),
    }


def save_report_snapshots(spark: SparkSession, db: Tables, catalog_dir: str, as_of: dt.date) -> DataFrame:
    """Write the four snapshots under ``catalog_dir``; fail before writing
    anything if any of them already exists there."""
    taken = [n for n in SNAPSHOT_NAMES if sinks.exists(spark, f"{catalog_dir}/{n}")]
    if taken:
        raise FileExistsError(f"snapshot tables already exist: {', '.join(taken)}")
    for name, df in report_snapshots(db, as_of).items():
        sinks.commit_table(df, f"{catalog_dir}/{name}")
    counts = [
        sinks.read_current(spark, f"{catalog_dir}/{n}").select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for n in SNAPSHOT_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_snapshot(spark: SparkSession, catalog_dir: str, name: str) -> DataFrame:
    return sinks.read_current(spark, f"{catalog_dir}/{name}")


SAVE_REPORT_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("book_cnts", reports.BOOK_ISSUE_COUNTS_SQL),
        ("performance_report", reports.BRANCH_PERFORMANCE_SQL),
        ("active_members", reports.ACTIVE_MEMBERS_SQL),
        ("fines", reports.MEMBER_FINES_SQL),
    )
)

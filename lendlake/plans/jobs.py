"""Runnable jobs: each takes a Spark session and the folder holding the
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Dated reports default to the *reporting day*: the day after the latest desk
call recorded in ``circulation_calls``.  A nightly run therefore reports as of
the close of the last business day it has data for, and rerunning it later
gives the same answer; pass ``as_of`` to report for another day.

Jobs that write tables put them in a fresh run folder under the shared folder
named by ``spark.checkpoint.dir`` unless given ``out_dir``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.lineage import cut_lineage
from lendlake.operators import (
    activity,
    calls,
    changes,
    checks,
    circulation,
    graph,
    integrity,
    learning,
    matching,
    reports,
    sampling,
    sketches,
)
from lendlake.session import new_run_dir, shared_dir
from lendlake.plans import nightly, snapshots
from lendlake.plans.circulation_runs import circulation_output, circulation_state, run_circulation
from lendlake.sources import exports, sinks
from lendlake.sources.schema import BASE_TABLES
from lendlake.sources.tables import Tables, load_tables


def reporting_date(db: Tables) -> dt.date:
    """The day after the latest desk call (one small aggregate over one column)."""
    last = db.calls.select(F.max(F.to_date("call_time")).alias("d")).first()["d"]
    if last is None:
        return dt.date.today()
    return last + dt.timedelta(days=1)


def report_day(db: Tables, as_of: dt.date | str | None) -> dt.date:
    """``as_of`` as a date, or the reporting day if it is None."""
    if as_of is None:
        return reporting_date(db)
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


# ---------------------------------------------------------------- reports
def loans_by_employee(spark: SparkSession, data_dir: str, emp_id: str = "E0000001") -> DataFrame:
    """Loans handled by one desk; by default the first self-checkout kiosk."""
    return reports.loans_by_employee(load_tables(spark, data_dir), emp_id)


def frequent_issuers(spark: SparkSession, data_dir: str, more_than: int = 1) -> DataFrame:
    return reports.frequent_issuers(load_tables(spark, data_dir), more_than)


def book_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.book_issue_counts(load_tables(spark, data_dir))


def available_books(spark: SparkSession, data_dir: str, category: str = "Classic") -> DataFrame:
    return reports.available_books(load_tables(spark, data_dir), category)


def category_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_income(load_tables(spark, data_dir))


def new_active_members(spark: SparkSession, data_dir: str, as_of=None, days: int = 1250) -> DataFrame:
    db = load_tables(spark, data_dir)
    return reports.new_active_members(db, report_day(db, as_of), days)


def employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_managers(load_tables(spark, data_dir))


def premium_book_popularity(spark: SparkSession, data_dir: str, above: Decimal = Decimal("6.00")) -> DataFrame:
    return reports.premium_book_popularity(load_tables(spark, data_dir), above)


def unreturned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unreturned_titles(load_tables(spark, data_dir))


def overdue_loans(spark: SparkSession, data_dir: str, as_of=None, loan_days: int = 30) -> DataFrame:
    db = load_tables(spark, data_dir)
    return reports.overdue_loans(db, report_day(db, as_of), loan_days)


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_performance(load_tables(spark, data_dir))


def active_members(spark: SparkSession, data_dir: str, as_of=None, months: int = 18) -> DataFrame:
    db = load_tables(spark, data_dir)
    return reports.active_members(db, report_day(db, as_of), months)


def top_employees(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_employees(load_tables(spark, data_dir), k)


def member_fines(
    spark: SparkSession, data_dir: str, as_of=None, loan_days: int = 30, daily_fine: Decimal = Decimal("0.50")
) -> DataFrame:
    db = load_tables(spark, data_dir)
    return reports.member_fines(db, report_day(db, as_of), loan_days, daily_fine)


# ---------------------------------------------------------------- activity
def author_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.author_popularity(load_tables(spark, data_dir))


def branch_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.branch_category_pivot(load_tables(spark, data_dir))


def category_branch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.category_branch_rollup(load_tables(spark, data_dir))


def daily_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_circulation(load_tables(spark, data_dir))


def employee_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.employee_monthly_workload(load_tables(spark, data_dir))


def lapsed_members(spark: SparkSession, data_dir: str, as_of=None, days: int = 365) -> DataFrame:
    db = load_tables(spark, data_dir)
    return activity.lapsed_members(db, report_day(db, as_of), days)


def loan_duration_by_category(spark: SparkSession, data_dir: str, loan_days: int = 30) -> DataFrame:
    return activity.loan_duration_by_category(load_tables(spark, data_dir), loan_days)


def member_borrowing_sessions(spark: SparkSession, data_dir: str, gap_days: int = 7) -> DataFrame:
    return activity.member_borrowing_sessions(load_tables(spark, data_dir), gap_days)


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.member_cohort_retention(load_tables(spark, data_dir))


def member_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.member_loan_history(load_tables(spark, data_dir))


def monthly_branch_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_branch_loans(load_tables(spark, data_dir))


def overdue_aging_by_branch(
    spark: SparkSession, data_dir: str, as_of=None, loan_days: int = 30, daily_fine: Decimal = Decimal("0.50")
) -> DataFrame:
    db = load_tables(spark, data_dir)
    return activity.overdue_aging_by_branch(db, report_day(db, as_of), loan_days, daily_fine)


def staff_cost_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.staff_cost_per_loan(load_tables(spark, data_dir))


def top_books_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return activity.top_books_per_category(load_tables(spark, data_dir), k)


# ---------------------------------------------------------------- integrity
def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphan_returns(load_tables(spark, data_dir))


def repeated_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.repeated_returns(load_tables(spark, data_dir))


def unreturned_three_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.unreturned_three_ways(load_tables(spark, data_dir))


def loan_return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.loan_return_reconciliation(load_tables(spark, data_dir))


def loan_title_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.loan_title_mismatch(load_tables(spark, data_dir))


def book_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.book_status_drift(load_tables(spark, data_dir))


def never_issued_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.never_issued_books(load_tables(spark, data_dir))


def members_without_loans(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    db = load_tables(spark, data_dir)
    return integrity.members_without_loans(db, report_day(db, as_of))


def damaged_returns_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.damaged_returns_by_book(load_tables(spark, data_dir))


def loans_issued_while_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.loans_issued_while_out(load_tables(spark, data_dir))


# ---------------------------------------------------------------- checks
def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_keys(load_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(load_tables(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_column_types(load_tables(spark, data_dir))


def quarantine_invalid_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined loans as tables; return the quarantined rows."""
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "quarantine_invalid_loans")
    classified = cut_lineage(checks.classify_loans(db))
    sinks.commit_table(classified.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/issued_status")
    sinks.commit_table(classified.where(F.size("reasons") > 0), f"{out_dir}/issued_status_quarantine")
    return sinks.read_current(spark, f"{out_dir}/issued_status_quarantine")


def dedupe_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per loan id; ids with conflicting versions go to a conflicts table."""
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "dedupe_loans")
    # Written once, as both outputs are made from it.
    single, conflicts = checks.dedupe_loans(cut_lineage(checks.loan_versions(db)))
    sinks.commit_table(conflicts, f"{out_dir}/loan_conflicts")
    sinks.commit_table(single, f"{out_dir}/issued_status")
    return sinks.read_current(spark, f"{out_dir}/issued_status")


def load_lending_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, de-duplicate and validate the six base tables; write clean tables
    and a quarantine; return per-table counts.

    Each table is committed as a unit (clean rows, quarantined rows, counts).
    A rerun with the same ``out_dir`` skips committed tables and redoes the
    rest, so a stop part-way never leaves half a table visible.
    """
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "load_lending_tables")
    shared_dir(spark)
    for spec in BASE_TABLES:
        done = f"{out_dir}/counts/{spec.name}"
        if sinks.is_committed(spark, done):
            continue
        flagged = cut_lineage(checks.flag_table(db.table(spec.name), spec))
        sinks.commit_table(flagged.where(F.size("reasons") == 0).select(*spec.names), f"{out_dir}/clean/{spec.name}")
        bad = flagged.where(F.size("reasons") > 0).select(
            F.lit(spec.name).alias("table_name"),
            F.to_json(F.struct(*spec.names)).alias("row"),
            "copies",
            "reasons",
        )
        sinks.commit_table(bad, f"{out_dir}/quarantine/{spec.name}")
        sinks.commit_table(checks.load_counts(flagged, spec.name), done)
    frames = [sinks.read_current(spark, f"{out_dir}/counts/{s.name}") for s in BASE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- changes
def _merge_job(spark, data_dir, out_dir, job, table, rules, merge_fn) -> DataFrame:
    """Merge a change feed into a table, restartably.

    The last change_id folded into the table is committed with the table, in
    one write.  A rerun with the same ``out_dir`` starts from that table and
    applies only the changes after it, wherever the earlier run stopped.
    """
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, job)
    feed = db.table(rules.feed)
    last = sinks.current_note(spark, f"{out_dir}/{table}")
    if last is not None:
        db = db.with_tables(**{table: sinks.read_current(spark, f"{out_dir}/{table}", schema=rules.spec.schema)})
        feed = feed.where(F.col("change_id") > F.lit(int(last)))
    db = db.with_tables(**{rules.feed: feed})
    merged, rejected = merge_fn(db)
    top = feed.agg(F.max("change_id")).first()[0]
    sinks.commit_table(rejected, f"{out_dir}/rejections/after-{last or 'start'}")
    sinks.commit_table(merged, f"{out_dir}/{table}", note=last if top is None else str(top))
    return sinks.read_current(spark, f"{out_dir}/{table}", schema=rules.spec.schema)


def merge_book_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _merge_job(spark, data_dir, out_dir, "merge_book_changes", "books", changes.BOOK_RULES,
                      changes.merge_book_changes)


def merge_member_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _merge_job(spark, data_dir, out_dir, "merge_member_changes", "members", changes.MEMBER_RULES,
                      changes.merge_member_changes)


def insert_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the feed's inserts; write the new catalog and the rejected inserts."""
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "insert_books")
    books, rejected = changes.insert_books(db)
    sinks.commit_table(rejected, f"{out_dir}/rejected_inserts")
    sinks.commit_table(books, f"{out_dir}/books")
    return sinks.read_current(spark, f"{out_dir}/books")


def update_member_addresses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the feed's updates; write the new members table and rejected updates."""
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "update_member_addresses")
    members, rejected = changes.update_member_addresses(db)
    sinks.commit_table(rejected, f"{out_dir}/rejected_updates")
    sinks.commit_table(members, f"{out_dir}/members")
    return sinks.read_current(spark, f"{out_dir}/members")


def delete_voided_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete voided loans; write the new loans table and the unmatched void ids."""
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "delete_voided_loans")
    remaining, unmatched = changes.delete_voided_loans(db)
    sinks.commit_table(unmatched, f"{out_dir}/unmatched_voids")
    sinks.commit_table(remaining, f"{out_dir}/issued_status")
    return sinks.read_current(spark, f"{out_dir}/issued_status")


def change_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_rejections(load_tables(spark, data_dir))


def member_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the members' type-2 history and write it as a table."""
    db = load_tables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "member_history")
    sinks.commit_table(changes.member_history(db), f"{out_dir}/member_history")
    return sinks.read_current(spark, f"{out_dir}/member_history")


def book_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.book_price_history(load_tables(spark, data_dir))


def revenue_at_issue_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.revenue_at_issue_price(load_tables(spark, data_dir))


# ---------------------------------------------------------------- circulation
def apply_circulation(spark: SparkSession, data_dir: str, out_dir: str | None = None, chunks: int = 1) -> DataFrame:
    """Apply all issue and return calls; one outcome row per call."""
    out_dir = run_circulation(spark, data_dir, out_dir or new_run_dir(spark, "apply_circulation"), chunks=chunks)
    return circulation_output(spark, out_dir, "outcomes").select("seq", "action", "outcome", "isbn")


def issue_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the issue calls only; one outcome row per issue call."""
    out_dir = run_circulation(spark, data_dir, out_dir or new_run_dir(spark, "issue_books"), actions=("issue",))
    return circulation_output(spark, out_dir, "outcomes").select("seq", "outcome", "isbn")


def return_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the return calls only; one outcome row per return call."""
    out_dir = run_circulation(spark, data_dir, out_dir or new_run_dir(spark, "return_books"), actions=("return",))
    return circulation_output(spark, out_dir, "outcomes").select("seq", "outcome", "isbn", "book_name")


def circulation_books_after(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every catalog book with its status after all calls."""
    out_dir = run_circulation(spark, data_dir, out_dir or new_run_dir(spark, "circulation_books_after"))
    return circulation_state(spark, data_dir, out_dir).books.select("isbn", "status")


def circulation_appended_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loan and return rows all calls append."""
    out_dir = run_circulation(spark, data_dir, out_dir or new_run_dir(spark, "circulation_appended_rows"))
    loans = circulation_output(spark, out_dir, "loans_appended")
    rets = circulation_output(spark, out_dir, "returns_appended")
    return circulation.appended_rows(circulation.CirculationResult(None, loans, rets, None, 0))


# ---------------------------------------------------------------- sketches, graph, matching
def approx_borrowers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_borrowers_per_book(load_tables(spark, data_dir))


def approx_loan_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_loan_duration_quantiles(load_tables(spark, data_dir))


def approx_top_books(spark: SparkSession, data_dir: str, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    return sketches.approx_top_books(load_tables(spark, data_dir), share, error)


def reader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return graph.reader_groups(load_tables(spark, data_dir))


def book_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return graph.book_rank(load_tables(spark, data_dir))


def co_borrowed_pairs(spark: SparkSession, data_dir: str, min_members: int = 20, max_books: int = 1000) -> DataFrame:
    return graph.co_borrowed_pairs(load_tables(spark, data_dir), min_members, max_books)


def duplicate_member_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.duplicate_member_candidates(load_tables(spark, data_dir))


def title_edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.title_edition_groups(load_tables(spark, data_dir))


def stratified_loan_sample(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    return sampling.stratified_loan_sample(load_tables(spark, data_dir), k, seed)


def late_calls(spark: SparkSession, data_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    return calls.late_calls(load_tables(spark, data_dir), max_delay_seconds)


# ---------------------------------------------------------------- tables written
def write_partitioned_loans(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the loans partitioned by issue month; one row per partition written."""
    db = load_tables(spark, data_dir)
    table_path = table_path or new_run_dir(spark, "write_partitioned_loans") + "/issued_status"
    exports.write_partitioned_loans(db.loans, table_path)
    back = exports.read_partitioned_loans(spark, table_path)
    return back.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("issued_id").alias("distinct_ids")
    )


def save_report_snapshots(spark: SparkSession, data_dir: str, catalog_dir: str | None = None, as_of=None) -> DataFrame:
    """Save book_cnts, performance_report, active_members and fines as tables."""
    db = load_tables(spark, data_dir)
    catalog_dir = catalog_dir or new_run_dir(spark, "save_report_snapshots")
    return snapshots.save_report_snapshots(spark, db, catalog_dir, report_day(db, as_of))


# ---------------------------------------------------------------- learning
def late_return_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open loans with the probability that they come back late."""
    db = load_tables(spark, data_dir)
    scored, _metrics = learning.late_return_risk(db, report_day(db, as_of))
    return scored


def member_churn_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active members with the probability that they stop borrowing."""
    db = load_tables(spark, data_dir)
    scored, _auc = learning.member_churn_risk(db, report_day(db, as_of))
    return scored


def loan_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Weekly loan forecasts per branch and category."""
    pred, _metrics = learning.loan_demand_forecast(load_tables(spark, data_dir), horizon)
    return pred


def book_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to k unborrowed books per member."""
    return learning.book_recommendations(load_tables(spark, data_dir), k)


def nightly_lending_run(spark: SparkSession, data_dir: str, run_dir: str | None = None, as_of=None) -> DataFrame:
    """Validate, apply changes, voids and calls, and rebuild the reports."""
    db = load_tables(spark, data_dir)
    run_dir = run_dir or new_run_dir(spark, "nightly_lending_run")
    return nightly.nightly_lending_run(spark, data_dir, run_dir, report_day(db, as_of))


def fines_by_branch_month(
    spark: SparkSession, data_dir: str, as_of=None, loan_days: int = 30, daily_fine: Decimal = Decimal("0.50")
) -> DataFrame:
    db = load_tables(spark, data_dir)
    return activity.fines_by_branch_month(db, report_day(db, as_of), loan_days, daily_fine)


def book_turnover(spark: SparkSession, data_dir: str, as_of=None, days: int = 365) -> DataFrame:
    db = load_tables(spark, data_dir)
    return activity.book_turnover(db, report_day(db, as_of), days)

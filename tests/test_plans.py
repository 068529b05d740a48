"""Report plans stay JVM-side, join on keys and push filters into the scan."""

import re

import pytest

from lendlake.plans import jobs

LAZY = [
    "branch_performance", "loans_by_employee", "frequent_issuers", "book_issue_counts", "available_books",
    "category_income", "new_active_members", "employee_managers", "premium_book_popularity", "unreturned_titles",
    "overdue_loans", "active_members", "top_employees", "member_fines", "author_popularity", "branch_category_pivot",
    "category_branch_rollup", "daily_circulation", "employee_monthly_workload", "lapsed_members",
    "loan_duration_by_category", "member_borrowing_sessions", "member_cohort_retention", "member_loan_history",
    "monthly_branch_loans", "overdue_aging_by_branch", "staff_cost_per_loan", "top_books_per_category",
    "orphan_returns", "repeated_returns", "unreturned_three_ways", "loan_return_reconciliation",
    "loan_title_mismatch", "book_status_drift", "never_issued_books", "members_without_loans",
    "damaged_returns_by_book", "loans_issued_while_out", "check_primary_keys", "check_foreign_keys",
    "check_column_types", "change_rejections", "book_price_history", "revenue_at_issue_price",
    "approx_borrowers_per_book", "approx_loan_duration_quantiles", "approx_top_books", "co_borrowed_pairs",
    "title_edition_groups", "duplicate_member_candidates", "stratified_loan_sample", "late_calls",
    "fines_by_branch_month", "book_turnover",
]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_or_row_udf(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in BANNED:
        assert op not in plan, f"{name} plans {op}"


def test_dated_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.overdue_loans(spark, sf0001))
    assert "PushedFilters: [IsNotNull(issued_date), LessThan(issued_date," in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.loans_by_employee(spark, sf0001))
    assert "ReadSchema: struct<issued_id:string,issued_book_name:string,issued_emp_id:string>" in plan


@pytest.mark.parametrize("name", ["book_issue_counts", "category_income", "overdue_loans", "branch_performance", "member_fines", "change_rejections"])
def test_catalog_and_members_are_never_sent_whole(spark, sf0001, name):
    """Spark would send every task a table whose files are small; these joins sort both sides instead."""
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    keys = "isbn|issued_book_isbn|member_id|issued_member_id"
    assert re.search(rf"SortMergeJoin \[({keys})#", plan)
    if name != "change_rejections":  # there, the few deleted keys may be sent
        assert not re.search(rf"BroadcastHashJoin \[({keys})#", plan)

"""Change feeds applied in bulk equal applying them one at a time."""

import os

import pytest

from lendlake.operators import changes
from lendlake.sources.tables import load_tables

from .conftest import data_root
from .sequential import merge_feed, price_intervals, scd2

FOLDERS = ["sf0.01", "odd"]


def _model(db, rules, feed, target, ops=("insert", "update", "delete")):
    cols = list(rules.columns)
    rows = {r[rules.key]: {c: r[c] for c in cols} for r in target.collect()}
    seen, chs = set(), []
    for r in feed.collect():
        d = r.asDict()
        if d["change_id"] in seen or d["op"] not in ops:
            continue
        seen.add(d["change_id"])
        chs.append(d)
    refs = {r[0] for r in db.loans.select(rules.ref_column).collect() if r[0] is not None}
    return rows, merge_feed(rows, rules.key, cols, chs, refs, rules.lengths)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_book_changes(spark, folder):
    db = load_tables(spark, os.path.join(data_root(), folder))
    merged, rejected = changes.merge_book_changes(db)
    _, (table, rej, _) = _model(db, changes.BOOK_RULES, db.book_changes, db.books)
    got = {r.isbn: {c: r[c] for c in changes.BOOK_RULES.columns} for r in merged.collect()}
    assert merged.count() == len(got)
    assert got == table
    assert {r.change_id: r.reason for r in rejected.collect()} == rej


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_member_changes_and_history(spark, folder):
    db = load_tables(spark, os.path.join(data_root(), folder))
    merged, rejected = changes.merge_member_changes(db)
    rows, (table, rej, events) = _model(db, changes.MEMBER_RULES, db.member_changes, db.members)
    got = {r.member_id: {c: r[c] for c in changes.MEMBER_RULES.columns} for r in merged.collect()}
    assert got == table
    assert {r.change_id: r.reason for r in rejected.collect()} == rej
    hist = changes.member_history(db).collect()
    exp = sorted(
        ((k, v["member_name"], v["member_address"], v["reg_date"], f, t) for k, v, f, t in scd2(rows, events)),
        key=str,
    )
    assert sorted(
        ((r.member_id, r.member_name, r.member_address, r.reg_date, r.valid_from, r.valid_to) for r in hist), key=str
    ) == exp
    assert all(r.is_current == (r.valid_to is None) for r in hist)


@pytest.mark.parametrize("folder", FOLDERS)
def test_book_price_history(spark, folder):
    db = load_tables(spark, os.path.join(data_root(), folder))
    rows, (_, _, events) = _model(db, changes.BOOK_RULES, db.book_changes, db.books)
    exp = sorted(price_intervals(rows, events), key=str)
    got = sorted(((r.isbn, r.rental_price, r.valid_from, r.valid_to) for r in changes.book_price_history(db).collect()), key=str)
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_insert_only_and_update_only_feeds(spark, folder):
    db = load_tables(spark, os.path.join(data_root(), folder))
    books, _ = changes.insert_books(db)
    _, (table, _, _) = _model(db, changes.BOOK_RULES, db.book_changes, db.books, ops=("insert",))
    assert {r.isbn: {c: r[c] for c in changes.BOOK_RULES.columns} for r in books.collect()} == table
    members, _ = changes.update_member_addresses(db)
    _, (table, _, _) = _model(db, changes.MEMBER_RULES, db.member_changes, db.members, ops=("update",))
    assert {r.member_id: {c: r[c] for c in changes.MEMBER_RULES.columns} for r in members.collect()} == table


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_at_issue_price(spark, folder):
    import datetime as dt
    from collections import defaultdict
    from decimal import Decimal

    db = load_tables(spark, os.path.join(data_root(), folder))
    rows, (_, _, events) = _model(db, changes.BOOK_RULES, db.book_changes, db.books)
    intervals = defaultdict(list)
    for isbn, price, start, end in price_intervals(rows, events):
        intervals[isbn].append((price, start, end))
    current = {r.isbn: r.rental_price for r in db.books.collect()}
    exp = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0])
    for r in db.loans.collect():
        if r.issued_date is None:
            continue
        at = dt.datetime.combine(r.issued_date, dt.time())
        price = None
        for p, start, end in intervals.get(r.issued_book_isbn, []):
            if (start is None or start <= at) and (end is None or end > at):
                price = p
        m = exp[r.issued_date.replace(day=1)]
        m[0] += 1
        m[1] += current.get(r.issued_book_isbn) or 0
        m[2] += price or 0
        m[3] += price is None
    got = {r.month: [r.loans, r.revenue_current, r.revenue_at_issue, r.unpriced]
           for r in changes.revenue_at_issue_price(db).collect()}
    assert got == {k: v for k, v in exp.items()}


@pytest.mark.parametrize("rules_name", ["BOOK_RULES", "MEMBER_RULES"])
def test_merging_in_two_halves_equals_one_merge(spark, sf001, rules_name):
    from pyspark.sql import functions as F

    rules = getattr(changes, rules_name)
    db = load_tables(spark, sf001)
    target_name = rules.spec.name
    feed = db.table(rules.feed)
    cut = feed.approxQuantile("change_id", [0.5], 0.0)[0]
    first = db.with_tables(**{rules.feed: feed.where(F.col("change_id") <= cut)})
    merged1 = changes.merged_table(first.table(target_name), changes.resolve_feed(first, first.table(target_name),
                                   first.table(rules.feed), rules), rules)
    second = db.with_tables(**{target_name: merged1, rules.feed: feed.where(F.col("change_id") > cut)})
    merged2 = changes.merged_table(merged1, changes.resolve_feed(second, merged1, second.table(rules.feed), rules), rules)
    whole = changes.merged_table(db.table(target_name), changes.resolve_feed(db, db.table(target_name), feed, rules), rules)
    assert merged2.exceptAll(whole).count() == 0 and whole.exceptAll(merged2).count() == 0


def test_merge_job_rerun_applies_nothing_twice(spark, sf0001, tmp_path):
    from lendlake.plans import jobs

    out = str(tmp_path / "merge")
    first = jobs.merge_book_changes(spark, sf0001, out)
    again = jobs.merge_book_changes(spark, sf0001, out)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0

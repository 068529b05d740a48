"""Graph, matching, sampling and approximate jobs against brute-force versions."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.functions.columns import normalize_text
from lendlake.operators import matching, sampling, sketches
from lendlake.operators.activity import loan_durations
from lendlake.sources.tables import load_tables

from .conftest import data_root


@pytest.fixture(scope="module")
def db(spark, sf001):
    return load_tables(spark, sf001)


def test_normal_form_rules():
    assert normalize_text("  Anna-Lena  O'Brien ") == normalize_text("anna lena o brien")
    assert normalize_text("12 Main St., Apt 4") == normalize_text("12 MAIN ST APT 4")
    assert normalize_text("Zoë") != normalize_text("Zoe")
    assert normalize_text("ﬁne") == "fine"  # NFKC ligature
    assert normalize_text("STRASSE") == normalize_text("straße")  # full case folding
    assert normalize_text("..,") == ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_member_candidates_match_python(spark, folder):
    db = load_tables(spark, os.path.join(data_root(), folder))
    groups = defaultdict(list)
    for r in db.members.collect():
        if r.member_name is None or r.member_address is None:
            continue
        k = (normalize_text(r.member_name), normalize_text(r.member_address))
        if k[0] and k[1]:
            groups[k].append(r.member_id)
    exp = Counter()
    for (nk, ak), ids in groups.items():
        for a in ids:
            for b in ids:
                if a < b:
                    exp[(a, b, nk, ak)] += 1
    got = Counter(tuple(r) for r in matching.duplicate_member_candidates(db).collect())
    assert got == exp


def test_title_edition_groups_match_python(db):
    groups = defaultdict(list)
    for r in db.books.collect():
        if r.book_title is None:
            continue
        k = normalize_text(r.book_title)
        if k:
            groups[k].append((r.isbn, r.author))
    exp = {
        k: (len(v), sorted(i for i, _ in v), len({a for _, a in v if a is not None}))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = {r.title_key: (r.editions, list(r.isbns), r.authors) for r in matching.title_edition_groups(db).collect()}
    assert got == exp


def test_stratified_sample_laws(db):
    k = 7
    sample = sampling.stratified_loan_sample(db, k=k, seed=3).collect()
    emps = {r.emp_id: r.branch_id for r in db.employees.collect()}
    loans = Counter()
    for r in db.loans.collect():
        loans[(emps.get(r.issued_emp_id),) + tuple(r)] += 1
    sizes = Counter()
    for key, n in loans.items():
        sizes[key[0]] += n
    got = Counter(tuple(r) for r in sample)
    assert all(got[row] <= loans[row] for row in got)
    per = Counter(r.branch_id for r in sample)
    assert per == {b: min(k, n) for b, n in sizes.items()}
    again = Counter(tuple(r) for r in sampling.stratified_loan_sample(db, k=k, seed=3).collect())
    assert again == got


def test_approx_borrowers_within_bounds(db):
    exact = Counter()
    pairs = {(r.issued_book_isbn, r.issued_member_id) for r in db.loans.collect()
             if r.issued_book_isbn is not None and r.issued_member_id is not None}
    for isbn, _ in pairs:
        exact[isbn] += 1
    got = {r.isbn: r.borrowers_est for r in sketches.approx_borrowers_per_book(db).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[i] - exact[i]) / exact[i] for i in exact]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


def test_approx_quantiles_within_rank_error(db):
    durs = defaultdict(list)
    for r in loan_durations(db).collect():
        durs[r.category].append(r.duration)
    got = {r.category: r for r in sketches.approx_loan_duration_quantiles(db).collect()}
    assert set(got) == set(durs)
    for cat, vals in durs.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row.returned_loans == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n <= 100:
                assert v == vals[math.ceil(q * n) - 1]
            else:
                lo = vals.index(v) + 1
                hi = n - vals[::-1].index(v)
                assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_books_thresholds(db):
    counts = Counter(r.issued_book_isbn for r in db.loans.collect() if r.issued_book_isbn is not None)
    n = sum(counts.values())
    got = {r.isbn: r.loans_est for r in sketches.approx_top_books(db, 0.001, 0.0001).collect()}
    assert {i for i, c in counts.items() if c > 0.001 * n} <= set(got)
    assert all(counts[i] >= 0.0009 * n and abs(got[i] - counts[i]) <= 0.0001 * n for i in got)

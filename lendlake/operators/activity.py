"""Activity analyses over loans: per author, branch, month, category, member
and employee.

As in ``reports``, loan rows are first reduced on the keys the later joins
use, so hot members, desks and bestsellers are combined map-side.  Windows
are partitioned by a key (branch and month, member, category) and never over
the whole table, except over a calendar of days, which is a few thousand rows
whatever the data size.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.columns import as_date_literal, money, month_start
from lendlake.operators.reports import AS_OF_SQL, INCOME
from lendlake.sources.tables import Tables


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank",
                    buckets: int = 64) -> DataFrame:
    """Exact top-k rows per group without sorting a whole group in one task.

    Rows are first ranked within (group, hash bucket) and cut to k, so a
    huge group is spread over ``buckets`` tasks; the survivors (at most
    k * buckets per group) are ranked again per group.  The order must be a
    total order (end it with a unique column) for the result to be exact.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def _matched_branch_loans(db: Tables) -> DataFrame:
    """Loan counts per (isbn, emp) matched exactly to a book, an employee and
    the employee's branch, with the book's category and price."""
    per_key = (
        db.loans.groupBy("issued_book_isbn", "issued_emp_id").agg(F.count(F.lit(1)).alias("loans"))
    )
    books = db.books.select(F.col("isbn").alias("issued_book_isbn"), "category", "rental_price")
    emps = db.employees.select(F.col("emp_id").alias("issued_emp_id"), "branch_id")
    return (
        per_key.join(books, "issued_book_isbn")
        .join(emps, "issued_emp_id")
        .join(db.branch.select("branch_id"), "branch_id")
    )


# --------------------------------------------------------------------------
def author_popularity(db: Tables) -> DataFrame:
    """Per author: catalog books, books with loans, loans, distinct borrowers, income."""
    books = db.books.where(F.col("author").isNotNull()).select("isbn", "author", "rental_price")
    per_book = (
        db.loans.where(F.col("issued_book_isbn").isNotNull())
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = (
        books.join(per_book, "isbn", "left")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.count("n").alias("issued_books"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("loans"),
            F.coalesce(F.sum(F.col("rental_price") * F.col("n")), F.lit(Decimal(0))).cast(INCOME).alias("income"),
        )
    )
    pairs = (
        db.loans.where(F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull())
        .select(F.col("issued_book_isbn").alias("isbn"), F.col("issued_member_id").alias("member"))
        .distinct()
    )
    borrowers = (
        pairs.join(books.select("isbn", "author"), "isbn")
        .select("author", "member")
        .distinct()
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("borrowers"))
    )
    return totals.join(borrowers, "author", "left").select(
        "author", "books", "issued_books", "loans", F.coalesce("borrowers", F.lit(0)).alias("borrowers"), "income"
    )


AUTHOR_POPULARITY_SQL = """
WITH per_book AS (SELECT issued_book_isbn AS isbn, count(*) AS n FROM issued_status
                  WHERE issued_book_isbn IS NOT NULL GROUP BY 1),
t AS (SELECT b.author, count(*) AS books, count(p.n) AS issued_books, coalesce(sum(p.n), 0) AS loans,
             CAST(coalesce(sum(b.rental_price * p.n), 0) AS DECIMAL(20,2)) AS income
      FROM books b LEFT JOIN per_book p ON p.isbn = b.isbn WHERE b.author IS NOT NULL GROUP BY 1),
bw AS (SELECT b.author, count(DISTINCT i.issued_member_id) AS borrowers
       FROM books b JOIN issued_status i ON i.issued_book_isbn = b.isbn
       WHERE b.author IS NOT NULL GROUP BY 1)
SELECT t.author, t.books, t.issued_books, t.loans, coalesce(bw.borrowers, 0), t.income
FROM t LEFT JOIN bw ON bw.author = t.author
"""


# --------------------------------------------------------------------------
PIVOT_CATEGORIES = (
    # (output column, category value as stored)
    ("fiction", "Fiction"),
    ("classic", "Classic"),
    ("mystery", "Mystery"),
    ("children", "Children"),
    ("history", "History"),
    ("science", "Science"),
    ("fantasy", "Fantasy"),
    ("biography", "Biography"),
    ("poetry", "Poetry"),
    ("travel", "Travel"),
    ("self_help", "Self-Help"),
    ("horror", "Horror"),
)


def branch_category_pivot(db: Tables) -> DataFrame:
    """One row per branch, one loan-count column per main category plus ``other``."""
    m = _matched_branch_loans(db)
    known = [value for _, value in PIVOT_CATEGORIES]
    cols = [
        F.coalesce(F.sum(F.when(F.col("category") == F.lit(value), F.col("loans"))), F.lit(0)).alias(name)
        for name, value in PIVOT_CATEGORIES
    ]
    other = F.coalesce(
        F.sum(F.when(~F.coalesce(F.col("category").isin(known), F.lit(False)), F.col("loans"))), F.lit(0)
    ).alias("other")
    return m.groupBy("branch_id").agg(*cols, other)


BRANCH_CATEGORY_PIVOT_SQL = """
SELECT e.branch_id,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE b.category = '{v}') AS {n}" for n, v in PIVOT_CATEGORIES
) + """,
  count(*) FILTER (WHERE b.category IS NULL OR b.category NOT IN ("""
BRANCH_CATEGORY_PIVOT_SQL += ", ".join(f"'{v}'" for _, v in PIVOT_CATEGORIES) + """)) AS other
FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
JOIN employees e ON e.emp_id = i.issued_emp_id JOIN branch br ON br.branch_id = e.branch_id
GROUP BY e.branch_id
"""


# --------------------------------------------------------------------------
def category_branch_rollup(db: Tables) -> DataFrame:
    """Loans and income per (branch, category), per branch and in total."""
    m = _matched_branch_loans(db)
    g = m.rollup("branch_id", "category").agg(
        F.sum("loans").alias("loans"),
        F.coalesce(F.sum(F.col("rental_price") * F.col("loans")), F.lit(Decimal(0))).cast(INCOME).alias("income"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "branch_category").when(F.col("gid") == 1, "branch").otherwise("total")
    )
    return g.select(level.alias("level"), "branch_id", "category", "loans", "income")


CATEGORY_BRANCH_ROLLUP_SQL = """
SELECT CASE grouping(e.branch_id, b.category) WHEN 0 THEN 'branch_category' WHEN 1 THEN 'branch' ELSE 'total' END,
       e.branch_id, b.category, count(*), CAST(coalesce(sum(b.rental_price), 0) AS DECIMAL(20,2))
FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
JOIN employees e ON e.emp_id = i.issued_emp_id JOIN branch br ON br.branch_id = e.branch_id
GROUP BY ROLLUP (e.branch_id, b.category)
"""


# --------------------------------------------------------------------------
def first_return_per_loan(db: Tables) -> DataFrame:
    """issued_id, ret: the earliest dated return (NULL if none is dated)."""
    return (
        db.returns.where(F.col("issued_id").isNotNull())
        .groupBy("issued_id")
        .agg(F.min("return_date").alias("ret"))
    )


def daily_circulation(db: Tables) -> DataFrame:
    """Issues, returns and loans out at the end of every calendar day."""
    loans = (
        db.loans.groupBy("issued_id")
        .agg(F.min("issued_date").alias("d"))
        .where(F.col("d").isNotNull())
        .join(first_return_per_loan(db), "issued_id", "left")
    )
    issued = loans.groupBy(F.col("d").alias("day")).agg(F.count(F.lit(1)).alias("issued"))
    returned = (
        loans.where(F.col("ret").isNotNull()).groupBy(F.col("ret").alias("day")).agg(F.count(F.lit(1)).alias("returned"))
    )
    # A loan stops being out on the later of its issue and return days.
    closed = (
        loans.where(F.col("ret").isNotNull())
        .groupBy(F.greatest("d", "ret").alias("day"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    bounds = loans.agg(F.least(F.min("d"), F.min("ret")).alias("lo"), F.greatest(F.max("d"), F.max("ret")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        days.join(issued, "day", "left")
        .join(returned, "day", "left")
        .join(closed, "day", "left")
        .select(
            "day",
            F.coalesce("issued", F.lit(0)).alias("issued"),
            F.coalesce("returned", F.lit(0)).alias("returned"),
            F.coalesce("closed", F.lit(0)).alias("closed"),
        )
    )
    # The calendar has one row per day (thousands at most), so a single
    # ordered window over it is cheap.
    return out.select(
        "day",
        "issued",
        "returned",
        (F.sum("issued").over(w) - F.sum("closed").over(w)).alias("out_at_end"),
    )


DAILY_CIRCULATION_SQL = """
WITH l AS (SELECT issued_id, min(issued_date) AS d FROM issued_status GROUP BY 1 HAVING min(issued_date) IS NOT NULL),
r AS (SELECT issued_id, min(return_date) AS ret FROM return_status WHERE issued_id IS NOT NULL GROUP BY 1),
lr AS (SELECT l.d, r.ret FROM l LEFT JOIN r USING (issued_id)),
days AS (SELECT CAST(unnest(generate_series((SELECT least(min(d), min(ret)) FROM lr),
                 (SELECT greatest(max(d), max(ret)) FROM lr), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day,
  (SELECT count(*) FROM lr WHERE d = day) AS issued,
  (SELECT count(*) FROM lr WHERE ret = day) AS returned,
  (SELECT count(*) FROM lr WHERE d <= day AND (ret IS NULL OR ret > day)) AS out_at_end
FROM days
"""


# --------------------------------------------------------------------------
def employee_monthly_workload(db: Tables) -> DataFrame:
    per = (
        db.loans.where(F.col("issued_date").isNotNull())
        .groupBy(F.col("issued_emp_id").alias("emp_id"), month_start("issued_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    joined = per.join(db.employees.select("emp_id", "branch_id"), "emp_id")
    w = Window.partitionBy("branch_id", "month").orderBy(F.col("loans").desc())
    return joined.select("emp_id", "branch_id", "month", "loans", F.dense_rank().over(w).alias("branch_rank"))


EMPLOYEE_MONTHLY_WORKLOAD_SQL = """
WITH p AS (SELECT e.emp_id, e.branch_id, CAST(date_trunc('month', i.issued_date) AS DATE) AS month, count(*) AS loans
           FROM issued_status i JOIN employees e ON e.emp_id = i.issued_emp_id
           WHERE i.issued_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT emp_id, branch_id, month, loans,
       CAST(dense_rank() OVER (PARTITION BY branch_id, month ORDER BY loans DESC) AS INTEGER) AS branch_rank
FROM p
"""


# --------------------------------------------------------------------------
def lapsed_members(db: Tables, as_of: dt.date | str | None = None, days: int = 365) -> DataFrame:
    cutoff = F.date_sub(as_date_literal(as_of), days)
    per = (
        db.loans.where(F.col("issued_date").isNotNull() & F.col("issued_member_id").isNotNull())
        .groupBy(F.col("issued_member_id").alias("member_id"))
        .agg(F.max("issued_date").alias("last_issued_date"), F.count(F.lit(1)).alias("loans"))
        .where(F.col("last_issued_date") < cutoff)
    )
    return db.members.select("member_id", "member_name").join(per, "member_id").select(
        "member_id", "member_name", "last_issued_date", "loans"
    )


LAPSED_MEMBERS_SQL = f"""
SELECT m.member_id, m.member_name, max(i.issued_date) AS last_issued_date, count(*) AS loans
FROM members m JOIN issued_status i ON i.issued_member_id = m.member_id
WHERE i.issued_date IS NOT NULL
GROUP BY 1, 2 HAVING max(i.issued_date) < {AS_OF_SQL} - 365
"""


# --------------------------------------------------------------------------
def agreed_loans(db: Tables) -> DataFrame:
    """issued_id, isbn, issued: loan ids whose rows all name one ISBN and one date."""
    return (
        db.loans.groupBy("issued_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("issued_book_isbn").alias("isbns"),
            F.min("issued_book_isbn").alias("isbn"),
            F.max("issued_book_isbn").alias("isbn_hi"),
            F.count("issued_date").alias("dates"),
            F.min("issued_date").alias("issued"),
            F.max("issued_date").alias("issued_hi"),
        )
        .where("isbns = rows AND isbn = isbn_hi AND dates = rows AND issued = issued_hi")
        .select("issued_id", "isbn", "issued")
    )


def loan_durations(db: Tables) -> DataFrame:
    """Returned loans with a usable duration: agreed loans of a catalog book
    whose earliest dated return is on or after the issue day.
    Columns: issued_id, category, duration."""
    dur = (
        agreed_loans(db).join(first_return_per_loan(db), "issued_id")
        .where(F.col("ret").isNotNull())
        .select("issued_id", "isbn", F.datediff("ret", "issued").alias("duration"))
        .where(F.col("duration") >= 0)
    )
    return dur.join(db.books.select("isbn", "category"), "isbn").select("issued_id", "category", "duration")


def loan_duration_by_category(db: Tables, loan_days: int = 30) -> DataFrame:
    return (
        loan_durations(db)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("returned_loans"),
            F.avg("duration").cast("double").alias("mean_days"),
            F.min("duration").alias("min_days"),
            F.max("duration").alias("max_days"),
            (F.count_if(F.col("duration") > loan_days) / F.count(F.lit(1))).cast("double").alias("late_share"),
        )
    )


LOAN_DURATIONS_SQL = """
WITH ids AS (
  SELECT issued_id, min(issued_book_isbn) AS isbn, min(issued_date) AS d FROM issued_status GROUP BY 1
  HAVING count(issued_book_isbn) = count(*) AND min(issued_book_isbn) = max(issued_book_isbn)
     AND count(issued_date) = count(*) AND min(issued_date) = max(issued_date)),
r AS (SELECT issued_id, min(return_date) AS ret FROM return_status GROUP BY 1)
SELECT ids.issued_id, b.category, CAST(r.ret - ids.d AS INTEGER) AS duration
FROM ids JOIN r USING (issued_id) JOIN books b ON b.isbn = ids.isbn
WHERE r.ret IS NOT NULL AND r.ret >= ids.d
"""

LOAN_DURATION_BY_CATEGORY_SQL = f"""
WITH dur AS ({LOAN_DURATIONS_SQL})
SELECT category, count(*) AS returned_loans, avg(duration) AS mean_days, min(duration), max(duration),
       count(*) FILTER (WHERE duration > 30) / count(*) AS late_share
FROM dur GROUP BY 1
"""


# --------------------------------------------------------------------------
def member_borrowing_sessions(db: Tables, gap_days: int = 7) -> DataFrame:
    """Sessions of loans per member separated by more than ``gap_days`` quiet days."""
    # Reduce to one row per (member, day) first: a session boundary only
    # depends on distinct days, so heavy borrowers shrink before the window.
    days = (
        db.loans.where(F.col("issued_member_id").isNotNull() & F.col("issued_date").isNotNull())
        .groupBy(F.col("issued_member_id").alias("member_id"), F.col("issued_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    w = Window.partitionBy("member_id").orderBy("day")
    starts = days.withColumn(
        "new_session",
        F.coalesce((F.datediff("day", F.lag("day").over(w)) > gap_days).cast("int"), F.lit(1)),
    ).withColumn("session_no", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = starts.groupBy("member_id", "session_no").agg(
        F.min("day").alias("session_start"), F.max("day").alias("session_end"), F.sum("loans").alias("loans")
    )
    books = (
        db.loans.where(F.col("issued_member_id").isNotNull() & F.col("issued_date").isNotNull())
        .where(F.col("issued_book_isbn").isNotNull())
        .select(F.col("issued_member_id").alias("member_id"), F.col("issued_date").alias("day"), "issued_book_isbn")
        .distinct()
        .join(starts.select("member_id", "day", "session_no"), ["member_id", "day"])
        .groupBy("member_id", "session_no")
        .agg(F.count_distinct("issued_book_isbn").alias("books"))
    )
    return sessions.join(books, ["member_id", "session_no"], "left").select(
        "member_id", "session_start", "session_end", "loans", F.coalesce("books", F.lit(0)).alias("books")
    )


MEMBER_BORROWING_SESSIONS_SQL = """
WITH l AS (SELECT issued_member_id AS member_id, issued_date AS day, issued_book_isbn AS isbn
           FROM issued_status WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL),
d AS (SELECT DISTINCT member_id, day FROM l),
s AS (SELECT member_id, day,
        sum(CASE WHEN prev IS NULL OR day - prev > 7 THEN 1 ELSE 0 END)
          OVER (PARTITION BY member_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS sno
      FROM (SELECT member_id, day, lag(day) OVER (PARTITION BY member_id ORDER BY day) AS prev FROM d))
SELECT l.member_id, min(l.day), max(l.day), count(*), count(DISTINCT l.isbn)
FROM l JOIN s USING (member_id, day) GROUP BY l.member_id, s.sno
"""


# --------------------------------------------------------------------------
def member_cohort_retention(db: Tables) -> DataFrame:
    members = db.members.where(F.col("reg_date").isNotNull()).select(
        "member_id", month_start("reg_date").alias("cohort_month")
    )
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        db.loans.where(F.col("issued_date").isNotNull() & F.col("issued_member_id").isNotNull())
        .select(F.col("issued_member_id").alias("member_id"), month_start("issued_date").alias("loan_month"))
        .distinct()
    )
    joined = members.join(active, "member_id").withColumn(
        "months_since", F.months_between("loan_month", "cohort_month").cast("int")
    )
    per = (
        joined.where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return per.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_members")


MEMBER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT member_id, CAST(date_trunc('month', reg_date) AS DATE) AS cohort_month FROM members
           WHERE reg_date IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM m GROUP BY 1),
a AS (SELECT DISTINCT issued_member_id AS member_id, CAST(date_trunc('month', issued_date) AS DATE) AS lm
      FROM issued_status WHERE issued_date IS NOT NULL),
j AS (SELECT m.cohort_month, CAST(datediff('month', m.cohort_month, a.lm) AS INTEGER) AS months_since, m.member_id
      FROM m JOIN a USING (member_id))
SELECT j.cohort_month, j.months_since, sz.cohort_size, count(DISTINCT j.member_id)
FROM j JOIN sz USING (cohort_month) WHERE j.months_since >= 0 GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
LOAN_ELEMENT = T.StructType(
    [
        T.StructField("issued_id", T.StringType()),
        T.StructField("issued_date", T.DateType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("returned_on", T.DateType()),
    ]
)


def member_loan_history(db: Tables) -> DataFrame:
    """Each member with an array of their loans (exact repeats once), sorted."""
    loans = (
        db.loans.where(F.col("issued_member_id").isNotNull())
        .distinct()
        .join(first_return_per_loan(db), "issued_id", "left")
    )
    # Sort key first so array_sort orders by (date, NULL last), id, isbn.
    elems = loans.select(
        F.col("issued_member_id").alias("member_id"),
        F.struct(
            F.col("issued_date").isNull().alias("k0"),
            F.col("issued_date").alias("k1"),
            F.col("issued_id").alias("k2"),
            F.col("issued_book_isbn").alias("k3"),
            F.struct(
                "issued_id",
                "issued_date",
                F.col("issued_book_isbn").alias("isbn"),
                F.col("issued_book_name").alias("title"),
                F.col("ret").alias("returned_on"),
            ).alias("v"),
        ).alias("e"),
    )
    per = elems.groupBy("member_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    per = per.select("member_id", F.transform("es", lambda x: x["v"]).alias("loans"))
    empty = F.array().cast(T.ArrayType(LOAN_ELEMENT))
    return db.members.select("member_id", "member_name").join(per, "member_id", "left").select(
        "member_id", "member_name", F.coalesce("loans", empty).alias("loans")
    )


MEMBER_LOAN_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM issued_status WHERE issued_member_id IS NOT NULL),
r AS (SELECT issued_id, min(return_date) AS ret FROM return_status GROUP BY 1),
lr AS (SELECT l.*, r.ret FROM l LEFT JOIN r USING (issued_id)),
g AS (SELECT issued_member_id AS member_id,
             list({'issued_id': issued_id, 'issued_date': issued_date, 'isbn': issued_book_isbn,
                   'title': issued_book_name, 'returned_on': ret}
                  ORDER BY issued_date ASC NULLS LAST, issued_id, issued_book_isbn NULLS FIRST) AS loans
      FROM lr GROUP BY 1)
SELECT m.member_id, m.member_name, coalesce(g.loans, []) FROM members m LEFT JOIN g USING (member_id)
"""


# --------------------------------------------------------------------------
def monthly_branch_loans(db: Tables) -> DataFrame:
    per = (
        db.loans.where(F.col("issued_date").isNotNull())
        .groupBy("issued_emp_id", "issued_book_isbn", month_start("issued_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    emps = db.employees.select(F.col("emp_id").alias("issued_emp_id"), "branch_id").join(
        db.branch.select("branch_id"), "branch_id"
    )
    books = db.books.select(F.col("isbn").alias("issued_book_isbn"), "rental_price")
    counted = (
        per.join(emps, "issued_emp_id")
        .join(books, "issued_book_isbn", "left")
        .groupBy("branch_id", "month")
        .agg(
            F.sum("loans").alias("loans"),
            F.coalesce(F.sum(F.col("rental_price") * F.col("loans")), F.lit(Decimal(0))).cast(INCOME).alias("income"),
        )
    )
    borrowers = (
        db.loans.where(F.col("issued_date").isNotNull() & F.col("issued_member_id").isNotNull())
        .select("issued_emp_id", month_start("issued_date").alias("month"), "issued_member_id")
        .distinct()
        .join(emps, "issued_emp_id")
        .groupBy("branch_id", "month")
        .agg(F.count_distinct("issued_member_id").alias("borrowers"))
    )
    return counted.join(borrowers, ["branch_id", "month"], "left").select(
        "branch_id", "month", "loans", F.coalesce("borrowers", F.lit(0)).alias("borrowers"), "income"
    )


MONTHLY_BRANCH_LOANS_SQL = """
SELECT e.branch_id, CAST(date_trunc('month', i.issued_date) AS DATE) AS month, count(*) AS loans,
       count(DISTINCT i.issued_member_id) AS borrowers,
       CAST(coalesce(sum(b.rental_price), 0) AS DECIMAL(20,2)) AS income
FROM issued_status i JOIN employees e ON e.emp_id = i.issued_emp_id
JOIN branch br ON br.branch_id = e.branch_id
LEFT JOIN books b ON b.isbn = i.issued_book_isbn
WHERE i.issued_date IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
def overdue_aging_by_branch(
    db: Tables,
    as_of: dt.date | str | None = None,
    loan_days: int = 30,
    daily_fine: Decimal | str = Decimal("0.50"),
) -> DataFrame:
    today = as_date_literal(as_of)
    returned_ids = db.returns.where(F.col("issued_id").isNotNull()).select("issued_id")
    open_loans = (
        db.loans.where(F.col("issued_date").isNotNull())
        .select("issued_id", "issued_emp_id", "issued_date")
        .join(returned_ids, "issued_id", "left_anti")
    )
    per = open_loans.groupBy("issued_emp_id", "issued_date").agg(F.count(F.lit(1)).alias("loans"))
    emps = db.employees.select(F.col("emp_id").alias("issued_emp_id"), F.col("branch_id").alias("emp_branch"))
    branches = db.branch.select(F.col("branch_id").alias("emp_branch"), F.lit(True).alias("known"))
    located = (
        per.join(emps, "issued_emp_id", "left")
        .join(branches, "emp_branch", "left")
        .withColumn("branch_id", F.when(F.col("known"), F.col("emp_branch")))
    )
    age = F.datediff(today, F.col("issued_date"))
    bucket = (
        F.when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .when(age <= 180, "91-180")
        .otherwise("181+")
    )
    fine = F.greatest(age - F.lit(loan_days), F.lit(0)) * money(daily_fine) * F.col("loans")
    return located.groupBy("branch_id", bucket.alias("bucket")).agg(
        F.sum("loans").alias("loans"), F.sum(fine).cast(INCOME).alias("fines")
    )


OVERDUE_AGING_BY_BRANCH_SQL = f"""
WITH o AS (SELECT i.*, CAST({AS_OF_SQL} - i.issued_date AS INTEGER) AS age FROM issued_status i
           WHERE i.issued_date IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id))
SELECT br.branch_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*), CAST(sum(greatest(age - 30, 0) * 0.50) AS DECIMAL(20,2))
FROM o LEFT JOIN employees e ON e.emp_id = o.issued_emp_id
LEFT JOIN branch br ON br.branch_id = e.branch_id
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
def staff_cost_per_loan(db: Tables) -> DataFrame:
    staff = db.employees.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("staff"),
        F.coalesce(F.sum("salary"), F.lit(Decimal(0))).cast(INCOME).alias("salary_total"),
    )
    per_emp = db.loans.groupBy(F.col("issued_emp_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("n"))
    loans = (
        per_emp.join(db.employees.select("emp_id", "branch_id"), "emp_id")
        .groupBy("branch_id")
        .agg(F.sum("n").alias("loans"))
    )
    out = db.branch.select("branch_id").join(staff, "branch_id", "left").join(loans, "branch_id", "left")
    loans_c = F.coalesce("loans", F.lit(0))
    return out.select(
        "branch_id",
        F.coalesce("staff", F.lit(0)).alias("staff"),
        F.coalesce("salary_total", F.lit(Decimal(0)).cast(INCOME)).alias("salary_total"),
        loans_c.alias("loans"),
        F.when(loans_c > 0, F.col("salary_total").cast("double") / loans_c).alias("cost_per_loan"),
    )


STAFF_COST_PER_LOAN_SQL = """
WITH s AS (SELECT branch_id, count(*) AS staff, sum(salary) AS sal FROM employees GROUP BY 1),
l AS (SELECT e.branch_id, count(*) AS loans FROM issued_status i JOIN employees e ON e.emp_id = i.issued_emp_id
      GROUP BY 1)
SELECT b.branch_id, coalesce(s.staff, 0), CAST(coalesce(s.sal, 0) AS DECIMAL(20,2)), coalesce(l.loans, 0),
       CASE WHEN coalesce(l.loans, 0) > 0 THEN CAST(coalesce(s.sal, 0) AS DOUBLE) / l.loans END
FROM branch b LEFT JOIN s USING (branch_id) LEFT JOIN l USING (branch_id)
"""


# --------------------------------------------------------------------------
def top_books_per_category(db: Tables, k: int = 5) -> DataFrame:
    per_book = (
        db.loans.where(F.col("issued_book_isbn").isNotNull())
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    ranked = db.books.select("isbn", "book_title", "category").join(per_book, "isbn")
    top = top_k_per_group(ranked, ["category"], [F.col("loans").desc(), F.col("isbn").asc()], k, "rank")
    return top.select("category", "rank", "isbn", "book_title", "loans")


TOP_BOOKS_PER_CATEGORY_SQL = """
SELECT category, rank, isbn, book_title, loans FROM (
  SELECT b.category, b.isbn, b.book_title, count(*) AS loans,
         CAST(row_number() OVER (PARTITION BY b.category ORDER BY count(*) DESC, b.isbn) AS INTEGER) AS rank
  FROM books b JOIN issued_status i ON i.issued_book_isbn = b.isbn GROUP BY 1, 2, 3)
WHERE rank <= 5
"""



# --------------------------------------------------------------------------
def fines_by_branch_month(
    db: Tables,
    as_of: dt.date | str | None = None,
    loan_days: int = 30,
    daily_fine: Decimal | str = Decimal("0.50"),
) -> DataFrame:
    """Fines that open loans would carry, per branch and month of issue.

    Open: no return row with the loan's id; NULL dates are left out.  The
    branch is the issuing employee's, if that branch exists; otherwise NULL.
    Shows when each branch's backlog of unreturned loans built up.
    """
    today = as_date_literal(as_of)
    returned_ids = db.returns.where(F.col("issued_id").isNotNull()).select("issued_id")
    per = (
        db.loans.where(F.col("issued_date").isNotNull())
        .select("issued_id", "issued_emp_id", "issued_date")
        .join(returned_ids, "issued_id", "left_anti")
        .groupBy("issued_emp_id", "issued_date")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    emps = db.employees.select(F.col("emp_id").alias("issued_emp_id"), F.col("branch_id").alias("emp_branch"))
    branches = db.branch.select(F.col("branch_id").alias("emp_branch"), F.lit(True).alias("known"))
    located = (
        per.join(emps, "issued_emp_id", "left")
        .join(branches, "emp_branch", "left")
        .withColumn("branch_id", F.when(F.col("known"), F.col("emp_branch")))
    )
    age = F.datediff(today, F.col("issued_date"))
    return located.groupBy("branch_id", month_start("issued_date").alias("month")).agg(
        F.sum("loans").alias("open_loans"),
        F.sum(F.when(age > loan_days, F.col("loans")).otherwise(0)).alias("overdue_loans"),
        F.sum(F.greatest(age - F.lit(loan_days), F.lit(0)) * money(daily_fine) * F.col("loans")).cast(INCOME).alias("fines"),
    )


FINES_BY_BRANCH_MONTH_SQL = f"""
WITH o AS (SELECT i.*, CAST({AS_OF_SQL} - i.issued_date AS INTEGER) AS age FROM issued_status i
           WHERE i.issued_date IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id))
SELECT br.branch_id, CAST(date_trunc('month', o.issued_date) AS DATE) AS month, count(*) AS open_loans,
       count(*) FILTER (WHERE age > 30) AS overdue_loans,
       CAST(sum(greatest(age - 30, 0) * 0.50) AS DECIMAL(20,2)) AS fines
FROM o LEFT JOIN employees e ON e.emp_id = o.issued_emp_id
LEFT JOIN branch br ON br.branch_id = e.branch_id
GROUP BY 1, 2
"""


def book_turnover(db: Tables, as_of: dt.date | str | None = None, days: int = 365) -> DataFrame:
    """Per catalog book, how much of the last ``days`` days its loans kept it out.

    A loan is out from its issue day until its first dated return (or
    ``as_of`` if none); its days inside [as_of - days, as_of) are summed per
    book.  ``utilisation`` is loan-days over ``days``; it can pass 1 when one
    copy was lent twice at once.  Books with no loan in the period show 0.
    """
    today = as_date_literal(as_of)
    start = F.date_sub(today, days)
    loans = db.loans.where(F.col("issued_date").isNotNull() & F.col("issued_book_isbn").isNotNull()).groupBy(
        "issued_id", F.col("issued_book_isbn").alias("isbn")
    ).agg(F.min("issued_date").alias("d"))
    firsts = db.returns.where(F.col("issued_id").isNotNull()).groupBy("issued_id").agg(F.min("return_date").alias("ret"))
    spans = loans.join(firsts, "issued_id", "left").select(
        "isbn",
        F.greatest("d", start).alias("a"),
        F.least(F.coalesce("ret", today), today).alias("b"),
    )
    per = (
        spans.withColumn("out_days", F.greatest(F.datediff("b", "a"), F.lit(0)))
        .where(F.col("out_days") > 0)
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("loans_in_period"), F.sum("out_days").alias("loan_days"))
    )
    return db.books.select("isbn", "book_title").join(per, "isbn", "left").select(
        "isbn",
        "book_title",
        F.coalesce("loans_in_period", F.lit(0)).alias("loans_in_period"),
        F.coalesce("loan_days", F.lit(0)).alias("loan_days"),
        (F.coalesce("loan_days", F.lit(0)) / F.lit(float(days))).alias("utilisation"),
    )


BOOK_TURNOVER_SQL = f"""
WITH l AS (SELECT issued_id, issued_book_isbn AS isbn, min(issued_date) AS d FROM issued_status
           WHERE issued_date IS NOT NULL AND issued_book_isbn IS NOT NULL GROUP BY 1, 2),
r AS (SELECT issued_id, min(return_date) AS ret FROM return_status WHERE issued_id IS NOT NULL GROUP BY 1),
s AS (SELECT l.isbn, greatest(l.d, {AS_OF_SQL} - 365) AS a, least(coalesce(r.ret, {AS_OF_SQL}), {AS_OF_SQL}) AS b
      FROM l LEFT JOIN r USING (issued_id)),
p AS (SELECT isbn, count(*) AS n, sum(b - a) AS days FROM s WHERE b - a > 0 GROUP BY 1)
SELECT b.isbn, b.book_title, coalesce(p.n, 0), coalesce(p.days, 0), coalesce(p.days, 0) / 365.0
FROM books b LEFT JOIN p USING (isbn)
"""

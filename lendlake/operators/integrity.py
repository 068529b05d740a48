"""Reconciliation reports: where loans, returns and the catalog disagree.

The source tables enforce almost nothing (returns may name unknown loans,
loans may repeat, shelf status is stored state), so these reports show the
disagreements instead of hiding them.  Each reduces the returns to one row
per loan id before joining, so a loan with many return rows never multiplies
the loan side of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date_literal
from lendlake.operators.reports import AS_OF_SQL, INCOME
from lendlake.sources.tables import Tables


def orphan_returns(db: Tables) -> DataFrame:
    """Return rows whose issued_id is NULL or names no loan."""
    ids = db.loans.select("issued_id").distinct()
    return db.returns.join(ids, "issued_id", "left_anti").select(
        "return_id", "issued_id", "return_date", "book_quality"
    )


ORPHAN_RETURNS_SQL = """
SELECT r.return_id, r.issued_id, r.return_date, r.book_quality FROM return_status r
WHERE r.issued_id IS NULL OR NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = r.issued_id)
"""


def repeated_returns(db: Tables) -> DataFrame:
    """Loans with two or more return rows and the revenue the extra rows add."""
    rep = (
        db.returns.where(F.col("issued_id").isNotNull())
        .groupBy("issued_id")
        .agg(
            F.count(F.lit(1)).alias("return_rows"),
            F.count_distinct("return_id").alias("distinct_return_ids"),
            F.min("return_date").alias("first_return_date"),
            F.max("return_date").alias("last_return_date"),
        )
        .where(F.col("return_rows") >= 2)
    )
    priced = (
        db.loans.select("issued_id", F.col("issued_book_isbn").alias("isbn"))
        .join(db.books.select("isbn", "rental_price"), "isbn")
        .groupBy("issued_id")
        .agg(F.sum("rental_price").alias("price_sum"))
    )
    return rep.join(priced, "issued_id", "left").select(
        "issued_id",
        "return_rows",
        "distinct_return_ids",
        "first_return_date",
        "last_return_date",
        ((F.col("return_rows") - 1) * F.col("price_sum")).cast(INCOME).alias("extra_revenue"),
    )


REPEATED_RETURNS_SQL = """
WITH r AS (SELECT issued_id, count(*) AS n, count(DISTINCT return_id) AS d, min(return_date) AS f,
                  max(return_date) AS l FROM return_status WHERE issued_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
p AS (SELECT i.issued_id, sum(b.rental_price) AS s FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
      GROUP BY 1)
SELECT r.issued_id, r.n, r.d, r.f, r.l, CAST((r.n - 1) * p.s AS DECIMAL(20,2)) FROM r LEFT JOIN p USING (issued_id)
"""


def unreturned_three_ways(db: Tables) -> DataFrame:
    """Unreturned loan ids under the three definitions the reports use."""
    r = (
        db.returns.where(F.col("issued_id").isNotNull())
        .groupBy("issued_id")
        .agg(
            F.count_if(F.col("return_id").isNull()).alias("null_ids"),
            F.count_if(F.col("return_date").isNull()).alias("null_dates"),
        )
    )
    ids = db.loans.select("issued_id").distinct().join(r, "issued_id", "left")
    no_row = F.col("null_ids").isNull()
    return ids.agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(no_row | (F.col("null_ids") > 0)).alias("no_return_id"),
        F.count_if(no_row | (F.col("null_dates") > 0)).alias("no_return_date"),
        F.count_if(no_row).alias("no_return_row"),
    )


UNRETURNED_THREE_WAYS_SQL = """
WITH ids AS (SELECT DISTINCT issued_id FROM issued_status),
r AS (SELECT issued_id, count(*) FILTER (WHERE return_id IS NULL) AS ni,
             count(*) FILTER (WHERE return_date IS NULL) AS nd FROM return_status GROUP BY 1)
SELECT count(*), count(*) FILTER (WHERE r.issued_id IS NULL OR r.ni > 0),
       count(*) FILTER (WHERE r.issued_id IS NULL OR r.nd > 0), count(*) FILTER (WHERE r.issued_id IS NULL)
FROM ids LEFT JOIN r USING (issued_id)
"""


def loan_return_reconciliation(db: Tables) -> DataFrame:
    """Classify each loan id: open, returned, returned twice, or returned before issue."""
    loans = db.loans.groupBy("issued_id").agg(F.min("issued_date").alias("issued_date"))
    rets = (
        db.returns.where(F.col("issued_id").isNotNull())
        .distinct()
        .groupBy("issued_id")
        .agg(F.count(F.lit(1)).alias("return_rows"), F.min("return_date").alias("first_return_date"))
    )
    j = loans.join(rets, "issued_id", "left").withColumn("return_rows", F.coalesce("return_rows", F.lit(0)))
    state = (
        F.when(F.col("return_rows") == 0, "open")
        .when(F.col("first_return_date") < F.col("issued_date"), "returned_before_issue")
        .when(F.col("return_rows") >= 2, "returned_twice")
        .otherwise("returned")
    )
    return j.select("issued_id", "issued_date", "return_rows", "first_return_date", state.alias("state"))


LOAN_RETURN_RECONCILIATION_SQL = """
WITH l AS (SELECT issued_id, min(issued_date) AS d FROM issued_status GROUP BY 1),
r AS (SELECT issued_id, count(*) AS n, min(return_date) AS f FROM (SELECT DISTINCT * FROM return_status)
      WHERE issued_id IS NOT NULL GROUP BY 1)
SELECT l.issued_id, l.d, coalesce(r.n, 0), r.f,
  CASE WHEN coalesce(r.n, 0) = 0 THEN 'open' WHEN r.f < l.d THEN 'returned_before_issue'
       WHEN r.n >= 2 THEN 'returned_twice' ELSE 'returned' END
FROM l LEFT JOIN r USING (issued_id)
"""


def loan_title_mismatch(db: Tables) -> DataFrame:
    """Loans whose recorded title is not the catalog title of their book."""
    j = db.loans.select("issued_id", "issued_book_isbn", "issued_book_name").join(
        db.books.select(F.col("isbn").alias("issued_book_isbn"), "book_title"), "issued_book_isbn"
    )
    differs = ~F.col("issued_book_name").eqNullSafe(F.col("book_title"))
    folded = F.lower(F.trim(F.col("issued_book_name"))) == F.lower(F.trim(F.col("book_title")))
    kind = (
        F.when(F.col("issued_book_name").isNull(), "missing")
        .when(F.coalesce(folded, F.lit(False)), "case_or_blanks")
        .otherwise("different")
    )
    return (
        j.where(differs)
        .select("issued_id", "issued_book_isbn", "issued_book_name", "book_title", kind.alias("kind"))
        .distinct()
    )


LOAN_TITLE_MISMATCH_SQL = """
SELECT DISTINCT i.issued_id, i.issued_book_isbn, i.issued_book_name, b.book_title,
  CASE WHEN i.issued_book_name IS NULL THEN 'missing'
       WHEN lower(trim(i.issued_book_name)) = lower(trim(b.book_title)) THEN 'case_or_blanks'
       ELSE 'different' END
FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
WHERE i.issued_book_name IS DISTINCT FROM b.book_title
"""


def book_status_drift(db: Tables) -> DataFrame:
    """Books whose stored status disagrees with whether a loan of theirs is open."""
    returned_ids = db.returns.where(F.col("issued_id").isNotNull()).select("issued_id")
    open_per_book = (
        db.loans.where(F.col("issued_book_isbn").isNotNull())
        .select("issued_id", F.col("issued_book_isbn").alias("isbn"))
        .join(returned_ids, "issued_id", "left_anti")
        .distinct()
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("open_loans"))
    )
    j = db.books.select("isbn", "status").join(open_per_book, "isbn", "left")
    n = F.coalesce("open_loans", F.lit(0))
    implied = F.when(n >= 1, "no").otherwise("yes")
    return j.select("isbn", "status", implied.alias("implied_status"), n.alias("open_loans")).where(
        ~F.col("status").eqNullSafe(F.col("implied_status"))
    )


BOOK_STATUS_DRIFT_SQL = """
WITH o AS (SELECT issued_book_isbn AS isbn, count(DISTINCT issued_id) AS n FROM issued_status i
           WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id) GROUP BY 1)
SELECT b.isbn, b.status, CASE WHEN coalesce(o.n, 0) >= 1 THEN 'no' ELSE 'yes' END AS implied, coalesce(o.n, 0)
FROM books b LEFT JOIN o USING (isbn)
WHERE b.status IS DISTINCT FROM (CASE WHEN coalesce(o.n, 0) >= 1 THEN 'no' ELSE 'yes' END)
"""


def never_issued_books(db: Tables) -> DataFrame:
    named = db.loans.where(F.col("issued_book_isbn").isNotNull()).select(F.col("issued_book_isbn").alias("isbn")).distinct()
    return db.books.join(named, "isbn", "left_anti").select("isbn", "book_title", "category", "rental_price", "status")


NEVER_ISSUED_BOOKS_SQL = """
SELECT isbn, book_title, category, rental_price, status FROM books b
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_book_isbn = b.isbn)
"""


def members_without_loans(db: Tables, as_of=None) -> DataFrame:
    named = db.loans.where(F.col("issued_member_id").isNotNull()).select(
        F.col("issued_member_id").alias("member_id")
    ).distinct()
    return db.members.join(named, "member_id", "left_anti").select(
        "member_id", "member_name", "reg_date", F.datediff(as_date_literal(as_of), F.col("reg_date")).alias("days_registered")
    )


MEMBERS_WITHOUT_LOANS_SQL = f"""
SELECT member_id, member_name, reg_date, CAST({AS_OF_SQL} - reg_date AS INTEGER) FROM members m
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_member_id = m.member_id)
"""


def damaged_returns_by_book(db: Tables) -> DataFrame:
    """Returns per book by recorded condition, with the damaged share."""
    rets = db.returns.where(F.col("issued_id").isNotNull()).distinct()
    loan_books = (
        db.loans.where(F.col("issued_book_isbn").isNotNull())
        .select("issued_id", F.col("issued_book_isbn").alias("isbn"))
        .distinct()
    )
    q = F.col("book_quality")
    # Reduce returns per (issued_id, quality) before meeting the loans.
    per_loan = rets.groupBy("issued_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(q == "Good").alias("good"),
        F.count_if(q == "Fair").alias("fair"),
        F.count_if(q == "Damaged").alias("damaged"),
    )
    per_book = (
        per_loan.join(loan_books, "issued_id")
        .groupBy("isbn")
        .agg(*[F.sum(c).alias(c) for c in ("returns", "good", "fair", "damaged")])
    )
    unrated = F.col("returns") - F.col("good") - F.col("fair") - F.col("damaged")
    rated = F.col("returns") - unrated
    return per_book.select(
        "isbn",
        "returns",
        "good",
        "fair",
        "damaged",
        unrated.alias("unrated"),
        F.when(rated > 0, F.col("damaged").cast("double") / rated).alias("damaged_share"),
    )


DAMAGED_RETURNS_BY_BOOK_SQL = """
WITH r AS (SELECT DISTINCT * FROM return_status WHERE issued_id IS NOT NULL),
lb AS (SELECT DISTINCT issued_id, issued_book_isbn AS isbn FROM issued_status WHERE issued_book_isbn IS NOT NULL),
j AS (SELECT lb.isbn, r.book_quality AS q FROM r JOIN lb USING (issued_id)),
g AS (SELECT isbn, count(*) AS returns, count(*) FILTER (WHERE q = 'Good') AS good,
             count(*) FILTER (WHERE q = 'Fair') AS fair, count(*) FILTER (WHERE q = 'Damaged') AS damaged
      FROM j GROUP BY 1)
SELECT isbn, returns, good, fair, damaged, returns - good - fair - damaged AS unrated,
       CASE WHEN good + fair + damaged > 0 THEN damaged / (good + fair + damaged) END
FROM g
"""


def loans_issued_while_out(db: Tables) -> DataFrame:
    """Loans issued while another loan of the same copy was still out.

    The loans still out when L is issued are those issued on earlier days,
    less those back by L's day, plus those issued before L on its own day.
    Days are counted per ISBN first, so a bestseller's loans are only ordered
    within a day.  Loans back by their own issue day are never out.
    """
    loans = (
        db.loans.where(F.col("issued_book_isbn").isNotNull() & F.col("issued_date").isNotNull())
        .groupBy("issued_id")
        .agg(F.min("issued_date").alias("day"), F.min("issued_book_isbn").alias("isbn"))
    )
    firsts = (
        db.returns.where(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull())
        .groupBy("issued_id")
        .agg(F.min("return_date").alias("ret"))
    )
    loans = loans.join(firsts, "issued_id", "left").withColumn("goes_out", F.coalesce(F.col("ret") > F.col("day"), F.lit(True)))
    out = loans.where("goes_out")
    moves = out.select("isbn", "day", F.lit(1).alias("opened"), F.lit(0).alias("closed")).unionByName(
        out.where(F.col("ret").isNotNull()).select("isbn", F.col("ret").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    ).unionByName(loans.select("isbn", "day", F.lit(0).alias("opened"), F.lit(0).alias("closed")))
    days = moves.groupBy("isbn", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("isbn").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out_before = days.select("isbn", "day", (F.sum(F.col("opened") - F.col("closed")).over(so_far) - F.col("opened")).alias("out_before"))
    same_day = Window.partitionBy("isbn", "day").orderBy("issued_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        loans.withColumn("earlier", F.coalesce(F.sum(F.col("goes_out").cast("int")).over(same_day), F.lit(0)))
        .join(out_before, ["isbn", "day"])
        .withColumn("open_at_issue", F.col("out_before") + F.col("earlier"))
        .where("open_at_issue >= 1")
        .select("issued_id", "isbn", F.col("day").alias("issued_date"), "open_at_issue")
    )


LOANS_ISSUED_WHILE_OUT_SQL = """
WITH l AS (SELECT issued_id, min(issued_date) AS d, min(issued_book_isbn) AS isbn FROM issued_status
           WHERE issued_book_isbn IS NOT NULL AND issued_date IS NOT NULL GROUP BY 1),
r AS (SELECT issued_id, min(return_date) AS ret FROM return_status WHERE return_date IS NOT NULL GROUP BY 1),
lr AS (SELECT l.*, r.ret FROM l LEFT JOIN r USING (issued_id))
SELECT a.issued_id, a.isbn, a.d, count(*) AS open_at_issue
FROM lr a JOIN lr b ON a.isbn = b.isbn AND a.issued_id <> b.issued_id
 AND (b.d < a.d OR (b.d = a.d AND b.issued_id < a.issued_id))
 AND (b.ret IS NULL OR b.ret > a.d)
GROUP BY 1, 2, 3
"""

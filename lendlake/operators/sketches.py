"""Approximate answers with bounded error and bounded memory per group.

Each uses a mergeable summary that Spark aggregates partially on the map
side: HyperLogLog++ registers for distinct counts, Greenwald-Khanna
summaries for quantiles and per-key counters for heavy hitters.  The state
per group is fixed by the error bound, not by the group's size, so a key
carrying a third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.activity import loan_durations
from lendlake.sources.tables import Tables


def approx_borrowers_per_book(db: Tables, registers_log2: int = 12) -> DataFrame:
    """Distinct borrowers per ISBN, from a HyperLogLog sketch of 2^12 registers.

    Its relative standard error is about 1.3%; books with few borrowers keep
    a list of hashes instead of registers and are near exact.
    """
    return (
        db.loans.where(F.col("issued_book_isbn").isNotNull() & F.col("issued_member_id").isNotNull())
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("issued_member_id", registers_log2)).cast("double").alias("borrowers_est"))
    )


def approx_loan_duration_quantiles(db: Tables, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of loan durations per category, rank error <= 1/accuracy.

    Each result is a duration present in the group; groups of up to
    ``accuracy`` values are answered exactly (the lower quantile).
    """
    return (
        loan_durations(db)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("returned_loans"),
            F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .select(
            "category",
            "returned_loans",
            F.col("p")[0].cast("int").alias("p50"),
            F.col("p")[1].cast("int").alias("p90"),
            F.col("p")[2].cast("int").alias("p99"),
        )
    )


def approx_top_books(db: Tables, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """ISBNs carrying more than ``share`` of all loans, with their loan counts.

    The per-ISBN counts are combined map-side; the total is a scalar
    subquery over the same aggregate, so the loans are read once.  Counts
    are exact, which satisfies any ``error`` >= 0.
    """
    per_book = (
        db.loans.where(F.col("issued_book_isbn").isNotNull())
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = per_book.select(F.sum("n")).scalar()
    return per_book.where(F.col("n") > F.lit(share) * total).select(
        "isbn", F.col("n").cast("double").alias("loans_est")
    )


APPROX_LOAN_DURATION_QUANTILES_SQL = """
WITH ids AS (
  SELECT issued_id, min(issued_book_isbn) AS isbn, min(issued_date) AS d FROM issued_status GROUP BY 1
  HAVING count(issued_book_isbn) = count(*) AND min(issued_book_isbn) = max(issued_book_isbn)
     AND count(issued_date) = count(*) AND min(issued_date) = max(issued_date)),
r AS (SELECT issued_id, min(return_date) AS ret FROM return_status GROUP BY 1),
dur AS (SELECT b.category, CAST(r.ret - ids.d AS INTEGER) AS duration
        FROM ids JOIN r USING (issued_id) JOIN books b ON b.isbn = ids.isbn
        WHERE r.ret IS NOT NULL AND r.ret >= ids.d),
ranked AS (SELECT category, duration, row_number() OVER (PARTITION BY category ORDER BY duration) AS pos,
                  count(*) OVER (PARTITION BY category) AS n FROM dur)
SELECT category, max(n),
       max(duration) FILTER (WHERE pos = ceil(0.5 * n)), max(duration) FILTER (WHERE pos = ceil(0.9 * n)),
       max(duration) FILTER (WHERE pos = ceil(0.99 * n))
FROM ranked GROUP BY category
"""

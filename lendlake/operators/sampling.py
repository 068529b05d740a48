"""Uniform samples of loans per branch for desk audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.sources.tables import Tables


def stratified_loan_sample(db: Tables, k: int = 100, seed: int = 17, buckets: int = 64) -> DataFrame:
    """Exactly min(k, n) loan rows per branch stratum, each subset equally likely.

    Every row draws a uniform key, a hash of the seed, its values and its
    number among equal rows, so the same seed and rows give the same sample
    however the input is split.  The k smallest keys of a stratum are a
    uniform sample without replacement.  The k smallest are
    found in two steps, within (stratum, hash bucket) and then per stratum,
    so the busiest branch (the self-checkout desks hold a large share of all
    loans) is spread over ``buckets`` tasks instead of one.
    """
    emps = db.employees.select(F.col("emp_id").alias("issued_emp_id"), F.col("branch_id"))
    names = db.loans.columns
    loans = db.loans.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    loans = loans.withColumn("_u", F.xxhash64(F.lit(seed), "_copy", *names))
    rows = loans.join(emps, "issued_emp_id", "left").select(
        "branch_id", "issued_id", "issued_member_id", "issued_book_name", "issued_date", "issued_book_isbn",
        "issued_emp_id", "_u",
    )
    keyed = rows.withColumn("_b", F.pmod(F.hash("_u"), F.lit(buckets)))
    w1 = Window.partitionBy("branch_id", "_b").orderBy("_u")
    first = keyed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("branch_id").orderBy("_u")
    return (
        first.withColumn("_r", F.row_number().over(w2))
        .where(F.col("_r") <= k)
        .drop("_u", "_b", "_r")
    )

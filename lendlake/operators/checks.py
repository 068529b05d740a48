"""Constraint checks the file format cannot enforce.

Parquet tables have no primary keys, foreign keys or VARCHAR lengths, so the
declared constraints are checked as jobs that return the offending values.
Every check groups on the value it reports, so it is one scan plus one
shuffle per table whatever the table size, and a key repeated by a third of
all rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import too_long, trimmed_length
from lendlake.sources.schema import BASE_TABLES, ISSUED_STATUS, TableSpec
from lendlake.sources.tables import Tables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------
def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL keys (as one row) and keys carried by two or more rows."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key_value").isNull() | (F.col("row_count") >= 2))
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count")
    )


def check_primary_keys(db: Tables) -> DataFrame:
    keyed = [s for s in BASE_TABLES if s.key]
    return _union_all([check_primary_key(db.table(s.name), s.name, s.key) for s in keyed])


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {s.key} AS key_value, count(*) AS row_count FROM {s.name} "
    f"GROUP BY {s.key} HAVING {s.key} IS NULL OR count(*) >= 2"
    for s in BASE_TABLES
    if s.key
)


# --------------------------------------------------------------------------
def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str, link: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the child rows carrying each."""
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    keys = parent.select(F.col(parent_key).alias("missing_value")).where(F.col("missing_value").isNotNull())
    return counts.join(keys, "missing_value", "left_anti").select(
        F.lit(link).alias("link"), "missing_value", "child_rows"
    )


def _declared_links() -> list[tuple[str, str, str, str]]:
    return [(s.name, c, p, k) for s in BASE_TABLES for (c, p, k) in s.references]


def check_foreign_keys(db: Tables) -> DataFrame:
    return _union_all(
        [
            check_foreign_key(db.table(t), c, db.table(p), k, f"{t}.{c}")
            for (t, c, p, k) in _declared_links()
        ]
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS link, {c} AS missing_value, count(*) AS child_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) GROUP BY {c}"
    for (t, c, p, k) in _declared_links()
)


# --------------------------------------------------------------------------
def overlong_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (column, offending value) of one table, in one scan.

    Each row carries an array of its overlong cells, which is exploded and
    grouped; rows with no offence add nothing but the scan.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("bad_value"),
                trimmed_length(name).alias("char_length"),
                F.lit(n).alias("max_length"),
            )
            for name, n in spec.lengths.items()
        ]
    )
    bad = F.filter(cells, lambda x: x["char_length"] > x["max_length"])
    any_bad = reduce(lambda a, b: a | b, [too_long(name, n) for name, n in spec.lengths.items()])
    return (
        df.where(any_bad)
        .select(F.explode(bad).alias("c"))
        .select("c.*")
        .groupBy("column_name", "bad_value", "char_length", "max_length")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), "column_name", "bad_value", "char_length", "max_length",
                "row_count")
    )


def check_column_types(db: Tables) -> DataFrame:
    return _union_all([overlong_values(db.table(s.name), s) for s in BASE_TABLES])


CHECK_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}', '{c}', {c}, CAST(length(rtrim({c}, ' ')) AS INTEGER), {n}, count(*) FROM {s.name} "
    f"WHERE length(rtrim({c}, ' ')) > {n} GROUP BY {c}"
    for s in BASE_TABLES
    for c, n in s.lengths.items()
)


# --------------------------------------------------------------------------
def _loan_reasons() -> Column:
    return F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("_versions") > 1, F.lit("repeated_id")),
                F.when(F.col("issued_member_id").isNotNull() & F.col("_m").isNull(), F.lit("unknown_member")),
                F.when(F.col("issued_book_isbn").isNotNull() & F.col("_b").isNull(), F.lit("unknown_book")),
                F.when(F.col("issued_emp_id").isNotNull() & F.col("_e").isNull(), F.lit("unknown_employee")),
                F.when(
                    reduce(lambda a, b: a | b, [too_long(c, n) for c, n in ISSUED_STATUS.lengths.items()]),
                    F.lit("too_long"),
                ),
            )
        )
    )


def classify_loans(db: Tables) -> DataFrame:
    """Distinct loan rows with the sorted array of constraints each breaks."""
    d = db.loans.distinct()
    versions = d.groupBy("issued_id").agg(F.count(F.lit(1)).alias("_versions"))
    members = db.members.select(F.col("member_id").alias("issued_member_id"), F.lit(1).alias("_m")).distinct()
    books = db.books.select(F.col("isbn").alias("issued_book_isbn"), F.lit(1).alias("_b")).distinct()
    emps = db.employees.select(F.col("emp_id").alias("issued_emp_id"), F.lit(1).alias("_e")).distinct()
    j = (
        d.join(versions, "issued_id", "left")
        .join(members, "issued_member_id", "left")
        .join(books, "issued_book_isbn", "left")
        .join(emps, "issued_emp_id", "left")
    )
    return j.select(*ISSUED_STATUS.names, _loan_reasons().alias("reasons"))


def quarantine_invalid_loans(db: Tables) -> DataFrame:
    return classify_loans(db).where(F.size("reasons") > 0)


def clean_loans(db: Tables) -> DataFrame:
    return classify_loans(db).where(F.size("reasons") == 0).drop("reasons")


QUARANTINE_INVALID_LOANS_SQL = """
WITH d AS (SELECT DISTINCT * FROM issued_status),
v AS (SELECT issued_id, count(*) AS n FROM d GROUP BY 1),
r AS (
  SELECT d.*, list_sort(list_filter([
    CASE WHEN v.n > 1 THEN 'repeated_id' END,
    CASE WHEN d.issued_member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = d.issued_member_id) THEN 'unknown_member' END,
    CASE WHEN d.issued_book_isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = d.issued_book_isbn) THEN 'unknown_book' END,
    CASE WHEN d.issued_emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = d.issued_emp_id) THEN 'unknown_employee' END,
    CASE WHEN length(rtrim(d.issued_id, ' ')) > 10 OR length(rtrim(d.issued_emp_id, ' ')) > 10
           OR length(rtrim(d.issued_member_id, ' ')) > 30 OR length(rtrim(d.issued_book_isbn, ' ')) > 50
           OR length(rtrim(d.issued_book_name, ' ')) > 80 THEN 'too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM d JOIN v USING (issued_id))
SELECT * FROM r WHERE len(reasons) > 0
"""


# --------------------------------------------------------------------------
def loan_versions(db: Tables) -> DataFrame:
    """Each loan id with its distinct versions.

    They are collected with a set aggregate, which de-duplicates map-side, so
    exact repeats never travel.
    """
    others = [c for c in ISSUED_STATUS.names if c != "issued_id"]
    return db.loans.groupBy("issued_id").agg(F.collect_set(F.struct(*others)).alias("versions"))


def dedupe_loans(per_id: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per loan id with a single version, all versions of conflicting ids), from ``loan_versions``."""
    single = per_id.where(F.size("versions") == 1).select("issued_id", F.col("versions")[0].alias("v")).select(
        "issued_id", "v.*"
    )
    conflicts = (
        per_id.where(F.size("versions") > 1)
        .select("issued_id", F.explode("versions").alias("v"))
        .select("issued_id", "v.*")
    )
    return single, conflicts


DEDUPE_LOANS_SQL = """
WITH d AS (SELECT DISTINCT * FROM issued_status)
SELECT * FROM d WHERE issued_id IN (SELECT issued_id FROM d GROUP BY 1 HAVING count(*) = 1)
"""


# --------------------------------------------------------------------------
def flag_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows of a table with their multiplicity and the reasons each is bad.

    Columns: the table's columns, ``copies`` (rows collapsed into this one)
    and ``reasons`` (empty when the row is clean).
    """
    d = df.groupBy(*spec.names).agg(F.count(F.lit(1)).alias("copies"))
    reasons = [
        F.when(
            reduce(lambda a, b: a | b, [too_long(c, n) for c, n in spec.lengths.items()]), F.lit("too_long")
        )
    ]
    if spec.key:
        w = Window.partitionBy(spec.key)
        d = d.withColumn("_dups", F.count(F.lit(1)).over(w))
        reasons = [
            F.when(F.col(spec.key).isNull(), F.lit("null_key")),
            F.when(F.col(spec.key).isNotNull() & (F.col("_dups") > 1), F.lit("repeated_key")),
        ] + reasons
    out = d.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return out.select(*spec.names, "copies", "reasons")


def load_counts(flagged: DataFrame, table_name: str) -> DataFrame:
    return flagged.agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("rows_repeated"),
        F.count_if(F.size("reasons") > 0).alias("rows_bad"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce("rows_repeated", F.lit(0)).cast("long").alias("rows_repeated"),
        F.col("rows_bad").cast("long"),
        (F.coalesce("rows_read", F.lit(0)) - F.coalesce("rows_repeated", F.lit(0)) - F.col("rows_bad"))
        .cast("long")
        .alias("rows_written"),
    )


def _load_sql(s: TableSpec) -> str:
    cols = ", ".join(s.names)
    long_cond = " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in s.lengths.items())
    key_cond = f"{s.key} IS NULL OR count(*) OVER (PARTITION BY {s.key}) > 1 OR " if s.key else ""
    return (
        f"SELECT '{s.name}', (SELECT count(*) FROM {s.name}), "
        f"(SELECT count(*) FROM {s.name}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {s.name})), "
        f"(SELECT count(*) FROM (SELECT *, coalesce({key_cond}{long_cond}, false) AS bad FROM (SELECT DISTINCT {cols} FROM {s.name})) WHERE bad), "
        f"(SELECT count(*) FROM (SELECT *, coalesce({key_cond}{long_cond}, false) AS bad FROM (SELECT DISTINCT {cols} FROM {s.name})) WHERE NOT bad)"
    )


LOAD_LENDING_TABLES_SQL = "\nUNION ALL\n".join(_load_sql(s) for s in BASE_TABLES)

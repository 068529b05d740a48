"""Set-at-a-time row changes with the declared constraints.

Parquet tables cannot be updated in place, so each change returns a new
``Tables`` bundle.  As with a single SQL statement, a change that would break
a key, a length or a reference is refused as a whole: the checks run on the
changed rows against the existing keys, and ``ConstraintViolation`` carries
the offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import too_long
from lendlake.sources.schema import BASE_TABLES, SPECS
from lendlake.sources.tables import Tables


class ConstraintViolation(Exception):
    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def _violations(db: Tables, table: str, changed: DataFrame, others: DataFrame) -> DataFrame:
    """Changed rows that break the key, a length or a declared reference.

    ``others`` are the table's rows that the change leaves as they are; a
    changed key may not be NULL, repeat within the change, or meet one of them.
    """
    spec = SPECS[table]
    reasons = [F.when(reduce(lambda a, b: a | b, [too_long(c, n) for c, n in spec.lengths.items()]), F.lit("too_long"))]
    out = changed
    if spec.key:
        dup = changed.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
        taken = others.select(spec.key).distinct().withColumn("_taken", F.lit(True))
        out = out.join(dup, spec.key, "left").join(taken, spec.key, "left")
        reasons += [
            F.when(F.col(spec.key).isNull(), F.lit("null_key")),
            F.when((F.col("_n") > 1) | F.col("_taken").isNotNull(), F.lit("repeated_key")),
        ]
    for col, parent, key in spec.references:
        keys = db.table(parent).select(F.col(key).alias(col)).distinct().withColumn(f"_p_{col}", F.lit(True))
        out = out.join(keys, col, "left")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_p_{col}").isNull(), F.lit(f"unknown_{col}")))
    return out.select(*spec.names, F.array_compact(F.array(*reasons)).alias("reasons")).where(F.size("reasons") > 0)


def _refuse_if_any(bad: DataFrame, what: str) -> None:
    if bad.limit(1).count():
        raise ConstraintViolation(f"{what} refused: it breaks the table's constraints", bad)


def insert_rows(db: Tables, table: str, rows: DataFrame) -> Tables:
    """Append rows by column name; columns the rows lack are NULL."""
    spec = SPECS[table]
    new = rows.unionByName(db.table(table).limit(0), allowMissingColumns=True).select(
        *[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns]
    )
    _refuse_if_any(_violations(db, table, new, db.table(table)), f"insert into {table}")
    return db.with_tables(**{table: db.table(table).unionByName(new)})


def update_rows(db: Tables, table: str, where: Column, assignments: dict[str, Column]) -> Tables:
    """Set columns on the rows where ``where`` is true, from pre-update values.

    A NULL predicate leaves the row unchanged.
    """
    spec = SPECS[table]
    current = db.table(table).withColumn("_hit", F.coalesce(where, F.lit(False)))
    updated = current.select(
        *[
            F.when(F.col("_hit"), assignments[c.name]).otherwise(F.col(c.name)).cast(c.dtype).alias(c.name)
            if c.name in assignments
            else F.col(c.name)
            for c in spec.columns
        ],
        "_hit",
    )
    changed = updated.where("_hit").drop("_hit")
    kept = updated.where(~F.col("_hit")).drop("_hit")
    _refuse_if_any(_violations(db, table, changed, kept), f"update of {table}")
    if spec.key and spec.key in assignments:
        _refuse_if_any(_referenced(db, table, current.where("_hit").select(spec.key), changed), f"update of {table}")
    return db.with_tables(**{table: kept.unionByName(changed)})


def delete_rows(db: Tables, table: str, where: Column) -> Tables:
    """Remove the rows where ``where`` is true; refused if a child row refers to one."""
    spec = SPECS[table]
    current = db.table(table)
    gone = current.where(F.coalesce(where, F.lit(False)))
    kept = current.where(~F.coalesce(where, F.lit(False)))
    if spec.key:
        _refuse_if_any(_referenced(db, table, gone.select(spec.key), kept), f"delete from {table}")
    return db.with_tables(**{table: kept})


def _referenced(db: Tables, table: str, removed_keys: DataFrame, remaining: DataFrame) -> DataFrame:
    """Child rows that refer to a removed key no remaining row still carries."""
    key = SPECS[table].key
    lost = removed_keys.distinct().join(remaining.select(key).distinct(), key, "left_anti")
    hits = []
    for child in BASE_TABLES:
        for col, parent, _ in child.references:
            if parent == table:
                hits.append(
                    db.table(child.name).select(F.col(col).alias(key))
                    .join(lost, key, "left_semi")
                    .select(F.lit(f"{child.name}.{col}").alias("child"), F.col(key).alias("value"))
                )
    if not hits:
        return removed_keys.limit(0)
    return reduce(lambda a, b: a.unionByName(b), hits)

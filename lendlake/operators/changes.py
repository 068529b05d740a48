"""Bulk row changes: change feeds, voids and dated histories.

Changes to one key take effect one at a time in ``change_id`` order, each
seeing the earlier ones.  That order only matters *within* a key, so every
feed is resolved with windows partitioned by the key: no driver loop and no
global sort.

Resolving a key's changes needs one fact per change: was the key present
just before it?  With inserts only succeeding on an absent key and deletes
only on a present one, the answer is given by the latest earlier insert or
delete (insert: present; delete: absent; none: as in the base table).  A key
that loans refer to can never be deleted, so for it the answer is "present
at the start, or inserted earlier".  Changes with an overlong value are
refused outright and take no part.

The final row of a key is its base row (the last applied insert, or the
original row) with every later applied update laid over it, column by
column: each column takes the value of the last applied change assigning it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.columns import too_long
from lendlake.sources.schema import BOOKS, MEMBERS, TableSpec
from lendlake.sources.tables import Tables

MIN_ID = -(2**63)


@dataclass(frozen=True)
class FeedRules:
    feed: str
    spec: TableSpec  # target table
    key: str
    columns: tuple[str, ...]  # value columns (key excluded)
    lengths: dict[str, int]  # length rules applied to the change row
    ref_column: str  # loan column that references the key


BOOK_RULES = FeedRules(
    "book_changes",
    BOOKS,
    "isbn",
    ("book_title", "category", "rental_price", "status", "author", "publisher"),
    {"isbn": 50, "book_title": 80, "category": 30, "status": 10, "author": 30, "publisher": 30},
    "issued_book_isbn",
)

MEMBER_RULES = FeedRules(
    "member_changes",
    MEMBERS,
    "member_id",
    ("member_name", "member_address", "reg_date"),
    {"member_name": 30, "member_address": 30},
    "issued_member_id",
)


def _assigns(col: str) -> Column:
    return (F.col("op") == "insert") | F.coalesce(F.array_contains("set_columns", col), F.lit(False))


def resolve_feed(db: Tables, target: DataFrame, changes: DataFrame, rules: FeedRules,
                 ops: tuple[str, ...] = ("insert", "update", "delete"), only_assigned: bool = False) -> DataFrame:
    """Every distinct change of the feed with ``outcome``: 'applied', or the
    reason it has no effect ('too_long', 'key_exists', 'no_such_key',
    'referenced').  Columns: the change's columns plus ``present0``,
    ``referenced`` and ``outcome``.  With ``only_assigned``, strings that an
    update does not assign may have any length."""
    key = rules.key
    ch = changes.dropDuplicates(["change_id"]).where(F.col("op").isin(list(ops)))
    # Spark judges the target by its compressed files; the hint keeps its keys out of the driver's memory.
    present = target.select(F.col(key)).distinct().withColumn("present0", F.lit(True)).hint("merge")
    if "delete" in ops:  # only a delete can break a reference, and only of its own key
        deleted = ch.where(F.col("op") == "delete").select(key).distinct()
        referenced = (
            db.loans.select(F.col(rules.ref_column).alias(key)).join(deleted, key, "left_semi").distinct().withColumn("referenced", F.lit(True))
        )
    else:
        referenced = present.limit(0).select(key, F.lit(True).alias("referenced"))
    ch = (
        ch.join(present, key, "left")
        .join(referenced, key, "left")
        .withColumn("present0", F.coalesce("present0", F.lit(False)))
        .withColumn("referenced", F.coalesce("referenced", F.lit(False)))
        .withColumn("too_long", reduce(lambda a, b: a | b, [too_long(c, n) & _assigns(c) if only_assigned else too_long(c, n) for c, n in rules.lengths.items()]))
    )
    valid = ~F.col("too_long")
    before = Window.partitionBy(key).orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    last_insdel = F.last(F.when(valid & F.col("op").isin("insert", "delete"), F.col("op")), ignorenulls=True).over(before)
    any_insert = F.max(F.when(valid & (F.col("op") == "insert"), F.lit(1))).over(before)
    present_before = F.when(
        F.col("referenced"), F.col("present0") | F.coalesce(any_insert == 1, F.lit(False))
    ).otherwise(
        F.when(last_insdel == "insert", True).when(last_insdel == "delete", False).otherwise(F.col("present0"))
    )
    ch = ch.withColumn("present_before", present_before)
    op = F.col("op")
    outcome = (
        F.when(F.col("too_long"), "too_long")
        .when((op == "insert") & F.col("present_before"), "key_exists")
        .when((op == "insert"), "applied")
        .when((op == "update") & ~F.col("present_before"), "no_such_key")
        .when(op == "update", "applied")
        .when((op == "delete") & ~F.col("present_before"), "no_such_key")
        .when((op == "delete") & F.col("referenced"), "referenced")
        .when(op == "delete", "applied")
        .otherwise("unknown_op")
    )
    return ch.withColumn("outcome", outcome)


def merged_table(target: DataFrame, resolved: DataFrame, rules: FeedRules) -> DataFrame:
    """The target table after every applied change."""
    key = rules.key
    applied = resolved.where(F.col("outcome") == "applied")
    w = Window.partitionBy(key)
    # The base of the final row: the last applied insert (or the original row).
    applied = applied.withColumn(
        "base_cid", F.coalesce(F.max(F.when(F.col("op") == "insert", F.col("change_id"))).over(w), F.lit(MIN_ID))
    )
    last_op = F.max(F.when(F.col("op").isin("insert", "delete"), F.struct("change_id", "op")))["op"]
    relevant = (F.col("change_id") >= F.col("base_cid")) & F.col("op").isin("insert", "update")
    aggs = [
        F.max(F.when(relevant & _assigns(c), F.struct(F.col("change_id"), F.col(c).alias("v")))).alias(f"_{c}")
        for c in rules.columns
    ]
    per_key = applied.groupBy(key).agg(last_op.alias("last_insdel"), *aggs)
    orig = target.withColumn("_orig", F.lit(True))
    j = orig.join(per_key, key, "full")
    present_final = F.when(F.col("last_insdel") == "insert", True).when(F.col("last_insdel") == "delete", False).otherwise(
        F.col("_orig").isNotNull()
    )
    cols = [
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).cast(
            rules.spec.schema[c].dataType
        ).alias(c)
        for c in rules.columns
    ]
    return j.where(present_final).select(F.col(key), *cols).select(*rules.spec.names)


def rejections(resolved: DataFrame, rules: FeedRules) -> DataFrame:
    return resolved.where(F.col("outcome") != "applied").select(
        F.lit(rules.feed).alias("feed"),
        "change_id",
        "op",
        F.col(rules.key).alias("entity_key"),
        F.col("outcome").alias("reason"),
    )


# --------------------------------------------------------------------------
def merge_book_changes(db: Tables) -> tuple[DataFrame, DataFrame]:
    r = resolve_feed(db, db.books, db.book_changes, BOOK_RULES)
    return merged_table(db.books, r, BOOK_RULES), rejections(r, BOOK_RULES)


def merge_member_changes(db: Tables) -> tuple[DataFrame, DataFrame]:
    r = resolve_feed(db, db.members, db.member_changes, MEMBER_RULES)
    return merged_table(db.members, r, MEMBER_RULES), rejections(r, MEMBER_RULES)


def insert_books(db: Tables) -> tuple[DataFrame, DataFrame]:
    r = resolve_feed(db, db.books, db.book_changes, BOOK_RULES, ops=("insert",))
    return merged_table(db.books, r, BOOK_RULES), rejections(r, BOOK_RULES)


def update_member_addresses(db: Tables) -> tuple[DataFrame, DataFrame]:
    r = resolve_feed(db, db.members, db.member_changes, MEMBER_RULES, ops=("update",), only_assigned=True)
    return merged_table(db.members, r, MEMBER_RULES), rejections(r, MEMBER_RULES)


def change_rejections(db: Tables) -> DataFrame:
    books = rejections(resolve_feed(db, db.books, db.book_changes, BOOK_RULES), BOOK_RULES)
    members = rejections(resolve_feed(db, db.members, db.member_changes, MEMBER_RULES), MEMBER_RULES)
    return books.unionByName(members)


def delete_voided_loans(db: Tables) -> tuple[DataFrame, DataFrame]:
    """(loans without the voided ids, void ids that matched no loan)."""
    voided = db.loan_voids.where(F.col("issued_id").isNotNull()).select("issued_id").distinct()
    remaining = db.loans.join(voided, "issued_id", "left_anti").select(*db.loans.columns)
    unmatched = voided.join(db.loans.select("issued_id"), "issued_id", "left_anti")
    return remaining, unmatched


# --------------------------------------------------------------------------
def _states(target: DataFrame, resolved: DataFrame, rules: FeedRules) -> DataFrame:
    """Applied events per key, preceded by the original row as an event, with
    the row's values after each event (``a_<col>``) and before it (``b_<col>``)."""
    key = rules.key
    start = target.select(
        F.col(key),
        F.lit(MIN_ID).cast("long").alias("change_id"),
        F.lit("start").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast(T.ArrayType(T.StringType())).alias("set_columns"),
        *[F.col(c) for c in rules.columns],
    )
    applied = resolved.where(F.col("outcome") == "applied").select(*start.columns)
    ev = start.unionByName(applied)
    run = Window.partitionBy(key).orderBy("change_id").rowsBetween(Window.unboundedPreceding, 0)
    order = Window.partitionBy(key).orderBy("change_id")
    sets = lambda c: (F.col("op").isin("start", "insert")) | F.coalesce(F.array_contains("set_columns", c), F.lit(False))
    for c in rules.columns:
        ev = ev.withColumn(f"a_{c}", F.last(F.when(sets(c), F.struct(F.col(c).alias("v"))), ignorenulls=True).over(run)["v"])
    for c in rules.columns:
        ev = ev.withColumn(f"b_{c}", F.lag(f"a_{c}").over(order))
    return ev.withColumn("prev_op", F.lag("op").over(order))


def _close_versions(starts: DataFrame, ends: DataFrame, key: str) -> DataFrame:
    """valid_to of each version start: the time of the key's next boundary."""
    bounds = starts.select(key, "change_id", "changed_at", F.lit(True).alias("is_start")).unionByName(
        ends.select(key, "change_id", "changed_at", F.lit(False).alias("is_start"))
    )
    w = Window.partitionBy(key).orderBy("change_id")
    return bounds.withColumn("valid_to", F.lead("changed_at").over(w)).withColumn(
        "closed", F.lead("change_id").over(w).isNotNull()
    ).where("is_start")


def member_history(db: Tables) -> DataFrame:
    """Type-2 history of members: one row per version with its validity."""
    r = resolve_feed(db, db.members, db.member_changes, MEMBER_RULES)
    ev = _states(db.members, r, MEMBER_RULES)
    changed = F.lit(False)
    for c in MEMBER_RULES.columns:
        changed = changed | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    is_start = (F.col("op") == "start") | (F.col("op") == "insert") | ((F.col("op") == "update") & changed)
    starts = ev.where(is_start)
    ends = ev.where(F.col("op") == "delete")
    closed = _close_versions(starts, ends, "member_id")
    return starts.join(closed.select("member_id", "change_id", "valid_to", "closed"), ["member_id", "change_id"]).select(
        "member_id",
        F.col("a_member_name").alias("member_name"),
        F.col("a_member_address").alias("member_address"),
        F.col("a_reg_date").alias("reg_date"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (~F.col("closed")).alias("is_current"),
    )


def book_price_history(db: Tables) -> DataFrame:
    """Rental-price intervals per ISBN from the catalog and its change feed."""
    r = resolve_feed(db, db.books, db.book_changes, BOOK_RULES)
    ev = _states(db.books, r, BOOK_RULES)
    price_changed = ~F.col("a_rental_price").eqNullSafe(F.col("b_rental_price"))
    lists_price = F.coalesce(F.array_contains("set_columns", "rental_price"), F.lit(False))
    is_start = (
        (F.col("op") == "start")
        | (F.col("op") == "insert")
        | ((F.col("op") == "update") & lists_price & price_changed)
    )
    starts = ev.where(is_start)
    ends = ev.where(F.col("op") == "delete")
    closed = _close_versions(starts, ends, "isbn")
    return starts.join(closed.select("isbn", "change_id", "valid_to"), ["isbn", "change_id"]).select(
        "isbn",
        F.col("a_rental_price").cast(T.DecimalType(10, 2)).alias("rental_price"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def revenue_at_issue_price(db: Tables) -> DataFrame:
    """Monthly revenue at today's prices and at the price in force on each issue day."""
    per_day = (
        db.loans.where(F.col("issued_date").isNotNull())
        .groupBy(F.col("issued_book_isbn").alias("isbn"), "issued_date")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    intervals = book_price_history(db)
    at = F.col("issued_date").cast("timestamp_ntz")
    hit = (
        per_day.alias("l")
        .join(
            intervals.alias("p"),
            (F.col("l.isbn") == F.col("p.isbn"))
            & (F.col("p.valid_from").isNull() | (F.col("p.valid_from") <= at))
            & (F.col("p.valid_to").isNull() | (F.col("p.valid_to") > at)),
            "left",
        )
        .select(F.col("l.isbn").alias("isbn"), "issued_date", "loans", F.col("p.rental_price").alias("issue_price"))
    )
    priced = hit.join(db.books.select("isbn", F.col("rental_price").alias("current_price")), "isbn", "left")
    return priced.groupBy(F.trunc("issued_date", "month").alias("month")).agg(
        F.sum("loans").alias("loans"),
        F.coalesce(F.sum(F.col("current_price") * F.col("loans")), F.lit(0)).cast(T.DecimalType(20, 2)).alias(
            "revenue_current"
        ),
        F.coalesce(F.sum(F.col("issue_price") * F.col("loans")), F.lit(0)).cast(T.DecimalType(20, 2)).alias(
            "revenue_at_issue"
        ),
        F.sum(F.when(F.col("issue_price").isNull(), F.col("loans")).otherwise(0)).alias("unpriced"),
    )

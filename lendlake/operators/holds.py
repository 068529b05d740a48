"""Holds on books that are out, served as copies come back.

All desk calls are replayed together with the holds, one book at a time.  A
return gives the copy to the member who has waited longest for it, before
anyone at the desk.  Books depend on each other only through loan ids: an
issue is invalid if its id already names a loan of another book.  Passes over
the calls settle those ids, and the first one does where no id is used for
several books.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.lineage import cut_lineage
from lendlake.operators.circulation import checked_issues, checked_returns
from lendlake.sources.tables import Tables

AFTER_ALL = (1 << 63) - 1  # turn of a hold that no call follows
ENTRY = pa.schema([
    ("kind", pa.string()), ("id", pa.string()), ("isbn", pa.string()), ("ahead", pa.int64()), ("seq", pa.int64()), ("at", pa.timestamp("us")),
])
ENTRY_DDL = "kind string, id string, isbn string, ahead long, seq long, at timestamp_ntz"


def turns(calls: DataFrame, holds: DataFrame) -> DataFrame:
    """``holds`` with ``turn``: the smallest seq of the calls made after the request, or ``AFTER_ALL``.

    Calls and holds are sorted together, latest first, over all tasks.  A
    hold's turn is the smallest seq before it in its own slice or in any
    slice before that, which are one row each.
    """
    asked = holds.withColumn("at", F.col("requested_at")).withColumn("seq", F.lit(None).cast("long"))
    both = asked.unionByName(calls.select(F.col("call_time").alias("at"), "seq"), allowMissingColumns=True)
    # At one time, holds come before the calls, which are not after them.
    ordered = both.orderBy(F.desc("at"), F.col("seq").isNotNull(), "seq", "hold_id").withColumn("place", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered.withColumn("slice", F.shiftright("place", 33)))
    own = F.min("seq").over(Window.partitionBy("slice").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.min("least").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = ordered.groupBy("slice").agg(F.min("seq").alias("least")).select("slice", before.alias("least"))
    found = ordered.withColumn("own", own).where(F.col("seq").isNull()).join(F.broadcast(slices), "slice")
    turn = F.when(F.col("requested_at").isNotNull(), F.least("own", "least"))
    return found.select(*holds.columns, F.coalesce(turn, F.lit(AFTER_ALL)).alias("turn"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What becomes of the holds, issues and status of each book; events come sorted by book and turn.

    Keeps one book's shelf status, its line of waiting holds and the ids of
    the loans made so far.
    """
    isbn, status, changed, line, lent = None, None, False, deque(), set()

    def close() -> Iterator[dict]:
        yield from ({"kind": "waiting", "id": hold, "isbn": isbn, "ahead": ahead} for hold, ahead in line)
        if changed:
            yield {"kind": "status", "id": status, "isbn": isbn}

    for batch in batches:
        out = []
        for e in batch.to_pylist():
            if e["isbn"] != isbn:
                out += close()
                isbn, status, changed, line, lent = e["isbn"], e["status"], False, deque(), set()
            call = {"isbn": isbn, "seq": e["turn"], "at": e["at"]}
            if e["kind"] == "hold":
                if status == "yes":
                    out.append({"kind": "on_shelf", "id": e["id"], "isbn": isbn})
                else:
                    line.append((e["id"], len(line)))
            elif e["kind"] == "issue":
                if status == "yes" and e["sure"] and e["id"] not in lent:
                    out.append({"kind": "issued", "id": e["id"], **call})
                    status, changed = "no", True
                    lent.add(e["id"])
            elif e["sure"] or e["id"] in lent:
                status, changed = "yes", True
                if line:
                    hold, ahead = line.popleft()
                    out.append({"kind": "served", "id": hold, "ahead": ahead, **call})
                    status = "no"
                    lent.add(hold)
        yield pa.RecordBatch.from_pylist(out, ENTRY)
    yield pa.RecordBatch.from_pylist(list(close()), ENTRY)


def serve_holds(db: Tables, calls: DataFrame, holds: DataFrame) -> DataFrame:
    """(kind, id, isbn, ahead, seq, at): what all calls, one at a time in seq order, and the holds lead to.

    * ``served``, ``waiting``, ``on_shelf``, ``invalid``: one row per hold id, with the
      holds that were ahead of it and the call that freed its copy;
    * ``issued``: one row per loan made at the desk;
    * ``status``: one row per book that a call changed, with its last status as ``id``.

    Repeated deliveries of a hold count once.  A hold is invalid if its book
    or member is NULL or unknown.
    """
    known = db.books.select("isbn", "status", F.lit(True).alias("_book"))
    members = db.members.select("member_id", F.lit(True).alias("_member")).distinct()
    holds = turns(calls, holds.dropDuplicates(["hold_id"])).join(members, "member_id", "left").join(known.drop("status"), "isbn", "left")
    holds = cut_lineage(holds.withColumn("valid", F.col("_member").isNotNull() & F.col("_book").isNotNull()))
    issues = cut_lineage(checked_issues(db, calls).where("book_exists").join(calls.select("seq", F.col("call_time").alias("at")), "seq"))
    back = checked_returns(db, calls).where("not invalid").join(calls.select("seq", F.col("call_time").alias("at")), "seq")
    back = cut_lineage(back.select("seq", "at", "issued_id", "file_isbns"))
    asked = holds.where("valid").select("isbn", "turn", F.lit(0).alias("step"), F.col("requested_at").alias("at"), F.col("hold_id").alias("id"), F.lit("hold").alias("kind"), F.lit(True).alias("sure"))
    # Loans that the calls and holds may make, by id.
    made = issues.select("issued_id", "isbn").unionByName(asked.select(F.col("id").alias("issued_id"), "isbn")).distinct()
    returned = (
        back.select("seq", "at", "issued_id", F.explode(F.array_compact("file_isbns")).alias("isbn"), F.lit(True).alias("sure"))
        .unionByName(back.join(made, "issued_id").select("seq", "at", "issued_id", "isbn", F.lit(False).alias("sure")))
        .groupBy("isbn", "seq", "at", "issued_id").agg(F.max("sure").alias("sure"))
    )
    call = lambda of, kind, sure: of.select("isbn", F.col("seq").alias("turn"), F.lit(1).alias("step"), "at", F.col("issued_id").alias("id"), F.lit(kind).alias("kind"), sure.alias("sure"))
    fixed = cut_lineage(asked.unionByName(call(returned, "return", F.col("sure"))))
    several = cut_lineage(made.groupBy("issued_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("issued_id").alias("id")))

    def replay(issues: DataFrame) -> DataFrame:
        events = fixed.unionByName(issues).join(known.drop("_book"), "isbn").repartition("isbn")
        events = events.sortWithinPartitions("isbn", "turn", "step", F.asc_nulls_last("at"), "id")
        return cut_lineage(events.mapInArrow(_replay, ENTRY_DDL))

    result = replay(call(issues, "issue", F.col("static_valid")))
    shared = lambda of: of.where(F.col("kind").isin("issued", "served")).join(several, "id", "left_semi").groupBy("id", "isbn").agg(F.min("seq").alias("seq"))
    loans, unsettled = None, not several.isEmpty()
    while unsettled:
        loans, last = cut_lineage(shared(result)), loans
        if last is not None and loans.subtract(last).unionByName(last.subtract(loans)).isEmpty():
            break
        # An id's first loan, and its first loan of any other book.
        rank = F.row_number().over(Window.partitionBy("id").orderBy("seq", "isbn"))
        two = loans.withColumn("rank", rank).where("rank <= 2").groupBy(F.col("id").alias("issued_id")).agg(
            F.min(F.when(F.col("rank") == 1, F.struct("isbn", "seq"))).alias("first"), F.min(F.when(F.col("rank") == 2, F.col("seq"))).alias("second")
        )
        elsewhere = F.when(F.col("first.isbn") == F.col("isbn"), F.col("second")).otherwise(F.col("first.seq"))
        free = F.col("static_valid") & ~F.coalesce(elsewhere < F.col("seq"), F.lit(False))
        result = replay(call(issues.join(two, "issued_id", "left"), "issue", free))
    none = F.lit(None)
    invalid = holds.where("not valid").select(
        F.lit("invalid").alias("kind"), F.col("hold_id").alias("id"), "isbn", none.cast("long").alias("ahead"), none.cast("long").alias("seq"), none.cast("timestamp_ntz").alias("at")
    )
    return result.unionByName(invalid)


def queue(entries: DataFrame) -> DataFrame:
    """One row per hold."""
    return entries.where(F.col("kind").isin("served", "waiting", "on_shelf", "invalid")).select(
        F.col("id").alias("hold_id"), "isbn", F.col("kind").alias("outcome"), "ahead", F.col("seq").alias("served_seq"), F.col("at").alias("served_at")
    )


def new_loans(entries: DataFrame, calls: DataFrame, holds: DataFrame) -> DataFrame:
    """Loan rows to append: those made at the desk, and one with the hold's id for each hold served."""
    at_desk = entries.where("kind = 'issued'").join(calls.select("seq", "member_id", "emp_id"), "seq")
    asked = holds.dropDuplicates(["hold_id"]).select(F.col("hold_id").alias("id"), "member_id", F.lit(None).cast("string").alias("emp_id"))
    return at_desk.unionByName(entries.where("kind = 'served'").join(asked, "id")).select(
        F.col("id").alias("issued_id"), F.col("member_id").alias("issued_member_id"), F.lit(None).cast("string").alias("issued_book_name"),
        F.to_date("at").alias("issued_date"), F.col("isbn").alias("issued_book_isbn"), F.col("emp_id").alias("issued_emp_id"),
    )

"""The nightly lending run: validate, apply the day's changes, rebuild reports.

Steps, each committing its tables under the run folder before a marker
records it as done (a rerun with the same folder skips finished steps and
redoes a step that stopped half-way):

1. ``load``: read the six base tables with declared schemas, drop exact
   repeats and quarantine rows that break keys or lengths.
2. ``members``, ``books``: merge the member and book change feeds.
3. ``voids``: delete loans entered in error.
4. ``circulation``: apply the day's issue and return calls in seq order.
5. ``reports``: save the four report snapshots as of the reporting day.

Each step reads the previous steps' committed tables, never an in-memory
result, so a restarted run sees exactly what a continuous one would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.lineage import cut_lineage
from lendlake.operators import changes, checks
from lendlake.plans import snapshots
from lendlake.plans.circulation_runs import run_circulation_on, state_before, committed_chunks
from lendlake.session import shared_dir
from lendlake.sources import sinks
from lendlake.sources.schema import BASE_TABLES, SPECS
from lendlake.sources.tables import Tables, load_tables

STEPS = ("load", "members", "books", "voids", "circulation", "reports")


def _done(spark, run_dir, step) -> bool:
    return sinks.exists(spark, f"{run_dir}/_steps/{step}")


def _mark(spark, run_dir, step, detail: str) -> None:
    sinks.write_text(spark, f"{run_dir}/_steps/{step}", detail)


def _table(spark, path: str, name: str):
    return sinks.read_current(spark, path, schema=SPECS[name].schema)


def state_after(spark: SparkSession, source: Tables, run_dir: str, step: str) -> Tables:
    """The tables as they stand after ``step`` (committed outputs only)."""
    upto = STEPS.index(step)
    db = source
    if upto >= 0:
        db = db.with_tables(**{s.name: _table(spark, f"{run_dir}/load/clean/{s.name}", s.name) for s in BASE_TABLES})
    if upto >= 1:
        db = db.with_tables(members=_table(spark, f"{run_dir}/members/members", "members"))
    if upto >= 2:
        db = db.with_tables(books=_table(spark, f"{run_dir}/books/books", "books"))
    if upto >= 3:
        db = db.with_tables(issued_status=_table(spark, f"{run_dir}/voids/issued_status", "issued_status"))
    if upto >= 4:
        out = f"{run_dir}/circulation"
        db = state_before(spark, db, out, committed_chunks(spark, out))
    return db


def nightly_lending_run(spark: SparkSession, data_dir: str, run_dir: str, as_of: dt.date) -> DataFrame:
    """Run (or resume) every step; return one row per step with its output sizes."""
    shared_dir(spark)
    source = load_tables(spark, data_dir)

    if not _done(spark, run_dir, "load"):
        for spec in BASE_TABLES:
            flagged = cut_lineage(checks.flag_table(source.table(spec.name), spec))
            sinks.commit_table(flagged.where(F.size("reasons") == 0).select(*spec.names), f"{run_dir}/load/clean/{spec.name}")
            sinks.commit_table(
                flagged.where(F.size("reasons") > 0).select(
                    F.lit(spec.name).alias("table_name"), F.to_json(F.struct(*spec.names)).alias("row"), "copies", "reasons"
                ),
                f"{run_dir}/load/quarantine/{spec.name}",
            )
        _mark(spark, run_dir, "load", "ok")

    if not _done(spark, run_dir, "members"):
        db = state_after(spark, source, run_dir, "load")
        merged, rejected = changes.merge_member_changes(db)
        sinks.commit_table(rejected, f"{run_dir}/members/rejections")
        sinks.commit_table(merged, f"{run_dir}/members/members")
        _mark(spark, run_dir, "members", "ok")

    if not _done(spark, run_dir, "books"):
        db = state_after(spark, source, run_dir, "members")
        merged, rejected = changes.merge_book_changes(db)
        sinks.commit_table(rejected, f"{run_dir}/books/rejections")
        sinks.commit_table(merged, f"{run_dir}/books/books")
        _mark(spark, run_dir, "books", "ok")

    if not _done(spark, run_dir, "voids"):
        db = state_after(spark, source, run_dir, "books")
        remaining, unmatched = changes.delete_voided_loans(db)
        sinks.commit_table(unmatched, f"{run_dir}/voids/unmatched")
        sinks.commit_table(remaining, f"{run_dir}/voids/issued_status")
        _mark(spark, run_dir, "voids", "ok")

    if not _done(spark, run_dir, "circulation"):
        db = state_after(spark, source, run_dir, "voids")
        run_circulation_on(spark, db, f"{run_dir}/circulation")
        _mark(spark, run_dir, "circulation", "ok")

    if not _done(spark, run_dir, "reports"):
        db = state_after(spark, source, run_dir, "circulation")
        catalog = f"{run_dir}/reports/attempt-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
        snapshots.save_report_snapshots(spark, db, catalog, as_of)
        names = list(snapshots.SNAPSHOT_NAMES)
        for name, report in snapshots.other_reports(db, as_of).items():
            sinks.commit_table(report, f"{catalog}/{name}")
            names.append(name)
        sinks.write_text(spark, f"{catalog}/_reports", "\n".join(names))
        _mark(spark, run_dir, "reports", catalog)

    final = state_after(spark, source, run_dir, "circulation")
    catalog = sinks.read_text(spark, f"{run_dir}/_steps/reports")
    sizes = [(f"table:{n}", final.table(n)) for n in ("branch", "employees", "members", "books", "issued_status", "return_status")]
    sizes += [(f"report:{n}", snapshots.read_snapshot(spark, catalog, n)) for n in sinks.read_text(spark, f"{catalog}/_reports").splitlines()]
    out = None
    for label, df in sizes:
        row = df.select(F.lit(label).alias("output"), F.count(F.lit(1)).alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out

"""The nightly run resumes after a stop without redoing finished steps."""

from lendlake.plans import jobs, nightly
from lendlake.sources import sinks


def test_nightly_run_and_resume(spark, sf0001, tmp_path):
    run = str(tmp_path / "night")
    first = {r.output: r.rows for r in jobs.nightly_lending_run(spark, sf0001, run).collect()}
    assert set(first) >= {"report:book_cnts", "report:fines", "table:issued_status"}
    marker = sinks.read_text(spark, f"{run}/_steps/reports")
    again = {r.output: r.rows for r in jobs.nightly_lending_run(spark, sf0001, run).collect()}
    assert again == first
    assert sinks.read_text(spark, f"{run}/_steps/reports") == marker  # not redone
    assert all(sinks.exists(spark, f"{run}/_steps/{s}") for s in nightly.STEPS)


def test_snapshots_refuse_to_overwrite(spark, sf0001, tmp_path):
    cat = str(tmp_path / "catalog")
    counts = {r.table_name: r.row_count for r in jobs.save_report_snapshots(spark, sf0001, cat).collect()}
    assert set(counts) == {"book_cnts", "performance_report", "active_members", "fines"}
    try:
        jobs.save_report_snapshots(spark, sf0001, cat)
        raise AssertionError("second save should fail")
    except FileExistsError:
        pass


def test_partitioned_loans_round_trip_and_rerun_replaces(spark, sf0001, tmp_path):
    from lendlake.sources import exports
    from lendlake.sources.tables import load_tables

    path = str(tmp_path / "loans")
    first = {tuple(r) for r in jobs.write_partitioned_loans(spark, sf0001, path).collect()}
    second = {tuple(r) for r in jobs.write_partitioned_loans(spark, sf0001, path).collect()}
    assert first == second
    src = load_tables(spark, sf0001).loans
    back = exports.read_partitioned_loans(spark, path).select(*src.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert sum(r[1] for r in first) == src.count()

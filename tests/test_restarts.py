"""Jobs stopped after any of their writes end with the result of an uninterrupted run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lendlake.plans import jobs
from lendlake.sources import sinks


def _stopped(monkeypatch, job, writes):
    """Run ``job`` and stop it right after so many committed writes; False if it ended before."""
    write, left = sinks.write_text, [writes]

    def stop_after(*args):
        write(*args)
        left[0] -= 1
        if not left[0]:
            raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(sinks, "write_text", stop_after)
        try:
            job()
        except InterruptedError:
            return True
    return False


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_second_increment_of_a_merge(spark, sf0001, tmp_path, monkeypatch):
    early = tmp_path / "early"
    early.mkdir()
    for table in os.listdir(sf0001):
        if not table.startswith("book_changes"):
            (early / table).symlink_to(os.path.join(sf0001, table))
    early = str(early)
    feed = spark.read.parquet(os.path.join(sf0001, "book_changes.parquet"))
    half = feed.approxQuantile("change_id", [0.5], 0.0)[0]
    feed.where(F.col("change_id") <= half).write.parquet(os.path.join(early, "book_changes.parquet"))
    out = str(tmp_path / "run")
    jobs.merge_book_changes(spark, early, out)
    for writes in (1, 2):
        assert _stopped(monkeypatch, lambda: jobs.merge_book_changes(spark, sf0001, out), writes)
    assert _rows(jobs.merge_book_changes(spark, sf0001, out)) == _rows(jobs.merge_book_changes(spark, sf0001))

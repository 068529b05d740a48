"""Late and hourly calls against counts made one call at a time.  All calls are made up."""

import datetime as dt
import random

import pytest
from lendlake.sources.schema import CIRCULATION_CALLS
from lendlake.streaming import hourly_calls

START = dt.datetime(2026, 3, 29)
MINUTE = dt.timedelta(minutes=1)


def _call(seq, made, received, action="issue", member=None):
    row = dict.fromkeys(CIRCULATION_CALLS.names) | {
        "seq": seq, "action": action, "call_time": made, "received_at": received, "member_id": member}
    return tuple(row[name] for name in CIRCULATION_CALLS.names)


def test_hourly_calls_in_a_half_hour_time_zone(spark, tmp_path):
    at = lambda hour, minute: START + dt.timedelta(hours=hour, minutes=minute)
    arrivals = [
        [_call(1, at(1, 0), at(1, 1), member="C1"), _call(2, at(1, 59), at(2, 0), member="C1"), _call(3, at(1, 5), at(1, 6), "return")],
        [_call(4, at(2, 10), at(2, 11), member="C2"), _call(5, at(1, 30), at(4, 0), member="C2")],
        [_call(6, at(1, 31), at(4, 1), member="C3")],  # a minute too late for its hour
        [_call(7, at(30, 0), at(30, 0))],  # moves time on; its own hour stays open
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for i, rows in enumerate(arrivals):
            spark.createDataFrame(rows, CIRCULATION_CALLS.schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
        for part in range(2):  # the second start finds nothing new and must not count again
            stream = spark.readStream.schema(CIRCULATION_CALLS.schema).option("maxFilesPerTrigger", 1).option(
                "recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
            for query in hourly_calls.start(stream, str(tmp_path / "out"), str(tmp_path / "checkpoints")):
                query.awaitTermination()
        counted = spark.read.parquet(str(tmp_path / "out" / "hourly_calls")).collect()
        late = spark.read.parquet(str(tmp_path / "out" / "late_calls")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in counted) == [
        (at(1, 0), at(2, 0), "issue", 3, 2), (at(1, 0), at(2, 0), "return", 1, 0), (at(2, 0), at(3, 0), "issue", 1, 1)]
    assert [r.seq for r in late] == [6]

"""Calls per hour of call time, counted from the stream.

A call belongs to the clock hour [window_start, window_end) holding its
call_time and counts only if it was received at most ``allowed_lateness``
after window_end; later calls go to a side table.  The rule is applied as a
plain filter, so counts never depend on how the input was batched.  The
watermark on call_time trails the newest call by the allowed lateness plus a
margin: an hour is emitted once, when no call that still counts can arrive,
and its state is then dropped.

Watermarks need an instant-typed column, so wall-clock times are read as UTC
instants, whatever the session time zone.  Calls are counted per member first,
and these counts per hour, so no state row holds a list of members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.columns import micros_between


EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _with_window(calls: DataFrame) -> DataFrame:
    past = F.make_dt_interval(mins=F.minute("call_time"), secs=F.extract(F.lit("SECOND"), F.col("call_time")))
    return calls.withColumn("window_start", F.col("call_time") - past).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    )


def counted_and_late(calls: DataFrame, allowed_lateness: dt.timedelta = dt.timedelta(hours=2)) -> tuple[DataFrame, DataFrame]:
    """Split a (streaming or static) calls DataFrame into counted and too-late calls."""
    w = _with_window(calls)
    in_time = F.col("received_at") <= F.col("window_end") + F.lit(allowed_lateness)
    return w.where(in_time), w.where(~in_time)


def hourly_counts(counted: DataFrame, allowed_lateness: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    margin = allowed_lateness + dt.timedelta(minutes=1)
    delay = f"{int(margin.total_seconds())} seconds"
    per_member = (
        counted.withColumn("event_time", F.timestamp_micros(micros_between(F.expr(EPOCH), F.col("call_time"))))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "action", "member_id")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    per_hour = per_member.groupBy(F.window("w", "1 hour").alias("hour"), "action").agg(
        F.sum("calls").alias("calls"), F.count("member_id").alias("members")
    )
    wall = lambda c: F.expr(EPOCH) + F.make_dt_interval(secs=F.unix_seconds(c).cast("decimal(18,6)"))
    return per_hour.select(
        wall("hour.start").alias("window_start"), wall("hour.end").alias("window_end"), "action", "calls", "members"
    )


def start(calls_stream: DataFrame, out_dir: str, checkpoint_root: str,
          allowed_lateness: dt.timedelta = dt.timedelta(hours=2), available_now: bool = True) -> list[StreamingQuery]:
    """Start the counting query (append mode: each hour written once) and the
    side query that writes too-late calls."""
    counted, late = counted_and_late(calls_stream, allowed_lateness)
    counts = hourly_counts(counted, allowed_lateness)
    q1 = counts.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", f"{checkpoint_root}/counts").option("path", f"{out_dir}/hourly_calls")
    q2 = late.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", f"{checkpoint_root}/late").option("path", f"{out_dir}/late_calls")
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    return [q1.start(), q2.start()]

"""Writing tables so that a stopped job can be rerun safely.

A *table folder* holds one sub-folder per write (``v-<time>-<id>``) and a
``_CURRENT`` marker naming the committed one.  A write first lands in a fresh
version folder; only when Spark has committed every file does the marker
move to it.  A job stopped half-way leaves an uncommitted folder that
readers never see, and a rerun writes a new version.

Markers are append-only: each write adds a new entry under
``<marker>.log/`` named by time, and readers take the newest, so nothing is
ever deleted or overwritten.  They go through Hadoop's FileSystem API, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Set a small text marker: add a new, newest entry to its log."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.log/_tmp-{uuid.uuid4().hex}")
    final = jvm.org.apache.hadoop.fs.Path(f"{path}.log/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # The entry appears whole or not at all.
    fs.rename(tmp, final)


def _newest_entry(spark: SparkSession, path: str):
    fs, log = _fs(spark, f"{path}.log")
    if not fs.exists(log):
        return fs, None
    names = [st.getPath() for st in fs.listStatus(log) if not st.getPath().getName().startswith("_")]
    if not names:
        return fs, None
    return fs, max(names, key=lambda q: q.getName())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The newest value of a marker, or None if it was never set."""
    fs, p = _newest_entry(spark, path)
    if p is None:
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, or a marker has been set at ``path``."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return True
    return _newest_entry(spark, path)[1] is not None


def current_version(spark: SparkSession, table_path: str) -> str | None:
    text = read_text(spark, f"{table_path}/{CURRENT}")
    return f"{table_path}/{text.splitlines()[0]}" if text else None


def current_note(spark: SparkSession, table_path: str) -> str | None:
    """The note committed with the current version, if any."""
    lines = (read_text(spark, f"{table_path}/{CURRENT}") or "").splitlines()
    return lines[1] if len(lines) > 1 else None


def commit_table(
    df: DataFrame, table_path: str, partition_by: list[str] | None = None, fmt: str = "parquet", note: str | None = None
) -> str:
    """Write ``df`` as a new version of the table folder and make it current.

    ``note`` is committed with the version in one write, so that progress
    noted there can never disagree with the table.
    """
    spark = df.sparkSession
    version = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_path}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    write_text(spark, f"{table_path}/{CURRENT}", f"{version}\n{note}" if note else version)
    return target


def read_current(spark: SparkSession, table_path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    path = current_version(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def is_committed(spark: SparkSession, table_path: str) -> bool:
    return current_version(spark, table_path) is not None

"""CSV exports of the base tables and partitioned loan tables.

CSV is read with the declared schema only: a header that does not name the
declared columns in order fails the read (``enforceSchema=False``), values
keep their exact text (no trimming), the bare token NULL is NULL, and money
stays decimal(10,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources import sinks
from lendlake.sources.schema import TableSpec

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "nullValue": "NULL",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _files_with_broken_values(spark: SparkSession, path: str) -> list[str]:
    """Files in which a quoted value runs over a line end: some line then holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).where(quotes % 2 == 1)
    return [r.file for r in lines.select(F.col("_metadata.file_path").alias("file")).distinct().collect()]


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one CSV export with the table's declared schema.

    Files are read in splits by many tasks.  Only a file with line ends inside
    quoted values needs one task that follows the quotes from its start; a
    first pass over the lines finds such files.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).schema(spec.schema)
    broken = _files_with_broken_values(spark, path)
    if not broken:
        return reader.csv(path)
    is_broken = F.col("_metadata.file_path").isin(broken)
    whole = reader.option("multiLine", "true").csv(path).where(is_broken)
    return reader.option("multiLine", "false").csv(path).where(~is_broken).unionByName(whole)


def csv_line(spec: TableSpec):
    """One CSV line per row: every non-NULL value quoted (inner quotes
    doubled), NULL as the bare token NULL, dates ISO, money with two places."""
    cells = []
    for c in spec.columns:
        text = F.col(c.name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        cells.append(F.when(F.col(c.name).isNull(), F.lit("NULL")).otherwise(quoted))
    return F.concat_ws(",", *cells)


def write_csv_export(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write a table as CSV files with CRLF line ends, one per task.

    Every file starts with the header, so each is a complete export and the
    folder reads back with ``read_csv_table``.  Spark's own CSV writer quotes
    the NULL token and trims blanks, so lines are formatted here instead.
    """
    line, header = csv_line(spec), F.lit(",".join(spec.names) + "\r\n")
    # The low 33 bits of these ids number a task's rows from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(header, line)).otherwise(line).alias("value"))
    lines.write.option("lineSep", "\r\n").mode("errorifexists").text(path)


def verify_csv_round_trip(spark: SparkSession, csv_dirs: dict[str, str], sources: dict[str, DataFrame],
                          specs: dict[str, TableSpec]) -> DataFrame:
    """Read each export back and compare it with its source as a multiset.

    One row per table: rows read, NULL cells read, and whether the rows equal
    the source's, repeated rows included.  Equal rows of both sides are counted
    together, so that each export is parsed once.
    """
    rows = []
    for name, folder in csv_dirs.items():
        spec = specs[name]
        back = read_csv_table(spark, folder, spec).select(*spec.names, F.lit(True).alias("_read"))
        src = sources[name].select(*spec.names, F.lit(False).alias("_read"))
        copies = back.unionByName(src).groupBy(*spec.names).agg(F.count_if("_read").alias("_back"), F.count_if(~F.col("_read")).alias("_source"))
        nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in spec.names)
        n, null_cells, differ = copies.agg(
            F.coalesce(F.sum("_back"), F.lit(0)), F.coalesce(F.sum(F.col("_back") * nulls), F.lit(0)), F.count_if(F.col("_back") != F.col("_source"))
        ).first()
        rows.append((name, n, null_cells, differ == 0))
    return spark.createDataFrame(rows, "table_name string, rows_read long, null_cells long, same_as_source boolean")


def write_partitioned_loans(loans: DataFrame, table_path: str) -> str:
    """Write loans partitioned by issue month (NULL dates in one partition)
    as a new committed version of ``table_path``; a rerun replaces the table."""
    with_month = loans.withColumn("month", F.trunc("issued_date", "month"))
    return sinks.commit_table(with_month.hint("rebalance", "month"), table_path, partition_by=["month"])


def read_partitioned_loans(spark: SparkSession, table_path: str) -> DataFrame:
    return sinks.read_current(spark, table_path)


WRITE_PARTITIONED_LOANS_SQL = """
SELECT CAST(date_trunc('month', issued_date) AS DATE) AS month, count(*) AS loans, count(DISTINCT issued_id)
FROM issued_status GROUP BY 1
"""

"""Named tables in Spark's catalog, backed by Parquet folders.

Tables are external (their folder is given), so dropping one removes the
name only and keeps the files, which makes every drop safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.schema import TableSpec


def create_table(spark: SparkSession, spec: TableSpec, path: str, name: str | None = None) -> DataFrame:
    """Create an empty table with the declared schema at ``path``."""
    return spark.catalog.createTable(name or spec.name, path=path, source="parquet", schema=spec.schema)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table name if it exists; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table."""
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, path: str) -> None:
    """Save a result as a new table; fails if the name already exists."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)

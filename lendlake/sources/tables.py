"""The lending tables as one bundle of DataFrames.

A ``Tables`` bundle is immutable: bulk changes return a new bundle with the
changed DataFrames swapped in.  Tables are read lazily from a folder of
Parquet files (``<folder>/<table>.parquet``) with their declared schemas, so a
job that touches three tables never opens the others.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.schema import SPECS, TableSpec


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one table with its declared column names and types.

    The declared schema is handed to the reader, so Parquet never infers
    anything and only the declared columns are scanned.
    """
    df = spark.read.schema(spec.schema).parquet(path)
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise KeyError(f"table {name} is not in this bundle")
        return read_table(self.spark, os.path.join(self.folder, f"{name}.parquet"), SPECS[name])

    def with_tables(self, **tables: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged.update(tables)
        return replace(self, overrides=merged)

    # Short names for the tables every report uses.
    @property
    def branch(self) -> DataFrame:
        return self.table("branch")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def books(self) -> DataFrame:
        return self.table("books")

    @property
    def loans(self) -> DataFrame:
        return self.table("issued_status")

    @property
    def returns(self) -> DataFrame:
        return self.table("return_status")

    @property
    def calls(self) -> DataFrame:
        return self.table("circulation_calls")

    @property
    def book_changes(self) -> DataFrame:
        return self.table("book_changes")

    @property
    def member_changes(self) -> DataFrame:
        return self.table("member_changes")

    @property
    def loan_voids(self) -> DataFrame:
        return self.table("loan_voids")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Bundle the tables stored as ``<folder>/<name>.parquet``."""
    return Tables(spark, folder)


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Bundle DataFrames built in memory (small fixtures, intermediate states)."""
    return Tables(spark, None, dict(frames))

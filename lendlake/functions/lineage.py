"""Cutting lineage in iterative and multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import new_run_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Later plans start from the files, so a lost executor never recomputes
    earlier steps.  Nothing is kept on executor disks.
    """
    return df.checkpoint(eager=True)


class Workspace:
    """Written intermediate tables of one run, in a fresh folder on shared storage.

    Each table is computed once, survives a lost executor, and is compact
    enough to be read several times.  ``drop`` removes a table that this run
    wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._written: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        if name not in self._written:
            raise KeyError(f"{name} was not written by this run")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)

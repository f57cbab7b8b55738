"""Intermediate tables of one run, written below the shared folder in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.session import run_folder


class Scratch:
    """Writes a plan's intermediate results as Parquet, so later steps and lost executors reread files.

    Every instance has a fresh folder. ``drop`` removes a table that this instance wrote; the rest
    stays, because results handed to callers may still read it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name not in self._written:
            raise ValueError(f"{name} was not written by this run")
        self._written.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

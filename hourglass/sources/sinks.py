"""Writers for the stored outputs: plain tables, tensor datasets with their feature order, vocabularies.

Every table writer replaces its target (``mode('overwrite')``), so a rerun after a stop leaves exactly
one copy of the output and never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tensor_dataset(dataset: DataFrame, features: DataFrame, path: str,
                         partition_by: list[str] | None = None) -> None:
    """Store a labelled sequence dataset together with its feature order.

    ``dataset`` holds id, label and sequence in one row, so the three can never misalign;
    ``features`` is ``(position, kind, name)``: which column of every step holds which feature.
    """
    write_table(dataset, f"{path}/data", partition_by)
    write_table(features.coalesce(1), f"{path}/features")


def read_tensor_dataset(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reload a dataset stored by :func:`write_tensor_dataset`: ``(rows, feature order)``."""
    return spark.read.parquet(f"{path}/data"), spark.read.parquet(f"{path}/features")


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Store a fitted ``(domain, code, idx)`` vocabulary so every split encodes alike."""
    write_table(vocabulary.coalesce(1), path)


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write ``df`` as header CSV from the executors (one file per task), replacing earlier output.

    Text is written exactly (edge white space kept). With the default ``null_value`` an empty
    field means null; pass a marker such as ``\\N`` to keep empty strings and nulls apart.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_value).option("emptyValue", '""')
     .csv(path))


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file to any file system that Spark reads; readers see all of it or nothing."""
    target, files = _file_system(spark, path)
    unfinished, _ = _file_system(spark, f"{path}.unfinished")
    stream = files.create(unfinished, True)
    stream.write(data)
    stream.close()
    if not files.rename(unfinished, target):
        raise OSError(f"could not write {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    target, files = _file_system(spark, path)
    stream = files.open(target)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    target, files = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(target)) if files.exists(target) else []

"""Dividing the raw tables by patient into one folder each for training, validation and testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.ranking import exact_split, materialize
from hourglass.session import run_folder
from hourglass.sources.sinks import write_table
from hourglass.sources.tables import SplitTables, Tables, table_path

SPLITS = ("train", "validation", "test")
SHARES = (0.6, 0.2, 0.2)
# Tables cut by patient, and the name of each patient's number of rows in them.
COUNTED = {"admissions": "n_admissions", "diagnoses_icd": "n_diagnoses", "drgcodes": "n_drgs", "labevents": "n_labs"}


def patient_outcomes(admissions: DataFrame, seed: int = 0) -> DataFrame:
    """``subject_id``, ``mortality``, ``split``: whether a patient died in any admission, and the part it belongs to.

    Parts have exact sizes and depend on the ids and ``seed`` only.
    """
    outcomes = admissions.where(F.col("subject_id").isNotNull()).groupBy("subject_id") \
        .agg(F.coalesce(F.max((F.col("hospital_expire_flag") == 1).cast("int")), F.lit(0)).alias("mortality"))
    outcomes = materialize(outcomes)
    return outcomes.join(exact_split(outcomes, "subject_id", SHARES, SPLITS, seed), "subject_id") \
        .withColumnRenamed("part", "split")


def write_split_folders(tables: Tables, folder: str, seed: int = 0) -> dict[str, str]:
    """Write ``<folder>/<split>/<table>.parquet`` for every split, and return each split's folder.

    A row goes where its ``subject_id`` belongs, whatever its admission; rows of unknown subjects go
    nowhere. A ``mortality`` table lists the patients with their outcome. Each table is matched with
    the patients once and kept by split in the working folder, from which the splits are copied.
    A rerun replaces the tables. :class:`~hourglass.sources.tables.SplitTables` reads the folders.
    """
    folders = {split: f"{folder.rstrip('/')}/{split}" for split in SPLITS}
    patients = materialize(patient_outcomes(tables.admissions, seed))
    for split, path in folders.items():
        write_table(patients.where(F.col("split") == split).select("subject_id", "mortality"), table_path(path, "mortality"))
    staged = run_folder(tables.spark, "split_folders")
    for name in COUNTED:
        table = tables.read(name)
        dealt = table.join(patients.select("subject_id", F.col("split").alias("_split")), "subject_id")
        write_table(dealt.select(*table.columns, "_split"), f"{staged}/{name}", partition_by=["_split"])
        schema = dealt.select(*table.columns, "_split").schema
        for split, path in folders.items():
            rows = tables.spark.read.schema(schema).parquet(f"{staged}/{name}").where(F.col("_split") == split)
            write_table(rows.select(table.columns), table_path(path, name))
    return folders


def split_contents(tables: SplitTables) -> DataFrame:
    """One row per patient of the folders: outcome, split, and the number of its rows in each table."""
    out = tables.mortality.select("subject_id", "mortality", "split")
    for name, count in COUNTED.items():
        rows = tables.read(name).groupBy("split", "subject_id").agg(F.count(F.lit(1)).alias(count))
        out = out.join(rows, ["split", "subject_id"], "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return out.select("subject_id", "mortality", "split", *COUNTED.values())


def patient_split_folders(spark: SparkSession, data_dir: str, folder: str | None = None, seed: int = 0) -> DataFrame:
    """Write the three folders, below the shared working folder unless one is given, and report what they hold."""
    folders = write_split_folders(Tables(spark, data_dir), folder or run_folder(spark, "patient_split_folders"), seed)
    return split_contents(SplitTables(spark, folders))

"""Loading raw CSV exports into the typed tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.sinks import write_table
from hourglass.sources.tables import read_csv_table, read_table, table_path

EXPORTED = ("chartevents", "admissions", "icustays", "patients", "diagnoses_icd", "drgcodes", "labevents", "mortality")


def column_report(table: DataFrame, name: str, malformed: dict[str, int]) -> DataFrame:
    """One row per column of a loaded table: rows, filled fields, distinct values, and fields that could not be read.

    Values are counted column by column: a task then holds the distinct values of one column, not of all at once.
    """
    # A first row per column keeps the columns of a table without rows.
    start = [F.struct(F.lit(c).alias("column_name"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("filled"),
                      F.lit(malformed[c]).cast("long").alias("malformed")) for c in table.columns]
    values = table.sparkSession.range(1).select(F.inline(F.array(*start)))
    for c in table.columns:
        values = values.union(table.groupBy(c).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(c), "n", F.col(c).isNotNull(), F.lit(0).cast("long")))
    return values.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("filled"), F.col("n")).otherwise(0)).alias("n_filled"),
        F.count_if("filled").alias("n_distinct"), F.sum("malformed").alias("n_malformed"))


def load_exports(spark: SparkSession, exports: str, out: str, names: tuple[str, ...] = EXPORTED, **reading) -> DataFrame:
    """Load ``<exports>/<NAME>.csv`` of every table into ``<out>/<name>.parquet`` and report on each column.

    A rerun replaces the loaded tables. ``reading`` goes to :func:`~hourglass.sources.tables.read_csv_table`.
    """
    report = None
    for name in names:
        malformed = Observation(name)
        write_table(read_csv_table(spark, f"{exports}/{name.upper()}.csv", name, malformed=malformed, **reading),
                    table_path(out, name))
        rows = column_report(read_table(spark, out, name), name, malformed.get)
        report = rows if report is None else report.unionByName(rows)
    return report

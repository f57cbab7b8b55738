"""The visit job: one train-fitted vocabulary, encoded code rows and per-patient visit sequences for every split."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import truncate_icd9
from hourglass.operators import visits as ops
from hourglass.operators.ranking import materialize
from hourglass.sources.sinks import write_table, write_vocabulary
from hourglass.sources.tables import Tables


class VisitJob:
    """Stages of the visit job over one set of tables."""

    def __init__(self, tables: Tables, batch_size: int = 100):
        self.t = tables
        self.batch_size = batch_size

    @cached_property
    def code_rows(self) -> DataFrame:
        t = self.t
        return ops.split_code_rows(t.diagnoses_icd, t.drgcodes, t.labevents, t.mortality)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return ops.fit_vocabulary(self.code_rows)

    @cached_property
    def encoded(self) -> DataFrame:
        return ops.encode_visit_codes(self.code_rows, self.vocabulary, self.t.admissions)

    @cached_property
    def sequences(self) -> DataFrame:
        return ops.visit_sequences(self.encoded, self.t.mortality)

    @cached_property
    def stored_sequences(self) -> DataFrame:
        """The sequences written once, for work that needs their width first."""
        return materialize(self.sequences)

    @cached_property
    def width(self) -> int:
        return ops.max_visit_width(self.stored_sequences)

    @cached_property
    def padded(self) -> DataFrame:
        return ops.pad_visits(self.stored_sequences, self.width)


def store_visit_sequences(tables: Tables, path: str) -> DataFrame:
    """Store the vocabulary of train patients and, encoded with the stored one, every split's sequences.

    ``tables`` may be :class:`~hourglass.sources.tables.SplitTables`, whose folders are the splits.
    """
    job = VisitJob(tables)
    write_vocabulary(job.vocabulary, f"{path}/vocabulary")
    vocabulary = tables.spark.read.parquet(f"{path}/vocabulary")
    sequences = ops.visit_sequences(ops.encode_visit_codes(job.code_rows, vocabulary, tables.admissions), tables.mortality)
    write_table(sequences, f"{path}/sequences", partition_by=["split"])
    return tables.spark.read.schema(sequences.schema).parquet(f"{path}/sequences").select(sequences.columns)


def _job(spark, data_dir) -> VisitJob:
    return VisitJob(Tables(spark, data_dir))


def icd9_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct diagnosis code with its category and number of rows."""
    dx = Tables(spark, data_dir).diagnoses_icd.where(F.col("icd9_code").isNotNull())
    return dx.groupBy("icd9_code").agg(F.count(F.lit(1)).alias("n")).select(
        "icd9_code", truncate_icd9(F.col("icd9_code")).alias("category"), "n")


def split_code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code rows of all three splits in one table, tagged by split and domain."""
    return _job(spark, data_dir).code_rows


def visit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One contiguous code id space fitted on train patients."""
    return _job(spark, data_dir).vocabulary


def encoded_visit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code rows of every split encoded by the train vocabulary, with their admission time."""
    return _job(spark, data_dir).encoded


def visit_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted id set per patient and admission time."""
    return ops.visit_code_sets(_job(spark, data_dir).encoded)


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, the time-ordered visits with split and mortality label."""
    return _job(spark, data_dir).sequences


def visit_sequence_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, widest visit, total ids and largest id of each visit sequence."""
    return ops.sequence_shapes(_job(spark, data_dir).sequences)


def padded_visit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits copied by position into zero rows of one common width."""
    return _job(spark, data_dir).padded


def sparse_visit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of each padded visit matrix."""
    return ops.sparse_cells(_job(spark, data_dir).sequences)


def collated_visit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train sequences in batches of 100, padded to each batch's longest sequence."""
    job = _job(spark, data_dir)
    train = job.stored_sequences.where(F.col("split") == "train")
    return ops.collate_batches(train, job.width, job.batch_size)

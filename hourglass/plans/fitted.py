"""Tensors for new admissions: everything the temporal-static job learns is fitted on training patients and stored.

The stored state is the scaler, the features with their grid means, the age split points and the
category dictionary. Later admissions are scaled, imputed, bucketed and encoded with it, so their
tensors have the columns that a trained model knows, and no other patient's row depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import demographics as demo
from hourglass.operators.grid import feature_list
from hourglass.operators.ranking import materialize
from hourglass.plans.hourly import HourlyJob
from hourglass.plans.static import TemporalStaticJob
from hourglass.session import run_folder
from hourglass.sources.sinks import read_tensor_dataset, write_table, write_tensor_dataset
from hourglass.sources.tables import Tables


def fit_state(job: HourlyJob, path: str) -> None:
    """Learn from the admissions of ``job`` and store what was learned below ``path``."""
    spark = job.t.spark
    write_table(job.scaler_state, f"{path}/scaler")
    write_table(spark.createDataFrame(job.features, "concept string, mean_value double"), f"{path}/grid_means")
    ages = materialize(demo.admission_age(job.t.admissions, job.t.patients))
    splits = demo.age_split_points(ages)
    write_table(spark.createDataFrame(list(enumerate(splits)), "position int, age int"), f"{path}/age_splits")
    categories = demo.fit_category_dictionary(demo.category_values(demo.assign_age_buckets(ages, splits)))
    write_table(categories, f"{path}/categories")


def apply_state(tables: Tables, path: str, values: DataFrame | None = None) -> TemporalStaticJob:
    """The temporal-static job over ``tables`` with the state stored below ``path``; nothing is fitted.

    Concepts without a stored grid mean are ignored. Categories that the dictionary lacks share the
    id after its last.
    """
    spark = tables.spark
    means = feature_list(spark.read.parquet(f"{path}/grid_means"))
    hourly = HourlyJob(tables, values=values, scaler=spark.read.parquet(f"{path}/scaler"), features=means)
    splits = [r.age for r in spark.read.parquet(f"{path}/age_splits").orderBy("position").collect()]
    categories = spark.read.parquet(f"{path}/categories")
    bucketed = demo.assign_age_buckets(demo.admission_age(tables.admissions, tables.patients), splits)
    encoded = demo.encode_categories(demo.category_values(bucketed), categories, unknown=categories.count())
    return TemporalStaticJob(tables, hourly, demographics=encoded.select("hadm_id", "features"))


def fit_split_state(tables: Tables, path: str, train_split: str = "train") -> tuple[DataFrame, Tables, DataFrame]:
    """Store what is learned from the admissions of train patients below ``path``.

    Returned are the admissions of all patients with a split, with that ``split``, the tables cut to
    them, and their plausible values.
    """
    of_patients = tables.admissions.join(tables.mortality.select("subject_id", "split"), "subject_id")
    known = tables.of_admissions(of_patients.drop("split"))
    train = tables.of_admissions(of_patients.where(F.col("split") == train_split).drop("split"))
    values = materialize(HourlyJob(known).plausible.select("hadm_id", "concept", "hour", "value"))
    fit_state(HourlyJob(train, values=values.join(train.admissions.select("hadm_id"), "hadm_id", "left_semi")), path)
    return of_patients, known, values


def build_split_tensors(tables: Tables, path: str, train_split: str = "train") -> None:
    """Store fitted state, feature order and the tensors ``hadm_id, split, label, seq`` of all patients with a split."""
    of_patients, known, values = fit_split_state(tables, f"{path}/state", train_split)
    job = apply_state(known, f"{path}/state", values)
    rows = job.dataset().join(of_patients.select("hadm_id", "split"), "hadm_id")
    write_tensor_dataset(rows.select("hadm_id", "split", "label", "seq"), job.feature_order(), path)


def new_admission_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tensors of every split's admissions, built with state that was fitted on training patients and read back."""
    path = run_folder(spark, "new_admission_tensors")
    build_split_tensors(Tables(spark, data_dir), path)
    return read_tensor_dataset(spark, path)[0]

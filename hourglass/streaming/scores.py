"""Mortality scores kept current while observations arrive.

Everything that the tensors need was learned from earlier patients and stored. A micro-batch adds the
plausible values of its rows to those stored before, and only the admissions that it touches are built
and scored again, from all their values so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourglass.operators.models import load_weights, score_gru
from hourglass.operators.ranking import materialize
from hourglass.plans.fitted import apply_state
from hourglass.plans.hourly import HourlyJob
from hourglass.sources.tables import Tables
from hourglass.streaming.jobs import start_job

VALUE_SCHEMA = "hadm_id long, concept string, hour int, value double, batch int, admitted int"
SCORE_SCHEMA = "hadm_id long, split string, n_values long, logit_alive double, logit_dead double, batch int"


def start_mortality_scores(stream: DataFrame, tables: Tables, state: str, weights: str, output: str, checkpoint: str,
                           splits: tuple[str, ...] = ("validation", "test"), available_now: bool = True) -> StreamingQuery:
    """Score the admissions of patients in ``splits`` anew whenever observations of them arrive.

    ``state`` is what :func:`hourglass.plans.fitted.fit_state` stored, ``weights`` the table of the
    network. Values lie below ``output/values`` by micro-batch and year of admission, so that only the
    years of the touched admissions are read. :func:`read_mortality_scores` reads the scores.
    """
    spark = tables.spark
    patients = tables.mortality.where(F.col("split").isin(*splits)).select("subject_id", "split")
    scored = tables.admissions.join(patients, "subject_id").select("hadm_id", "subject_id", "split", F.year("admittime").alias("admitted"))

    def update(batch: DataFrame, path: str) -> None:
        number = int(path.rpartition("=")[2])
        arrived = tables.of_admissions(tables.admissions.join(scored.select("hadm_id"), "hadm_id", "left_semi"))
        arrived.chartevents = batch
        new = HourlyJob(arrived).plausible.select("hadm_id", "concept", "hour", "value")
        new.join(scored.select("hadm_id", "admitted"), "hadm_id").repartition("admitted") \
            .write.mode("overwrite").partitionBy("admitted").parquet(f"{output}/values/batch={number}")

        stored = spark.read.schema(VALUE_SCHEMA).parquet(f"{output}/values").where(F.col("batch") <= number)
        touched = materialize(stored.where(F.col("batch") == number).select("hadm_id", "admitted").distinct())
        years = [r.admitted for r in touched.select("admitted").distinct().collect()]
        values = materialize(stored.where(F.col("admitted").isin(years)).join(touched.select("hadm_id"), "hadm_id", "left_semi"))
        # Earlier admissions of the same patients belong to their history.
        ids = scored.join(touched.select("hadm_id"), "hadm_id", "left_semi").select("subject_id").distinct()
        job = apply_state(tables.of_admissions(tables.admissions.join(ids, "subject_id", "left_semi")), state,
                          values.select("hadm_id", "concept", "hour", "value"))
        names = [name for _, name in job.feature_names()]
        scores = score_gru(job.dataset(), load_weights(spark, weights, names), extra_cols=())
        counts = values.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_values"))
        scores.join(counts, "hadm_id").join(scored.select("hadm_id", "split"), "hadm_id") \
            .select("hadm_id", "split", "n_values", "logit_alive", "logit_dead").write.mode("overwrite").parquet(f"{output}/scores/batch={number}")

    return start_job(stream, update, output, checkpoint, available_now)


def read_mortality_scores(spark: SparkSession, output: str) -> DataFrame:
    """The latest score of every admission: ``hadm_id, split, n_values, logit_alive, logit_dead``."""
    columns = ["split", "n_values", "logit_alive", "logit_dead"]
    rows = spark.read.schema(SCORE_SCHEMA).parquet(f"{output}/scores")
    return rows.groupBy("hadm_id").agg(F.max_by(F.struct(*columns), "batch").alias("last")).select("hadm_id", "last.*")

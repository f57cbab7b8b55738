"""How early a mortality model recognises deaths: scores from what was known some hours after admission.

At each horizon a sequence holds only the hours before it and only values that had been recorded by
then. Scaling, imputation and encodings were learned from training patients and stored, so a score is
what the model would have said at the bedside at that hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import seconds_between
from hourglass.operators.cleaning import INTENDED, plausible_values
from hourglass.operators.cohort import observation_extract
from hourglass.operators.metrics import roc_auc
from hourglass.operators.models import load_weights, score_gru
from hourglass.operators.ranking import materialize
from hourglass.plans.fitted import apply_state, fit_split_state
from hourglass.plans.hourly import HourlyJob
from hourglass.plans.static import TemporalStaticJob
from hourglass.session import run_folder
from hourglass.sources.sinks import write_table
from hourglass.sources.tables import Tables, table_path

# Hours after admission at which admissions are scored.
HORIZONS = (6, 12, 24, 48)


def recorded_values(tables: Tables) -> DataFrame:
    """Plausible values ``hadm_id, concept, hour, value``, with ``known_after``: seconds from admission to their recording.

    Values without a time of recording are left out, as nobody can tell when they were known.
    """
    extract = observation_extract(tables.chartevents.where(F.col("storetime").isNotNull()), tables.admissions, tables.icustays,
                                  tables.item_concepts, carried=("storetime",))
    admitted = tables.admissions.select("hadm_id", "admittime")
    return plausible_values(extract, tables.value_limits, INTENDED, carried=("storetime",)).join(admitted, "hadm_id") \
        .select("hadm_id", "concept", "hour", "value", seconds_between("admittime", "storetime").alias("known_after"))


def early_warning(tables: Tables, weights: str, path: str, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """One row per admission and horizon: ``hadm_id, horizon, split, label, n_values, logit_alive, logit_dead``.

    What is learned from train patients is stored below ``path`` and read back; ``weights`` is the
    network's table. Admissions without values before a horizon take the train means throughout.
    """
    of_patients, known, every = fit_split_state(tables, f"{path}/state")
    fitted = apply_state(known, f"{path}/state", every)
    ids = materialize(every.select("hadm_id").distinct())
    demographics = materialize(fitted.demographics)
    network = load_weights(tables.spark, weights, [name for _, name in fitted.feature_names()])
    values = materialize(recorded_values(known))

    def score(horizon: int) -> DataFrame:
        early = values.where((F.col("hour") < horizon) & (F.col("known_after") <= horizon * 3600))
        hourly = HourlyJob(known, values=early.drop("known_after"), scaler=fitted.hourly.scaler_state, features=fitted.hourly.features,
                           hours=horizon, admission_ids=ids)
        logits = score_gru(TemporalStaticJob(known, hourly, demographics=demographics).dataset(), network)
        counts = early.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_values"))
        return logits.join(counts, "hadm_id", "left").withColumns(
            {"horizon": F.lit(horizon), "n_values": F.coalesce("n_values", F.lit(0))})

    scores = reduce(DataFrame.unionByName, map(score, horizons)).join(of_patients.select("hadm_id", "split"), "hadm_id")
    return scores.select("hadm_id", "horizon", "split", "label", "n_values", "logit_alive", "logit_dead")


def horizon_report(scores: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per horizon and split; null where a class is missing."""
    return roc_auc(scores.withColumn("score", F.col("logit_dead") - F.col("logit_alive")), ["horizon", "split"])


def early_warning_scores(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Score every admission 6, 12, 24 and 48 hours after it began, and store scores and their report in the working folder.

    Without ``weights_path`` the weights are the table ``gru_weights`` of the data folder.
    """
    path = run_folder(spark, "early_warning_scores")
    write_table(early_warning(Tables(spark, data_dir), weights_path or table_path(data_dir, "gru_weights"), path), f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    write_table(horizon_report(scores), f"{path}/report")
    return scores

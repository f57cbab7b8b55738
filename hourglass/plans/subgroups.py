"""Checking a mortality model for bias: observed against expected deaths, and ranking quality, by subgroup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import demographics as demo
from hourglass.operators import metrics as m
from hourglass.operators.ranking import materialize
from hourglass.sources.tables import Tables

# White space of any kind at either end, no-break spaces included.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def first_care_unit(icustays: DataFrame) -> DataFrame:
    """``hadm_id``, ``careunit``: the care unit of each admission's earliest stay, of the lowest id on ties."""
    return icustays.where(F.col("hadm_id").isNotNull()).groupBy("hadm_id") \
        .agg(F.min_by("first_careunit", F.struct("intime", "icustay_id")).alias("careunit"))


def admission_subgroups(tables: Tables) -> DataFrame:
    """``hadm_id``, ``kind``, ``value``: every subgroup an admission belongs to.

    Kinds whose value is unknown, because the patient or the stay is missing, are left out.
    """
    ages = demo.age_buckets(tables.admissions, tables.patients).select("hadm_id", "age_bucket", "gender")
    known = tables.admissions.select("hadm_id", "ethnicity", "insurance") \
        .join(ages, "hadm_id", "left").join(first_care_unit(tables.icustays), "hadm_id", "left")
    values: dict[str, Column] = {
        "age_bucket": F.col("age_bucket"), "gender": F.col("gender"),
        "ethnicity": F.upper(F.regexp_replace("ethnicity", OUTER_SPACE, "")),
        "insurance": F.col("insurance"), "careunit": F.col("careunit"),
    }
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    return known.select("hadm_id", F.inline(pairs)).where(F.col("value").isNotNull())


def subgroup_report(predictions: DataFrame, subgroups: DataFrame) -> DataFrame:
    """One row per split, kind and value: deaths observed and expected, their ratio, and the area under the ROC curve.

    ``expected`` adds up the predicted probabilities of death, so a ratio above 1 means that the
    model underestimates a subgroup's risk. The ratio is null where nothing is expected, the area
    where a class is missing.
    """
    keys = ["split", "kind", "value"]
    rows = materialize(predictions.select("hadm_id", "split", "label", "logit_alive", "logit_dead", "score", "prediction")
                       .join(subgroups, "hadm_id").drop("hadm_id"))
    death = 1 / (1 + F.exp(F.col("logit_alive") - F.col("logit_dead")))
    expected = rows.groupBy(*keys).agg(F.sum(death).alias("expected"))
    measured = m.all_metrics(rows, keys).select(
        *keys, "n", (F.col("n_true1_pred0") + F.col("n_true1_pred1")).alias("deaths"), "auc_score")
    return measured.join(expected, keys).select(
        *keys, "n", "deaths", "expected", F.when(F.col("expected") > 0, F.col("deaths") / F.col("expected")).alias("ratio"), "auc_score")


def subgroup_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept epoch's deaths, expected deaths and AUC by age, gender, ethnicity, insurance and care unit."""
    tables = Tables(spark, data_dir)
    every = m.logit_predictions(tables.epoch_logits, tables.admissions)
    best = m.select_best(m.roc_auc_both(every.where(F.col("split") == "validation"), ["epoch", "split"]))
    return subgroup_report(every.join(best.select("epoch"), "epoch", "left_semi"), admission_subgroups(tables))

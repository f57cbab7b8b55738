"""Point-in-time diagnosis history: codes of a patient's strictly earlier admissions.

Instead of pairing every admission with every earlier one, each ``(patient, code)`` is reduced
to the time it was first seen; an admission's history is then the codes first seen strictly
before its own admission time. Per patient this is one bounded map (at most one entry per
distinct code), joined to the patient's admissions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.ranking import prefix_sums

EPOCH = datetime.datetime(1970, 1, 1)

# The 25 prior-diagnosis codes of the static features, in vector order, as exact text.
HISTORY_CODES = [
    "4019", "4280", "42731", "41401", "5849", "25000", "2724", "51881", "5990", "53081", "2720", "2859",
    "486", "2449", "2851", "2762", "496", "99592", "5070", "389", "5859", "40390", "311", "2875", "3051",
]


def _coded_admissions(admissions: DataFrame, diagnoses: DataFrame, codes: list[str] | None) -> DataFrame:
    dx = diagnoses.where(F.col("icd9_code").isNotNull()).select("hadm_id", F.col("icd9_code").alias("code"))
    if codes is not None:
        dx = dx.where(F.col("code").isin(codes))
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    return dx.join(adm, "hadm_id", "inner")


def first_seen_codes(admissions: DataFrame, diagnoses: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Per patient, a map from each diagnosis code to the earliest admission time it appears at."""
    coded = _coded_admissions(admissions, diagnoses, codes)
    first = coded.groupBy("subject_id", "code").agg(F.min("admittime").alias("first_ts"))
    return first.groupBy("subject_id").agg(F.map_from_entries(F.collect_list(F.struct("code", "first_ts"))).alias("first_seen"))


def _earlier_codes(first_seen: Column, admittime: Column) -> Column:
    earlier = F.map_filter(first_seen, lambda k, v: v < admittime)
    return F.coalesce(F.array_sort(F.map_keys(earlier)), F.array().cast("array<string>"))


def prior_admission_counts(admissions: DataFrame) -> DataFrame:
    """Per ``(subject_id, admittime)``: ``n_prior_admissions``, the patient's admissions at earlier times.

    Admissions are counted per instant, then summed over earlier instants with bucketed running
    sums, so a patient with very many admissions is still split across tasks.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("admittime"))
    per_time = (admissions.where(F.col("admittime").isNotNull())
                .groupBy("subject_id", "admittime").agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_t", micros))
    summed = prefix_sums(per_time, "_t", ["_c"], ["subject_id"], prefix="_prior")
    return summed.select("subject_id", "admittime", F.col("_prior_c").cast("int").alias("n_prior_admissions"))


def prior_history_codes(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per admission, the sorted distinct codes of the patient's strictly earlier admissions.

    Admissions at the same instant, and the admission itself, do not count. Output:
    ``hadm_id, subject_id, n_prior_admissions, codes``.
    """
    per_patient = first_seen_codes(admissions, diagnoses)
    adm = admissions.select("hadm_id", "subject_id", "admittime").join(
        prior_admission_counts(admissions), ["subject_id", "admittime"], "left")
    joined = adm.join(per_patient, "subject_id", "left")
    return joined.select("hadm_id", "subject_id", "n_prior_admissions",
                         _earlier_codes(F.col("first_seen"), F.col("admittime")).alias("codes"))


def history_flags(admissions: DataFrame, diagnoses: DataFrame, codes: list[str] = HISTORY_CODES) -> DataFrame:
    """Per admission, one 0.0/1.0 flag per listed code: was it diagnosed at a strictly earlier admission?

    Every admission appears; patients with no listed code get all zeros.
    """
    per_patient = first_seen_codes(admissions, diagnoses, codes)
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    joined = adm.join(per_patient, "subject_id", "left")
    flags = F.transform(F.array(*[F.lit(c) for c in codes]),
                        lambda c: F.when(F.try_element_at(F.col("first_seen"), c) < F.col("admittime"), F.lit(1.0))
                        .otherwise(F.lit(0.0)))
    return joined.select("hadm_id", flags.alias("flags"))

"""Demographic features: age at admission, equal-frequency age buckets, a shared category dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import age_in_years
from hourglass.operators.ranking import materialize
from hourglass.operators.scaling import fit_quantiles

# Names of the five age buckets, youngest first.
AGE_BUCKET_NAMES = ["very-young", "young", "normal", "old", "very-old"]
AGE_SPLIT_PROBS = (0.2, 0.4, 0.6, 0.8)
UNKNOWN_MARITAL = "UNKNOWN_MARITAL"
CATEGORY_COLUMNS = ["age_bucket", "ethnicity", "marital_status", "insurance"]


def admission_age(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions with their patient's gender and the age at admission in nearest whole years.

    Admissions whose patient is missing drop. Output: ``hadm_id, subject_id, gender, age`` plus
    the admission columns needed downstream.
    """
    adm = admissions.select("hadm_id", "subject_id", "admittime", "ethnicity", "marital_status",
                            "insurance", "hospital_expire_flag")
    pat = patients.select("subject_id", "gender", "dob")
    joined = adm.join(pat, "subject_id", "inner")
    return joined.withColumn("age", age_in_years(F.col("dob"), F.col("admittime")))


def age_split_points(ages: DataFrame, exact: bool = True, accuracy: int = 10_000) -> list[int]:
    """Split points of the age distribution at 20, 40, 60 and 80 percent (four scalars).

    Exact: the smallest age with at least ``p x n`` ages at or below it. Otherwise a quantile
    sketch whose rank error is about ``n / accuracy``.
    """
    if exact:
        state = fit_quantiles(ages.select(F.lit(0).alias("_g"), F.col("age").cast("double").alias("age")),
                              group="_g", value="age", probs=AGE_SPLIT_PROBS)
        row = state.first()
        return [] if row is None else [int(row[f"q{round(p * 100):02d}"]) for p in AGE_SPLIT_PROBS]
    row = ages.agg(F.percentile_approx("age", list(AGE_SPLIT_PROBS), accuracy).alias("q")).first()
    return [] if row is None or row["q"] is None else [int(v) for v in row["q"]]


def assign_age_buckets(ages: DataFrame, splits: list[int]) -> DataFrame:
    """``bucket`` = number of distinct split points at or below the age; ``age_bucket`` its name."""
    distinct_splits = sorted(set(splits))
    if distinct_splits:
        bucket = F.size(F.filter(F.array(*[F.lit(s) for s in distinct_splits]), lambda s: s <= F.col("age")))
    else:
        bucket = F.lit(0)
    names = F.array(*[F.lit(n) for n in AGE_BUCKET_NAMES])
    return (ages.withColumn("bucket", bucket.cast("int"))
            .withColumn("age_bucket", F.element_at(names, F.col("bucket") + 1)))


def age_buckets(admissions: DataFrame, patients: DataFrame, exact: bool = True) -> DataFrame:
    """Admissions with age, bucket index and bucket name."""
    ages = admission_age(admissions, patients)
    return assign_age_buckets(ages, age_split_points(ages, exact))


def category_values(bucketed: DataFrame) -> DataFrame:
    """The four categorical columns, null marital status replaced by ``UNKNOWN_MARITAL``."""
    return bucketed.withColumn("marital_status", F.coalesce(F.col("marital_status"), F.lit(UNKNOWN_MARITAL)))


def fit_category_dictionary(categorical: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Distinct values of all ``columns`` in one id space, numbered from 0 in code-point order.

    Equal text in different columns shares an id. The distinct values are dictionary-sized, so
    the numbering window runs over that small set only.
    """
    stacked = categorical.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("value"))
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    return distinct.select("value", (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias("id"))


def encode_categories(categorical: DataFrame, dictionary: DataFrame, columns=CATEGORY_COLUMNS,
                      unknown: int | None = None) -> DataFrame:
    """Replace each categorical column by its dictionary id; ``features`` holds the ids as floats.

    Values that the dictionary lacks get the id ``unknown``.
    The dictionary is written once and joined per column, so it may hold any number of values.
    """
    dictionary = materialize(dictionary.select("value", "id"))
    out = categorical
    for c in columns:
        ids = dictionary.select(F.col("value").alias("_value"), F.col("id").alias(f"{c}_id"))
        out = out.join(ids, F.col(c) == F.col("_value"), "left").drop("_value")
        if unknown is not None:
            known = F.coalesce(F.col(f"{c}_id"), F.lit(unknown))
            out = out.withColumn(f"{c}_id", F.when(F.col(c).isNotNull(), known))
    return out.withColumn("features", F.array(*[F.col(f"{c}_id") for c in columns]).cast("array<float>"))


def static_demographic_features(admissions: DataFrame, patients: DataFrame, exact: bool = True) -> tuple[DataFrame, DataFrame]:
    """Four categorical ids per admission and the dictionary they come from: ``(features, dictionary)``."""
    categorical = category_values(age_buckets(admissions, patients, exact))
    dictionary = fit_category_dictionary(categorical)
    return encode_categories(categorical, dictionary), dictionary

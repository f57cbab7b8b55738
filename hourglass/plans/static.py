"""History, demographics and the temporal-static tensor, plus the exact split and training batches of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import demographics as demo
from hourglass.operators import history
from hourglass.operators.common import collect_bounded
from hourglass.operators.ranking import exact_split as _exact_split
from hourglass.operators.ranking import materialize, shuffled_batches
from hourglass.plans.hourly import HourlyJob
from hourglass.sources.tables import Tables

N_DEMOGRAPHIC = len(demo.CATEGORY_COLUMNS)


def prior_history_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct diagnosis codes of each admission's strictly earlier admissions of the same patient."""
    t = Tables(spark, data_dir)
    return history.prior_history_codes(t.admissions, t.diagnoses_icd)


def history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-five prior-diagnosis flags per admission in the fixed code order."""
    t = Tables(spark, data_dir)
    return history.history_flags(t.admissions, t.diagnoses_icd)


def admission_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with gender and age at admission in nearest whole years."""
    t = Tables(spark, data_dir)
    return demo.admission_age(t.admissions, t.patients).select("hadm_id", "subject_id", "gender", "age")


def age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency age buckets from exact percentile split points."""
    t = Tables(spark, data_dir)
    return demo.age_buckets(t.admissions, t.patients, exact=True).select("hadm_id", "age", "bucket", "age_bucket")


def age_buckets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age buckets from sketch-based percentile split points."""
    t = Tables(spark, data_dir)
    return demo.age_buckets(t.admissions, t.patients, exact=False).select("hadm_id", "age", "bucket", "age_bucket")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared dictionary of demographic category values and their ids."""
    t = Tables(spark, data_dir)
    categorical = demo.category_values(demo.age_buckets(t.admissions, t.patients))
    return demo.fit_category_dictionary(categorical)


def static_demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age bucket, ethnicity, marital status and insurance ids per admission."""
    t = Tables(spark, data_dir)
    features, _ = demo.static_demographic_features(t.admissions, t.patients)
    return features.select("hadm_id", "age", "age_bucket", "features")


def mortality_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-hospital mortality by age bucket and insurance."""
    t = Tables(spark, data_dir)
    b = demo.age_buckets(t.admissions, t.patients)
    return (b.groupBy("age_bucket", "insurance")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
            .withColumn("rate", F.col("deaths") / F.col("n")))


class TemporalStaticJob:
    """The hourly tensor with history flags and demographic ids appended to every step.

    ``demographics`` (``hadm_id, features``) is used as given instead of fitted.
    """

    def __init__(self, tables: Tables, hourly: HourlyJob | None = None, codes=history.HISTORY_CODES,
                 demographics: DataFrame | None = None):
        self.demographics = demographics
        self.t = tables
        self.hourly = hourly or HourlyJob(tables)
        self.codes = list(codes)

    def dataset(self) -> DataFrame:
        t = self.t
        static = self.demographics
        if static is None:
            static, _ = demo.static_demographic_features(t.admissions, t.patients)
        flags = history.history_flags(t.admissions, t.diagnoses_icd, self.codes)
        zeros = F.array_repeat(F.lit(0.0), len(self.codes))
        joined = (self.hourly.dataset.join(static.select("hadm_id", "features"), "hadm_id", "inner")
                  .join(flags, "hadm_id", "left"))
        extra = F.concat(F.coalesce(F.col("flags"), zeros).cast("array<float>"), F.col("features"))
        seq = F.transform("seq", lambda step: F.concat(step, extra))
        return joined.select("hadm_id", "label", seq.alias("seq"))

    def feature_names(self) -> list[tuple[str, str]]:
        """Kind and name of the features of every step, in their order."""
        return [*(("temporal", name) for name, _ in self.hourly.features), *(("history", c) for c in self.codes),
                *(("demographic", c) for c in demo.CATEGORY_COLUMNS)]

    def feature_order(self) -> DataFrame:
        rows = [(i, kind, name) for i, (kind, name) in enumerate(self.feature_names())]
        return self.t.spark.createDataFrame(rows, "position int, kind string, name string")


def temporal_static_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 48-step tensor with 25 history flags and 4 demographic ids on every step."""
    return TemporalStaticJob(Tables(spark, data_dir)).dataset()


def hourly_feature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of every step of the temporal-static tensor holds which feature.

    The temporal features are the concepts with a plausible value on the hourly grid, so nothing is fitted.
    """
    tables = Tables(spark, data_dir)
    job = HourlyJob(tables)
    found = job.plausible.where(F.col("hour").between(0, job.hours - 1)).select("concept").distinct()
    names = sorted(r.concept for r in collect_bounded(found, what="feature list"))
    return TemporalStaticJob(tables, HourlyJob(tables, features=[(name, 0.0) for name in names])).feature_order()


def dataset_ids(tables: Tables) -> DataFrame:
    """The admissions of the temporal-static dataset: with a plausible value, a label and a known patient."""
    labelled = tables.admissions.where(F.col("hospital_expire_flag").isNotNull()) \
        .join(tables.patients.select("subject_id"), "subject_id", "left_semi").select("hadm_id")
    return HourlyJob(tables).plausible.select("hadm_id").distinct().join(labelled, "hadm_id", "left_semi")


def exact_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Deterministic 60/20/20 split of the temporal-static dataset's admissions, exact sizes."""
    return _exact_split(materialize(dataset_ids(Tables(spark, data_dir))), "hadm_id", (0.6, 0.2, 0.2), ("train", "validation", "test"), seed)


def training_batches(spark: SparkSession, data_dir: str, seed: int = 0, batch_size: int = 100) -> DataFrame:
    """The train part shuffled by seed and cut into batches of 100."""
    train = exact_split(spark, data_dir, seed).where(F.col("part") == "train").select("hadm_id")
    return shuffled_batches(materialize(train), "hadm_id", batch_size, seed + 1)


def dataset_checks(dataset: DataFrame, n_features: int, admissions: DataFrame, hours: int = 48) -> DataFrame:
    """Violation counts of the faults tensor consumers cannot tolerate, one row per check."""
    known = admissions.select("hadm_id", F.lit(True).alias("_known"))
    steps = F.coalesce(F.size("seq"), F.lit(0))
    wrong_width = F.size(F.filter("seq", lambda s: F.size(s) != n_features))
    null_cells = F.aggregate("seq", F.lit(0), lambda acc, s: acc + F.size(F.filter(s, lambda x: x.isNull() | F.isnan(x))))
    per_row = dataset.join(known, "hadm_id", "left").select(
        "hadm_id",
        F.col("label").isNull().alias("null_label"),
        (steps != hours).alias("wrong_steps"),
        F.coalesce(wrong_width, F.lit(0)).alias("wrong_width"),
        F.coalesce(null_cells, F.lit(0)).alias("null_cell"),
        F.col("_known").isNull().alias("unknown_admission"))
    totals = per_row.agg(
        (F.count(F.lit(1)) - F.count_distinct("hadm_id")).alias("repeated_id"),
        F.count_if("null_label").alias("null_label"),
        F.count_if("wrong_steps").alias("wrong_steps"),
        F.sum("wrong_width").alias("wrong_width"),
        F.sum("null_cell").alias("null_cell"),
        F.count_if("unknown_admission").alias("unknown_admission"))
    checks = ["repeated_id", "null_label", "wrong_steps", "wrong_width", "null_cell", "unknown_admission"]
    stack = ", ".join(f"'{c}', cast(coalesce({c}, 0) as bigint)" for c in checks)
    return totals.selectExpr(f"stack({len(checks)}, {stack}) as (check, n_violations)")


def assert_dataset_valid(checks: DataFrame) -> None:
    """Raise when any check of :func:`dataset_checks` has violations (strict mode of the job)."""
    bad = [(r["check"], r["n_violations"]) for r in checks.where(F.col("n_violations") > 0).collect()]
    if bad:
        raise ValueError(f"dataset violates its invariants: {bad}")


def dataset_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per check of the hourly tensor dataset."""
    t = Tables(spark, data_dir)
    job = HourlyJob(t)
    return dataset_checks(job.dataset, len(job.features), t.admissions, job.hours)

"""Data profiles and quality reports of the observation tables, and the repeatable development sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import parse_decimal, seconds_between
from hourglass.operators import cleaning
from hourglass.operators.cohort import map_item_concepts
from hourglass.operators.ranking import global_rank, materialize
from hourglass.operators.scaling import fit_quantiles
from hourglass.plans.hourly import HourlyJob
from hourglass.sources.sinks import write_table
from hourglass.sources.tables import Tables


def _listed_distinct(t: Tables, columns: list[str]) -> DataFrame:
    """Distinct observations (one per row_id) of listed items with their concept and item unit."""
    events = t.chartevents.select("row_id", "itemid", *columns)
    return map_item_concepts(events, t.item_concepts, columns=("concept", "unit")).distinct()


def concept_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept: rows, admissions, missing, malformed and implausible values, range and mean."""
    t = Tables(spark, data_dir)
    rows = _listed_distinct(t, ["hadm_id", "valuenum"]).withColumn("value", parse_decimal("valuenum"))
    implausible = F.col("value").isNotNull() & ~cleaning.plausible_condition(t.value_limits, cleaning.INTENDED)
    return rows.groupBy("concept").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("hadm_id").alias("n_admissions"),
        F.count_if(F.col("valuenum").isNull()).alias("n_null"),
        F.count_if(F.col("valuenum").isNotNull() & F.col("value").isNull()).alias("n_unparseable"),
        F.count_if(implausible).alias("n_implausible"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


def distinct_admissions_per_item_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per raw item id: exact physical row count and a HyperLogLog estimate of distinct admissions."""
    ce = Tables(spark, data_dir).chartevents
    return ce.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.approx_count_distinct("hadm_id", rsd).alias("n_admissions"))


def late_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept, how long after measurement observations are recorded."""
    t = Tables(spark, data_dir)
    rows = _listed_distinct(t, ["charttime", "storetime"]).where(F.col("storetime").isNotNull())
    delay = seconds_between("charttime", "storetime")
    rows = rows.withColumn("delay", delay)
    return rows.groupBy("concept").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay") > 3600).alias("n_late"),
        F.count_if(F.col("delay") > 86400).alias("n_very_late"),
        F.count_if(F.col("delay") < 0).alias("n_negative"),
        F.max("delay").alias("max_delay_seconds"))


def chartevents_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending physical rows per data problem of chartevents."""
    t = Tables(spark, data_dir)
    return cleaning.chartevents_quality_checks(t.chartevents, t.admissions, t.item_concepts)


def quarantine_bad_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort observation labelled ok, unparseable or implausible."""
    job = HourlyJob(Tables(spark, data_dir))
    return cleaning.quarantine_status(job.extract, job.t.value_limits, cleaning.INTENDED)


def write_quarantine(statuses: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write accepted rows to the clean table and rejected rows, with their reason, to the quarantine table."""
    write_table(statuses.where(F.col("status") == "ok"), clean_path)
    write_table(statuses.where(F.col("status") != "ok"), quarantine_path)


def admission_observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort admission: observations, concepts, valid values and the span of valid hours."""
    job = HourlyJob(Tables(spark, data_dir))
    rows = job.extract.withColumn("value", parse_decimal("valuenum"))
    valid = F.col("value").isNotNull() & cleaning.plausible_condition(job.t.value_limits, cleaning.INTENDED)
    valid_hour = F.when(valid, F.col("hour").cast("int"))
    return rows.groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct("concept").alias("n_concepts"), F.count(valid_hour).alias("n_valid"),
        F.min(valid_hour).alias("first_hour"), F.max(valid_hour).alias("last_hour"))


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of dataset admissions with an observed value per feature concept and grid hour."""
    job = HourlyJob(Tables(spark, data_dir))
    cells = materialize(job.plausible.select("hadm_id", "concept", "hour").distinct())
    n_adm = cells.select("hadm_id").distinct().count()
    on_grid = cells.where(F.col("hour").between(0, job.hours - 1))
    observed = on_grid.groupBy("concept", "hour").agg(F.count(F.lit(1)).alias("n_observed"))
    series = on_grid.select("concept", "hadm_id").distinct().groupBy("concept").agg(F.count(F.lit(1)).alias("n_series"))
    grid = series.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(job.hours - 1))))
    n_obs = F.coalesce("n_observed", F.lit(0)).cast("long")
    return grid.join(observed, ["concept", "hour"], "left").select(
        "concept", F.col("hour").cast("int"), n_obs.alias("n_observed"), (n_obs / F.lit(n_adm)).alias("share"), "n_series")


DEVELOPMENT_SAMPLE_ROWS = 500_000


def sample_first_rows(chartevents: DataFrame, n: int = DEVELOPMENT_SAMPLE_ROWS, key: str = "row_id") -> DataFrame:
    """The first ``n`` rows in ``key`` order, copies counted as rows.

    A quantile sketch of the key gives a threshold below which at least ``n`` rows lie (doubling
    the share until the count confirms it); the filter on it prunes Parquet row groups, and only
    the candidate rows get an exact distributed rank. No task ever holds more than its bucket.
    """
    total = chartevents.count()
    if total <= n:
        return chartevents
    share = min(1.0, 1.1 * n / total + 1e-4)
    while True:
        threshold = chartevents.agg(F.percentile_approx(key, share, 100_000).alias("t")).first()["t"]
        candidates = chartevents.where(F.col(key) <= F.lit(threshold))
        if share >= 1.0 or candidates.count() >= n:
            break
        share = min(1.0, share * 2)
    ranked = global_rank(candidates, [key])
    return ranked.where(F.col("rank") < F.lit(n)).drop("rank")


def development_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500,000 chartevents rows in row_id order, for fast trial runs."""
    return sample_first_rows(Tables(spark, data_dir).chartevents)


def write_development_sample(spark: SparkSession, data_dir: str, out_path: str, n: int = DEVELOPMENT_SAMPLE_ROWS) -> Tables:
    """Write the sample and return tables that read it in place of the full chartevents."""
    write_table(sample_first_rows(Tables(spark, data_dir).chartevents, n), out_path)
    return Tables(spark, data_dir, overrides={"chartevents": out_path})


def item_agreement(values: DataFrame) -> DataFrame:
    """How well each item's values agree with those of its concept's other items.

    ``values`` has ``itemid, concept, hadm_id, value``. They are counted per item and distinct value
    first; these counts, not the rows, are then repeated for every other item of the concept.
    """
    counts = materialize(values.groupBy("itemid", "concept", "value").agg(F.count(F.lit(1)).alias("times")))
    items = values.groupBy("itemid", "concept").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hadm_id").alias("n_admissions"))
    own = fit_quantiles(counts, "itemid", probs=(0.5,), weight="times").select("itemid", F.col("q50").alias("median"))
    against = counts.select("itemid", "concept").distinct().withColumnRenamed("itemid", "judged")
    others = fit_quantiles(counts.join(against, "concept").where("itemid <> judged"), "judged", probs=(0.05, 0.5, 0.95), weight="times")
    others = others.select(F.col("judged").alias("itemid"), F.col("q05").alias("other_p05"), F.col("q50").alias("other_median"),
                           F.col("q95").alias("other_p95"))
    outside = F.when((F.col("value") < F.col("other_p05")) | (F.col("value") > F.col("other_p95")), F.col("times")).otherwise(0)
    shares = counts.join(others, "itemid").groupBy("itemid").agg((F.sum(outside) / F.sum("times")).alias("share_outside"))
    return items.join(own, "itemid").join(others, "itemid", "left").join(shares, "itemid", "left").select(
        "itemid", "concept", "n", "n_admissions", "median", "other_p05", "other_median", "other_p95", "share_outside")


def item_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed item ids beside the rest of their concept, to find alarm limits, scores and other units among them."""
    rows = _listed_distinct(Tables(spark, data_dir), ["hadm_id", "valuenum"]).withColumn("value", parse_decimal("valuenum"))
    celsius = F.round(cleaning.fahrenheit_to_celsius(F.col("value")), 3)
    value = F.when(F.col("unit") == "degF", celsius).otherwise(F.col("value"))
    return item_agreement(rows.where(F.col("value").isNotNull()).select("itemid", "concept", "hadm_id", value.alias("value")))

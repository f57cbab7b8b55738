"""The hourly job: cohort observations to a labelled 48-hour x feature tensor per admission.

Stages, each a lazy DataFrame built once per :class:`HourlyJob`:

1. ``extract``: listed items, cohort admissions (an ICU stay of at least a day), hours 0..48.
2. ``plausible``: parsed values passing the rule preset, Fahrenheit converted.
3. ``scaled``: per-concept percentile-range (or max) scaling, fitted on hours 0..48.
4. ``means``: hourly means for hours 0..47; ``filled``: series carried forward and back-filled.
5. ``item_means``: per-concept mean of the filled grid; ``features``: those concepts by name.
6. ``tensor``: every admission with a plausible value, missing series imputed; ``dataset`` adds labels.

Only the feature list (bounded by the item dictionary) is read on the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import hours_since
from hourglass.operators import cleaning, grid, scaling
from hourglass.operators.cohort import (
    OBSERVATION_EXTRACT_COLUMNS, hour_offsets, icu_cohort as _icu_cohort, listed_observations as _listed,
    observation_extract as _extract,
)
from hourglass.operators.ranking import materialize
from hourglass.session import checkpoint_root, run_folder
from hourglass.sources.sinks import read_tensor_dataset, write_tensor_dataset
from hourglass.sources.tables import Tables


class HourlyJob:
    """The stages of the hourly job over one set of tables, with its parameters.

    ``values`` replaces the plausible chart values by others with ``hadm_id, concept, hour, value``.
    ``scaler`` and ``features`` (names with grid means) are used as given instead of fitted.
    ``admission_ids`` names the admissions to build when some of them may lack values.
    """

    def __init__(self, tables: Tables, preset: str = cleaning.INTENDED, scaling_method: str = "quantile",
                 exact: bool = True, hours: int = grid.GRID_HOURS, min_stay_days: float = 1.0,
                 materialize: bool = True, hour_binning: str = "round",
                 values: DataFrame | None = None, scaler: DataFrame | None = None,
                 features: list[tuple[str, float]] | None = None, admission_ids: DataFrame | None = None):
        if admission_ids is not None:
            self.admission_ids = admission_ids
        if values is not None:
            self.plausible = values
        if scaler is not None:
            self.scaler_state = scaler
        if features is not None:
            self.features = features
        self.t = tables
        self.preset = preset
        self.scaling_method = scaling_method
        self.exact = exact
        self.hours = hours
        self.min_stay_days = min_stay_days
        self.materialize = materialize
        self.hour_binning = hour_binning

    @cached_property
    def extract(self) -> DataFrame:
        t = self.t
        return _extract(t.chartevents, t.admissions, t.icustays, t.item_concepts,
                        min_stay_days=self.min_stay_days, window=(0, self.hours), hour_binning=self.hour_binning)

    @cached_property
    def plausible(self) -> DataFrame:
        return cleaning.plausible_values(self.extract, self.t.value_limits, self.preset)

    @cached_property
    def scaler_state(self) -> DataFrame:
        if self.scaling_method == "max":
            return scaling.fit_max(self.plausible)
        if self.exact:
            return scaling.fit_quantiles(self.plausible)
        return scaling.fit_quantiles_approx(self.plausible)

    @cached_property
    def scaled(self) -> DataFrame:
        return scaling.scale_values(self.plausible, self.scaling_method, self.exact, self.scaler_state)

    @cached_property
    def stored_scaled(self) -> DataFrame:
        """The scaled observations written once to the shared checkpoint folder.

        The feature list, the admission set and the tensor all read this copy, so the cleaning
        and scaling stages run once, and lost executors re-read files instead of recomputing.
        """
        checkpoint_root(self.t.spark)
        return self.scaled.select("hadm_id", "concept", "hour", "scaled").checkpoint(eager=True)

    @cached_property
    def means(self) -> DataFrame:
        source = self.stored_scaled if self.materialize else self.scaled
        return grid.hourly_means(source, hours=self.hours)

    @cached_property
    def filled(self) -> DataFrame:
        return grid.filled_series(self.means, self.hours)

    @cached_property
    def item_means(self) -> DataFrame:
        return grid.grid_item_means(self.filled, self.hours)

    @cached_property
    def features(self) -> list[tuple[str, float]]:
        return grid.feature_list(self.item_means)

    @cached_property
    def admission_ids(self) -> DataFrame:
        source = self.stored_scaled if self.materialize else self.plausible
        return source.select("hadm_id").distinct()

    @cached_property
    def tensor(self) -> DataFrame:
        return grid.impute_tensor(self.admission_ids, self.filled, self.features, self.hours)

    @cached_property
    def dataset(self) -> DataFrame:
        labels = self.t.admissions.select("hadm_id", F.col("hospital_expire_flag").alias("label"))
        return (self.tensor.join(labels, "hadm_id", "inner").where(F.col("label").isNotNull())
                .select("hadm_id", "label", "seq"))

    def feature_order(self) -> DataFrame:
        """``(position, kind, name)`` of the temporal features of :attr:`dataset`."""
        spark = self.t.spark
        rows = [(i, "temporal", name) for i, (name, _) in enumerate(self.features)]
        return spark.createDataFrame(rows, "position int, kind string, name string")


def _job(spark: SparkSession, data_dir: str, **kw) -> HourlyJob:
    return HourlyJob(Tables(spark, data_dir), **kw)


# ---- stage queries -------------------------------------------------------------------------

def icu_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with an ICU stay of at least one day and their number of such stays."""
    return _icu_cohort(Tables(spark, data_dir).icustays)


def listed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observations whose item id is in the item dictionary, with concept and source system."""
    t = Tables(spark, data_dir)
    return _listed(t.chartevents, t.item_concepts)


def observation_hour_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds and rounded hours of each observation after admission, with window and grid flags."""
    t = Tables(spark, data_dir)
    return hour_offsets(t.chartevents, t.admissions)


def observation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort observations of listed items in hours 0..48, with concept and hour: the first stage."""
    return _job(spark, data_dir).extract.select(*OBSERVATION_EXTRACT_COLUMNS)


def typed_chartevents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chartevents row with its numeric text parsed to a finite number or null."""
    return cleaning.typed_chartevents(Tables(spark, data_dir).chartevents)


def deduplicated_chartevents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chartevents row_id with its number of re-delivered copies."""
    ce = Tables(spark, data_dir).chartevents.select(
        "row_id", "subject_id", "hadm_id", "itemid", "charttime", "storetime", "valuenum")
    return cleaning.deduplicate_rows(ce)


def plausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible values under the intended rules, Fahrenheit temperatures converted to Celsius."""
    return _job(spark, data_dir).plausible.select("row_id", "hadm_id", "concept", "hour", "value")


def plausible_values_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible values under the effective rules, with no unit conversion."""
    job = _job(spark, data_dir, preset=cleaning.EFFECTIVE)
    return job.plausible.select("row_id", "hadm_id", "concept", "hour", "value")


def item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th and 95th percentile of each concept's plausible values."""
    return scaling.fit_quantiles(_job(spark, data_dir).plausible)


def item_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 5th and 95th percentiles of each concept's plausible values."""
    return scaling.fit_quantiles_approx(_job(spark, data_dir).plausible)


def item_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed maximum of each concept's plausible values."""
    return scaling.fit_max(_job(spark, data_dir).plausible)


def quantile_scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible values scaled by their concept's 5th-95th percentile range."""
    return _job(spark, data_dir).scaled.select("row_id", "hadm_id", "concept", "hour", "scaled")


def max_scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible values scaled by their concept's signed maximum."""
    job = _job(spark, data_dir, scaling_method="max")
    return job.scaled.select("row_id", "hadm_id", "concept", "hour", "scaled")


def hourly_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled value per admission, concept and grid hour, long form."""
    return _job(spark, data_dir, materialize=False).means.select("hadm_id", "concept", "hour", "n", "mean_value")


def hourly_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 48-element series per admission and concept, null for empty hours."""
    return grid.series_arrays(_job(spark, data_dir, materialize=False).means)


def filled_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly grid in long form, with which cells were observed."""
    return grid.filled_grid_long(_job(spark, data_dir, materialize=False).filled)


def grid_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-concept mean over the filled grid: the imputation value of missing series."""
    return _job(spark, data_dir, materialize=False).item_means.select("concept", "n_admissions", "mean_value")


def imputed_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete admission x feature x hour grid with imputed series marked."""
    job = _job(spark, data_dir)
    return grid.imputed_grid_long(job.admission_ids, job.filled, job.features, job.hours)


def hourly_temporal_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 48 x F tensor per cohort admission, quantile-scaled, filled and imputed."""
    return _job(spark, data_dir).dataset


def laboratory_values(tables: Tables, min_stay_days: float = 1.0, hours: int = grid.GRID_HOURS,
                      preset: str = cleaning.INTENDED) -> DataFrame:
    """Plausible laboratory results of cohort admissions in the units of their concepts: ``hadm_id, concept, hour, value``."""
    t = tables
    cohort = _icu_cohort(t.icustays, min_stay_days).select("hadm_id")
    anchors = t.admissions.select("hadm_id", "admittime").join(cohort, "hadm_id", "left_semi")
    results = t.labevents.select("hadm_id", "itemid", "charttime", "valuenum")
    concepts = t.lab_concepts.select("itemid", "concept", "factor").distinct()
    rows = results.join(concepts, "itemid").join(anchors, "hadm_id").select(
        "hadm_id", "itemid", "concept", hours_since("admittime", "charttime").alias("hour"),
        (F.col("valuenum") * F.col("factor")).alias("value"))
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    return rows.where(F.col("hour").between(0, hours) & finite & cleaning.plausible_condition(t.value_limits, preset)) \
        .select("hadm_id", "concept", "hour", "value")


def hourly_lab_job(tables: Tables) -> HourlyJob:
    """The hourly job over chart values and laboratory results, pooled by concept before anything is fitted."""
    charted = HourlyJob(tables).plausible.select("hadm_id", "concept", "hour", "value")
    return HourlyJob(tables, values=materialize(charted.unionByName(laboratory_values(tables))))


def hourly_lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tensor per cohort admission from bedside observations and laboratory results together."""
    path = run_folder(spark, "hourly_lab_features")
    job = hourly_lab_job(Tables(spark, data_dir))
    write_tensor_dataset(job.dataset, job.feature_order(), path)
    return read_tensor_dataset(spark, path)[0]


def hourly_temporal_dataset_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled tensor built with max scaling."""
    return _job(spark, data_dir, scaling_method="max").dataset


def hourly_temporal_dataset_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled tensor scaled with sketch-based percentiles, for inputs too large to rank exactly."""
    return _job(spark, data_dir, exact=False).dataset

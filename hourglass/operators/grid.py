"""Hourly grid: hourly means, 48-element series, gap filling, grid means, imputation and tensors.

Each admission's series is at most ``hours`` cells, so series are held as arrays and every step
after the hourly mean works on bounded rows: one row per (admission, concept) or per admission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.common import collect_bounded

GRID_HOURS = 48


def hourly_means(scaled: DataFrame, value: str = "scaled", hours: int = GRID_HOURS) -> DataFrame:
    """Mean per ``(hadm_id, concept, hour)`` for hours ``0..hours-1``: ``n`` and ``mean_value``."""
    return (scaled.where(F.col("hour").between(0, hours - 1))
            .groupBy("hadm_id", "concept", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_value")))


def _hour_map(means: DataFrame) -> DataFrame:
    return (means.groupBy("hadm_id", "concept")
            .agg(F.map_from_entries(F.collect_list(F.struct("hour", "mean_value"))).alias("_m")))


def series_arrays(means: DataFrame, hours: int = GRID_HOURS) -> DataFrame:
    """One ``hours``-element array per ``(hadm_id, concept)``; empty hours are null."""
    series = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.try_element_at(F.col("_m"), h))
    return _hour_map(means).select("hadm_id", "concept", series.alias("series"),
                                   F.size(F.map_keys("_m")).alias("n_hours"))


def _sorted_entries(means: DataFrame) -> DataFrame:
    return (means.groupBy("hadm_id", "concept")
            .agg(F.array_sort(F.collect_list(F.struct("hour", "mean_value"))).alias("_e")))


def _runs(entries: Column, hours: int, cell) -> Column:
    """Concatenate, for each observed hour i (sorted), ``cell(entry, start, end)`` covering hours [start, end).

    The first observed hour also covers the leading gap (start 0); each one lasts until the next
    observed hour, the last until the end of the grid. Work is linear in the observed hours.
    """
    n = F.size(entries)

    def run(e, i):
        start = F.when(i == 0, F.lit(0)).otherwise(e["hour"])
        end = F.when(i + 1 < n, F.get(entries, i + 1)["hour"]).otherwise(F.lit(hours))
        return cell(e, start, end)

    return F.flatten(F.transform(entries, run))


def filled_series(means: DataFrame, hours: int = GRID_HOURS) -> DataFrame:
    """Gap-filled series per ``(hadm_id, concept)``: carry forward, then fill the leading gap from the first value.

    Output: ``hadm_id, concept, filled array<double>, observed array<boolean>``.
    """
    e = F.col("_e")
    filled = _runs(e, hours, lambda x, start, end: F.array_repeat(x["mean_value"], end - start))
    observed = _runs(e, hours, lambda x, start, end: F.concat(
        F.array_repeat(F.lit(False), x["hour"] - start), F.array(F.lit(True)),
        F.array_repeat(F.lit(False), end - x["hour"] - 1)))
    return _sorted_entries(means).select("hadm_id", "concept", filled.alias("filled"), observed.alias("observed"))


def filled_grid_long(filled: DataFrame) -> DataFrame:
    """Long form of :func:`filled_series`: ``hadm_id, concept, hour, value, observed``."""
    z = F.arrays_zip(F.col("filled").alias("value"), F.col("observed").alias("observed"))
    return filled.select("hadm_id", "concept", F.posexplode(z).alias("hour", "cell")).select(
        "hadm_id", "concept", F.col("hour").cast("int"), F.col("cell.value").alias("value"),
        F.col("cell.observed").alias("observed"))


def grid_item_means(filled: DataFrame, hours: int = GRID_HOURS) -> DataFrame:
    """Mean of each concept over all filled cells; every series contributes its ``hours`` cells equally."""
    total = F.aggregate("filled", F.lit(0.0), lambda acc, x: acc + x)
    return (filled.groupBy("concept")
            .agg(F.count(F.lit(1)).alias("n_admissions"),
                 (F.sum(total) / (F.count(F.lit(1)) * F.lit(hours))).alias("mean_value")))


def feature_list(item_means: DataFrame) -> list[tuple[str, float]]:
    """Features of the tensor: concepts having a grid mean, sorted by name in code-point order.

    The list is bounded by the item dictionary's concepts; it is the only thing read on the driver.
    """
    rows = collect_bounded(item_means.where(F.col("mean_value").isNotNull()).select("concept", "mean_value"),
                           what="feature list")
    return sorted(((r["concept"], float(r["mean_value"])) for r in rows), key=lambda t: t[0].encode("utf-8"))


def admission_series_maps(filled: DataFrame) -> DataFrame:
    """Per admission, a map from concept to its filled series (at most one entry per feature)."""
    return (filled.groupBy("hadm_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("concept", "filled"))).alias("series")))


def impute_tensor(admissions_ids: DataFrame, filled: DataFrame, features: list[tuple[str, float]],
                  hours: int = GRID_HOURS) -> DataFrame:
    """Hour-major ``hours x F`` float matrix per admission; a missing series takes the feature's grid mean.

    ``admissions_ids`` has one ``hadm_id`` per admission of the dataset (admissions seen only in
    the boundary hour included). Output: ``hadm_id, seq array<array<float>>``.
    """
    maps = admission_series_maps(filled)
    joined = admissions_ids.join(maps, "hadm_id", "left")
    m = F.col("series")

    def step(h):
        return F.array(*[F.coalesce(F.get(F.try_element_at(m, F.lit(name)), h), F.lit(mean))
                         for name, mean in features]).cast("array<float>")

    seq = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), step)
    return joined.select("hadm_id", seq.alias("seq"))


def imputed_grid_long(admissions_ids: DataFrame, filled: DataFrame, features: list[tuple[str, float]],
                      hours: int = GRID_HOURS) -> DataFrame:
    """Every ``(admission, feature, hour)`` cell with ``value`` and whether the series was ``imputed``."""
    maps = admission_series_maps(filled)
    joined = admissions_ids.join(maps, "hadm_id", "left")
    m = F.col("series")
    cells = F.array(*[
        F.struct(F.lit(name).alias("concept"),
                 F.coalesce(F.try_element_at(m, F.lit(name)), F.array_repeat(F.lit(mean), hours)).alias("values"),
                 F.try_element_at(m, F.lit(name)).isNull().alias("imputed"))
        for name, mean in features])
    per_feature = joined.select("hadm_id", F.inline(cells))
    return per_feature.select("hadm_id", "concept", "imputed", F.posexplode("values").alias("hour", "value")).select(
        "hadm_id", "concept", F.col("hour").cast("int"), "value", "imputed")

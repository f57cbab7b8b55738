"""Cohort selection and the observation extract: which admissions and observations enter the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import hours_since, parse_decimal, seconds_between
from hourglass.functions.scalars import hours_floor


def icu_cohort(icustays: DataFrame, min_days: float = 1.0) -> DataFrame:
    """Admissions with at least one ICU stay of ``min_days`` or more: ``(hadm_id, n_stays)``.

    A null length of stay never qualifies. Several qualifying stays give one row.
    """
    return (icustays.where(F.col("los") >= F.lit(min_days))
            .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_stays")))


def item_dictionary(item_concepts: DataFrame) -> DataFrame:
    """One row per listed item id: ``(itemid, concept, unit, source_system)``; repeated ids collapse."""
    return item_concepts.select("itemid", "concept", "unit", "source_system").distinct()


def map_item_concepts(events: DataFrame, item_concepts: DataFrame, columns=("concept", "unit", "source_system")) -> DataFrame:
    """Attach the concept of each row's item id, keeping only listed ids (exact text match).

    The dictionary is small and Spark broadcasts it by its measured size, so the hot item ids
    never shuffle; a dictionary too large to broadcast falls back to a shuffle join.
    """
    dictionary = item_dictionary(item_concepts).select("itemid", *columns)
    return events.join(dictionary, "itemid", "inner")


def listed_observations(chartevents: DataFrame, item_concepts: DataFrame) -> DataFrame:
    """Distinct observations of listed items with their concept and source system."""
    events = chartevents.select("row_id", "hadm_id", "itemid")
    mapped = map_item_concepts(events, item_concepts, columns=("concept", "source_system"))
    return mapped.select("row_id", "hadm_id", "itemid", "concept", "source_system").distinct()


def anchor_times(admissions: DataFrame) -> DataFrame:
    """Time zero of each admission: ``(hadm_id, subject_id, admittime)``."""
    return admissions.select("hadm_id", F.col("subject_id").alias("adm_subject_id"), "admittime")


def hour_offsets(chartevents: DataFrame, admissions: DataFrame, window=(0, 48), grid_hours: int = 48) -> DataFrame:
    """Seconds and rounded hour of every distinct observation after its admission's time.

    Observations with a null or unknown admission drop. ``in_window`` marks hours within the
    inclusive extract window, ``in_grid`` the hours that become tensor steps.
    """
    events = chartevents.select("row_id", "hadm_id", "charttime").where(F.col("hadm_id").isNotNull())
    joined = events.join(anchor_times(admissions).select("hadm_id", "admittime"), "hadm_id", "inner")
    joined = joined.distinct()
    seconds = seconds_between("admittime", "charttime")
    hour = hours_since("admittime", "charttime")
    return joined.select(
        "row_id", "hadm_id",
        seconds.alias("seconds"),
        hour.alias("hour"),
        hour.between(window[0], window[1]).alias("in_window"),
        hour.between(0, grid_hours - 1).alias("in_grid"),
    )


def observation_extract(chartevents: DataFrame, admissions: DataFrame, icustays: DataFrame,
                        item_concepts: DataFrame, min_stay_days: float = 1.0, window=(0, 48),
                        keep_multiplicity: bool = False, hour_binning: str = "round",
                        carried: tuple[str, ...] = ()) -> DataFrame:
    """Cohort observations of listed items inside the hour window, one row per ``row_id``.

    Steps: keep listed item ids (broadcast dictionary join), drop null admissions, attach the
    admission time of cohort admissions, compute the rounded hour offset, keep the window
    (both ends inclusive), and collapse re-delivered copies. The value stays raw text.

    With ``keep_multiplicity`` an observation repeats once per qualifying ICU stay instead of once,
    which reweights later statistics by the number of stays. ``hour_binning="floor"`` counts whole
    elapsed hours instead of rounding to the nearest hour.

    Re-delivered copies of a row are identical, so a distinct over the kept columns leaves one
    row per ``row_id``; it aggregates partially before its shuffle, so many copies of one row never
    concentrate in one task. ``value`` is the parsed number (null when the text is not one).

    Output: ``row_id, hadm_id, subject_id, itemid, concept, unit, charttime, hour, valuenum``, the
    ``carried`` columns of ``chartevents``, and ``value``.
    """
    events = (chartevents
              .select("row_id", "hadm_id", "subject_id", "itemid", "charttime", "valuenum", *carried)
              .where(F.col("hadm_id").isNotNull()))
    events = map_item_concepts(events, item_concepts, columns=("concept", "unit"))
    cohort = icu_cohort(icustays, min_stay_days)
    anchors = admissions.select("hadm_id", "admittime")
    if keep_multiplicity:
        stays = icustays.where(F.col("los") >= F.lit(min_stay_days)).select("hadm_id")
        anchors = anchors.join(stays, "hadm_id", "inner")
    else:
        anchors = anchors.join(cohort.select("hadm_id"), "hadm_id", "left_semi")
    joined = events.join(anchors, "hadm_id", "inner")
    hour = hours_floor("admittime", "charttime") if hour_binning == "floor" else hours_since("admittime", "charttime")
    kept = joined.withColumn("hour", hour).where(F.col("hour").between(window[0], window[1]))
    kept = kept.select("row_id", "hadm_id", "subject_id", "itemid", "concept", "unit",
                       "charttime", "hour", "valuenum", *carried)
    if not keep_multiplicity:
        kept = kept.distinct()
    return kept.withColumn("value", parse_decimal("valuenum"))


OBSERVATION_EXTRACT_COLUMNS = ["row_id", "hadm_id", "subject_id", "itemid", "concept", "charttime", "hour", "valuenum"]

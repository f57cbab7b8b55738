"""Cleaning: typed values, duplicate removal, plausibility rules, unit conversion, quarantine, quality checks.

Plausibility rules are data (a ``value_limits`` table), not code. A value of a concept is plausible
when it lies within the bounds of every rule of the chosen preset for that concept whose item id
is null (all ids) or equal to the row's id; a null bound means none; concepts without rules pass.
The rule table is dictionary-sized, so it is compiled into one boolean column expression that
runs inside generated code instead of a join.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions import parse_decimal, seconds_between
from hourglass.functions.scalars import bind
from hourglass.operators.common import collect_bounded
from hourglass.operators.cohort import item_dictionary

INTENDED = "intended"
EFFECTIVE = "effective"


def typed_chartevents(chartevents: DataFrame) -> DataFrame:
    """Every chartevents row (copies included) with ``value``: the raw text parsed to a finite double or null."""
    return chartevents.select("row_id", "hadm_id", "itemid", "charttime", "valuenum",
                              parse_decimal("valuenum").alias("value"))


def deduplicate_rows(chartevents: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per ``key`` with ``n_copies``.

    Re-delivered copies of a ``key`` are identical rows, so grouping by every column gives one
    row per key. The grouping aggregates partially before the shuffle, so a key with very many
    copies is reduced to one row per map task before it moves.
    """
    return chartevents.groupBy(*chartevents.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def _finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def rules_map(rules: list) -> Column:
    """Literal map from concept to the array of its rules' ``(itemid, lo, lo_inclusive, hi, hi_inclusive)``."""
    by_concept: dict[str, list] = defaultdict(list)
    for rule in rules:
        by_concept[rule["concept"]].append(rule)
    entries = []
    for name in sorted(by_concept):
        bounds = [F.struct(
            F.lit(r["itemid"]).cast("string").alias("itemid"),
            F.lit(r["lo"] if _finite(r["lo"]) else None).cast("double").alias("lo"),
            F.lit(bool(r["lo_inclusive"])).alias("lo_inclusive"),
            F.lit(r["hi"] if _finite(r["hi"]) else None).cast("double").alias("hi"),
            F.lit(bool(r["hi_inclusive"])).alias("hi_inclusive"),
        ) for r in by_concept[name]]
        entries += [F.lit(name), F.array(*bounds)]
    return F.create_map(*entries)


def compile_rules(rules: list, concept: Column, itemid: Column, value: Column) -> Column:
    """Boolean column: ``value`` satisfies every rule that applies to the row's concept and item.

    The rules become one constant map, and the row's value is bound once and checked inside a
    single ``forall`` over the few rules of its concept, whatever the size of the rule table.
    """
    if not rules:
        return F.lit(True)
    table = rules_map(rules)
    return F.coalesce(F.forall(F.array(value), lambda v: _all_rules_hold(table, concept, itemid, v)), F.lit(True))


def _all_rules_hold(table: Column, concept: Column, itemid: Column, value: Column) -> Column:
    def holds(b):
        other_item = b["itemid"].isNotNull() & (b["itemid"] != itemid)
        lo_ok = b["lo"].isNull() | F.when(b["lo_inclusive"], value >= b["lo"]).otherwise(value > b["lo"])
        hi_ok = b["hi"].isNull() | F.when(b["hi_inclusive"], value <= b["hi"]).otherwise(value < b["hi"])
        return F.coalesce(other_item, F.lit(False)) | (lo_ok & hi_ok)

    applicable = F.try_element_at(table, concept)
    return F.coalesce(F.forall(applicable, holds), F.lit(True))


def load_rules(value_limits: DataFrame, preset: str) -> list:
    """The rules of one preset as plain dictionaries (the rule table is dictionary-sized)."""
    rows = collect_bounded(value_limits.where(F.col("preset") == preset)
                           .select("concept", "itemid", "lo", "lo_inclusive", "hi", "hi_inclusive"),
                           what="value_limits")
    return [r.asDict() for r in rows]


def plausible_condition(value_limits: DataFrame, preset: str, concept="concept", itemid="itemid", value="value") -> Column:
    """Column expression that is true when a value passes every applicable rule of ``preset``."""
    rules = load_rules(value_limits, preset)
    c = F.col(concept) if isinstance(concept, str) else concept
    i = F.col(itemid) if isinstance(itemid, str) else itemid
    v = F.col(value) if isinstance(value, str) else value
    return compile_rules(rules, c, i, v)


def fahrenheit_to_celsius(value: Column) -> Column:
    return (value - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def convert_units(value: Column, unit: Column) -> Column:
    """Convert values whose item unit is ``degF`` to Celsius; other values pass unchanged."""
    return bind(value, lambda v: F.when(unit == F.lit("degF"), fahrenheit_to_celsius(v)).otherwise(v))


def plausible_values(observations: DataFrame, value_limits: DataFrame, preset: str = INTENDED,
                     convert: bool | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Parsed, plausible values of extracted observations.

    ``observations`` needs ``row_id, hadm_id, itemid, concept, unit, hour, valuenum``. Text that
    is not a finite number drops, then the rules of ``preset`` apply to the raw value, then (by
    default only for the ``intended`` preset) Fahrenheit ids are converted to Celsius.
    Output: ``row_id, hadm_id, itemid, concept, hour, value`` and the ``carried`` columns.
    """
    if convert is None:
        convert = preset == INTENDED
    if "value" not in observations.columns:
        observations = observations.withColumn("value", parse_decimal("valuenum"))
    parsed = observations.where(F.col("value").isNotNull())
    kept = parsed.where(plausible_condition(value_limits, preset))
    if convert:
        kept = kept.withColumn("value", convert_units(F.col("value"), F.col("unit")))
    return kept.select("row_id", "hadm_id", "itemid", "concept", "hour", "value", *carried)


def quarantine_status(observations: DataFrame, value_limits: DataFrame, preset: str = INTENDED) -> DataFrame:
    """Label each observation ``unparseable``, ``implausible`` or ``ok`` (first match wins)."""
    with_value = observations
    if "value" not in observations.columns:
        with_value = observations.withColumn("value", parse_decimal("valuenum"))
    ok = plausible_condition(value_limits, preset)
    status = (F.when(F.col("value").isNull(), F.lit("unparseable"))
              .when(~ok, F.lit("implausible"))
              .otherwise(F.lit("ok")))
    return with_value.select("row_id", "hadm_id", "concept", "value", status.alias("status"))


def chartevents_quality_checks(chartevents: DataFrame, admissions: DataFrame, item_concepts: DataFrame) -> DataFrame:
    """Number of offending physical rows per data problem of chartevents, every check present.

    One pass over the table with a broadcast item dictionary and an admissions join; repeated
    rows are the physical row count minus the distinct row_id count.
    """
    listed = item_dictionary(item_concepts).select("itemid", F.lit(True).alias("listed"))
    adm = admissions.select("hadm_id", F.col("admittime"), F.lit(True).alias("known"))
    ev = chartevents.select("row_id", "hadm_id", "itemid", "charttime", "storetime", "valuenum")
    ev = ev.join(listed, "itemid", "left").join(adm, "hadm_id", "left")
    value = parse_decimal("valuenum")
    late = seconds_between("charttime", "storetime") > F.lit(24 * 3600)
    flags = ev.select(
        "row_id",
        F.col("hadm_id").isNull().alias("null_hadm"),
        (F.col("hadm_id").isNotNull() & F.col("known").isNull()).alias("unknown_hadm"),
        F.col("listed").isNull().alias("unlisted_item"),
        F.col("valuenum").isNull().alias("null_value"),
        (F.col("valuenum").isNotNull() & value.isNull()).alias("unparseable_value"),
        F.col("storetime").isNull().alias("null_storetime"),
        F.coalesce(late, F.lit(False)).alias("late_store"),
        F.coalesce(F.col("charttime") < F.col("admittime"), F.lit(False)).alias("before_admission"),
    )
    names = [c for c in flags.columns if c != "row_id"]
    totals = flags.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("row_id")).alias("repeated_row"),
        *[F.count_if(F.col(c)).alias(c) for c in names])
    checks = ["repeated_row"] + names
    stack = ", ".join(f"'{c}', {c}" for c in checks)
    return totals.selectExpr(f"stack({len(checks)}, {stack}) as (check, n_bad)", "n_rows").select(
        "check", F.col("n_bad").cast("long"), F.col("n_rows").cast("long"))

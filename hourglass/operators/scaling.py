"""Per-concept scalers: exact and approximate percentile range, signed maximum.

Each scaler is a ``fit_*`` function returning a small per-concept state DataFrame and an
``apply`` function that broadcasts that state back onto the rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.ranking import materialize, prefix_sums


DEFAULT_PROBS = (0.05, 0.95)


def _name(p: float) -> str:
    return f"q{round(p * 100):02d}"


def fit_quantiles(values: DataFrame, group: str = "concept", value: str = "value", probs=DEFAULT_PROBS,
                  weight: str | None = None) -> DataFrame:
    """Exact lower percentiles per group: for each p, the smallest value with at least ``p x n`` values at or below it.

    Values are first counted per ``(group, value)``, which combines map-side, so a hot group
    shrinks to its distinct values before the shuffle; a running sum over the sorted distinct
    values of each group then finds the first value reaching each rank. Ranks are compared in
    exact rational arithmetic. A row counts once, or as often as its ``weight`` column says.
    Output: ``group, n, q05, q95`` (one column per probability).
    """
    times = F.sum(weight) if weight else F.count(F.lit(1))
    counts = materialize(values.groupBy(group, value).agg(times.alias("_c")))
    totals = counts.groupBy(group).agg(F.sum("_c").alias("_n"))
    ranked = (prefix_sums(counts, value, ["_c"], [group], inclusive=True, prefix="_cum", materialized=True)
              .withColumnRenamed("_cum_c", "_cum").join(totals, group, "inner"))
    aggs = [F.first("_n").alias("n")]
    for p in probs:
        frac = Fraction(p).limit_denominator(1_000_000)
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(_name(p)))
    return ranked.groupBy(group).agg(*aggs).select(group, F.col("n").cast("long"), *[_name(p) for p in probs])


def fit_quantiles_approx(values: DataFrame, group: str = "concept", value: str = "value",
                         probs=DEFAULT_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from mergeable quantile sketches (rank error about ``n / accuracy``).

    The result is always a value of the group; ``n`` is exact.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(group, F.col("n").cast("long"), *[F.col("_q")[i].alias(_name(p)) for i, p in enumerate(probs)])


def fit_max(values: DataFrame, group: str = "concept", value: str = "value") -> DataFrame:
    """Signed maximum and count per group: ``group, n, max_value``."""
    return values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("max_value"))


def apply_quantile_scaling(values: DataFrame, state: DataFrame, group: str = "concept", value: str = "value",
                           out: str = "scaled") -> DataFrame:
    """``(v - q05) / (q95 - q05)``, unclipped; the value itself when the two percentiles are equal.

    Values of groups without state get null.
    """
    st = state.select(group, "q05", "q95")
    scaled = (F.when(F.col("q95") == F.col("q05"), F.col(value))
              .otherwise((F.col(value) - F.col("q05")) / (F.col("q95") - F.col("q05"))))
    return values.join(st, group, "left").withColumn(out, scaled).drop("q05", "q95")


def apply_max_scaling(values: DataFrame, state: DataFrame, group: str = "concept", value: str = "value",
                      out: str = "scaled") -> DataFrame:
    """``v / max`` with the signed maximum; 0.0 when the maximum is 0, null for groups without state."""
    st = state.select(group, "max_value")
    scaled = F.when(F.col("max_value") == 0, F.lit(0.0)).otherwise(F.col(value) / F.col("max_value"))
    return values.join(st, group, "left").withColumn(out, scaled).drop("max_value")


def scale_values(values: DataFrame, method: str = "quantile", exact: bool = True, state: DataFrame | None = None) -> DataFrame:
    """Fit (unless ``state`` is given) and apply one scaler to ``values``; adds ``scaled``."""
    if method == "quantile":
        if state is None:
            state = fit_quantiles(values) if exact else fit_quantiles_approx(values)
        return apply_quantile_scaling(values, state)
    if method == "max":
        if state is None:
            state = fit_max(values)
        return apply_max_scaling(values, state)
    raise ValueError(f"unknown scaling method {method!r}")

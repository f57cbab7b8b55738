"""Exact global ranks, running sums, splits of exact sizes and batches, for groups of any size.

Rows are dealt out by ranges of group and sort key, so a large group spans many partitions, and
written once with their partition's number. Totals per group and partition (a small table) give what
comes before each partition, and a window within it adds the rest. One path serves every size, and
rows with a null group form a group like any other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.scalars import bind
from hourglass.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used before work that reads its input several times, so that all of it reads the same files
    instead of evaluating the upstream plan again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def edges_below(edges: Column, x: Column, n_buckets: int) -> Column:
    """Number of elements of the ascending array ``edges`` (at most ``n_buckets - 1``) below ``x``.

    A binary search of ``log2(n_buckets)`` steps, each bound once, instead of a scan of the array.
    """
    steps = []
    step = 1
    while step < n_buckets:
        steps.append(step)
        step *= 2
    def advance(step: int):
        return lambda low: F.when(F.get(edges, low + F.lit(step - 1)) < x, low + F.lit(step)).otherwise(low)

    lo = F.lit(0)
    for step in reversed(steps):
        lo = bind(lo, advance(step))
    return lo


def _ordered_parts(df: DataFrame, group_cols: list[str], order_cols: list[str], n_parts: int | None) -> DataFrame:
    """``df`` in partitions that follow ``group_cols`` and ``order_cols``, numbered by ``_part`` and written once."""
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(n_parts, *keys) if n_parts else df.repartitionByRange(*keys)
    return materialize(ranged.withColumn("_part", F.spark_partition_id()))


def _with_totals_before(parts: DataFrame, group_cols: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add ``_off_<name>``: the total over the group's rows in earlier partitions."""
    totals = parts.groupBy(*group_cols, "_part").agg(*[expr.alias(name) for name, expr in sums.items()])
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group_cols, "_part"]
    offsets = totals.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                            *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in sums])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return parts.join(offsets, same).drop(*[f"_of_{k}" for k in keys])


def global_rank(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                n_parts: int | None = None, rank_col: str = "rank", materialized: bool = False) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ``order_cols`` order within its group.

    Later columns break ties of earlier ones; rows with equal full keys get distinct consecutive
    ranks. ``n_parts`` overrides the number of partitions, which changes no rank. The input is
    written once first (skip it with ``materialized=True`` when it is a stored table).
    """
    group_cols = list(group_cols or [])
    parts = _ordered_parts(df if materialized else materialize(df), group_cols, order_cols, n_parts)
    within = Window.partitionBy(*group_cols, "_part").orderBy(*order_cols)
    return _with_totals_before(parts, group_cols, {"_c": F.count(F.lit(1))}) \
        .withColumn(rank_col, (F.col("_off__c") + F.row_number().over(within) - 1).cast("long")).drop("_part", "_off__c")


def prefix_sums(df: DataFrame, order_col: str, weights: list[str], group_cols: list[str] | None = None,
                inclusive: bool = False, descending: bool = False, prefix: str = "cum_",
                n_parts: int | None = None, materialized: bool = False) -> DataFrame:
    """Add ``cum_<w>`` per weight: its sum over the rows before each row (and the row itself when
    ``inclusive``) in ``order_col`` order within the group.

    Rows must be distinct in ``(group, order_col)``. The input is written once first (skip it with
    ``materialized=True`` when the caller already did).
    """
    group_cols = list(group_cols or [])
    keyed = (df if materialized else materialize(df)) \
        .withColumn("_key", -F.col(order_col) if descending else F.col(order_col))
    parts = _ordered_parts(keyed, group_cols, ["_key"], n_parts)
    frame = Window.partitionBy(*group_cols, "_part").orderBy("_key") \
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    summed = _with_totals_before(parts, group_cols, {w: F.sum(w) for w in weights})
    for w in weights:
        summed = summed.withColumn(f"{prefix}{w}", F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(frame), F.lit(0)))
    return summed.drop("_part", "_key", *[f"_off_{w}" for w in weights])


def hash_key(seed: int, id_col: str) -> Column:
    """Deterministic pseudo-random sort key of an id: depends on the seed and the id only."""
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def part_sizes(n: int, ratios) -> list[int]:
    """``floor(ratio x n)`` for every part but the last, which takes the remainder."""
    sizes = [int(Fraction(r).limit_denominator(1_000_000) * n) for r in ratios[:-1]]
    return sizes + [n - sum(sizes)]


def exact_split(ids: DataFrame, id_col: str = "hadm_id", ratios=(0.6, 0.2, 0.2),
                names=("train", "validation", "test"), seed: int = 0) -> DataFrame:
    """Assign every id to a part; part sizes are exact and the assignment depends only on seed and ids."""
    keyed = ids.select(id_col).distinct().withColumn("_k", hash_key(seed, id_col))
    n = keyed.count()
    sizes = part_sizes(n, list(ratios))
    ranked = global_rank(keyed, ["_k", id_col])
    part = None
    bound = 0
    for name, size in zip(names[:-1], sizes[:-1]):
        bound += size
        cond = F.col("rank") < F.lit(bound)
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    part = F.lit(names[-1]) if part is None else part.otherwise(F.lit(names[-1]))
    return ranked.select(id_col, part.alias("part"))


def shuffled_batches(ids: DataFrame, id_col: str = "hadm_id", batch_size: int = 100, seed: int = 0) -> DataFrame:
    """Shuffle ids (by seed) and cut them into batches of ``batch_size``; the last may be short."""
    keyed = ids.select(id_col).distinct().withColumn("_k", hash_key(seed, id_col))
    ranked = global_rank(keyed, ["_k", id_col])
    return ranked.select(id_col, (F.col("rank") / batch_size).cast("int").alias("batch"),
                         (F.col("rank") % batch_size).cast("int").alias("pos"))


def ordered_batches(df: DataFrame, order_col: str, batch_size: int, group_cols: list[str] | None = None) -> DataFrame:
    """Cut rows, in ``order_col`` order within each group, into batches; adds ``batch`` and ``pos``."""
    ranked = global_rank(df, [order_col], group_cols)
    return (ranked.withColumn("batch", (F.col("rank") / batch_size).cast("int"))
            .withColumn("pos", (F.col("rank") % batch_size).cast("int")).drop("rank"))

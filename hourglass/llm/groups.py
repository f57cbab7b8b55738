"""Comparing the members of many groups in bounded pieces, and joining the links found into components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch

# Hot groups are listed in a table; up to this many rows it is broadcast, beyond it is shuffled.
BROADCAST_MAX_ROWS = 50_000


def split_groups(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Add ``cell`` and ``part`` so that all pairs of a group meet, in cells of about ``2 * most`` rows.

    A group of at most ``most`` rows is one cell. A larger one is cut into parts by a hash of
    ``member``, and each row is repeated once per part, so every two parts share a cell. ``rows``
    is read twice and should be a stored table.
    """
    hot = rows.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    hot = hot.select("_hot", F.ceil(F.col("_n") / most).cast("int").alias("_parts")).persist()
    n_hot = hot.count()
    if n_hot == 0:
        hot.unpersist()
        return rows.withColumns({"part": F.lit(0), "cell": F.lit(0)})
    if n_hot <= BROADCAST_MAX_ROWS:
        hot = F.broadcast(hot)
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    cells = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda j: F.least(F.col("part"), j) * parts + F.greatest(F.col("part"), j))
    return (rows.join(hot, F.col(key) == F.col("_hot"), "left")
            .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("cell", F.explode(cells)).drop("_hot", "_parts"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no group of equal ``keys`` is cut between two tables."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and last != [c[0] for c in columns]:
            yield pa.Table.from_batches(held)
            held = []
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a[i] - b[i]`` reduced to one link from each node to the smallest node it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """``node``, ``component``: the smallest node reachable from every node that is not itself smallest.

    ``links`` has long columns ``a`` and ``b``. Alternates two steps until nothing changes: tie the
    larger neighbours of a node to its smallest one, then tie a node's smaller neighbours together.
    Each round is a stored table, and no step gathers the neighbours of a node.
    """
    def write(df: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        stored = scratch.save(df.distinct(), f"{name}-{k}")
        state = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    pairs, state = write(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), 0)
    k = 0
    while state[0]:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        up = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        k += 1
        after, now = write(down.union(lowest), k)
        if now == state:
            return after.select(F.col("u").alias("node"), F.col("v").alias("component"))
        scratch.drop(f"{name}-{k - 1}")
        pairs, state = after, now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))

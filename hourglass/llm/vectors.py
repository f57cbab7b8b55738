"""Near-duplicate vectors: random-hyperplane hashing in several tables, exact cosines, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.groups import connected_components, forest, split_groups, whole_groups
from hourglass.llm.scratch import Scratch

MIN_COSINE = 0.95
# Chance that a pair just at the threshold shares no bucket; closer pairs are missed far less often.
MISS_RATE = 2e-4
# Vectors of a bucket compared in one piece; larger buckets are split into pairs of parts.
GROUP_ROWS = 1024


def hash_plan(n_vectors: int, min_cosine: float, miss_rate: float = MISS_RATE) -> tuple[int, int]:
    """Bits per key and number of tables: buckets keep about 16 unrelated vectors at every size."""
    bits = max(6, math.ceil(math.log2(max(n_vectors, 1) / 16)) if n_vectors > 16 else 6)
    together = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_rate) / math.log1p(-together))


def linked_vectors(classes: DataFrame, n_vectors: int, min_cosine: float, seed: int, scratch: Scratch) -> DataFrame:
    """Compare ``classes`` (``id``, ``vector``, ``copies``): ``id`` with ``links`` to others or a link ``to`` one.

    A pair counts in the first table where both vectors have the same key, so no pair counts twice
    and no list of pairs is kept: tasks return sums per vector and a forest of links.
    """
    bits, tables = hash_plan(n_vectors, min_cosine)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            keys = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                at = np.flatnonzero(sizes == size)
                vectors = values[(ends[at] - size)[:, None] + np.arange(size)].astype(float)
                signs = (vectors @ planes[size] > 0).reshape(len(at), tables, bits)
                keys[at] = signs @ (1 << np.arange(bits)) + (int(size) << bits)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32)),
                                            pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], ["id", "vector", "copies", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["number", "key", "cell"]):
            table = table.combine_chunks()
            number, key, cell, part, ids, copies = (
                table.column(c).to_numpy() for c in ("number", "key", "cell", "part", "id", "copies"))
            vectors = [table.column("vector").chunk(0), table.column("keys").chunk(0)]
            flat, keys = (v.flatten().to_numpy(zero_copy_only=False) for v in vectors)
            offsets, keys = vectors[0].offsets.to_numpy() - vectors[0].offsets[0].as_py(), keys.reshape(-1, tables)
            new = (number[1:] != number[:-1]) | (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])
            starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(key)]])
            links, ends_a, ends_b = np.zeros(len(ids), np.int64), [], []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a < 2:
                    continue
                x = flat[offsets[a]: offsets[b]].reshape(b - a, -1).astype(float)
                x /= np.abs(x).max(axis=1)[:, None]
                norms = np.sqrt((x * x).sum(axis=1))
                i, j = np.nonzero(np.triu(x @ x.T >= min_cosine * np.outer(norms, norms), 1))
                if (crossing := len(np.unique(part[a:b])) > 1):
                    i, j = i[keep := part[a + i] != part[a + j]], j[keep]
                i, j, t = i + a, j + a, number[a]
                first = np.ones(len(i), bool)
                for earlier in range(t):
                    first &= keys[i, earlier] != keys[j, earlier]
                i, j = i[first], j[first]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                ends_a.append(ids[i])
                ends_b.append(ids[j])
            if ends_a:
                u, v = forest(np.concatenate(ends_a), np.concatenate(ends_b))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[some], u])),
                    pa.array(np.concatenate([links[some], np.zeros(len(u), np.int64)])),
                    pa.array(np.concatenate([ids[some], v]))], ["id", "links", "to"])

    kind = dict(classes.dtypes)["vector"]
    keyed = scratch.save(classes.mapInArrow(
        keys_of, f"id long, vector {kind}, copies long, keys array<long>"), "keys")
    bucket = F.struct("number", "key")
    members = keyed.select("id", F.posexplode("keys").alias("number", "key")).withColumn("bucket", bucket)
    cells = split_groups(members, "bucket", "id", GROUP_ROWS).select("id", "number", "key", "part", "cell")
    rows = cells.join(keyed, "id").repartition("number", "key", "cell").sortWithinPartitions("number", "key", "cell")
    return rows.select("number", "key", "cell", "part", "id", "copies", "vector", "keys") \
        .mapInArrow(compare, "id long, links long, to long")


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE, seed: int = 0) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` to other vectors, ``component_id``, ``kept``.

    Vectors link when their cosine, in double precision, is at least ``min_cosine``; only vectors of
    equal length are compared. Null, empty and zero vectors and those with null or non-finite parts
    link with nothing. Equal vectors are one class, compared once. ``component_id`` is the smallest
    id reachable by links, and the vector with that id is kept. Ids are whole numbers.
    """
    scratch = Scratch(rows.sparkSession, "vectors")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = scratch.save(rows.where(usable & F.col("id").isNotNull()).groupBy("vector").agg(
        F.min("id").alias("lowest_id"), F.count(F.lit(1)).alias("copies")), "classes")
    found = scratch.save(linked_vectors(classes.select(F.col("lowest_id").alias("id"), "vector", "copies"),
                                        classes.count(), min_cosine, seed, scratch), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b")), scratch)
    of_class = classes.join(counts, classes.lowest_id == counts.id, "left").join(groups, classes.lowest_id == groups.node, "left") \
        .select(F.col("vector").alias("_vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                F.coalesce("component", "lowest_id").alias("component"))
    joined = rows.join(of_class, usable & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component", "id")
    return joined.select("id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))

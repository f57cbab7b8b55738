"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a share of a token budget. A document enters the mix ``floor(r)`` times, where
``r`` is its source's target over its size, and once more with probability ``r - floor(r)``. The
cube method draws those extra copies so that the tokens and the number of documents taken stay at
their expected totals: it moves the vector of probabilities through the null space of both
constraints until all but a few are 0 or 1. Blocks of documents are worked on in parallel, what
they leave open meets in fewer blocks, and a last dozen of a source is chosen to fit its total.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_REPEATS = 2.0
# Documents balanced together in one block.
BLOCK_ROWS = 1024
# Documents of a source left to the landing problem, besides up to two that the flight leaves open.
LANDING_ROWS = 12
WORD = r"[^\x20\x09-\x0D]+"


def flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chance`` until at most two entries lie strictly between 0 and 1.

    Every step keeps the sum of ``chance`` and of ``chance * size`` where three open entries allow
    both, and its expectation is zero, so each entry ends at 1 with its own probability. Entries are
    settled in the given order.
    """
    chance = chance.astype(float).copy()
    open_now: list[int] = []
    draws = rng.random(len(size) + 1)
    for step, i in enumerate([*np.flatnonzero((chance > 0) & (chance < 1)), None]):
        if i is not None:
            open_now.append(int(i))
        if len(open_now) < 3:
            continue
        a, b, c = (float(size[j]) for j in open_now)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        p = [chance[j] for j in open_now]
        up = min((1 - q) / m if m > 0 else q / -m for q, m in zip(p, move) if m)
        down = min(q / m if m > 0 else (1 - q) / -m for q, m in zip(p, move) if m)
        by = up if draws[step] * (up + down) < down else -down
        for j, q, m in zip(open_now, p, move):
            q += by * m
            chance[j] = 0.0 if q < 1e-9 else 1.0 if q > 1 - 1e-9 else q
        open_now = [j for j in open_now if 0 < chance[j] < 1]
    return chance


def land(size: np.ndarray, chance: np.ndarray, expected: float) -> np.ndarray:
    """Settle the open entries, about a dozen, so that the tokens taken come nearest to ``expected``.

    Of equally near choices the one that takes the expected number of documents wins.
    """
    left = np.flatnonzero((chance > 0) & (chance < 1))
    choices = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    tokens = np.abs(choices @ size[left] + size[chance == 1].sum() - expected)
    documents = np.abs(choices.sum(axis=1) - chance[left].sum())
    chance = chance.copy()
    chance[left] = choices[np.lexsort([documents, tokens])[0]]
    return chance


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Balance one block but for a few entries of all sizes, which the last block of a source lands."""
    out = chance.copy()
    held = np.unique(np.linspace(0, len(size) - 1, LANDING_ROWS).astype(int))
    moving = np.setdiff1d(np.arange(len(size)), held)
    out[moving] = flight(size[moving], chance[moving], rng)
    return land(size, out, float((chance * size).sum())) if last else out


def source_targets(sources: DataFrame, scratch: Scratch, weights: Sequence[float], budget: float,
                   most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``, ``n_docs``).

    Sources in code-point order, null last, take the weights in turn and share ``budget`` times all
    sizes. A target stops at ``most`` times its source's size, and what is above is shared again by
    weight until no target exceeds its limit.
    """
    ordered = sources.withColumn("_last", F.col("source").isNull()) \
        .repartitionByRange("_last", "source").sortWithinPartitions("_last", "source") \
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    ordered = scratch.save(ordered, "sources")
    counts = {r[0]: r[1] for r in ordered.groupBy("_part").count().collect()}
    before, running = {}, 0
    for part in sorted(counts):
        before[part], running = running, running + counts[part]
    if not before:
        return ordered.select("source", "source_size", "n_docs", F.lit(0).cast("long").alias("source_rank"),
                              F.lit(0.0).alias("weight"), F.lit(0.0).alias("target"))
    offsets = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    rank = offsets[F.col("_part")] + F.col("_row")
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(rank, F.lit(len(weights))).cast("int")]
    ranked = ordered.select("source", "source_size", "n_docs", rank.alias("source_rank"), weight.alias("weight"))
    limit, share = F.col("source_size") * F.lit(float(most)), 0.0
    total = float(budget) * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("weight") * share >= limit if share else F.lit(False)
        capped, open_weight = ranked.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        now = (total - capped) / open_weight if open_weight else share
        if now <= share:
            break
        share = now
    return ranked.withColumn("target", F.least(limit, F.col("weight") * F.lit(share)))


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS,
                seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    ``copies`` is how often the document enters the mix. Null texts have size 0; a null source is a
    source of its own; repeated rows are sampled independently of each other. Sources without words
    have target 0 and no copies; an empty table gives no rows. The result depends on the rows and ``seed`` only.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.save(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = scratch.save(source_targets(sources, scratch, weights, budget, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    renamed = sources.withColumnRenamed("source", "_source")
    rows = sized.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight") \
        .withColumns({"whole": F.floor(ratio).cast("int"), "chance": ratio - F.floor(ratio), "open": F.col("n_docs")})

    def balance(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True], na_position="first", kind="stable")
        rng = np.random.default_rng([seed, int(block["open"].iloc[0]), int(block["source_rank"].iloc[0]),
                                     int(block["block"].iloc[0])])
        last = bool(block["open"].iloc[0] <= BLOCK_ROWS)
        block["chance"] = settle(block["size"].to_numpy(), block["chance"].to_numpy(), rng, last)
        return block

    settled, k = [], 0
    while True:
        blocks = F.ceil(F.col("open") / BLOCK_ROWS)
        blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(k)), blocks).cast("int"))
        done = scratch.save(blocked.groupBy("source_rank", "block").applyInPandas(balance, blocked.schema), f"level-{k}")
        part = F.col("chance").isin(0.0, 1.0)
        settled.append(done.where(part))
        rest = done.where(~part)
        left = rest.groupBy("source_rank").agg(F.count(F.lit(1)).alias("open"))
        if rest.isEmpty():
            break
        rows, k = rest.drop("open", "block").join(left, "source_rank"), k + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("chance").cast("int")).alias("copies"))

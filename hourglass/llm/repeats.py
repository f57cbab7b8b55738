"""Removing long byte strings that occur more than once in a corpus.

A suffix array over the corpus would sort every position. Here only positions chosen by content are
compared first: in each window of ``min_bytes`` bytes the block of a fixed length with the smallest
hash is its anchor, so equal windows have equal anchors at equal places. Windows that follow each
other and share an anchor form a run. Runs with equal bytes repeat as a whole; of the others only
those whose anchor occurs elsewhere are compared window by window. The input is never paired: runs
are counted, and one run of each kind stands for its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.groups import whole_groups
from hourglass.llm.scratch import Scratch

MIN_BYTES = 400
BLOCK_SHARE = 0.7
SEED = 7
FACTOR = 0x9E3779B97F4A7C15
# Bytes hashed at a time, so that a text of any length needs little memory.
PIECE = 1 << 20
# Kinds of runs with one anchor that one task compares; with more, their windows are counted instead.
GROUP_KINDS = 2000


@cache
def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number per byte value, and the powers of ``FACTOR`` and of its inverse, modulo 2^64."""
    values = np.random.default_rng(SEED).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    up, down = (np.cumprod(np.full(2 * PIECE, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    return values, up, down


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any span of ``data``."""
    values, up, _ = powers()
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)])])


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end, the same wherever they stand."""
    h = (sums[ends] - sums[starts]) * powers()[2][starts]
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, by running minima within blocks of that width."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - width + 1], ahead[width - 1: len(x)])


def runs(data: np.ndarray, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece of a text: ``start`` and ``n`` of each run of windows, its ``anchor``, and the hash of all its bytes."""
    block = int(min_bytes * BLOCK_SHARE)
    for at in range(0, len(data) - min_bytes + 1, PIECE):
        piece = data[at: at + PIECE + min_bytes - 1]
        sums = prefix_hashes(piece)
        places = np.arange(len(piece) - block + 1)
        hashes = span_hash(sums, places, places + block)
        anchors = sliding_min(hashes, min_bytes - block + 1)
        # A run ends where a smaller block comes in or its own anchor, the leftmost smallest, goes out.
        ends = (anchors[1:] != anchors[:-1]) | (hashes[: len(anchors) - 1] == anchors[:-1])
        start = np.concatenate([[0], np.flatnonzero(ends) + 1])
        end = np.concatenate([start[1:], [len(anchors)]])
        yield start + at, end - start, anchors[start], span_hash(sums, start, end - 1 + min_bytes)


def joined(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending spans with those that touch made one."""
    first = np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1] + n[:-1]])[: len(start)])
    return start[first], np.add.reduceat(n, first) if len(first) else n


def window_hashes(data: bytes, min_bytes: int) -> np.ndarray:
    """Hash of every window of a stretch of text."""
    places = np.arange(len(data) - min_bytes + 1)
    return span_hash(prefix_hashes(np.frombuffer(data, np.uint8)), places, places + min_bytes)


def cut(data: bytes, spans: list[dict], min_bytes: int) -> dict:
    """The text without the bytes of the given windows, the bytes removed, and how many maximal runs they form."""
    kept, removed, n_spans, at = [], 0, 0, 0
    for start, n in sorted((s["start"], s["n"]) for s in spans):
        end = start + n - 1 + min_bytes
        if not n_spans or start > at:
            kept.append(data[at:start])
            n_spans, at = n_spans + 1, start
        removed, at = removed + max(0, end - at), max(at, end)
    left = b"".join([*kept, data[at:]])
    return {"kept": left, "text": left.decode(errors="ignore"), "n_bytes": len(data), "n_removed": removed, "n_spans": n_spans}


PLACE = ["doc", "mark", "start"]
SPAN = "doc long, mark int, start long, n int"


def table(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def repeated_windows(texts: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    """Where windows of ``min_bytes`` bytes start that also start elsewhere: ``n`` of them from ``start`` on.

    ``texts`` has the key ``doc``, ``mark`` and ``text``.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                for start, n, anchor, whole in runs(np.frombuffer((text.as_py() or "").encode(), np.uint8), min_bytes):
                    _, one, kind, times = np.unique(anchor * np.uint64(3) + whole * np.uint64(FACTOR) + n.astype(np.uint64),
                                                    return_index=True, return_inverse=True, return_counts=True)
                    known = times[kind] > 1
                    k_start, k_n = joined(start[known], n[known])
                    size, none = len(one) + len(k_start), [None] * len(k_start)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(size, doc)), pa.array(np.full(size, mark, np.int32)),
                        pa.array(np.concatenate([start[one], k_start])), pa.array(np.concatenate([n[one], k_n]).astype(np.int32)),
                        pa.concat_arrays([pa.array(anchor[one].view(np.int64)), pa.array(none, pa.int64())]),
                        pa.concat_arrays([pa.array(whole[one].view(np.int64)), pa.array(none, pa.int64())]),
                        pa.array(np.concatenate([times, np.ones(len(none), int)]).astype(np.int32))],
                        [*PLACE, "n", "anchor", "whole", "times"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in (*PLACE, "anchor", "crowded", "alone", "data")}
            for doc, mark, text, found in zip(*(batch.column(c) for c in range(4))):
                data = text.as_py().encode()
                for run in found.as_py():
                    values = (doc.as_py(), mark.as_py(), run["start"], run["anchor"], run["crowded"], run["alone"],
                              data[run["start"]: run["start"] + run["n"] - 1 + min_bytes])
                    for column, value in zip(out.values(), values):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], list(out))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["anchor"]):
            anchor = group.column("anchor").to_numpy()
            hashes = [window_hashes(d.as_py(), min_bytes) for d in group.column("data")]
            sizes = np.array([len(h) for h in hashes])
            keys = np.concatenate(hashes) + np.repeat(anchor, sizes).view(np.uint64) * np.uint64(FACTOR)
            _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(sizes)), sizes)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            again = np.flatnonzero((times[kind] > 1) & group.column("alone").to_numpy()[row])
            if not len(again):
                continue
            first = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (np.diff(row[again]) != 0)]))
            n, at = np.diff([*first, len(again)]), again[first]
            doc, mark, start = (group.column(c).to_numpy()[row[at]] for c in PLACE)
            yield table({"doc": doc, "mark": mark, "start": start + offset[at], "n": n.astype(np.int32)})

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, start, data in zip(*(batch.column(c).to_pylist() for c in (*PLACE, "data"))):
                hashes = window_hashes(data, min_bytes).view(np.int64)
                yield table({"doc": np.full(len(hashes), doc), "mark": np.full(len(hashes), mark, np.int32),
                             "start": start + np.arange(len(hashes)), "window": hashes})

    found = scratch.save(texts.mapInArrow(find, f"{SPAN}, anchor long, whole long, times int"), "runs")
    anchors = found.where("anchor is not null").groupBy("anchor").agg(F.sum("times").alias("_all")).where("_all > 1")
    shared = scratch.save(found.join(anchors.drop("_all"), "anchor"), "shared")
    kinds = shared.groupBy("anchor", "whole", "n").agg(F.sum("times").alias("alike"), F.min(F.struct(*PLACE)).alias("one"))
    kinds = scratch.save(kinds, "kinds")
    whole = shared.join(kinds.where("alike > 1").select("anchor", "whole", "n"), ["anchor", "whole", "n"])
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    ask = kinds.join(mixed, "anchor").select("one.*", "n", "anchor", (F.col("kinds") > GROUP_KINDS).alias("crowded"),
                                             (F.col("alike") == 1).alias("alone"))
    ask = ask.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "n", "anchor", "crowded", "alone")).alias("found"))
    parts = scratch.save(texts.join(ask, ["doc", "mark"]).select("doc", "mark", "text", "found").mapInArrow(
        stretches, "doc long, mark int, start long, anchor long, crowded boolean, alone boolean, data binary"), "stretches")
    near = parts.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, SPAN)
    windows = scratch.save(parts.where("crowded").mapInArrow(
        unroll, "doc long, mark int, start long, window long"), "windows")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("window")
    columns = [*PLACE, "n"]
    return found.where("anchor is null").select(columns).union(whole.select(columns)).union(near) \
        .union(windows.join(again, "window").select(*PLACE, F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                   out_col: str = "repeats") -> DataFrame:
    """``docs`` with ``out_col``: ``kept`` (the remaining UTF-8 bytes), ``text``, ``n_bytes``, ``n_removed``, ``n_spans``.

    Every byte is removed that lies in a string of ``min_bytes`` bytes which also starts at another
    place of the corpus, be it in the same text; no string crosses texts. All copies go. ``text`` is
    ``kept`` without the characters that were cut in half. Null texts count as empty, ids may repeat or
    be null, and an existing column ``out_col`` is replaced.
    """
    kinds = [("kept", pa.binary()), ("text", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]

    @F.arrow_udf("struct<kept: binary, text: string, n_bytes: long, n_removed: long, n_spans: long>")
    def without(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut((t.as_py() or "").encode(), s.as_py() or [], min_bytes) for t, s in zip(text, spans)], pa.struct(kinds))

    scratch = Scratch(docs.sparkSession, "repeats")
    # The caller's columns stay in one struct, so that their names can't clash with those used here.
    keyed = docs.drop(out_col).select(
        F.struct("*").alias("row"), F.coalesce(F.expr(f"try_cast(`{id_col}` as long)"), F.xxhash64(id_col)).alias("doc"),
        F.hash(F.col(text_col).cast("string")).alias("mark"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_windows(keyed.select("doc", "mark", "text"), min_bytes, scratch).groupBy("doc", "mark") \
        .agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    cut_texts = keyed.join(scratch.save(spans, "spans"), ["doc", "mark"], "left")
    return cut_texts.select("row.*", without("text", "spans").alias(out_col))

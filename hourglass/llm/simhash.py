"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked into groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.groups import connected_components, forest, split_groups, whole_groups
from hourglass.llm.scratch import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Words hashed at a time, so that a text of any length needs little memory.
CHUNK_WORDS = 200_000
# Members of a key compared in one piece; larger groups are split into pairs of parts.
GROUP_ROWS = 4096


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set when more than half of the shingles' hashes have it; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK_WORDS):
        a, b = starts[at: at + CHUNK_WORDS].tolist(), ends[at: at + CHUNK_WORDS].tolist()
        hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(a, b)), np.uint64, len(a))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, fp long")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits of a 23-bit word, and the flips that lead to codewords.

    The binary Golay code has a codeword within 3 bits of every word. For each of its 2048 syndromes
    the second table lists the error patterns of weight up to 4: the one that leads to the nearest
    codeword, then up to five that lead to codewords 4 bits away (-1 fills the rest).
    """
    generator = 0b101011100011

    def syndrome(word: int) -> int:
        for shift in range(11, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= generator << shift
        return word

    single = [syndrome(1 << j) for j in range(23)]
    flips = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)

    def add(start: int, weight: int, error: int, value: int) -> None:
        if weight == 0:
            flips[value, filled[value]] = error
            filled[value] += 1
            return
        for j in range(start, 23):
            add(j + 1, weight - 1, error | 1 << j, value ^ single[j])

    for weight in range(5):
        add(0, weight, 0, 0)
    halves = np.zeros((2, 4096), np.int64)
    for j in range(23):
        bit = np.arange(4096) >> (j % 12) & 1
        halves[j // 12] ^= bit * single[j]
    return halves, flips


def near_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint and the row each belongs to; any two at most 3 bits apart share one.

    Three differing bits leave one of four 16-bit blocks equal, and one of the two 24-bit segments of
    the rest with at most one of them. Of a segment's 23 used bits, words of even parity give their
    nearest codeword; words of odd parity give every codeword within 4 bits. One flip changes the
    parity, and the nearest codeword of the even word is within 3 + 1 bits of the odd one.
    """
    halves, flips = golay_tables()
    keys, rows = [], []
    blocks = [(prints >> np.uint64(16 * b) & np.uint64(0xFFFF)).astype(np.int64) for b in range(4)]
    for b in range(4):
        x, y, z = (blocks[i] for i in range(4) if i != b)
        for half, segment in enumerate((x | (y & 0xFF) << 16, y >> 8 | z << 8)):
            word = segment & 0x7FFFFF
            errors = flips[halves[0][word & 0xFFF] ^ halves[1][word >> 12]].copy()
            errors[np.bitwise_count(word) % 2 == 0, 1:] = -1
            at, which = np.nonzero(errors >= 0)
            code = (word[at] ^ errors[at, which]) >> 11
            keys.append((2 * b + half) << 28 | blocks[b][at] << 12 | code)
            rows.append(at)
    return np.concatenate(keys), np.concatenate(rows)


def linked_prints(prints: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` at most ``max_bits`` (3 or less) apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys guarantee links of at most 3 differing bits")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            keys, rows = near_keys(fp.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fp[rows])], ["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "cell"]):
            key, cell, fp = (table.column(c).to_numpy() for c in ("key", "cell", "fp"))
            left, right = [], []
            at, shift = np.arange(len(key)), 1
            while len(at := at[at < len(key) - shift]):
                at = at[(key[at] == key[at + shift]) & (cell[at] == cell[at + shift])]
                near = at[np.bitwise_count((fp[at] ^ fp[at + shift]).view(np.uint64)) <= max_bits]
                left.append(fp[near])
                right.append(fp[near + shift])
                shift += 1
            if left:
                a, b = forest(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = scratch.save(prints.select("fp").mapInArrow(expand, "key long, fp long"), "keys")
    cells = split_groups(keyed, "key", "fp", GROUP_ROWS).select("key", "cell", "fp")
    return cells.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id of its group.

    Documents are linked when the SimHash fingerprints of their ``width``-word shingles differ in at
    most ``max_bits`` bits. Null and empty texts have fingerprint 0 and link like any other; repeated
    rows give repeated results; rows without an id get a null group unless their group has an id.
    Ids are whole numbers.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.save(with_fingerprints(docs, id_col, text_col, width), "fingerprints")
    prints = scratch.save(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(linked_prints(prints, max_bits, scratch), scratch)
    grouped = prints.join(groups, prints.fp == groups.node, "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(lowest, "component").select("fp", "component_id")
    return rows.join(of_print, "fp").select("doc_id", "fp", "component_id")

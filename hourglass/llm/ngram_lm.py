"""Scoring documents by a bigram language model of the corpus with stupid backoff.

Every word of the corpus has counts of its own. Each document is scored by the counts of all others:
its own bigrams are taken off the corpus counts, so text that occurs once earns nothing.

Texts are put together in chunks. A chunk adds up the counts of its words and bigrams, sends them in
packed pieces to where the same keys of all chunks meet, and gets the totals back in the same order.
A frequent word therefore travels once per chunk and not once per text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.groups import whole_groups
from hourglass.llm.scratch import Scratch

BACKOFF = 0.4
# A chunk ends with the text that brings it to so many words.
CHUNK_WORDS = 2_000_000
# Counts meet in pieces of the key range that hold about so many words' counts, in 2 ** 8 pieces at least.
PIECE_WORDS = 2_000_000
PIECE_BITS = 8
# Odd, so that multiplying by it loses no bit of a hash.
MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes; equal places of all numbers stand together, as high ones are mostly 0."""
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(kind).reshape(size)


def encode_chunks(texts: DataFrame) -> DataFrame:
    """One row per chunk: its number, ``ids`` and ``lengths`` of its texts, their words as numbers, and the words' hashes.

    Number 0 stands before the first word of every text that has any.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32

        def fresh() -> tuple[defaultdict, list, list, list]:
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            numbers[""]
            return numbers, [], [], []

        def row() -> pa.RecordBatch:
            found = pa.concat_arrays(ids)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            packed = [pa.array([pack(x)], pa.binary()) for x in (np.array(lengths, np.int64), np.concatenate(parts).astype(np.int64), hashes)]
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([sum(lengths)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found), *packed],
                ["chunk", "n_words", "ids", "lengths", "words", "hashes"])

        numbers, ids, lengths, parts = fresh()
        size = 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column(1), 1):
                found = words(text.as_py())
                lengths.append(len(found))
                parts.append(np.fromiter(map(numbers.__getitem__, ["", *found] if found else []), np.int32))
                size += len(found) + 1
                if size >= CHUNK_WORDS:
                    ids.append(batch.column(0).slice(start, at - start))
                    yield row()
                    numbers, ids, lengths, parts = fresh()
                    chunk, start, size = chunk + 1, at, 0
            ids.append(batch.column(0).slice(start))
        if size:
            yield row()

    kind = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "text").mapInArrow(
        encode, f"chunk long, n_words long, ids array<{kind}>, lengths binary, words binary, hashes binary")


class Bigrams:
    """The bigrams of a chunk, and the ``keys`` and ``counts`` of its words, contexts and distinct bigrams."""

    def __init__(self, numbers: np.ndarray, hashes: np.ndarray):
        self.size = len(hashes)
        inside = numbers[1:] != 0
        self.first, second = numbers[:-1][inside], numbers[1:][inside]
        self.pairs, self.which, n = np.unique(self.first * self.size + second, return_inverse=True, return_counts=True)
        a, b = np.divmod(self.pairs, self.size)
        keys = np.concatenate([hashes, hashes * MIX, hashes[a] * MIX + hashes[b]])
        counts = np.concatenate([np.bincount(second, minlength=self.size), np.bincount(self.first, minlength=self.size), n])
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.counts = keys[self.order], counts[self.order]


def corpus_counts(chunks: DataFrame, bits: int) -> DataFrame:
    """``chunk``, ``piece``, ``totals``: for the keys of each chunk, in their order, the counts over all chunks."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, numbers, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                found = Bigrams(unpack(numbers), unpack(hashes, np.uint64))
                pieces, starts = np.unique(found.keys >> np.uint64(64 - bits), return_index=True)
                ends = [*starts[1:], len(found.keys)]
                keys = [pack(np.diff(found.keys[i:j], prepend=np.uint64(0))) for i, j in zip(starts, ends)]
                counts = [pack(found.counts[i:j]) for i, j in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pieces.astype(np.int64)), pa.array(np.full(len(pieces), chunk)), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
                    ["piece", "chunk", "keys", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["piece"]):
            starts = np.unique(table.column("piece").to_numpy(), return_index=True)[1]
            for i, j in zip(starts, [*starts[1:], table.num_rows]):
                piece = table.slice(i, j - i)
                keys = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in piece.column("keys").to_pylist()]
                ends = np.cumsum([len(x) for x in keys])[:-1]
                kinds, kind = np.unique(np.concatenate(keys), return_inverse=True)
                totals = np.zeros(len(kinds), np.int64)
                np.add.at(totals, kind, np.concatenate([unpack(x) for x in piece.column("counts").to_pylist()]))
                packed = pa.array([pack(x) for x in np.split(totals[kind], ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(piece.column(c).combine_chunks() for c in ("chunk", "piece")), packed], ["chunk", "piece", "totals"])

    sent = chunks.select("chunk", "words", "hashes").mapInArrow(send, "piece long, chunk long, keys binary, counts binary")
    return sent.repartition("piece").sortWithinPartitions("piece").mapInArrow(add, "chunk long, piece long, totals binary")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = BACKOFF) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``score``, the mean natural logarithm over its words.

    A word scores the share of its context's occurrences in other documents that it follows, or
    ``backoff`` times its own share of all words where it never follows there. Null and empty texts
    have no words and a null score. Every row is a document of its own, also where ids repeat or are null.
    """
    scratch = Scratch(docs.sparkSession, "ngram_lm")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chunks = scratch.save(encode_chunks(texts), "chunks")
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(PIECE_BITS, (n_words // PIECE_WORDS).bit_length())

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, numbers, hashes = (chunk.column(c)[0].as_py() for c in ("lengths", "words", "hashes"))
        lengths, found = unpack(lengths), Bigrams(unpack(numbers), unpack(hashes, np.uint64))
        totals = np.empty(len(found.keys), np.int64)
        totals[found.order] = np.concatenate([unpack(x) for x in answers.sort_by("piece").column("totals").to_pylist()])
        times, contexts, pairs = np.split(totals, [found.size, 2 * found.size])

        row = np.repeat(np.arange(len(lengths)), lengths)
        cells, n = np.unique(row * len(pairs) + found.which, return_counts=True)
        row_contexts, own = np.unique(row * found.size + found.first, return_counts=True)
        row, pair = np.divmod(cells, max(len(pairs), 1))
        first, second = np.divmod(found.pairs[pair], found.size)
        others = pairs[pair] - n
        context = contexts[first] - own[np.searchsorted(row_contexts, row * found.size + first)]
        chance = np.where(others > 0, others / np.maximum(context, 1), backoff * times[second] / max(n_words, 1))
        sums = np.bincount(row, n * np.log(chance), len(lengths))
        means = pa.array(sums / np.maximum(lengths, 1), pa.float64(), mask=lengths == 0)
        return pa.table([chunk.column("ids").combine_chunks().flatten(), pa.array(lengths), means], ["doc_id", "n_words", "score"])

    totals = corpus_counts(chunks, bits)
    return chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")) \
        .applyInArrow(score, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, score double")

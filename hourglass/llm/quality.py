"""Quality classifier learned without labels.

Overlapping heuristics vote for or against each document or abstain. Expectation-maximisation
estimates how often each of them is right from how they agree, which turns every pattern of votes
into a probability. A linear scorer over hashed word shapes is then trained on these probabilities
and judges every document, also where the heuristics abstain.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch

# Documents that the scorer is trained on, at most; drawn by a hash of id and text.
TRAINING_ROWS = 20_000
FEATURES = 1 << 14
MIN_SCORE = 0.5
HEURISTICS = ("symbols", "capitals", "odd_ends", "repetition", "echoes", "word_length")
CAPITALS = string.ascii_uppercase.encode()
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
NO_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
# A word that the next one repeats.
ECHO = r"(?<!\S)(\S{1,30})(?=\s+\1(?!\S))"
# First guess of how bad and good documents vote (-1, 0, 1), and how many votes of each it counts for: a
# heuristic seldom finds fault with good documents and misses the faults that others look for.
GUESS, GUESSED_VOTES = ((0.4, 0.1, 0.5), (0.02, 0.08, 0.9)), 10


def votes(text: str) -> list[int]:
    """A vote per heuristic in ``HEURISTICS``: 1 for good, -1 for bad, 0 to abstain.

    Bytes outside ASCII count as letters, so every script is judged by the same rules.
    """
    data = text.encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    share = lambda delete, of: (len(data) - len(data.translate(None, delete))) / max(of, 1)
    judge = lambda x, good, bad: 1 if x <= good else -1 if x >= bad else 0
    distinct = len(set(words)) / n
    letters = size - len(data) + len(data.translate(None, NO_LETTERS))
    return [judge(share(SYMBOLS, size), 0.01, 0.04), judge(share(CAPITALS, letters), 0.15, 0.4),
            judge(sum(w[-1] in SYMBOLS for w in words) / n, 0.02, 0.15),
            0 if n < 20 else -1 if distinct < 0.25 else 1 if distinct > 0.4 else 0,
            judge(sum(map(eq, words, words[1:])) / n, 0.02, 0.1), judge(abs(size / n - 7), 3, 8)]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for every vote pattern, and how bad and good documents vote.

    The second result has the share of each vote (-1, 0, 1) by kind of document and heuristic, so a
    heuristic may be trusted when it finds fault and not when it finds none.
    """
    cast = patterns[:, :, None] == np.array([-1, 0, 1])
    guess = np.array(GUESS)[:, None] * GUESSED_VOTES
    chance = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        kinds = np.stack([(1 - chance) * counts, chance * counts])
        shares = np.einsum("kp,phv->khv", kinds, cast) + guess
        shares /= shares.sum(axis=2, keepdims=True)
        fits = np.einsum("phv,khv->kp", cast, np.log(shares)) + np.log(kinds.sum(axis=1) + 1)[:, None]
        chance = 1 / (1 + np.exp(np.clip(fits[0] - fits[1], -50, 50)))
    return chance, shares


def shapes(text: Column) -> Column:
    """The words of a text with runs of capitals, letters and digits as ``A``, ``a`` and ``0``, and echoes as ``=``."""
    for pattern, mark in ((ECHO, "="), (r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0")):
        text = F.regexp_replace(text, pattern, mark)
    return F.split(text, r"\s+")


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = MIN_SCORE,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1, and ``kept`` from ``min_score`` on.

    Null texts and those of white space only score 0. A corpus of such texts needs no scorer. Repeated
    rows score alike, and the scorer learns from one of them.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    names = list(HEURISTICS)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = np.array([votes(t.as_py()) for t in batch.column(2)], np.int32).reshape(-1, len(names))
            empty = pa.array([not t.as_py().strip() for t in batch.column(2)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], empty, *map(pa.array, given.T.copy())],
                                             ["doc_id", "mark", "empty", *names])

    kind = dict(texts.dtypes)["doc_id"]
    voted = scratch.save(texts.select("doc_id", F.xxhash64("text").alias("mark"), "text").mapInArrow(
        cast, f"doc_id {kind}, mark long, empty boolean, " + ", ".join(f"{n} int" for n in names)), "votes")
    # At most 3 ** 6 patterns.
    found = voted.where("not empty").groupBy(names).count().collect()
    if not found:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    table = np.array([list(r) for r in found])
    chance, _ = estimate(table[:, :-1], table[:, -1].astype(float))
    labels = F.broadcast(docs.sparkSession.createDataFrame(
        [(*map(int, row[:-1]), float(p)) for row, p in zip(table, chance)],
        ", ".join(f"{n} int" for n in names) + ", weak_label double"))
    labelled = voted.join(labels, names).select("doc_id", "mark", "weak_label").distinct()
    sample = labelled.orderBy(F.xxhash64("doc_id", "mark"), "doc_id").limit(training_rows)
    picked = texts.join(F.broadcast(sample), texts.doc_id.eqNullSafe(sample.doc_id) & (F.xxhash64("text") == F.col("mark"))) \
        .select(texts.doc_id, "mark", "text", "weak_label").dropDuplicates(["doc_id", "mark"]).select("text", "weak_label")
    train = scratch.save(picked.withColumn("words", shapes(F.col("text"))).drop("text"), "training")
    train = train.select("words", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("weak_label").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_label")).alias("weight")))).alias("as")).select("words", "as.*")
    stages = [HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts"), Normalizer(p=1.0, inputCol="counts", outputCol="features"),
              LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50)]
    # A model read back has no training summary. That holds the session, which can't be sent to tasks once it has observed a table.
    Pipeline(stages=stages).fit(train).save(f"{scratch.folder}/model")
    model = PipelineModel.load(f"{scratch.folder}/model")
    scored = model.transform(texts.withColumn("words", shapes(F.col("text"))))
    score = F.when(~F.col("text").rlike(r"(?U)\S"), 0.0).otherwise(vector_to_array("probability")[1])
    return scored.select("doc_id", score.alias("score"), (score >= min_score).alias("kept"))

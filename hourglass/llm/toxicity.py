"""Toxicity scores that see through disguised spelling.

Words written with digits and symbols for letters, with repeated letters or with gaps between
letters are read through a noisy channel: every character may stand for some letters, and the
reading that a character language model finds likeliest is kept. A linear model over restored words
and their beginnings, trained from labelled documents, scores the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch

# Labelled documents of each kind that the model is trained on, at most; drawn by a hash of their ids.
TRAINING_ROWS = 6000
FEATURES = 4000
THRESHOLD = 0.7
# Beginnings of words that are features besides the whole words.
BEGINNINGS = range(3, 8)
# Letters that a character may stand for, besides itself.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Cost of dropping a character, in units of log probability.
DROP_COST = 4.0
EDGES = " \t.,;:!?\"'()[]{}<>|*#%&$-_=+~/\\"
GAPS = re.compile(r"(?<![^\s])\w(?:[ .*_-]\w){2,}(?![^\s.,;:!?])")
REPEATS = re.compile(r"(.)\1\1")
LONG_RUNS = re.compile(r"(.)\1{3,}")
# Longer words are read in pieces of this length, each of which shares its second half with the next.
LONGEST = 40
# Letters from here on write syllables or words. No digit stands for one, so the letter model takes them for one letter.
IDEOGRAPHS, IDEOGRAPH = 0x2E80, "\u5b57"
CACHED_WORDS = 500_000


class Reader:
    """Restores disguised words under a letter trigram model given as counts."""

    def __init__(self, trigrams: dict[str, int]):
        contexts: Counter[str] = Counter()
        for gram, n in trigrams.items():
            contexts[gram[:2]] += n
        self.trigrams, self.contexts = trigrams, contexts

    def cost(self, context: str, letter: str) -> float:
        return -math.log((self.trigrams.get(context + letter, 0) + 0.05) / (self.contexts.get(context, 0) + 5.0))

    @staticmethod
    def known(letter: str) -> str:
        return letter if ord(letter) < IDEOGRAPHS else IDEOGRAPH

    def decode(self, word: str) -> str:
        """Viterbi search over what each character may stand for; states are the last two letters."""
        states = {"^^": (0.0, "")}
        for i, char in enumerate(word):
            letters = ([char] if char.isalpha() else []) + list(STANDS_FOR.get(char, ""))
            after: dict[str, tuple[float, str]] = {}
            for context, (cost, read) in states.items():
                ways = [(context[1] + self.known(x), cost + self.cost(context, self.known(x)), read + x) for x in letters]
                repeated = i > 0 and word[i - 1] == char
                ways.append((context, cost + (0.5 if repeated else DROP_COST), read))
                for state, total, text in ways:
                    if state not in after or (total, text) < after[state]:
                        after[state] = (total, text)
            states = after
        return min((cost + self.cost(context, "$"), read) for context, (cost, read) in states.items())[1]

    def restore(self, word: str) -> str:
        core = word.strip(EDGES)
        if core.isalpha() and not REPEATS.search(core):
            return core
        word = word.strip(".,;:?\"'()[]{}<>#%&*-_=~/\\")
        if not any(c.isalpha() or c in STANDS_FOR for c in word):
            return core
        return self.decode(word)


def pieces(word: str) -> list[str]:
    """A long word with its runs of one character shortened, in pieces if it is still long."""
    word = LONG_RUNS.sub(r"\1\1\1", word)
    half = LONGEST // 2
    return [word[i: i + LONGEST] for i in range(0, max(len(word) - half, 1), half)]


def lower_words(text: str | None) -> set[str]:
    """Distinct lower-case words, long ones in pieces, and letters written with gaps between them as one word."""
    text = (text or "").lower()
    words = set(text.split())
    for long in [w for w in words if len(w) > LONGEST]:
        words.remove(long)
        words.update(pieces(long))
    for gap in GAPS.findall(text):
        letters = re.sub(r"[ .*_-]", "", gap)
        words |= {letters, letters[1:], letters[:-1]}  # a one-letter word may stand beside the spread one
    return words


def features(word: str) -> list[str]:
    return [word] + [word[:k] + "*" for k in BEGINNINGS if len(word) > k]


def labelled_texts(docs: DataFrame, labels: DataFrame, training_rows: int) -> DataFrame:
    """``text``, ``label`` of at most ``training_rows`` documents of each kind, equal texts once."""
    picked = None
    for kind in (0, 1):
        some = labels.where(F.col("label") == kind).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
        picked = some if picked is None else picked.union(some)
    joined = docs.join(F.broadcast(picked), "doc_id")
    return joined.groupBy(F.xxhash64("text").alias("mark")).agg(F.first("text").alias("text"), F.max("label").alias("label"))


def letter_counts(texts: DataFrame) -> dict[str, int]:
    """How often each letter trigram occurs in the words of all ``texts``; an alphabet bounds their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column(0):
                words.update((text.as_py() or "").lower().split())
            found: Counter[str] = Counter()
            for word, n in words.items():
                word = word.strip(EDGES)
                if word.isalpha():
                    padded = f"^^{word}$" if ord(max(word)) < IDEOGRAPHS else f"^^{''.join(map(Reader.known, word))}$"
                    for i in range(len(word) + 1):
                        found[padded[i: i + 3]] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    grams = texts.mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in grams.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """Learn from labelled documents; the result turns a text column into scores from 0 to 1.

    ``labels`` has the column ``id_col`` and ``label_col`` (0, 1 or null, which is ignored). The letter
    model counts all texts of ``docs``; only the classifier learns from a sample of labelled ones. Null and
    empty texts score like texts without any known word, and copies of a text count once in training.
    Without labels of both kinds every text
    scores the share of toxic labels, or 0 without labels.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    train = scratch.save(labelled_texts(texts, labels, training_rows), "training")
    sizes = {r[0]: r[1] for r in train.groupBy("label").count().collect()}
    totals = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    base = totals.get(1, 0) / max(sum(totals.values()), 1)
    if len(sizes) < 2:
        return lambda text: F.lit(base)

    reader = Reader(letter_counts(texts.select("text")))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in lower_words(t.as_py()) for f in features(reader.restore(w))}) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], ["words", "label"])

    words = scratch.save(train.select("text", "label").mapInArrow(spelled, "words array<string>, label int"), "words")
    seen = words.select(F.explode("words").alias("word"), "label").groupBy("word") \
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / (sizes[0] + sizes[1])
    lead = (F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]) / F.sqrt(share * (1.0001 - share))
    vocabulary = [r[0] for r in seen.where("toxic > 1").orderBy(F.desc(lead), "word").limit(FEATURES).collect()]
    if not vocabulary:
        return lambda text: F.lit(base)
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").setBinary(True).transform(words)
    # The sample holds more toxic documents than the labels do; weights restore their share.
    weight = F.when(F.col("label") == 1, totals[1] / sizes[1]).otherwise(totals[0] / sizes[0])
    model = LogisticRegression(weightCol="weight", regParam=2e-4, elasticNetParam=0.5, maxIter=100, standardization=False) \
        .fit(vectors.withColumn("weight", weight))
    weights = {w: float(c) for w, c in zip(vocabulary, model.coefficients) if c}
    intercept = float(model.intercept)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch:
                found: set[str] = set()
                for word in lower_words(text.as_py()):
                    hits = known.get(word)
                    if hits is None:
                        hits = known[word] = tuple(f for f in features(reader.restore(word)) if f in weights)
                    if hits:
                        found.update(hits)
                scores.append(1 / (1 + math.exp(-max(-500.0, intercept + math.fsum(weights[f] for f in found)))))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.array(scores, pa.float64())

    return lambda text: score(text.cast("string"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD, **learning) -> DataFrame:
    """One row per document: ``doc_id``, its ``score``, and ``predicted``, 1 from ``threshold`` on."""
    score = fit_toxicity(docs, labels, id_col, text_col, **learning)
    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))

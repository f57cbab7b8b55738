"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact rules find the regular forms. A character network, trained on the spans that the rules label in a
sample of the same texts, adds forms that the rules miss, such as addresses written out with "at" and
"dot" or card numbers that stand side by side. It reads whole texts in overlapping windows.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm import tagger
from hourglass.llm.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Documents that training spans are taken from, at most, and the spans and passages without any that are used.
SAMPLE_DOCUMENTS = 20_000
TRAINING_PIECES = 8_000
TRAINING_WINDOWS = 8_000
WINDOW = 96
# Characters read at a time, those shared by neighbouring windows, and windows that one step works on.
READ, SHARED, TOGETHER = 512, 64, 1024
# Other ways to write a part of a found span, for training.
SPELLINGS = {
    "email": [("@", (" at ", " AT ", " (at) ", "[at]", " @ ")), (".", (" dot ", " DOT ", " (dot) ", "[dot]", "."))],
    "ip": [(".", ("[.]", "."))],
    "card": [(" ", ("",)), ("-", (" ",))],
    "phone": [("+", ("00", "", "+")), ("(", ("",)), (")", ("",)), ("-", (" ", "."))],
}

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def rule_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans ``(kind, start, end)`` that the rules accept, by kind and start, and those that fail a check."""
    found = [(0, start, end) for start, end in emails(text)]
    failed = []
    for match in IP.finditer(text):
        parts = [p.lstrip("0") for p in match.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, *match.span()))
        else:
            failed.append(match.span())
    for kind, pattern, low, high in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() < low:
                continue
            digits = re.sub("[^0-9]", "", match.group())
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((kind, *match.span()))
            elif len(digits) >= low:
                failed.append(match.span())
    return found, failed


def training_pieces(text: str) -> Iterator[tuple[str, str]]:
    """Kind and text of the first spans that the rules find, and a few passages without any, whose kind is empty."""
    found, failed = rule_spans(text)
    for kind in range(len(KINDS)):
        yield from ((KINDS[kind], text[a:b]) for k, a, b in [s for s in found if s[0] == kind][:3] if b - a < WINDOW // 2)
    taken = [(a, b) for _, a, b in found] + failed
    for start in range(0, len(text), max(WINDOW, len(text) // 3)):
        end = start + WINDOW
        if all(b <= start or a >= end for a, b in taken):
            yield "", text[start:end]


def training_windows(pieces: list[tuple[str, str]], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Classes and tags of passages that labelled spans, partly respelled, were put into between words."""
    rng = np.random.default_rng(seed)
    plain = [p for kind, p in pieces if not kind]
    spans = [[p for kind, p in pieces if kind == k] for k in KINDS]
    known = [k for k, found in enumerate(spans) if found]
    x = np.full((TRAINING_WINDOWS, WINDOW), tagger.LETTERS.index(" "), np.uint8)
    tags = np.zeros(x.shape, np.uint8)
    for row in range(TRAINING_WINDOWS):
        text, marks = plain[rng.integers(len(plain))] if plain else "", []
        for _ in range(rng.choice(3, p=[0.35, 0.45, 0.2])):
            kind = known[rng.integers(len(known))]
            span = spans[kind][rng.integers(len(spans[kind]))]
            if rng.random() < 0.4:
                for part, ways in SPELLINGS[KINDS[kind]]:
                    span = span.replace(part, ways[rng.integers(len(ways))])
            spaces = [i + 1 for i, c in enumerate(text[: WINDOW - 8]) if c == " " and all(i + 1 <= a or i + 1 >= b for _, a, b in marks)]
            at = spaces[rng.integers(len(spaces))] if spaces else 0
            after = rng.choice([" ", ", ", ". ", "\n", "; "], p=[0.7, 0.1, 0.1, 0.05, 0.05])
            size = len(span) + len(after)
            marks = [(k, a + size * (a >= at), b + size * (a >= at)) for k, a, b in marks] + [(kind, at, at + len(span))]
            text = text[:at] + span + after + text[at:]
        classes = tagger.classify(text)[:WINDOW]
        x[row, : len(classes)] = classes
        for kind, a, b in marks:
            tags[row, a:b] = kind + 1
    return x, tags


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS,
               n_pieces: int = TRAINING_PIECES, steps: int = 300) -> dict[str, np.ndarray] | None:
    """A network trained on the spans that the rules label in at most ``sample`` documents; none without spans."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [piece for text in batch.column(0) for piece in training_pieces(text.as_py() or "")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["kind", "piece"])

    chosen = docs.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id").select("text")
    rows = Scratch(docs.sparkSession, "personal_data").save(texts.mapInArrow(pieces, "kind string, piece string").distinct(), "pieces") \
        .orderBy(F.xxhash64("piece"), "piece")
    labelled, plain = (rows.where(cond).limit(n_pieces).collect() for cond in ("kind <> ''", "kind = ''"))
    if not labelled:
        return None
    x, tags = training_windows([(r.kind, r.piece) for r in labelled + plain])
    return tagger.train(x, tags, len(KINDS) + 1, steps)


def joined_tags(n: int, windows: dict[int, np.ndarray]) -> np.ndarray:
    """One sequence of tags for a text of ``n`` characters from the windows that have any, by their starts.

    Two neighbours share some characters. The text passes from one to the other where both mark
    nothing, as near to the middle as can be, so that no span is cut that one of them saw whole.
    """
    tags = np.zeros(n, np.uint8)
    for start in {s for w in windows for s in (w, w + READ - SHARED)} & set(range(0, n, READ - SHARED)):
        left, right = windows.get(start - READ + SHARED), windows.get(start)
        shared = min(SHARED, n - start) if start else 0
        nothing = np.zeros(READ, np.uint8)
        a = left[READ - SHARED:] if left is not None else nothing[:shared]
        b = right if right is not None else nothing[: min(READ, n - start)]
        quiet = np.flatnonzero((a[:shared] == 0) & (b[:shared] == 0))
        cut = int(quiet[np.abs(quiet - SHARED // 2).argmin()]) if len(quiet) else shared // 2
        tags[start: start + cut] = a[:cut]
        tags[start + cut: start + len(b)] = b[cut:]
    return tags


def plausible(kind: str, span: str) -> bool:
    """Whether a marked span has what its kind can't do without, however it is written."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        return bool(re.search(r"@|\bat\b", span, re.IGNORECASE) and re.search(r"\.|\bdot\b", span, re.IGNORECASE))
    if kind == "ip":
        parts = re.findall("[0-9]+", span)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def tagged_spans(text: str, tags: np.ndarray) -> list[Span]:
    """Plausible runs of equal tags that are no part of a word, without the white space and punctuation around them."""
    ends = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    spans = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        kind = int(tags[start]) - 1
        if kind >= 0:
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while start < end and not text[end - 1].isalnum():
                end -= 1
            inside_word = text[start - 1: start].isalnum() or text[end: end + 1].isalnum()
            if not inside_word and plausible(KINDS[kind], text[start:end]):
                spans.append((kind, start, end))
    return spans


def network_spans(weights: dict[str, np.ndarray], texts: list[str]) -> list[list[Span]]:
    """Spans that the network marks in each text."""
    windows = []
    for i, text in enumerate(texts):
        classes = tagger.classify(text)
        step = READ - SHARED
        windows += [(i, start, classes[start: start + READ]) for start in range(0, max(len(text) - SHARED, 1), step) if len(text)]
    windows.sort(key=lambda w: -len(w[2]))
    marked: dict[int, dict[int, np.ndarray]] = {}
    for at in range(0, len(windows), TOGETHER):
        some = windows[at: at + TOGETHER]
        for k, tags in tagger.mark(weights, [w[2] for w in some]).items():
            marked.setdefault(some[k][0], {})[some[k][1]] = tags
    return [tagged_spans(text, joined_tags(len(text), marked[i])) if i in marked else [] for i, text in enumerate(texts)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       weights: dict[str, np.ndarray] | None = None, **learning) -> DataFrame:
    """One row per document: ``doc_id``, ``rules`` and ``added``, arrays of spans ``(kind, start, end)`` in its text.

    ``rules`` are those of the exact rules, ordered by kind and start, and ``added`` those of the network
    that touch none of them. Positions count characters and the end is exclusive. ``weights`` may be
    passed to use a network trained before. Null and empty texts have no spans; repeated rows give
    repeated results; ids may be null or repeat.
    """
    weights = weights or fit_tagger(docs, id_col, text_col, **learning)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(spans: list[Span]) -> list[dict]:
            return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            by_rule = [rule_spans(text)[0] for text in texts]
            by_network = network_spans(weights, texts) if weights else [[]] * len(texts)
            added = [[s for s in new if all(s[2] <= a or s[1] >= b for _, a, b in old)] for old, new in zip(by_rule, by_network)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(rows, by_rule), spans_type), pa.array(map(rows, added), spans_type)],
                                             ["doc_id", "rules", "added"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, f"doc_id {dict(docs.dtypes)[id_col]}, rules {spans}, added {spans}")


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by kind in the order of the rules, then start."""
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("order"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

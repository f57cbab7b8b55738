"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# How these rank files split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters given to the encoder at once; pieces end where the pattern splits anyway, and are longer where it doesn't.
PIECE_BYTES = 1 << 20


@cache
def encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the length in bytes of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def kind(char: str) -> str:
    """Which runs of the pattern a character belongs to: white space, letters, numbers, others; empty if unassigned."""
    if char.isspace() and not "\x1c" <= char <= "\x1f":
        return "space"
    category = unicodedata.category(char)
    return "" if category == "Cn" else category[0] if category[0] in "LN" else "other"


def splits(text: str, at: int) -> bool:
    """Whether the pattern splits before ``text[at]`` whatever stands around it.

    It does after every run of letters, numbers or others, but for an apostrophe that may start a
    short form. White space is left out, as its last character may belong to the next word.
    """
    before, after = kind(text[at - 1]), kind(text[at])
    return before not in ("space", after) and bool(before and after) and text[at - 1] != "'"


def token_starts(text: str, path: str) -> np.ndarray:
    """Byte offset at which each token of ``text`` starts, and the text's length at the end."""
    encoding, lengths = encoder(path)
    ids, at = [], 0
    while at < len(text):
        end = at + PIECE_BYTES
        if end < len(text):
            end = next((i for i in range(end, at, -1) if splits(text, i)), None) \
                or next((i for i in range(end + 1, len(text)) if splits(text, i)), len(text))
        ids.append(encoding.encode_to_numpy(text[at:end]))
        at = end
    return np.concatenate([[0], np.cumsum(lengths[np.concatenate(ids)])]) if ids else np.zeros(1, np.int64)


def line_spans(data: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text start; a line owns the break that ends it."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(data)]]) if data else np.zeros(0, np.int64)


def section_tokens(text: str | None, path: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Tokens of the text, the start of every section, and the tokens of every section.

    The token spans are joined with the section spans by position. A token that crosses a boundary
    belongs to the section that holds its first byte, so the sections add up to the whole text.
    """
    if not text:
        return 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = token_starts(text, path)[:-1]
    sections = line_spans(text.encode())
    return len(starts), sections, np.diff(np.searchsorted(starts, [*sections, np.iinfo(np.int64).max]))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and one ``tokens`` entry per section, its lines in order.

    ``tokenizer_dir`` holds the rank file and defaults to ``TOKENIZER_DIR``; every executor reads it
    there. Null and empty texts have no sections and no tokens. Repeated rows give repeated results.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, counts = [], []
            for text in batch.column(1):
                total, _, per_section = section_tokens(text.as_py(), path)
                totals.append(total)
                counts.append(per_section)
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in counts])]).astype(np.int32)
            values = np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                ["doc_id", "n_tokens", "tokens"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, f"doc_id {dict(docs.dtypes)[id_col]}, n_tokens long, tokens array<int>")

"""Fill-in-the-middle texts: a document is cut in three parts at line ends, and its middle moves to the end.

A model trained on such texts learns to write what belongs between a given beginning and end. Lines
are counted and found eight bytes at a time: a text's UTF-8 bytes are read as 64-bit words, arithmetic
on whole words marks the bytes of interest, and the words' bit counts lead to the wanted line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
EVERY = np.uint64(0x0101010101010101)
HIGH, LOW = EVERY << np.uint64(7), EVERY * np.uint64(0x7F)
BREAKS = EVERY * np.uint64(ord("\n"))


def as_words(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes as little-endian 64-bit words; zeros fill the last one."""
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def line_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line break."""
    other = words ^ BREAKS
    return ~((other & LOW) + LOW | other | LOW)


def continuations(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that continues a character, which starts with the bits 10."""
    return words & ~(words << np.uint64(1)) & HIGH


def select(marks: np.ndarray, totals: np.ndarray, k: int) -> int:
    """Position of the ``k``-th marked byte, from 1; ``totals`` counts the marks up to each word's end."""
    word = int(np.searchsorted(totals, k))
    rank = k - (int(totals[word - 1]) if word else 0)
    # Each byte of the product counts the marks up to that byte; those below the rank precede the wanted byte.
    upto = (int(marks[word]) >> 7) * int(EVERY) & 0xFFFFFFFFFFFFFFFF
    before = ~((upto | int(HIGH)) - rank * int(EVERY)) & int(HIGH)
    return 8 * word + before.bit_count()


def cut_lines(data: np.ndarray, first: int, second: int) -> tuple[int, int, int, int, int]:
    """Lines of a text, then the bytes and characters of its prefix and of its middle.

    With ``n`` lines, the parts end after ``first % (n + 1)`` and ``second % (n + 1)`` lines, the
    smaller number first. The last line may lack its line break.
    """
    if not len(data):
        return 0, 0, 0, 0, 0
    words = as_words(data)
    marks = line_ends(words)
    totals = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
    breaks = int(totals[-1])
    n = breaks + int(data[-1] != 10)

    def end(line: int) -> int:
        return 0 if line == 0 else len(data) if line > breaks else select(marks, totals, line) + 1

    start, stop = (end(line) for line in sorted((first % (n + 1), second % (n + 1))))
    inner = [part - int(np.bitwise_count(continuations(as_words(data[at: at + part]))).sum())
             for at, part in ((0, start), (start, stop - start))]
    return n, start, stop - start, inner[0], inner[1]


CUT = StructType().add("n", "long").add("prefix_bytes", "integer").add("middle_bytes", "integer") \
    .add("prefix_chars", "long").add("middle_chars", "long")


@F.arrow_udf(CUT)
def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for text, first, second in batches:
        found = [cut_lines(np.frombuffer(t.as_buffer() or b"", np.uint8), a, b)
                 for t, a, b in zip(text.cast(pa.binary()), first.to_pylist(), second.to_pylist())]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], CUT.names)


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the SHA-256 of the seed and a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infill(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
           suffix_first_percent: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` in the form ``spm``
    (suffix, prefix, middle) and the others as ``psm``. What happens to a text depends on the seed,
    its id and the text alone. Empty texts, null ones, which count as empty, and texts that hold one
    of the markers already stay ``plain`` and have no parts. Repeated rows give repeated results, and
    all rows without an id are cut by the same random numbers.
    """
    first, second, form, order = draws(id_col, seed)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), form.alias("draw"), order.alias("order"),
                       cuts(text, first, second).alias("cut"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (F.col("draw") % 100 >= percent)
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    data, start, size = F.col("text").cast("binary"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix = F.concat(F.lit(PREFIX), F.substring(data, F.lit(1), start).cast("string"))
    middle = F.concat(F.lit(MIDDLE), F.substring(data, start + 1, size).cast("string"))
    suffix = F.concat(F.lit(SUFFIX), F.substring(data, start + size + 1, F.length(data)).cast("string"))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)) \
        .otherwise(F.concat(suffix, prefix, middle))
    parts = [F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name) for name in ("prefix_chars", "middle_chars")]
    return rows.select("doc_id", "cut.n", "form", *parts, output.alias("output"))


def restore(form: Column, output: Column) -> Column:
    """The original text of an output of :func:`infill`."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    before, after = F.get(parts, F.when(form == "psm", 1).otherwise(2)), F.get(parts, F.when(form == "psm", 2).otherwise(1))
    return F.when(form == "plain", output).otherwise(F.concat(before, F.get(parts, F.lit(3)), after))

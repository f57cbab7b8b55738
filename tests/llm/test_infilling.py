"""Fill-in-the-middle forms against a plain statement of the cuts, and the way back to the text."""

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from hourglass.llm import infilling


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    form = "spm" if draws[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_forms_match_a_plain_statement_and_lead_back(spark):
    # Lines of random characters, made up for the test; some start or end with pieces of the markers.
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab é日𝄞\n\n<PSM>") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n\n", "one line", "x\r\ny\r", "a<P>b\nc", "é" * 5000 + "\n" + "line\n" * 30_000, texts[0]]
    rows = [(i if i % 50 else None, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    got = infilling.infill(docs).withColumn("back", infilling.restore(F.col("form"), F.col("output")))
    wanted = [(i, *expected(i, t), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(wanted, key=repr)
    assert infilling.infill(docs.limit(0)).count() == 0


def test_every_marked_byte_is_found():
    rng = np.random.default_rng(1)
    data = rng.choice(np.array([9, 10, 11, 138, 0, 255], np.uint8), 1000)
    marks = infilling.line_ends(infilling.as_words(data))
    totals = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
    assert [infilling.select(marks, totals, k + 1) for k in range(int(totals[-1]))] == np.flatnonzero(data == 10).tolist()


def test_shares_of_rearranged_texts(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r.form: r["count"] for r in infilling.infill(docs, percent=50, suffix_first_percent=20).groupBy("form").count().collect()}
    assert 900 < forms["plain"] < 1100 and 140 < forms["spm"] < 260

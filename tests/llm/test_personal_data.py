"""Personal data: the rules against plain patterns, the network's gradients, and spans that only it finds."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from hourglass.llm import personal_data, queries, tagger


def plain_rules(text):
    """The rules as patterns without any care for speed."""
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield 0, *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            yield 1, *m.span()
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 16, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if low <= len(digits) <= high and (kind == 3 or sum(doubled) % 10 == 0):
                yield kind, *m.span()


def test_rules_equal_plain_patterns():
    rng = random.Random(2)
    # Made-up texts: random mixes of the characters that the patterns care about, and card-like numbers.
    texts = ["".join(rng.choice(chars) for _ in range(rng.randint(1, 70))) for chars in ("a.@-", "a1+@. ", "0129.", "12 -+()", "+1 é٣") for _ in range(1500)]
    texts += ["".join(rng.choice(["4111 1111 1111 1111", "4111111111111111", "-", " ", "7", "x", "  "]) for _ in range(4)) for _ in range(300)]
    assert sum(len(list(plain_rules(t))) for t in texts) > 1000
    for text in texts:
        assert personal_data.rule_spans(text)[0] == list(plain_rules(text)), text


def test_gradients_equal_numerical_ones():
    rng = np.random.default_rng(0)
    weights = tagger.new_weights(4, 3)
    x, tags = rng.integers(0, tagger.OTHER + 1, (6, 3)), rng.integers(0, 4, (6, 3))
    grads = tagger.loss_and_gradients(weights, x, tags)[1]
    for name, w in weights.items():
        for _ in range(4):
            at = tuple(rng.integers(0, s) for s in w.shape)
            if name == "in":
                at = (*at[:2], x[2, 1])
            ends = []
            for move in (0.01, -0.01):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name][at] += move
                ends.append(tagger.loss_and_gradients(moved, x, tags)[0])
            assert grads[name][at] == pytest.approx((ends[0] - ends[1]) / 0.02, abs=2e-3)


def test_windows_without_marks_are_told_apart_exactly(monkeypatch):
    rng = np.random.default_rng(3)
    weights = tagger.new_weights(5, 4)
    weights["bias"][0] += 0.8
    windows = sorted((rng.integers(0, 60, rng.integers(1, 40)).astype(np.uint8) for _ in range(200)), key=len, reverse=True)
    quick = tagger.mark(weights, windows)
    alone = {i: tagger.mark(weights, [w]).get(0) for i, w in enumerate(windows)}
    monkeypatch.setattr(tagger, "may_mark", lambda scores, *_: np.arange(scores.shape[2]))
    full = tagger.mark(weights, windows)
    assert 0 < len(full) < 200 and quick.keys() == full.keys() == {i for i, t in alone.items() if t is not None}
    assert all(np.array_equal(quick[i], full[i]) and np.array_equal(alone[i], full[i]) for i in full)


def test_neighbouring_windows_give_one_sequence():
    n, step = 1200, personal_data.READ - personal_data.SHARED
    whole = np.zeros(n, np.uint8)
    whole[[*range(440, 455), *range(470, 500), *range(890, 960)]] = 2
    windows = {s: whole[s:s + personal_data.READ].copy() for s in range(0, n, step)}
    windows[step][:6] = 0  # cut off at its start
    assert np.array_equal(personal_data.joined_tags(n, windows), whole)


def test_network_learns_from_the_rules(spark):
    rng = random.Random(1)

    def words(n):
        """Invented words, made up for the test."""
        return " ".join("".join(rng.choice(["ba", "ko", "mi", "lu", "te"]) for _ in range(rng.randint(1, 4))) for _ in range(n))

    def made_up(i):
        card = next(c for c in (f"4{i:06}57120394{d}" for d in range(10)) if personal_data.luhn(c))
        return [f"{words(1)}.{i}@mail{i % 9}.example.com", f"{i % 250}.{i % 99}.7.{i % 200}", card,
                f"+1 ({i % 900 + 100}) 555-{i % 9000 + 1000}"][i % 4]

    texts = [f"{words(30)} {made_up(i)} {words(30)}" for i in range(400)]
    texts += [None, "", f"{words(300)} 4111111111111111 4111111111111111 {words(9)}", words(2000)]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, rules string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert all(len(got[i].rules) == 1 and not got[i].added for i in range(400) if i != 5)
    assert not any(got[i].rules or got[i].added for i in (400, 401, 403))
    assert [texts[402][s.start:s.end] for s in got[402].added] == ["4111111111111111"] * 2 and not got[402].rules
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
    assert personal_data.find_personal_data(docs.where("doc_id = 403")).first().added == []


def test_spans_are_listed_by_kind_and_start(spark, scratch_dir):
    texts = ["x 10.0.0.1 and a@b.c, 9.9.9.9", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    first, second = queries.personal_data_spans(spark, scratch_dir).orderBy("doc_id").collect()
    listed = "email:15:20,ip:2:10,ip:22:29"
    assert tuple(first) == (0, 1, 2, 0, 0, sha256(listed.encode()).hexdigest(), listed)
    assert tuple(second) == (1, 0, 0, 0, 0, sha256(b"").hexdigest(), "")

"""Corpus operators on small made-up texts, against plain Python statements of their results."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hourglass.llm import decontamination, mixing, ngram_lm, quality, queries, repeats, token_counts, toxicity, urls

DOCS = "doc_id long, text string, source string, spans int"


def sentences(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "mi", "lu", "te"]) for _ in range(rng.randint(2, 4))) for _ in range(n))


def brute_repeats(texts: list[str], size: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for b in data:
        for i in range(len(b) - size + 1):
            seen[b[i:i + size]] = seen.get(b[i:i + size], 0) + 1
    out = []
    for b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - size + 1):
            if seen[b[i:i + size]] > 1:
                gone[i:i + size] = True
        out.append((int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), bytes(c for c, g in zip(b, gone) if not g)))
    return out


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "GROUP_KINDS", crowded)
    shared = sentences(1, 20)
    texts = [sentences(2, 30) + shared + sentences(3, 10), shared[5:] + "é" + sentences(4, 9), "ab" * 150, "ö" * 70, None, "",
             sentences(5, 40), sentences(5, 40), shared[:59], sentences(6, 8) + shared[20:90] + shared[20:85]]
    # The other columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc long, spans string")
    rows = repeats.remove_repeats(docs, min_bytes=60).collect()
    got = {r.doc_id: r.repeats for r in rows}
    assert all((r.text, r.doc, r.spans) == (texts[r.doc_id], r.doc_id, "x") for r in rows)
    assert all(r.repeats.text == bytes(r.repeats.kept).decode(errors="ignore") for r in rows)
    assert [(got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) for i in range(len(texts))] == brute_repeats(texts, 60)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(3)
    rows = [(i, sentences(i, rng.choice([1, 5, 40, 200])), rng.choice(["a", "a", "a", "a", "b", "c", None]), 0) for i in range(1500)]
    rows += [(1500, None, "a", 0), (1501, "", "empty", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    first = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {k: r.copies for k, r in first.items()} and len(first) == len(rows)
    total, by_source = sum(r.size for r in first.values()), {}
    for r in first.values():
        assert r.copies <= 2
        taken = by_source.setdefault(r.source, [r.target, 0, r.source_size])
        taken[1] += r.size * r.copies
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size and abs(t - taken) <= max(2, 0.005 * t) for t, taken, size in by_source.values())


def test_leaks_are_found_and_clean_texts_are_not(spark):
    items = [(1, sentences(50, 30)), (2, sentences(51, 12)), (3, "two words"), (4, None)]
    edited = items[0][1].split()
    edited[0] = "changed"
    repeated = items[1][1].split()
    docs = [(10, sentences(1, 50) + ". " + items[0][1].upper() + "! " + sentences(2, 50)), (11, sentences(3, 20) + " " + " ".join(edited)),
            (12, sentences(4, 200)), (13, " ".join(repeated[:6])), (14, None), (15, "Two words."), (16, items[1][1])]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in docs], DOCS)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.word) for r in found} == {(10, 1, 50), (11, 1, 20), (15, 3, 0), (16, 2, 0)}
    assert min(r.similarity for r in found) >= 0.8
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def brute_leak(text: str | None, item: str | None) -> float:
    """Best weighted similarity of five-word shingles over all windows as long as the item."""
    def runs(text: str | None) -> list[tuple]:
        words = (text or "").split()
        return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]

    hashes, wanted = runs(text), runs(item)
    best = 0.0
    for at in range(max(len(hashes) - len(wanted), 0) + 1):
        window, whole = Counter(hashes[at:at + len(wanted)]), Counter(wanted)
        if window and whole:
            best = max(best, (window & whole).total() / (window | whole).total())
    return best


def test_leaks_match_brute_force(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.choice([5, 9, 30, 60])))) for i in range(25)]
    items += [(25, "ab " * 30), (26, items[3][1]), (27, ""), (28, None)]
    docs = []
    for i in range(200):
        words = (items[i % 26][1] or "").split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        words = words[rng.choice([0, 0, 1, 3]):]
        docs.append((i if i % 9 else None, " ".join([sentences(i, rng.choice([0, 3, 90])), *words, sentences(-i, rng.choice([0, 40]))]).strip()))
    docs += [(200, None), (201, "")]
    wanted = {(-1 if i is None else i, t, k): brute_leak(t, item) for i, t in docs for k, item in items}
    wanted = {(i, k, round(s, 9)) for (i, t, k), s in wanted.items() if s >= 0.8 and i >= 0}
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in found.where("doc_id is not null").collect()}
    assert got == wanted and len(wanted) > 50


def test_long_items_are_found(spark):
    item = " ".join(f"w{random.Random(i).randrange(5000)}" for i in range(4000))
    docs = spark.createDataFrame([(1, sentences(1, 300) + " " + item + " end"), (2, sentences(2, 6000))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 7, 300, 1.0)]


def test_scores_leave_a_documents_own_bigrams_out(spark):
    texts = ["a b a b", "a b", "c c c", None, "a b"]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_words, r.score) for r in ngram_lm.score_documents(docs).collect()}
    # Word shares: a 4/11, b 4/11, c 3/11. Document 1: start-a in 2 of 3 others, a-b in 3 of 3 others.
    assert got[1] == (2, pytest.approx((np.log(2 / 3) + np.log(3 / 3)) / 2))
    assert got[2] == (3, pytest.approx(np.log(0.4 * 3 / 11)))
    assert got[3] == (0, None)


@pytest.mark.parametrize("chunk_words", [300, 10**6])
def test_scores_count_every_word_of_a_large_vocabulary(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(ngram_lm, "CHUNK_WORDS", chunk_words)
    # 12,000 words that occur twice each are more frequent than the rare ones in the last texts.
    texts = [" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, 12_000, 1000)] * 2
    texts += ["rare pair w1 w2", "w5 rare pair", "other rare", "", None]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "s", 0) for i, t in enumerate(texts)], DOCS).repartition(3)
    lists = [["", *(t or "").split()] for t in texts]
    own = [(Counter(zip(t, t[1:])), Counter(t[:-1])) for t in lists]
    pairs, contexts = sum((p for p, _ in own), Counter()), sum((c for _, c in own), Counter())
    times = Counter(w for t in lists for w in t[1:])
    wanted = []
    for i, t in enumerate(lists):
        chances = [(pairs[a, b] - own[i][0][a, b]) / (contexts[a] - own[i][1][a]) if pairs[a, b] > own[i][0][a, b]
                   else 0.4 * times[b] / times.total() for a, b in zip(t, t[1:])]
        wanted.append((i if i % 5 else -1, len(chances), round(float(np.mean(np.log(chances))), 9) if chances else 0))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_words, round(r.score or 0, 9)) for r in ngram_lm.score_documents(docs).collect()]
    assert sorted(got) == sorted(wanted)


def test_section_tokens_add_up_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    text = "First line, ünïcode\n\n  indented 日本\nlast"
    total, starts, counts = token_counts.section_tokens(text, path)
    encoding, _ = token_counts.encoder(path)
    assert total == sum(counts) == len(encoding.encode_ordinary(text))
    assert [text.encode()[a:b] for a, b in zip(starts, [*starts[1:], None])] == text.encode().splitlines(keepends=True)
    long = sentences(1, 2000)
    whole = token_counts.token_starts(long, path)
    original, token_counts.PIECE_BYTES = token_counts.PIECE_BYTES, 1000
    assert np.array_equal(whole, token_counts.token_starts(long, path))
    token_counts.PIECE_BYTES = original
    docs = spark.createDataFrame([(1, text, "s", 0), (2, None, "s", 0), (3, "", "s", 0)], DOCS)
    got = {r.doc_id: (r.n_tokens, r.tokens) for r in token_counts.count_tokens(docs).collect()}
    assert got == {1: (total, counts.tolist()), 2: (0, []), 3: (0, [])}


@pytest.mark.parametrize("text", ["日本語の文章、" * 40, "item\n" * 60, "ab12!?c's  \t x\x1cy" * 30, "straightforward" * 20, "we'll'll" * 40, " \n" * 90 + "end"])
def test_long_texts_without_spaces_keep_their_tokens(monkeypatch, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    whole = token_counts.token_starts(text, path)
    for size in range(20, 40):
        monkeypatch.setattr(token_counts, "PIECE_BYTES", size)
        assert np.array_equal(whole, token_counts.token_starts(text, path))


def test_url_rules_and_parts(spark):
    pages = [(1, "https://A.Example.ORG/es/x?q=1"), (2, "http://example.org/en/12#y"), (3, "http://example.org/en/2"),
             (4, "http://shop.com/de/1"), (5, "http://shop.com?x=/de/"), (6, "no scheme"), (7, None), (8, "x://notorg/es/"), (9, "http://b.com/fr/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert got[1] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[2][2:] == ("example.org/en/1", "block") and got[3][2:] == ("org/", "allow")
    assert got[4][2:] == ("com/de/", "block") and got[9][2:] == ("com/fr/", "allow")
    assert got[5][:3] == ("shop.com", "", None) and got[6][:3] == got[7][:3] == ("", "", None) and got[8][2] is None
    assert {v[3] for v in got.values()} <= {"allow", "block"}


def test_trees_judge_urls_without_rules_by_their_form(spark):
    # Made-up addresses: blocked ones are long, full of digits and parameters.
    rng = random.Random(4)
    def url(host: str, bad: bool) -> str:
        number = lambda: str(rng.randrange(10**8, 10**9))
        return f"http://{host}/{number()}/{number()}?a={number()}&b={number()}" if bad else f"http://{host}/{sentences(rng.random(), 1)}"

    pages = [(i, url(["shop.bad.net", "www.good.net"][i % 2], i % 2 == 0)) for i in range(200)]
    pages += [(1000 + i, url(f"{sentences(i, 1)}.info", i % 2 == 0)) for i in range(100)]
    frame = spark.createDataFrame(pages + pages[:1] * 300, "page_id long, url string")
    got = [r for r in urls.filter_urls(frame, rules=(("block", "bad.net/"), ("allow", "good.net/"))).collect()]
    unseen = {r.page_id: r.verdict for r in got if r.rule is None}
    assert len(got) == len(pages) + 300 and len(unseen) == 100
    assert sum(v == ("block" if i % 2 == 0 else "allow") for i, v in unseen.items()) >= 95
    assert urls.filter_urls(frame.limit(0)).count() == 0


def test_url_entropy_covers_the_whole_url(spark):
    url = "a" * 2000 + "b" * 2000
    row = urls.lexical(spark.createDataFrame([(url, "", "")], "url string, host string, path string")).first()
    assert row.entropy == pytest.approx(1.0)


def test_disguised_words_are_restored(spark):
    # Mild insults, made up for the test.
    bad, rows, labels = ["villain", "scoundrel"], [], []
    for i in range(120):
        words = sentences(i, 30).split()
        if i % 3 == 0:
            words[i % 20] = bad[i % 2]
        rows.append((i, " ".join(words), "s", 0))
        labels.append((i, int(i % 3 == 0)))
    disguised = ["you v1ll@in there", "a s c o u n d r e l came", "vi" + "i" * 60 + "llain !", "nothing to see 123 here", None, ""]
    rows += [(1000 + i, t, "s", 0) for i, t in enumerate(disguised)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels + [(5000, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r.predicted for r in scored.collect()}
    assert [got[1000 + i] for i in range(6)] == [1, 1, 1, 0, 0, 0]
    assert all(got[i] == label for i, label in labels)
    assert toxicity.score_toxicity(scored.withColumn("text", F.lit("x")), spark.createDataFrame([], "doc_id long, toxic int")).count() == len(rows)


def test_letters_are_counted_in_all_texts(spark):
    # The word in Greek letters, made up for the test, is in no labelled document; letters are doubled to disguise it.
    rows = [(0, "ba ko", "s", 0), (1, "mi lu", "s", 0)] + [(10 + i, "καλοσ", "s", 0) for i in range(50)] + [(99, "漢字仮名漢字", "s", 0)]
    counts = toxicity.letter_counts(spark.createDataFrame(rows, DOCS).select("text"))
    assert counts["^^κ"] == 50 and counts["οσ$"] == 50 and counts["^^" + toxicity.IDEOGRAPH] == 1
    assert toxicity.Reader(counts).restore("κααααλοοοσ") == "καλοσ"
    digest = "0123456789abcdef" * 5
    assert all(any(digest[i:i + 20] in piece for piece in toxicity.lower_words(digest)) for i in range(60))


def test_quality_is_learned_from_votes(spark):
    good = [(i, sentences(i, 60).capitalize() + ".", "s", 0) for i in range(80)]
    bad = [(100 + i, " ".join(w + "$$$" for w in sentences(i, 60).split()), "s", 0) for i in range(20)]
    bad += [(200 + i, " ".join(w.upper() + "!!" for w in sentences(i, 60).split()), "s", 0) for i in range(20)] + [(300, None, "s", 0), (301, "", "s", 0), (302, "\n \u2003\n", "s", 0)]
    rows = quality.score_quality(spark.createDataFrame(good + bad + good[:1] * 50, DOCS)).collect()
    got = {r.doc_id: r.kept for r in rows}
    assert len(rows) == len(good + bad) + 50 and {r.score for r in rows if r.doc_id >= 300} == {0.0}
    assert quality.score_quality(spark.createDataFrame([], DOCS)).count() == 0
    assert [i for i, *_ in good if not got[i]] == [] == [i for i, *_ in bad if got[i]]


def test_quality_is_scored_after_the_session_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    docs = spark.createDataFrame([(i, sentences(i, 40) + " @#" * (i % 2 * 30), "s", 0) for i in range(20)], DOCS)
    assert quality.score_quality(docs).where("score between 0 and 1").count() == 20


def test_held_out_toxicity_and_quality(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    toxic = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    right = toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    kept = queries.quality_scores(spark, sf001).join(labels, "doc_id")
    agreed = kept.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9 and agreed > 0.95

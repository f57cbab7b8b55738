"""Near-duplicate operators against comparisons of all pairs."""

import numpy as np
import pytest
import xxhash

from hourglass.llm import groups, simhash, vectors
from hourglass.llm.scratch import Scratch


def components(ids, linked):
    """Smallest id reachable from each id, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  THREE\tfour\nfive Ünd six"
    words = "one two three four five Ünd six".encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("One TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("flips", [0, 1, 2, 3])
def test_fingerprints_three_bits_apart_share_a_key(flips):
    rng = np.random.default_rng(flips)
    a = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, flips, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    (ka, ra), (kb, rb) = simhash.near_keys(a), simhash.near_keys(b)
    assert {r for r, _ in set(zip(ra, ka)) & set(zip(rb, kb))} == set(range(len(a)))


def test_links_of_close_fingerprints_survive_splitting(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 3)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 62, 6)
    prints = sorted({int(c ^ (1 << int(x)) ^ (1 << int(y))) for c in centres for x, y in rng.integers(0, 40, (12, 2))})
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    scratch = Scratch(spark, "test")
    found = simhash.linked_prints(frame, 3, scratch)
    got = {r.node: r.component for r in groups.connected_components(found, scratch).collect()}
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert {p: got.get(p, p) for p in prints} == components(prints, close)


def test_near_duplicate_documents_with_odd_rows(spark):
    # Sentences made up for the test.
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(5, long, 1), (3, long, 2), (9, long.replace("word150", "changed"), 3), (7, None, 4), (6, "", 5),
            (8, "something else entirely here", 6), (3, long, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    near = (simhash.fingerprint(rows[0][1]) ^ simhash.fingerprint(rows[2][1])).bit_count() <= 3
    assert got == [(3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (8, 8), (9, 3 if near else 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "GROUP_ROWS", 8)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + rng.standard_normal(16) * 0.12).astype(np.float32).tolist()) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(10)]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    x = np.array([v for _, v in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    ids = [i for i, _ in rows]
    linked = np.argwhere(np.triu(x @ x.T >= 0.95, 1))
    links = {i: 0 for i in ids}
    for a, b in linked:
        links[ids[a]] += 1
        links[ids[b]] += 1
    label = components(ids, [(ids[a], ids[b]) for a, b in linked])
    assert len(linked) > 300
    assert {i: got[i] for i in ids} == {i: (links[i], label[i], label[i] == i) for i in ids}
    assert all(got[i] == (0, i, True) for i, _ in odd)

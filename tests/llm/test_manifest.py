"""The Merkle manifest against a tree built level by level, with blocks small enough to need several rounds."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hourglass.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, i):
    for nodes in tree[:-1]:
        start = i // 8 * 8
        yield "".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])
        i //= 8


@pytest.fixture()
def separate_partitions(spark):
    """Keep small shuffle partitions apart, as a large table would."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_matches_a_tree_built_level_by_level(spark, separate_partitions, block_levels):
    sizes = {None: 1, "": 8, "de": 9, "en": 530, "é": 64, "fr": 65}
    rows = [(i, lang, f"text {i}", "clash") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "de", "no id", "x"), (3, "de", "text 3", "x"), (3, "de", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, node string").repartition(5)
    leaf = manifest.record_digest({c: F.col(c) for c in ("doc_id", "lang", "text")})
    found = manifest.merkle_manifest(docs, leaf, extra={"id": F.length("text")}, block_levels=block_levels)
    got = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("witness"))).collect()

    groups = {}
    for i, lang, text, _ in rows:
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text))
        groups.setdefault("" if lang is None else "=" + lang, []).append((i is not None, i or 0, digest(fields), text))
    keys = sorted(groups, key=str.encode)
    trees = {k: levels([node for *_, node, _ in sorted(groups[k], key=lambda r: r[:3])]) for k in keys}
    top = levels([trees[k][-1][0] for k in keys])
    wanted = []
    for j, k in enumerate(keys):
        for i, (known, doc_id, node, text) in enumerate(sorted(groups[k], key=lambda r: r[:3])):
            witness = [*siblings(trees[k], i), *siblings(top, j)]
            wanted.append((doc_id if known else None, node, trees[k][-1][0], top[-1][0], witness, text and len(text), top[-1][0]))
    seen = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness], r.id, r.folded) for r in got]
    assert sorted(seen, key=repr) == sorted(wanted, key=repr)


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    row = manifest.merkle_manifest(docs, manifest.record_digest({"doc_id": F.col("doc_id")})).first()
    assert row.leaf == row.subroot == row.root == digest("1:1") and row.witness == []
    assert manifest.merkle_manifest(docs.limit(0), F.lit("x")).count() == 0

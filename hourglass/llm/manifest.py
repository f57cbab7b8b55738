"""A Merkle manifest of a dataset: one root hash for all rows, and for every row a witness that it belongs to it.

Rows are hashed to leaves, grouped and ordered by id. While a group has several nodes, every eight
consecutive ones are hashed to their parent; the groups' roots form one more tree. Whoever knows the
root can check a row with its witness alone.

Groups of any size are cut into aligned blocks. A task appends the leaves of a block one by one: a
leaf's witness grows each time that a run of siblings around it is complete. The roots of the blocks
are then appended to the tree above in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch
from hourglass.operators.ranking import global_rank

FANOUT = 8
# Levels of the tree that one task builds, and the leaves of such a block.
BLOCK_LEVELS = 4
WITNESS = "array<struct<before: string, after: string>>"


def record_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: for every column its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class GrowingTree:
    """A tree that leaves are appended to; ``witnesses`` holds, level by level, the siblings before and after."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        # Per level the nodes of the run that is still open: digest, first leaf, leaf after the last.
        self.runs: list[list[tuple[str, int, int]]] = [[]]

    def append(self, leaf: str) -> None:
        n = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (leaf, n, n + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Give the nodes of a run their parent, and their leaves the siblings that they now have for good."""
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, (sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def close(self, levels: int | None = None) -> str:
        """Complete what is open and return the root: the node at height ``levels``, else the first without others."""
        level = 0
        while level < levels if levels is not None else len(self.runs) > level + 1 or len(self.runs[level]) > 1:
            if self.runs[level]:
                self._complete(level)
            level += 1
        return self.runs[level][0][0]


def build(block: pa.Table, block_size: int, levels: int) -> tuple[GrowingTree, str, int]:
    """The tree over one block's nodes, which are in order, its root, and the number of blocks of its group."""
    tree = GrowingTree()
    for node in block.column("node").to_pylist():
        tree.append(node)
    n_blocks = -(-block.column("n")[0].as_py() // block_size)
    return tree, tree.close(levels if n_blocks > 1 else None), n_blocks


def block_roots(nodes: DataFrame, scratch: Scratch, name: str, levels: int) -> list[DataFrame]:
    """``nodes`` and above them tables of block roots, until every group has one: ``key, pos, n, node``.

    ``pos`` is a node's position in its group of ``n``.
    """
    size = FANOUT ** levels

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        _, digest, n_blocks = build(block, size, levels)
        return pa.table({"key": block.column("key")[:1], "pos": [block.column("block")[0].as_py()], "n": [n_blocks], "node": [digest]})

    tables = [nodes]
    while True:
        blocks = tables[-1].select("key", "pos", "n", "node", F.floor(F.col("pos") / size).alias("block"))
        roots = blocks.groupBy("key", "block").applyInArrow(root, "key string, pos long, n long, node string")
        tables.append(scratch.save(roots, f"{name}-{len(tables)}"))
        if (tables[-1].agg(F.max("n")).first()[0] or 1) == 1:
            return tables


def with_witnesses(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The first of ``tables`` with ``subroot``, ``root`` and ``witness``, given those of the last one's nodes."""
    size = FANOUT ** levels

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        tree, _, _ = build(block, size, levels)
        top = above.to_pylist()[0]
        rest = [(step["before"], step["after"]) for step in top["witness"]]
        before, after, ends = [], [], [0]
        for steps in tree.witnesses:
            for left, right in (*steps, *rest):
                before.append(left)
                after.append(right)
            ends.append(len(before))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        block = block.drop_columns(["block"])
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([top[name]] * len(block), pa.string()))
        return block.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    for nodes in reversed(tables[:-1]):
        above = tops.select("key", F.col("pos").alias("block"), "subroot", "root", "witness")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        tops = nodes.withColumn("block", F.floor(F.col("pos") / size)).groupBy("key", "block") \
            .cogroup(above.groupBy("key", "block")).applyInArrow(extend, f"{fields}, subroot string, root string, witness {WITNESS}")
    return tops


def merkle_manifest(docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang",
                    extra: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot`` of its group, ``root`` and ``witness``.

    ``leaf`` is a row's digest, such as :func:`record_digest`; ``extra`` columns are computed beside it
    and returned too. Rows without a group form the first one. Rows without an id come first, and rows
    with one id are ordered by their leaves, so repeated rows are leaves of their own. A group of one
    row has that row's leaf as its root. An empty table has no root and gives no rows.
    """
    extra = extra or {}
    scratch = Scratch(docs.sparkSession, "manifest")
    group = F.col(group_col).cast("string")
    leaves = docs.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("key"), leaf.alias("node"),
                         F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in extra.items()]).alias("extra"))
    ranked = global_rank(scratch.save(leaves, "leaves"), ["id", "node"], ["key"], rank_col="pos", materialized=True)
    sizes = ranked.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    nodes = scratch.save(ranked.join(sizes, "key"), "ranked")
    tables = block_roots(nodes, scratch, "blocks", block_levels)

    groups = tables[-1].select(F.col("key").alias("group"), "node", F.lit("").alias("key"))
    ranked_groups = global_rank(groups, ["group"], ["key"], rank_col="pos", materialized=True)
    group_nodes = scratch.save(ranked_groups.withColumn("n", F.lit(tables[-1].count())), "groups")
    above = block_roots(group_nodes, scratch, "group-blocks", block_levels)
    root = above[-1].select("key", "pos", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast(WITNESS).alias("witness"))
    tops = with_witnesses(above, root, block_levels) \
        .select(F.col("group").alias("key"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "root", "witness")
    return with_witnesses(tables, scratch.save(tops, "tops"), block_levels) \
        .select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "witness", *[f"extra.{name}" for name in extra])


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))

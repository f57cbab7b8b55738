"""Finding benchmark passages in documents with DataFrame functions only.

A window as similar to a benchmark item as asked for lacks only a few of the item's shingles, so it holds
at least one of the item's rarest. Where a document has such a shingle, the stretch around it is cut out.
Its windows of the item's length are fingerprinted by SimHash, joined to the item through blocks of the
fingerprint, and verified by the exact similarity of their weighted shingles. The best window can be moved
right until it starts at a shared shingle or ends with the text, so only those windows are built.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At similarity 0.8 about 10 of 64 bits differ; 20 is more than three standard deviations above.
MAX_BITS = 20


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def shingles(text: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, repeats included; shorter texts have one hash, empty ones none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def hashed(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - width),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
        return F.when(F.size(words) >= width, runs).when(F.size(words) > 0, F.array(F.xxhash64(F.concat_ws(" ", words)))) \
            .otherwise(F.array().cast("array<bigint>"))

    return bound(words, hashed)


def simhash(hashes: Column) -> Column:
    """64 bits, each set when more than half of the hashes have it.

    Three bits 21 places apart are counted at once, each in 21 bits of one sum.
    """
    lanes = F.lit(1 | 1 << 21 | 1 << 42)

    def majority(hashes: Column) -> Column:
        def three(bits: Column, b: Column) -> Column:
            total = F.aggregate(hashes, F.lit(0).cast("long"), lambda n, x: n + F.call_function("shiftrightunsigned", x, b).bitwiseAND(lanes))
            def chosen(total: Column) -> Column:
                set_bits = F.lit(0).cast("long")
                for lane in (0, 21, 42):
                    most = 2 * F.shiftrightunsigned(total, lane).bitwiseAND(F.lit((1 << 21) - 1)) > F.size(hashes)
                    set_bits = set_bits.bitwiseOR(F.when(most, F.call_function("shiftleft", F.lit(1).cast("long"), b + lane)).otherwise(F.lit(0).cast("long")))
                return set_bits
            return bits.bitwiseOR(bound(total, chosen))

        return F.aggregate(F.sequence(F.lit(0), F.lit(21)), F.lit(0).cast("long"), three)

    return bound(hashes, majority)


def blocks(n: int) -> list[int]:
    """Masks that cut 64 bits into ``n`` blocks, as signed longs."""
    edges = [64 * k // n for k in range(n + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def counted(hashes: Column) -> Column:
    """The hashes with their repeats told apart, so that common elements count as often as both have them."""
    def numbered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: x == F.get(ordered, i - 1))
        later = bound(again, lambda a: F.transform(a, lambda x, i: F.xxhash64(x, i - F.array_position(a, x))))
        return F.concat(F.array_distinct(ordered), later)

    return bound(F.sort_array(hashes), numbered)


def rare_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """``shingle``, ``item_key``, ``length``: for each item so many of its shingles that no similar window lacks them all.

    A similar window has at least ``min_similarity`` of the item's shingles. Those in the fewest items are taken.
    """
    every = items.select("item_key", "length", F.explode("item").alias("shingle"))
    spread = every.select("item_key", "shingle").distinct().groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    ordered = every.join(spread, "shingle").groupBy("item_key", "length") \
        .agg(F.sort_array(F.collect_list(F.struct("items", "shingle"))).alias("ordered"))
    enough = (F.col("length") - F.ceil(F.col("length") * min_similarity - 1e-9) + 1).cast("int")
    return ordered.select(F.explode(F.array_distinct(F.slice("ordered", 1, enough)["shingle"])).alias("shingle"), "item_key", "length")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", width: int = SHINGLE_WORDS,
               min_similarity: float = MIN_SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``word`` where it starts, ``similarity``.

    Of equally similar windows the first that starts at a shared shingle counts. Items of fewer than ``width`` words match only texts
    that consist of the same words; null and empty texts and items match nothing. Equal items are all
    reported, repeated rows once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    named = benchmark.select(F.col(item_col).alias("item_id"), shingles(F.col(item_text_col), width).alias("item")) \
        .where(F.size("item") > 0).withColumn("item_key", F.xxhash64("item"))
    named = scratch.save(named, "named")
    items = scratch.save(named.select("item_key", "item").dropDuplicates(["item_key"]).withColumns(
        {"length": F.size("item"), "item_bits": simhash(F.col("item")), "item_set": counted(F.col("item"))}), "items")
    wanted = scratch.save(rare_shingles(items, min_similarity), "shingles")

    # Windows are sought in stretches of twice their length: those that start in the first half.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("mark", F.hash("text"))
    places = texts.select("doc_id", "mark", F.posexplode(shingles(F.col("text"), width)).alias("at", "shingle"))
    half = F.floor(F.col("at") / F.col("length")).cast("int")
    hits = places.join(wanted, "shingle").select("doc_id", "mark", "item_key", "length", F.explode(F.array(half - 1, half)).alias("half")) \
        .where("half >= 0").groupBy("doc_id", "mark").agg(F.collect_set(F.struct("item_key", "length", "half")).alias("hits"))
    hits = scratch.save(hits, "hits").withColumnsRenamed({"doc_id": "_id", "mark": "_mark"})

    def stretches(hashes: Column) -> Column:
        return F.transform("hits", lambda h: F.struct(
            h["item_key"].alias("item_key"), (h["half"] * h["length"]).alias("offset"), F.size(hashes).alias("n"),
            F.slice(hashes, h["half"] * h["length"] + 1, 2 * h["length"]).alias("hashes")))

    # Always a shuffle join, so that the plan is the same for few and for many hits.
    found = texts.join(hits.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))) \
        .select("doc_id", F.explode(bound(shingles(F.col("text"), width), stretches)).alias("found")).select("doc_id", "found.*")
    found = found.join(items.select("item_key", "item", "length"), "item_key")

    def starts(ats: Column) -> Column:
        # A window that starts at a shared shingle holds enough of them when the needed-th from there is inside.
        needed = F.ceil(2 * F.col("length") * min_similarity / (1 + min_similarity) - 1e-9).cast("int")
        inside = F.filter(ats, lambda a, i: (a < F.col("length")) & (F.get(ats, i + needed - 1) < a + F.col("length"))
                          & (F.col("offset") + a + F.col("length") <= F.col("n")))
        last = F.greatest(F.col("n") - F.col("length"), F.lit(0)) - F.col("offset")
        at_end = F.filter(F.array(last), lambda a: (a >= 0) & (a < F.col("length")))
        return F.array_distinct(F.concat(inside, at_end))

    shared = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda i: F.array_contains("item", F.get("hashes", i)))
    # A fixed number of partitions: the few rows cost much more than their size tells.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = found.where(F.size("hashes") > 0).repartition(spread, "doc_id", "item_key", "offset") \
        .select("doc_id", "item_key", "length", "offset", "hashes", bound(shared, starts).alias("starts")) \
        .where(F.size("starts") > 0).withColumn("stretch", F.monotonically_increasing_id())
    found = scratch.save(found, "stretches")

    window = F.slice("hashes", F.col("start") + 1, F.col("length"))

    windows = found.select("stretch", "item_key", "length", "hashes", F.explode("starts").alias("start")) \
        .select("stretch", "item_key", "start", simhash(window).alias("bits"))
    masks = F.array(*[F.lit(m) for m in blocks(max_bits + 1)])

    def keyed(df: DataFrame, bits: str) -> DataFrame:
        return df.select("*", F.posexplode(masks).alias("block", "mask")).withColumn("key", F.col(bits).bitwiseAND(F.col("mask"))).drop("mask")

    pairs = keyed(scratch.save(windows, "windows"), "bits").join(keyed(items.select("item_key", "item_bits"), "item_bits"), ["item_key", "block", "key"])
    near = pairs.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= max_bits) \
        .groupBy("stretch").agg(F.collect_set("start").alias("near"))

    scored = found.drop("starts").join(near, "stretch").join(items.select("item_key", "item_set"), "item_key") \
        .withColumn("start", F.explode("near")).withColumn("window_set", counted(window))
    both, common = F.size("item_set") + F.size("window_set"), F.size(F.array_intersect("item_set", "window_set"))
    scored = scored.select("doc_id", "item_key", (F.col("offset") + F.col("start")).alias("word"), (common / (both - common)).alias("similarity")) \
        .where(F.col("similarity") >= min_similarity)
    best = F.max_by(F.struct("word", "similarity"), F.struct("similarity", -F.col("word"))).alias("best")
    return scored.groupBy("doc_id", "item_key").agg(best).join(named.select("item_id", "item_key").distinct(), "item_key") \
        .select("doc_id", "item_id", "best.*").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")

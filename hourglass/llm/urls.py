"""URL filter: longest matching host and path rule, and gradient-boosted trees where no rule applies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.scratch import Scratch

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
# Labelled URLs that the trees are fitted on, at most; drawn by a hash of the URL.
TRAINING_ROWS = 20_000
TREES = 15
DEPTH = 4
# Suffix statistics of a URL come from the other folds, so that none contains the URL's own label.
FOLDS = 5
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_pages", "suffix_blocked")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, and the path after it."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null when none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    def term(total: Column, char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / n
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), term)


def lexical(rows: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``, and ``suffix``, the last two host labels."""
    url = F.coalesce("url", F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    count = lambda text, char: (F.length(text) - F.length(F.translate(text, char, ""))).cast("double")
    return rows.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "depth": count(F.col("path"), "/"),
        "host_labels": count(F.col("host"), "."), "hyphens": count(F.col("host"), "-"),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)), "entropy": entropy(url),
        "parameters": count(url, "=&"), "suffix": F.substring_index("host", ".", -2)})


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: Sequence[tuple[str, str]] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the trees' ``blocked`` chance.

    A rule is a host and the start of a path; it fits the host and its subdomains, and the longest
    one decides. URLs that a rule decides are the labelled examples of the trees, which decide the
    rest. Null URLs and those without ``://`` have an empty host and path and go to the trees too.
    Without labelled URLs of both kinds the rest gets the one kind there is, or ``allow``. Repeated
    rows give repeated results.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(rules)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url")) \
        .withColumns({"host": host, "path": path}).withColumns({"rule": rule, "given": verdict})
    rows = lexical(rows)
    blocked = F.when(F.col("given") == "block", 1.0).when(F.col("given") == "allow", 0.0)
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int"))
    elsewhere = F.array(*[F.struct(F.coalesce(F.sum(F.when(F.col("fold") != k, blocked)), F.lit(0.0)).alias("blocked"),
                                   F.count(F.when(F.col("fold") != k, blocked)).alias("labelled")) for k in range(FOLDS)])
    suffixes = rows.groupBy("suffix").agg(F.log1p(F.count(F.lit(1))).alias("suffix_pages"), elsewhere.alias("elsewhere"))
    # Stored first, so that Spark knows its size and can send it to the URLs instead of gathering those by suffix.
    suffixes = Scratch(pages.sparkSession, "urls").save(suffixes, "suffixes")
    others = F.get("elsewhere", F.col("fold"))
    rows = rows.join(suffixes, "suffix").withColumn("suffix_blocked", (others["blocked"] + 1) / (others["labelled"] + 2))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    labelled = rows.where("given is not null").orderBy(F.xxhash64("url"), "url", "page_id").limit(training_rows) \
        .select("features", blocked.alias("label")).persist()
    kinds = [r[0] for r in labelled.select("label").distinct().collect()]
    if len(kinds) == 2:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=0).fit(labelled)
        rows = trees.transform(rows).withColumn("blocked", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("blocked", F.lit(kinds[0] if kinds else 0.0))
    labelled.unpersist()
    decided = F.coalesce("given", F.when(F.col("blocked") >= 0.5, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", "rule", decided.alias("verdict"), "blocked")

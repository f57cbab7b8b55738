"""Preparing a training corpus: filter, deduplicate, decontaminate and mix documents, stage by stage.

Each stage is written as Parquet to the shared folder and read again by the next one, so a lost
executor costs a reread and not the stages before. The first stage numbers the rows it keeps, and the
later ones tell rows apart by that number, so ids may be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import decontamination, mixing, queries, repeats, simhash, toxicity
from hourglass.llm.scratch import Scratch

# Number of a row, from the first stage to the last.
ROW = "_row"
# Length of a repeated string that is cut; passages of some fifty words are longer.
REPEATED_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, each with a number of its own."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(queries.training_fold())
    score = toxicity.fit_toxicity(docs, labels)
    return docs.where(score(F.col("text")) < toxicity.THRESHOLD).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: that with the smallest id, or any if none has an id."""
    groups = simhash.near_duplicates(docs, ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    kept = docs.select(ROW, "doc_id").join(groups.hint("merge"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(kept.select(f"first.{ROW}").hint("merge"), ROW, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long strings that occur more than once; characters cut in half go too."""
    cut = repeats.remove_repeats(docs, ROW, min_bytes=REPEATED_BYTES, out_col="_repeats")
    text = F.when(F.col("_repeats.n_removed") > 0, F.col("_repeats.text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW)
    return docs.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` that it takes of each; a column of that name is replaced."""
    taken = mixing.mix_sources(docs, id_col=ROW).where("copies > 0").select(F.col("doc_id").alias(ROW), "copies")
    return docs.drop("copies").join(taken.hint("merge"), ROW).drop(ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs

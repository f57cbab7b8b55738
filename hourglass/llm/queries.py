"""Jobs over the tables of a data folder: each applies one corpus operator and returns its full result."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import (
    decontamination, infilling, manifest, mixing, ngram_lm, personal_data, quality, repeats, simhash, token_counts, toxicity, urls, vectors,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with the size and target of its source."""
    return mixing.mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet")) \
        .withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page's URL, with the rule that decided it."""
    return urls.filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its long strings that occur elsewhere too."""
    found = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                        F.sha2("repeats.kept", 256).alias("kept_sha256"), "repeats.text")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_tokens(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score of every document under a bigram model of all other documents."""
    return ngram_lm.score_documents(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without labels, and whether it is kept."""
    return quality.score_quality(documents(spark, data_dir))


def training_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels may be learned from; the others measure the result."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(training_fold())
    return toxicity.score_toxicity(documents(spark, data_dir), labels).select(
        "doc_id", (~training_fold()).alias("held_out"), "score", "predicted")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's fill-in-the-middle form, and of the text restored from that form."""
    found = infilling.infill(documents(spark, data_dir))
    restored = infilling.restore(F.col("form"), F.col("output"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked against the root after the texts of some were changed."""
    def leaf(text: Column) -> Column:
        return manifest.record_digest({c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars")} | {"text": text})

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(lowered))
    found = manifest.merkle_manifest(documents(spark, data_dir), leaf(F.col("text")), extra={"changed": changed})
    proof = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    found = found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                         manifest.fold(F.coalesce("changed", "leaf"), F.col("witness")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind the exact rules find, and where all of it stands."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    counts = [F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("rules")), 256).alias("base_sha256"),
                        personal_data.listed(F.concat("rules", "added")).alias("spans"))

"""The visit job: code vocabularies fitted on train patients and per-patient visit sequences.

Code rows of the three domains (diagnosis categories, DRG codes, lab item ids) are gathered in
one tagged table; a vocabulary numbers the distinct train codes domain by domain; encoded rows
join their admission's time; a visit is the set of ids at one admission time; a patient's
sequence lists visits in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import truncate_icd9
from hourglass.operators.ranking import ordered_batches

DOMAINS = ["diagnosis", "drug", "lab"]


def split_code_rows(diagnoses: DataFrame, drgcodes: DataFrame, labevents: DataFrame, mortality: DataFrame) -> DataFrame:
    """All code rows of patients with a mortality row, tagged by split and domain, codes unchanged."""
    def rows(df, domain, code):
        return df.select(F.lit(domain).alias("domain"), F.col("row_id").alias("source_row_id"),
                         "subject_id", "hadm_id", F.col(code).alias("code"))

    codes = (rows(diagnoses, "diagnosis", "icd9_code")
             .unionByName(rows(drgcodes, "drug", "drg_code"))
             .unionByName(rows(labevents, "lab", "itemid")))
    splits = mortality.select("subject_id", "split")
    return codes.join(splits, "subject_id", "inner").select(
        "domain", "source_row_id", "subject_id", "hadm_id", "split", "code")


def normalise_codes(code_rows: DataFrame) -> DataFrame:
    """Diagnosis codes cut to their category; other domains unchanged; null codes drop."""
    code = F.when(F.col("domain") == "diagnosis", truncate_icd9(F.col("code"))).otherwise(F.col("code"))
    return code_rows.withColumn("code", code).where(F.col("code").isNotNull())


def fit_vocabulary(code_rows: DataFrame, train_split: str = "train") -> DataFrame:
    """One contiguous id space over the distinct train codes: diagnosis, then drug, then lab, each in code-point order.

    The distinct codes are bounded by the coding systems, so the numbering runs over that small set.
    """
    train = normalise_codes(code_rows.where(F.col("split") == train_split))
    distinct = train.select("domain", "code").distinct()
    domain_rank = F.array_position(F.array(*[F.lit(d) for d in DOMAINS]), F.col("domain"))
    w = Window.orderBy(domain_rank, F.col("code"))
    return distinct.select("domain", "code", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def encode_visit_codes(code_rows: DataFrame, vocabulary: DataFrame, admissions: DataFrame) -> DataFrame:
    """Code rows encoded by the vocabulary and joined to their admission's time; unseen codes drop."""
    encoded = normalise_codes(code_rows).join(vocabulary, ["domain", "code"], "inner")
    adm = admissions.select("subject_id", "hadm_id", "admittime")
    return encoded.join(adm, ["subject_id", "hadm_id"], "inner").select(
        "domain", "source_row_id", "subject_id", "split", "admittime", "idx")


def visit_code_sets(encoded: DataFrame) -> DataFrame:
    """One sorted set of ids per ``(subject_id, admittime)``; admissions at the same instant merge."""
    return (encoded.groupBy("subject_id", "admittime")
            .agg(F.array_sort(F.collect_set("idx")).alias("codes"), F.count(F.lit(1)).alias("n_rows")))


def visit_sequences(encoded: DataFrame, mortality: DataFrame) -> DataFrame:
    """Per patient, visits in admission-time order (equal sets at different times both stay), with split and label."""
    sets = visit_code_sets(encoded)
    per_patient = (sets.groupBy("subject_id")
                   .agg(F.array_sort(F.collect_list(F.struct("admittime", "codes"))).alias("_v")))
    labels = mortality.select("subject_id", "split", F.col("mortality").alias("label"))
    return per_patient.join(labels, "subject_id", "inner").select(
        "subject_id", "split", "label", F.transform("_v", lambda v: v["codes"]).alias("visits"))


def sequence_shapes(sequences: DataFrame) -> DataFrame:
    """Number of visits, widest visit, total ids and largest id of every sequence."""
    sizes = F.transform("visits", lambda v: F.size(v))
    return sequences.select(
        "subject_id",
        F.size("visits").cast("int").alias("n_visits"),
        F.array_max(sizes).cast("int").alias("max_codes"),
        F.aggregate(sizes, F.lit(0), lambda a, x: a + x).cast("int").alias("n_codes"),
        F.array_max(F.flatten("visits")).cast("int").alias("max_id"),
    )


def max_visit_width(sequences: DataFrame) -> int:
    """The size of the largest visit over all sequences (a scalar)."""
    row = sequences.agg(F.max(F.array_max(F.transform("visits", lambda v: F.size(v)))).alias("w")).first()
    return int(row["w"] or 0)


def pad_visits(sequences: DataFrame, width: int) -> DataFrame:
    """Copy each visit's ids by position into a zero row of ``width``; keeps the true visit count."""
    padded = F.transform("visits", lambda v: F.concat(v, F.array_repeat(F.lit(0), F.lit(width) - F.size(v))))
    return sequences.select("subject_id", "split", "label", F.size("visits").cast("int").alias("n_visits"),
                            padded.alias("matrix"))


def sparse_cells(sequences: DataFrame) -> DataFrame:
    """Non-zero cells ``(subject_id, step, col, value)`` of each padded matrix, taken straight from the visits."""
    steps = sequences.select("subject_id", F.posexplode("visits").alias("step", "codes"))
    cells = steps.select("subject_id", F.col("step").cast("int"), F.posexplode("codes").alias("col", "value"))
    return cells.where(F.col("value") != 0).select("subject_id", "step", F.col("col").cast("int"), F.col("value").cast("int"))


def densify_cells(cells: DataFrame, shapes: DataFrame, width: int) -> DataFrame:
    """Inverse of :func:`sparse_cells`: rebuild each ``n_visits x width`` matrix from its cells."""
    per_subject = cells.groupBy("subject_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("step", "col"), "value"))).alias("_cells"))
    joined = shapes.select("subject_id", "n_visits").join(per_subject, "subject_id", "left")
    matrix = F.transform(F.sequence(F.lit(0), F.col("n_visits") - 1), lambda s: F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda c: F.coalesce(F.try_element_at(F.col("_cells"), F.struct(s.alias("step"), c.alias("col"))), F.lit(0))))
    return joined.select("subject_id", F.when(F.col("n_visits") > 0, matrix).otherwise(F.array()).alias("matrix"))


def collate_batches(sequences: DataFrame, width: int, batch_size: int = 100) -> DataFrame:
    """Batches of ``batch_size`` in subject order, each sequence padded with zero rows to the batch's longest.

    Only ids and lengths are ranked; the visits, rows of ``width``, join their batch afterwards.
    """
    lengths = sequences.select("subject_id", F.size("visits").cast("int").alias("length"))
    batched = ordered_batches(lengths, "subject_id", batch_size)
    longest = batched.groupBy("batch").agg(F.max("length").alias("_longest"))
    places = batched.join(longest, "batch")
    rows = pad_visits(sequences, width).select("subject_id", "label", "matrix").join(places, "subject_id")
    zero_rows = F.array_repeat(F.array_repeat(F.lit(0), width), F.col("_longest") - F.col("length"))
    return rows.select("batch", "pos", "subject_id", "length", "label", F.concat("matrix", zero_rows).alias("padded"))

"""Folders of tables per split: exact sizes, whole patients, and visit sequences built from them."""

from compare import compare
from pyspark.sql import functions as F

from hourglass.plans import splits, visits
from hourglass.sources.tables import SplitTables, read_table

# What every patient's rows must add up to, whatever the split.
PATIENT_ROWS_SQL = """
SELECT subject_id, CAST(max(CASE WHEN hospital_expire_flag = 1 THEN 1 ELSE 0 END) AS INTEGER) AS mortality, count(*) AS n_admissions,
       (SELECT count(*) FROM diagnoses_icd d WHERE d.subject_id = a.subject_id) AS n_diagnoses,
       (SELECT count(*) FROM drgcodes d WHERE d.subject_id = a.subject_id) AS n_drgs,
       (SELECT count(*) FROM labevents l WHERE l.subject_id = a.subject_id) AS n_labs
FROM admissions a WHERE subject_id IS NOT NULL GROUP BY subject_id
"""


def test_folders_hold_every_row_of_their_patients(spark, sf001, scratch_dir):
    found = splits.patient_split_folders(spark, sf001, scratch_dir)
    ok, msg = compare(found.drop("split"), PATIENT_ROWS_SQL, sf001)
    assert ok, msg
    first = {r.subject_id: r for r in found.collect()}
    sizes = [sum(r.split == s for r in first.values()) for s in splits.SPLITS]
    n = len(first)
    assert sizes == [6 * n // 10, 2 * n // 10, n - 6 * n // 10 - 2 * n // 10]
    again = splits.patient_split_folders(spark, sf001, scratch_dir)
    assert {r.subject_id: r for r in again.collect()} == first


def test_split_follows_ids_and_seed_only(spark, sf001):
    admissions = read_table(spark, sf001, "admissions")
    first = set(splits.patient_outcomes(admissions).collect())
    assert set(splits.patient_outcomes(admissions.repartition(7).orderBy(F.rand(1))).collect()) == first
    assert set(splits.patient_outcomes(admissions, seed=1).collect()) != first


def test_folders_feed_the_visit_job(spark, sf001, scratch_dir):
    found = splits.patient_split_folders(spark, sf001, scratch_dir)
    tables = SplitTables(spark, {s: f"{scratch_dir}/{s}" for s in splits.SPLITS})
    sequences = visits.store_visit_sequences(tables, f"{scratch_dir}/out")
    wrong = sequences.join(found, "subject_id").where((sequences.label != found.mortality) | (sequences.split != found.split))
    assert sequences.count() > 0 and wrong.isEmpty()


def test_odd_tables_lose_no_patient(spark, odd):
    ok, msg = compare(splits.patient_split_folders(spark, odd).drop("split"), PATIENT_ROWS_SQL, odd)
    assert ok, msg

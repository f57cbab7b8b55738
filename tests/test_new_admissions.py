"""Stored state applied to new admissions, laboratory values in the tensor, and the audit of item ids, on worked examples."""

from hourglass.plans import fitted, hourly, static
from hourglass.plans.profiles import item_agreement
from hourglass.sources.tables import Tables


def test_training_rows_ignore_other_patients(spark, sf001):
    tables = Tables(spark, sf001)
    patients = tables.mortality.where("split = 'train'").select("subject_id")
    alone = tables.of_admissions(tables.admissions.join(patients, "subject_id", "left_semi"))
    want = {r.hadm_id: r.seq for r in static.TemporalStaticJob(alone).dataset().collect()}
    rows = fitted.new_admission_tensors(spark, sf001).collect()
    assert {r.hadm_id: r.seq for r in rows if r.split == "train"} == want
    assert {r.split for r in rows} == {"train", "validation", "test"}
    assert len({len(step) for r in rows for step in r.seq}) == 1


def test_laboratory_values_join_the_pool(spark, sf001):
    tables = Tables(spark, sf001)
    without = Tables(spark, sf001)
    without.labevents = tables.labevents.where("false")
    charted = {r.hadm_id: r.seq for r in hourly.hourly_temporal_dataset(spark, sf001).collect()}
    assert {r.hadm_id: r.seq for r in hourly.hourly_lab_job(without).dataset.collect()} == charted
    assert {r.hadm_id: r.seq for r in hourly.hourly_lab_job(tables).dataset.collect()} != charted


def test_item_agreement_compares_with_the_other_items(spark):
    rows = [("a", "X", 1, 1.0), ("a", "X", None, 2.0), ("a", "X", 1, 9.0), *(("b", "X", 2, float(v)) for v in range(1, 21)),
            ("c", "Y", 3, 5.0)]
    got = {r.itemid: tuple(r)[2:] for r in item_agreement(
        spark.createDataFrame(rows, "itemid string, concept string, hadm_id long, value double")).collect()}
    assert got["a"] == (3, 1, 2.0, 1.0, 10.0, 19.0, 0.0)
    assert got["b"] == (20, 1, 10.0, 1.0, 2.0, 9.0, 0.55)
    assert got["c"] == (1, 1, 5.0, None, None, None, None)

"""Scores at several horizons: nothing recorded later may change them."""

import pytest
from pyspark.sql import functions as F

from hourglass.operators import models
from hourglass.plans import early_warning, fitted
from hourglass.sources.tables import Tables, table_path


@pytest.fixture(scope="module")
def scores(spark, sf001):
    return early_warning.early_warning_scores(spark, sf001).persist()


def test_every_admission_is_scored_at_every_horizon(spark, sf001, scores, scratch_dir):
    rows = scores.collect()
    found = {(r.hadm_id, r.horizon): r for r in rows}
    tensors = fitted.new_admission_tensors(spark, sf001).select("hadm_id", "split", "label").collect()
    assert len(rows) == len(found) and {k[0] for k in found} == {t.hadm_id for t in tensors}
    for t in tensors:
        of_admission = [found[t.hadm_id, h] for h in early_warning.HORIZONS]
        assert {(r.split, r.label) for r in of_admission} == {(t.split, t.label)}
        assert [r.n_values for r in of_admission] == sorted(r.n_values for r in of_admission)


def test_later_values_change_no_earlier_score(spark, sf001, scores, scratch_dir):
    tables = Tables(spark, sf001)
    trained = tables.admissions.join(tables.mortality.where("split = 'train'"), "subject_id").select("hadm_id", F.lit(True).alias("_train"))
    admitted = tables.admissions.select("hadm_id", "admittime")
    # Values of validation and test patients that were recorded more than 12 hours after admission are made up anew.
    late = F.col("_train").isNull() & (F.col("storetime") > F.col("admittime") + F.expr("INTERVAL 12 HOURS"))
    events = tables.chartevents.join(trained, "hadm_id", "left").join(admitted, "hadm_id", "left")
    tables.chartevents = events.withColumn("valuenum", F.when(late, F.lit("37")).otherwise(F.col("valuenum"))).drop("_train", "admittime")
    changed = {(r.hadm_id, r.horizon): r for r in early_warning.early_warning(tables, table_path(sf001, "gru_weights"), scratch_dir).collect()}
    differing = {r.horizon for r in scores.collect()
                 if abs(changed[r.hadm_id, r.horizon].logit_dead - r.logit_dead) > 1e-9 or changed[r.hadm_id, r.horizon].n_values != r.n_values}
    assert differing and min(differing) > 12


def test_last_horizon_without_recording_times_equals_full_scores(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    tables.chartevents = tables.chartevents.withColumn("storetime", F.to_timestamp_ntz(F.lit("1900-01-01 00:00:00")))
    got = {r.hadm_id: r.logit_dead for r in early_warning.early_warning(
        tables, table_path(sf001, "gru_weights"), scratch_dir, horizons=(48,)).collect()}
    job = fitted.apply_state(fitted.fit_split_state(tables, f"{scratch_dir}/again")[1], f"{scratch_dir}/again")
    weights = models.load_weights(spark, table_path(sf001, "gru_weights"), [name for _, name in job.feature_names()])
    want = {r.hadm_id: r.logit_dead for r in models.score_gru(job.dataset(), weights).collect()}
    assert got == pytest.approx(want)

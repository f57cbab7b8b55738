"""Physical plans of the fact-level jobs: no Python evaluation, no single-partition funnel, pruned scans."""

import pytest

from hourglass.plans import evaluation, hourly, profiles, static, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _funnels(plan: str) -> int:
    """Single-partition exchanges whose parent is not a final aggregate (one partial row per task)."""
    lines = plan.splitlines()
    count = 0
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1] if i else ""
            if "Aggregate" not in parent:
                count += 1
    return count


FACT_JOBS = [hourly.observation_extract, hourly.plausible_values, hourly.quantile_scaled_values,
             hourly.hourly_item_means, hourly.filled_hourly_grid, hourly.hourly_temporal_dataset,
             static.prior_history_codes, static.history_flags,
             evaluation.epoch_roc_auc,
             evaluation.epoch_confusion_matrix, profiles.concept_value_profile, profiles.chartevents_quality_report]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_plan_stays_in_the_jvm_and_distributed(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _funnels(plan) == 0


def test_extract_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(hourly.observation_extract(spark, sf001))
    scan = [line for line in plan.splitlines() if "chartevents.parquet" in line][0]
    assert "storetime" not in scan and "valueuom" not in scan and "error" not in scan


def test_temporal_static_tensor_has_no_funnel(spark, sf001):
    """The category dictionary is applied as a constant map, so the tensor plan gathers nothing."""
    tensor = _plan(static.temporal_static_dataset(spark, sf001))
    assert "EvalPython" not in tensor and _funnels(tensor) == 0


def test_visit_job_funnels_only_the_vocabulary_numbering(spark, sf001):
    """The only single-partition step is numbering the distinct train codes; matrices read the stored sequences."""
    plan = _plan(visits.visit_sequences(spark, sf001))
    vocabulary = _plan(visits.visit_vocabulary(spark, sf001))
    padded = _plan(visits.padded_visit_matrix(spark, sf001))
    assert "EvalPython" not in plan + padded
    assert _funnels(plan) == _funnels(vocabulary) == 1
    assert _funnels(padded) == 0

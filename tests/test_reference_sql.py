"""Each job against its reference SQL statement on DuckDB, on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest
from compare import compare

from hourglass.plans import (
    evaluation, evaluation_sql, hourly, hourly_sql, profiles, profiles_sql, static, static_sql, subgroups, subgroups_sql, visits,
    visits_sql,
)

CASES = [
    (hourly.icu_cohort, hourly_sql.ICU_COHORT_SQL),
    (hourly.listed_observations, hourly_sql.LISTED_OBSERVATIONS_SQL),
    (hourly.observation_hour_offsets, hourly_sql.OBSERVATION_HOUR_OFFSETS_SQL),
    (hourly.observation_extract, hourly_sql.OBSERVATION_EXTRACT_SQL),
    (hourly.typed_chartevents, hourly_sql.TYPED_CHARTEVENTS_SQL),
    (hourly.deduplicated_chartevents, hourly_sql.DEDUPLICATED_CHARTEVENTS_SQL),
    (hourly.plausible_values, hourly_sql.PLAUSIBLE_VALUES_SQL),
    (hourly.plausible_values_effective, hourly_sql.PLAUSIBLE_VALUES_EFFECTIVE_SQL),
    (hourly.item_quantiles, hourly_sql.ITEM_QUANTILES_SQL),
    (hourly.item_max, hourly_sql.ITEM_MAX_SQL),
    (hourly.quantile_scaled_values, hourly_sql.QUANTILE_SCALED_VALUES_SQL),
    (hourly.max_scaled_values, hourly_sql.MAX_SCALED_VALUES_SQL),
    (hourly.hourly_item_means, hourly_sql.HOURLY_ITEM_MEANS_SQL),
    (hourly.hourly_series_arrays, hourly_sql.HOURLY_SERIES_ARRAYS_SQL),
    (hourly.filled_hourly_grid, hourly_sql.FILLED_HOURLY_GRID_SQL),
    (hourly.grid_item_means, hourly_sql.GRID_ITEM_MEANS_SQL),
    (hourly.imputed_hourly_grid, hourly_sql.IMPUTED_HOURLY_GRID_SQL),
    (hourly.hourly_temporal_dataset, hourly_sql.HOURLY_TEMPORAL_DATASET_SQL),
    (hourly.hourly_temporal_dataset_max, hourly_sql.HOURLY_TEMPORAL_DATASET_MAX_SQL),
    (profiles.quarantine_bad_observations, hourly_sql.QUARANTINE_BAD_OBSERVATIONS_SQL),
    (profiles.admission_observation_summary, hourly_sql.ADMISSION_OBSERVATION_SUMMARY_SQL),
    (profiles.hourly_coverage, hourly_sql.HOURLY_COVERAGE_SQL),
    (static.prior_history_codes, static_sql.PRIOR_HISTORY_CODES_SQL),
    (static.history_flags, static_sql.HISTORY_FLAGS_SQL),
    (static.admission_age, static_sql.ADMISSION_AGE_SQL),
    (static.age_buckets, static_sql.AGE_BUCKETS_SQL),
    (static.category_dictionary, static_sql.CATEGORY_DICTIONARY_SQL),
    (static.static_demographic_features, static_sql.STATIC_DEMOGRAPHIC_FEATURES_SQL),
    (static.mortality_rate_by_group, static_sql.MORTALITY_RATE_BY_GROUP_SQL),
    (static.temporal_static_dataset, static_sql.TEMPORAL_STATIC_DATASET_SQL),
    (static.hourly_feature_order, static_sql.HOURLY_FEATURE_ORDER_SQL),
    (static.dataset_invariants, static_sql.DATASET_INVARIANTS_SQL),
    (visits.icd9_categories, visits_sql.ICD9_CATEGORIES_SQL),
    (visits.split_code_rows, visits_sql.SPLIT_CODE_ROWS_SQL),
    (visits.visit_vocabulary, visits_sql.VISIT_VOCABULARY_SQL),
    (visits.encoded_visit_codes, visits_sql.ENCODED_VISIT_CODES_SQL),
    (visits.visit_code_sets, visits_sql.VISIT_CODE_SETS_SQL),
    (visits.visit_sequences, visits_sql.VISIT_SEQUENCES_SQL),
    (visits.visit_sequence_shapes, visits_sql.VISIT_SEQUENCE_SHAPES_SQL),
    (visits.padded_visit_matrix, visits_sql.PADDED_VISIT_MATRIX_SQL),
    (visits.sparse_visit_cells, visits_sql.SPARSE_VISIT_CELLS_SQL),
    (visits.collated_visit_batches, visits_sql.COLLATED_VISIT_BATCHES_SQL),
    (evaluation.epoch_predictions, evaluation_sql.EPOCH_PREDICTIONS_SQL),
    (evaluation.epoch_accuracy, evaluation_sql.EPOCH_ACCURACY_SQL),
    (evaluation.epoch_cross_entropy, evaluation_sql.EPOCH_CROSS_ENTROPY_SQL),
    (evaluation.epoch_confusion_matrix, evaluation_sql.EPOCH_CONFUSION_MATRIX_SQL),
    (evaluation.epoch_precision_recall_f1, evaluation_sql.EPOCH_PRECISION_RECALL_F1_SQL),
    (evaluation.epoch_roc_curve, evaluation_sql.EPOCH_ROC_CURVE_SQL),
    (evaluation.epoch_roc_auc, evaluation_sql.EPOCH_ROC_AUC_SQL),
    (evaluation.learning_curve, evaluation_sql.LEARNING_CURVE_SQL),
    (evaluation.best_epoch, evaluation_sql.BEST_EPOCH_SQL),
    (evaluation.model_report, evaluation_sql.MODEL_REPORT_SQL),
    (evaluation.batch_weighted_mean, evaluation_sql.BATCH_WEIGHTED_MEAN_SQL),
    (profiles.concept_value_profile, profiles_sql.CONCEPT_VALUE_PROFILE_SQL),
    (profiles.late_observation_report, profiles_sql.LATE_OBSERVATION_REPORT_SQL),
    (profiles.chartevents_quality_report, profiles_sql.CHARTEVENTS_QUALITY_REPORT_SQL),
    (profiles.development_sample, profiles_sql.DEVELOPMENT_SAMPLE_SQL),
    (subgroups.subgroup_model_report, subgroups_sql.SUBGROUP_MODEL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "observation_extract", "plausible_values", "hourly_series_arrays", "hourly_temporal_dataset",
    "temporal_static_dataset", "prior_history_codes", "static_demographic_features", "visit_sequences",
    "model_report", "subgroup_model_report", "chartevents_quality_report", "concept_value_profile", "deduplicated_chartevents",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    ok, msg = compare(job(spark, odd), sql, odd)
    assert ok, msg

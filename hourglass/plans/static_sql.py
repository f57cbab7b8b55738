"""Reference SQL (DuckDB dialect) for history, demographic and temporal-static results."""

from hourglass.operators.history import HISTORY_CODES
from hourglass.plans.hourly_sql import _EXTRACT, _GRID, _PLAUSIBLE, _QUANTILES, _SCALED_Q, _with

_CODES = "[" + ", ".join(f"'{c}'" for c in HISTORY_CODES) + "]"

_PRIOR = """
dx AS (SELECT a.subject_id, a.admittime, d.icd9_code AS code
       FROM diagnoses_icd d JOIN admissions a ON a.hadm_id = d.hadm_id WHERE d.icd9_code IS NOT NULL),
prior AS (
  SELECT a.hadm_id, a.subject_id,
         CAST((SELECT count(*) FROM admissions b WHERE b.subject_id = a.subject_id AND b.admittime < a.admittime)
              AS INTEGER) AS n_prior_admissions,
         coalesce((SELECT list_sort(list_distinct(list(code))) FROM dx
                   WHERE dx.subject_id = a.subject_id AND dx.admittime < a.admittime), []::VARCHAR[]) AS codes
  FROM admissions a),
flags AS (
  SELECT hadm_id, list_transform(""" + _CODES + """, lambda c: CASE WHEN list_contains(codes, c) THEN 1.0 ELSE 0.0 END) AS flags
  FROM prior)
"""

_AGES = """
ages AS (
  SELECT a.hadm_id, a.subject_id, p.gender, a.insurance, a.ethnicity, a.hospital_expire_flag,
         coalesce(a.marital_status, 'UNKNOWN_MARITAL') AS marital_status,
         CAST(round(date_diff('second', p.dob, a.admittime) / (86400 * 365.242)) AS INTEGER) AS age
  FROM admissions a JOIN patients p ON p.subject_id = a.subject_id),
acnt AS (SELECT age, count(*) AS c FROM ages GROUP BY age),
acum AS (SELECT age, sum(c) OVER (ORDER BY age) AS cum, sum(c) OVER () AS n FROM acnt),
splits AS (
  SELECT min(age) FILTER (WHERE cum * 5 >= n * 1) AS s FROM acum UNION
  SELECT min(age) FILTER (WHERE cum * 5 >= n * 2) FROM acum UNION
  SELECT min(age) FILTER (WHERE cum * 5 >= n * 3) FROM acum UNION
  SELECT min(age) FILTER (WHERE cum * 5 >= n * 4) FROM acum),
buckets AS (
  SELECT ages.*, CAST((SELECT count(*) FROM splits WHERE s <= ages.age) AS INTEGER) AS bucket FROM ages),
named AS (
  SELECT *, ['very-young', 'young', 'normal', 'old', 'very-old'][bucket + 1] AS age_bucket FROM buckets),
catvals AS (
  SELECT age_bucket AS value FROM named UNION SELECT ethnicity FROM named
  UNION SELECT marital_status FROM named UNION SELECT insurance FROM named),
dictionary AS (
  SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS id FROM catvals WHERE value IS NOT NULL),
static AS (
  SELECT n.hadm_id, n.age, n.age_bucket,
         [d1.id, d2.id, d3.id, d4.id]::FLOAT[] AS features
  FROM named n
  LEFT JOIN dictionary d1 ON d1.value = n.age_bucket LEFT JOIN dictionary d2 ON d2.value = n.ethnicity
  LEFT JOIN dictionary d3 ON d3.value = n.marital_status LEFT JOIN dictionary d4 ON d4.value = n.insurance)
"""

PRIOR_HISTORY_CODES_SQL = _with(_PRIOR) + "SELECT hadm_id, subject_id, n_prior_admissions, codes FROM prior"

HISTORY_FLAGS_SQL = _with(_PRIOR) + "SELECT hadm_id, flags FROM flags"

ADMISSION_AGE_SQL = _with(_AGES) + "SELECT hadm_id, subject_id, gender, age FROM ages"

AGE_BUCKETS_SQL = _with(_AGES) + "SELECT hadm_id, age, bucket, age_bucket FROM named"

CATEGORY_DICTIONARY_SQL = _with(_AGES) + "SELECT value, id FROM dictionary"

STATIC_DEMOGRAPHIC_FEATURES_SQL = _with(_AGES) + "SELECT hadm_id, age, age_bucket, features FROM static"

MORTALITY_RATE_BY_GROUP_SQL = _with(_AGES) + """
SELECT age_bucket, insurance, count(*) AS n, count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths,
       count(*) FILTER (WHERE hospital_expire_flag = 1) / count(*) AS rate
FROM named GROUP BY age_bucket, insurance
"""

_TS = _with(_EXTRACT, _PLAUSIBLE, _QUANTILES, _SCALED_Q, _GRID, _PRIOR, _AGES)

TEMPORAL_STATIC_DATASET_SQL = _TS + """
SELECT d.hadm_id, d.label,
       list_transform(d.seq, lambda s: list_concat(s, CAST(coalesce(f.flags, list_transform(range(25), lambda x: 0.0)) AS FLOAT[]),
                                              st.features)) AS seq
FROM dataset d JOIN static st ON st.hadm_id = d.hadm_id LEFT JOIN flags f ON f.hadm_id = d.hadm_id
"""

HOURLY_FEATURE_ORDER_SQL = _TS + """
SELECT CAST(row_number() OVER (ORDER BY concept) - 1 AS INTEGER) AS position, 'temporal' AS kind, concept AS name
FROM gmeans
UNION ALL
SELECT CAST((SELECT count(*) FROM gmeans) + i AS INTEGER), 'history', name
FROM (SELECT unnest(range(25)) AS i, unnest(""" + _CODES + """) AS name)
UNION ALL
SELECT CAST((SELECT count(*) FROM gmeans) + 25 + i AS INTEGER), 'demographic', name
FROM (SELECT unnest(range(4)) AS i, unnest(['age_bucket', 'ethnicity', 'marital_status', 'insurance']) AS name)
"""

DATASET_INVARIANTS_SQL = _with(_EXTRACT, _PLAUSIBLE, _QUANTILES, _SCALED_Q, _GRID).rstrip() + """,
nf AS (SELECT count(*) AS f FROM gmeans),
dsteps AS (SELECT d.hadm_id, unnest(d.seq) AS step FROM dataset d)
SELECT 'repeated_id' AS "check", CAST(count(*) - count(DISTINCT hadm_id) AS BIGINT) AS n_violations FROM dataset
UNION ALL SELECT 'null_label', CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) FROM dataset
UNION ALL SELECT 'wrong_steps', CAST(count(*) FILTER (WHERE len(seq) <> 48) AS BIGINT) FROM dataset
UNION ALL SELECT 'wrong_width', CAST(count(*) FILTER (WHERE len(step) <> (SELECT f FROM nf)) AS BIGINT) FROM dsteps
UNION ALL SELECT 'null_cell', CAST(coalesce(sum(len(list_filter(step, lambda x: x IS NULL OR isnan(x)))), 0) AS BIGINT) FROM dsteps
UNION ALL SELECT 'unknown_admission', CAST(count(*) FILTER (WHERE hadm_id NOT IN (SELECT hadm_id FROM admissions)) AS BIGINT) FROM dataset
"""

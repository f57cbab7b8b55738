"""Reference SQL (DuckDB dialect) stating what the hourly job's stages return, over tables registered
under their own names. Tests compare the Spark jobs with these statements on small data."""

# Shared steps: listed items, cohort admissions, rounded hour offsets, parsed values, rules.
_EXTRACT = r"""
dict AS (SELECT DISTINCT itemid, concept, unit FROM item_concepts),
adm AS (SELECT hadm_id, admittime FROM admissions WHERE hadm_id IN (SELECT hadm_id FROM icustays WHERE los >= 1)),
raw AS (
  SELECT DISTINCT c.row_id, c.hadm_id, c.subject_id, c.itemid, d.concept, d.unit, c.charttime, c.valuenum,
         date_diff('second', adm.admittime, c.charttime) AS secs
  FROM chartevents c JOIN dict d ON c.itemid = d.itemid JOIN adm ON c.hadm_id = adm.hadm_id),
ex AS (
  SELECT * FROM (SELECT *, CAST(sign(secs) * ((abs(secs) + 1800) // 3600) AS INTEGER) AS hour FROM raw)
  WHERE hour BETWEEN 0 AND 48),
txt AS (SELECT *, regexp_replace(valuenum, '^\s+|\s+$', '', 'g') AS t FROM ex),
val AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS value
  FROM txt)
"""

_RULES = r"""
NOT EXISTS (
  SELECT 1 FROM value_limits r
  WHERE r.preset = '{preset}' AND r.concept = val.concept AND (r.itemid IS NULL OR r.itemid = val.itemid)
    AND NOT ((r.lo IS NULL OR CASE WHEN r.lo_inclusive THEN val.value >= r.lo ELSE val.value > r.lo END)
         AND (r.hi IS NULL OR CASE WHEN r.hi_inclusive THEN val.value <= r.hi ELSE val.value < r.hi END)))
"""

_PLAUSIBLE = """
plausible AS (
  SELECT row_id, hadm_id, itemid, concept, hour,
         CASE WHEN unit = 'degF' THEN (value - 32) * 5 / 9 ELSE value END AS value
  FROM val WHERE value IS NOT NULL AND """ + _RULES.format(preset="intended") + """)
"""

_PLAUSIBLE_EFFECTIVE = """
plausible AS (
  SELECT row_id, hadm_id, itemid, concept, hour, value
  FROM val WHERE value IS NOT NULL AND """ + _RULES.format(preset="effective") + """)
"""

_QUANTILES = """
cnt AS (SELECT concept, value, count(*) AS c FROM plausible GROUP BY concept, value),
cum AS (SELECT concept, value, sum(c) OVER (PARTITION BY concept ORDER BY value) AS cum,
               sum(c) OVER (PARTITION BY concept) AS n FROM cnt),
q AS (SELECT concept, CAST(max(n) AS BIGINT) AS n,
             min(value) FILTER (WHERE cum * 20 >= n) AS q05,
             min(value) FILTER (WHERE cum * 20 >= n * 19) AS q95
      FROM cum GROUP BY concept)
"""

_SCALED_Q = """
scaled AS (
  SELECT p.row_id, p.hadm_id, p.concept, p.hour,
         CASE WHEN q.q95 = q.q05 THEN p.value ELSE (p.value - q.q05) / (q.q95 - q.q05) END AS scaled
  FROM plausible p JOIN q ON p.concept = q.concept)
"""

_SCALED_MAX = """
mx AS (SELECT concept, count(*) AS n, max(value) AS max_value FROM plausible GROUP BY concept),
scaled AS (
  SELECT p.row_id, p.hadm_id, p.concept, p.hour,
         CASE WHEN mx.max_value = 0 THEN 0.0 ELSE p.value / mx.max_value END AS scaled
  FROM plausible p JOIN mx ON p.concept = mx.concept)
"""

_GRID = """
means AS (
  SELECT hadm_id, concept, hour, count(*) AS n, avg(scaled) AS mean_value
  FROM scaled WHERE hour BETWEEN 0 AND 47 GROUP BY hadm_id, concept, hour),
series AS (SELECT DISTINCT hadm_id, concept FROM means),
cells AS (
  SELECT s.hadm_id, s.concept, CAST(h.hour AS INTEGER) AS hour, m.mean_value
  FROM series s CROSS JOIN range(0, 48) AS h(hour)
  LEFT JOIN means m ON m.hadm_id = s.hadm_id AND m.concept = s.concept AND m.hour = h.hour),
filled AS (
  SELECT hadm_id, concept, hour,
         coalesce(last_value(mean_value IGNORE NULLS) OVER (PARTITION BY hadm_id, concept ORDER BY hour
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(mean_value IGNORE NULLS) OVER (PARTITION BY hadm_id, concept ORDER BY hour
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value,
         mean_value IS NOT NULL AS observed
  FROM cells),
gmeans AS (SELECT concept, count(DISTINCT hadm_id) AS n_admissions, avg(value) AS mean_value FROM filled GROUP BY concept),
ids AS (SELECT DISTINCT hadm_id FROM plausible),
imputed AS (
  SELECT i.hadm_id, g.concept, CAST(h.hour AS INTEGER) AS hour, coalesce(f.value, g.mean_value) AS value,
         f.value IS NULL AS imputed
  FROM ids i CROSS JOIN gmeans g CROSS JOIN range(0, 48) AS h(hour)
  LEFT JOIN filled f ON f.hadm_id = i.hadm_id AND f.concept = g.concept AND f.hour = h.hour),
steps AS (
  SELECT hadm_id, hour, list(CAST(value AS FLOAT) ORDER BY concept) AS step FROM imputed GROUP BY hadm_id, hour),
tensor AS (SELECT hadm_id, list(step ORDER BY hour) AS seq FROM steps GROUP BY hadm_id),
dataset AS (
  SELECT t.hadm_id, a.hospital_expire_flag AS label, t.seq
  FROM tensor t JOIN admissions a ON a.hadm_id = t.hadm_id WHERE a.hospital_expire_flag IS NOT NULL)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


ICU_COHORT_SQL = "SELECT hadm_id, count(*) AS n_stays FROM icustays WHERE los >= 1 GROUP BY hadm_id"

LISTED_OBSERVATIONS_SQL = """
SELECT DISTINCT c.row_id, c.hadm_id, c.itemid, d.concept, d.source_system
FROM chartevents c JOIN (SELECT DISTINCT itemid, concept, source_system FROM item_concepts) d ON c.itemid = d.itemid
"""

OBSERVATION_HOUR_OFFSETS_SQL = """
SELECT row_id, hadm_id, secs AS seconds, hour, hour BETWEEN 0 AND 48 AS in_window, hour BETWEEN 0 AND 47 AS in_grid
FROM (SELECT *, CAST(sign(secs) * ((abs(secs) + 1800) // 3600) AS INTEGER) AS hour
      FROM (SELECT DISTINCT c.row_id, c.hadm_id, date_diff('second', a.admittime, c.charttime) AS secs
            FROM chartevents c JOIN admissions a ON a.hadm_id = c.hadm_id))
"""

OBSERVATION_EXTRACT_SQL = _with(_EXTRACT) + \
    "SELECT row_id, hadm_id, subject_id, itemid, concept, charttime, hour, valuenum FROM ex"

TYPED_CHARTEVENTS_SQL = r"""
SELECT row_id, hadm_id, itemid, charttime, valuenum,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS value
FROM (SELECT *, regexp_replace(valuenum, '^\s+|\s+$', '', 'g') AS t FROM chartevents)
"""

DEDUPLICATED_CHARTEVENTS_SQL = """
SELECT row_id, subject_id, hadm_id, itemid, charttime, storetime, valuenum, count(*) AS n_copies
FROM chartevents GROUP BY row_id, subject_id, hadm_id, itemid, charttime, storetime, valuenum
"""

PLAUSIBLE_VALUES_SQL = _with(_EXTRACT, _PLAUSIBLE) + "SELECT row_id, hadm_id, concept, hour, value FROM plausible"

PLAUSIBLE_VALUES_EFFECTIVE_SQL = _with(_EXTRACT, _PLAUSIBLE_EFFECTIVE) + \
    "SELECT row_id, hadm_id, concept, hour, value FROM plausible"

ITEM_QUANTILES_SQL = _with(_EXTRACT, _PLAUSIBLE, _QUANTILES) + "SELECT concept, n, q05, q95 FROM q"

ITEM_MAX_SQL = _with(_EXTRACT, _PLAUSIBLE) + \
    "SELECT concept, count(*) AS n, max(value) AS max_value FROM plausible GROUP BY concept"

QUANTILE_SCALED_VALUES_SQL = _with(_EXTRACT, _PLAUSIBLE, _QUANTILES, _SCALED_Q) + \
    "SELECT row_id, hadm_id, concept, hour, scaled FROM scaled"

MAX_SCALED_VALUES_SQL = _with(_EXTRACT, _PLAUSIBLE, _SCALED_MAX) + \
    "SELECT row_id, hadm_id, concept, hour, scaled FROM scaled"

_QGRID = _with(_EXTRACT, _PLAUSIBLE, _QUANTILES, _SCALED_Q, _GRID)

HOURLY_ITEM_MEANS_SQL = _QGRID + "SELECT hadm_id, concept, hour, n, mean_value FROM means"

HOURLY_SERIES_ARRAYS_SQL = _QGRID + """
SELECT hadm_id, concept, list(mean_value ORDER BY hour) AS series, CAST(count(mean_value) AS INTEGER) AS n_hours
FROM cells GROUP BY hadm_id, concept
"""

FILLED_HOURLY_GRID_SQL = _QGRID + "SELECT hadm_id, concept, hour, value, observed FROM filled"

GRID_ITEM_MEANS_SQL = _QGRID + "SELECT concept, n_admissions, mean_value FROM gmeans"

IMPUTED_HOURLY_GRID_SQL = _QGRID + "SELECT hadm_id, concept, hour, value, imputed FROM imputed"

HOURLY_TEMPORAL_DATASET_SQL = _QGRID + "SELECT hadm_id, label, seq FROM dataset"

HOURLY_TEMPORAL_DATASET_MAX_SQL = _with(_EXTRACT, _PLAUSIBLE, _SCALED_MAX, _GRID) + \
    "SELECT hadm_id, label, seq FROM dataset"

QUARANTINE_BAD_OBSERVATIONS_SQL = _with(_EXTRACT) + """
SELECT row_id, hadm_id, concept, value,
       CASE WHEN value IS NULL THEN 'unparseable'
            WHEN NOT """ + _RULES.format(preset="intended") + """ THEN 'implausible' ELSE 'ok' END AS status
FROM val
"""

ADMISSION_OBSERVATION_SUMMARY_SQL = _with(_EXTRACT, _PLAUSIBLE) + """
SELECT o.hadm_id, o.n_obs, o.n_concepts, coalesce(v.n_valid, 0) AS n_valid, v.first_hour, v.last_hour
FROM (SELECT hadm_id, count(*) AS n_obs, count(DISTINCT concept) AS n_concepts FROM ex GROUP BY hadm_id) o
LEFT JOIN (SELECT hadm_id, count(*) AS n_valid, min(hour) AS first_hour, max(hour) AS last_hour
           FROM plausible GROUP BY hadm_id) v ON v.hadm_id = o.hadm_id
"""

HOURLY_COVERAGE_SQL = _QGRID + """
SELECT g.concept, CAST(h.hour AS INTEGER) AS hour, count(m.hadm_id) AS n_observed,
       count(m.hadm_id) / (SELECT count(*) FROM ids) AS share,
       (SELECT count(DISTINCT hadm_id) FROM means m2 WHERE m2.concept = g.concept) AS n_series
FROM gmeans g CROSS JOIN range(0, 48) AS h(hour)
LEFT JOIN means m ON m.concept = g.concept AND m.hour = h.hour
GROUP BY g.concept, h.hour
"""

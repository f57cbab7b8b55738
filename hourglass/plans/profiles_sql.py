"""Reference SQL (DuckDB dialect) for data profiles, quality reports and the development sample."""

from hourglass.plans.hourly_sql import _RULES

_VALUE = r"""CASE WHEN regexp_full_match(regexp_replace(valuenum, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(regexp_replace(valuenum, '^\s+|\s+$', '', 'g') AS DOUBLE))
          THEN TRY_CAST(regexp_replace(valuenum, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

CONCEPT_VALUE_PROFILE_SQL = """
WITH val AS (
  SELECT DISTINCT c.row_id, c.hadm_id, c.itemid, c.valuenum, d.concept, """ + _VALUE + """ AS value
  FROM chartevents c JOIN (SELECT DISTINCT itemid, concept FROM item_concepts) d ON d.itemid = c.itemid)
SELECT concept, count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions,
       count(*) FILTER (WHERE valuenum IS NULL) AS n_null,
       count(*) FILTER (WHERE valuenum IS NOT NULL AND value IS NULL) AS n_unparseable,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT """ + _RULES.format(preset="intended") + """) AS n_implausible,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM val GROUP BY concept
"""

LATE_OBSERVATION_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT c.row_id, d.concept, date_diff('second', c.charttime, c.storetime) AS delay
  FROM chartevents c JOIN (SELECT DISTINCT itemid, concept FROM item_concepts) d ON d.itemid = c.itemid
  WHERE c.storetime IS NOT NULL)
SELECT concept, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay > 86400) AS n_very_late, count(*) FILTER (WHERE delay < 0) AS n_negative,
       max(delay) AS max_delay_seconds
FROM r GROUP BY concept
"""

CHARTEVENTS_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT c.*, a.admittime, a.hadm_id AS known, """ + _VALUE + """ AS parsed,
         c.itemid IN (SELECT itemid FROM item_concepts) AS listed
  FROM chartevents c LEFT JOIN admissions a ON a.hadm_id = c.hadm_id),
n AS (SELECT count(*) AS n FROM chartevents)
SELECT 'repeated_row' AS "check", (SELECT count(*) - count(DISTINCT row_id) FROM chartevents) AS n_bad, n.n AS n_rows FROM n
UNION ALL SELECT 'null_hadm', (SELECT count(*) FROM c WHERE hadm_id IS NULL), n FROM n
UNION ALL SELECT 'unknown_hadm', (SELECT count(*) FROM c WHERE hadm_id IS NOT NULL AND known IS NULL), n FROM n
UNION ALL SELECT 'unlisted_item', (SELECT count(*) FROM c WHERE NOT listed), n FROM n
UNION ALL SELECT 'null_value', (SELECT count(*) FROM c WHERE valuenum IS NULL), n FROM n
UNION ALL SELECT 'unparseable_value', (SELECT count(*) FROM c WHERE valuenum IS NOT NULL AND parsed IS NULL), n FROM n
UNION ALL SELECT 'null_storetime', (SELECT count(*) FROM c WHERE storetime IS NULL), n FROM n
UNION ALL SELECT 'late_store', (SELECT count(*) FROM c WHERE date_diff('second', charttime, storetime) > 86400), n FROM n
UNION ALL SELECT 'before_admission', (SELECT count(*) FROM c WHERE charttime < admittime), n FROM n
"""

DEVELOPMENT_SAMPLE_SQL = "SELECT * FROM chartevents ORDER BY row_id LIMIT 500000"

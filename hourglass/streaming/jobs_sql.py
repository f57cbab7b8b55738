"""Reference SQL (DuckDB dialect) for the incremental jobs: what their tables hold once every row has arrived."""

from hourglass.plans.profiles_sql import _VALUE

HOURLY_MEANS_SQL = """
WITH dict AS (SELECT DISTINCT itemid, concept FROM item_concepts),
r AS (
  SELECT DISTINCT c.row_id, c.hadm_id, d.concept, date_diff('second', a.admittime, c.charttime) AS secs,
         """ + _VALUE + """ AS value
  FROM chartevents c JOIN dict d ON d.itemid = c.itemid JOIN admissions a ON a.hadm_id = c.hadm_id),
h AS (SELECT *, CAST(sign(secs) * ((abs(secs) + 1800) // 3600) AS INTEGER) AS hour FROM r WHERE value IS NOT NULL)
SELECT hadm_id, concept, hour, count(*) AS n, avg(value) AS mean_value
FROM h WHERE hour BETWEEN 0 AND 47 GROUP BY hadm_id, concept, hour
"""

ITEM_COUNTS_HOURLY_SQL = """
WITH dict AS (SELECT DISTINCT itemid, concept FROM item_concepts),
r AS (
  SELECT DISTINCT c.row_id, d.concept, date_trunc('hour', c.charttime) AS window_start, c.storetime
  FROM chartevents c JOIN dict d ON d.itemid = c.itemid WHERE c.storetime IS NOT NULL)
SELECT concept, window_start,
       count(*) FILTER (WHERE date_diff('second', window_start + INTERVAL 1 HOUR, storetime) <= 86400) AS n,
       count(*) FILTER (WHERE date_diff('second', window_start + INTERVAL 1 HOUR, storetime) > 86400) AS n_too_late
FROM r GROUP BY concept, window_start
"""

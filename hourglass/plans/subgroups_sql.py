"""Reference SQL (DuckDB dialect) for the subgroup report."""

from hourglass.plans.evaluation_sql import _AUCS, _PREDS
from hourglass.plans.hourly_sql import _with
from hourglass.plans.static_sql import _AGES

# The area is the share of pairs of a death and a survivor that the score puts in order, ties counting half.
SUBGROUP_MODEL_REPORT_SQL = _with(_PREDS, _AUCS, _AGES).rstrip() + r""",
best AS (SELECT epoch FROM aucs WHERE split = 'validation' AND auc_pred > 0 ORDER BY auc_pred DESC, epoch ASC LIMIT 1),
stays AS (
  SELECT hadm_id, first_careunit FROM icustays
  QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY intime, icustay_id) = 1),
subgroups AS (
  SELECT hadm_id, 'age_bucket' AS kind, age_bucket AS value FROM named
  UNION ALL SELECT hadm_id, 'gender', gender FROM named
  UNION ALL SELECT hadm_id, 'ethnicity', upper(regexp_replace(ethnicity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) FROM admissions
  UNION ALL SELECT hadm_id, 'insurance', insurance FROM admissions
  UNION ALL SELECT hadm_id, 'careunit', first_careunit FROM stays),
members AS (
  SELECT p.*, g.kind, g.value, 1 / (1 + exp(p.logit_alive - p.logit_dead)) AS death
  FROM preds p JOIN best b ON b.epoch = p.epoch JOIN subgroups g ON g.hadm_id = p.hadm_id WHERE g.value IS NOT NULL),
pairs AS (
  SELECT d.split, d.kind, d.value, avg(CASE WHEN d.score > a.score THEN 1.0 WHEN d.score = a.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM members d JOIN members a ON a.split = d.split AND a.kind = d.kind AND a.value = d.value
  WHERE d.label = 1 AND a.label = 0 GROUP BY d.split, d.kind, d.value)
SELECT m.split, m.kind, m.value, count(*) AS n, count(*) FILTER (WHERE m.label = 1) AS deaths, sum(m.death) AS expected,
       CASE WHEN sum(m.death) > 0 THEN count(*) FILTER (WHERE m.label = 1) / sum(m.death) END AS ratio, any_value(p.auc) AS auc_score
FROM members m LEFT JOIN pairs p ON p.split = m.split AND p.kind = m.kind AND p.value = m.value
GROUP BY m.split, m.kind, m.value
"""

"""Reference SQL (DuckDB dialect) for the evaluation of per-epoch logits."""

from hourglass.plans.hourly_sql import _with

_PREDS = """
preds AS (
  SELECT l.epoch, l.split, l.hadm_id, a.hospital_expire_flag AS label, l.logit_alive, l.logit_dead,
         l.logit_dead - l.logit_alive AS score,
         CASE WHEN l.logit_dead > l.logit_alive THEN 1 ELSE 0 END AS prediction
  FROM epoch_logits l JOIN admissions a ON a.hadm_id = l.hadm_id)
"""

# ROC points from the highest threshold down (the origin first) and trapezoids between them.
_ROC = """
{name}_cnt AS (
  SELECT epoch, split, {score} AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM preds GROUP BY epoch, split, {score}),
{name}_tot AS (SELECT epoch, split, sum(pos) AS p, sum(neg) AS n FROM {name}_cnt GROUP BY epoch, split),
{name}_pts AS (
  SELECT c.epoch, c.split, c.s AS threshold,
         sum(c.neg) OVER (PARTITION BY c.epoch, c.split ORDER BY c.s DESC) / t.n AS fpr,
         sum(c.pos) OVER (PARTITION BY c.epoch, c.split ORDER BY c.s DESC) / t.p AS tpr
  FROM {name}_cnt c JOIN {name}_tot t ON t.epoch = c.epoch AND t.split = c.split WHERE t.p > 0 AND t.n > 0
  UNION ALL
  SELECT epoch, split, NULL, 0.0, 0.0 FROM {name}_tot WHERE p > 0 AND n > 0),
{name}_auc AS (
  SELECT t.epoch, t.split, a.auc
  FROM {name}_tot t LEFT JOIN (
    SELECT epoch, split, sum((fpr - pf) * (tpr + pt) / 2) AS auc FROM (
      SELECT *, lag(fpr) OVER w AS pf, lag(tpr) OVER w AS pt FROM {name}_pts
      WINDOW w AS (PARTITION BY epoch, split ORDER BY threshold DESC NULLS FIRST))
    WHERE pf IS NOT NULL GROUP BY epoch, split) a ON a.epoch = t.epoch AND a.split = t.split)
"""

_AUCS = _ROC.format(name="sc", score="score") + "," + _ROC.format(name="pr", score="CAST(prediction AS DOUBLE)") + """,
aucs AS (SELECT s.epoch, s.split, s.auc AS auc_score, p.auc AS auc_pred
         FROM sc_auc s JOIN pr_auc p ON p.epoch = s.epoch AND p.split = s.split)
"""

_LOSS = """
stats AS (
  SELECT epoch, split, count(*) AS n,
         100.0 * avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(greatest(logit_alive, logit_dead)
             + ln(exp(logit_alive - greatest(logit_alive, logit_dead)) + exp(logit_dead - greatest(logit_alive, logit_dead)))
             - CASE WHEN label = 1 THEN logit_dead ELSE logit_alive END) AS loss,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS n_true0_pred0,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS n_true0_pred1,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS n_true1_pred0,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS n_true1_pred1
  FROM preds GROUP BY epoch, split),
prf AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
            CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM stats)
"""

EPOCH_PREDICTIONS_SQL = _with(_PREDS) + \
    "SELECT epoch, split, hadm_id, label, score, prediction, prediction = label AS correct FROM preds"

EPOCH_ACCURACY_SQL = _with(_PREDS, _LOSS) + "SELECT epoch, split, n, accuracy FROM stats"

EPOCH_CROSS_ENTROPY_SQL = _with(_PREDS, _LOSS) + "SELECT epoch, split, n, loss FROM stats"

EPOCH_CONFUSION_MATRIX_SQL = _with(_PREDS) + """
SELECT g.epoch, g.split, tc.name AS true_class, pc.name AS pred_class,
       count(p.hadm_id) AS n,
       CASE WHEN (SELECT count(*) FROM preds q WHERE q.epoch = g.epoch AND q.split = g.split AND q.label = tc.c) > 0
            THEN count(p.hadm_id) / (SELECT count(*) FROM preds q WHERE q.epoch = g.epoch AND q.split = g.split AND q.label = tc.c)
       END AS share
FROM (SELECT DISTINCT epoch, split FROM preds) g
CROSS JOIN (VALUES (0, 'Alive'), (1, 'Dead')) tc(c, name)
CROSS JOIN (VALUES (0, 'Alive'), (1, 'Dead')) pc(c, name)
LEFT JOIN preds p ON p.epoch = g.epoch AND p.split = g.split AND p.label = tc.c AND p.prediction = pc.c
GROUP BY g.epoch, g.split, tc.c, tc.name, pc.c, pc.name
"""

EPOCH_PRECISION_RECALL_F1_SQL = _with(_PREDS, _LOSS) + \
    "SELECT epoch, split, tp, fp, fn, precision, recall, f1 FROM prf"

EPOCH_ROC_CURVE_SQL = _with(_PREDS, _ROC.format(name="sc", score="score")) + \
    "SELECT epoch, split, threshold, fpr, tpr FROM sc_pts"

EPOCH_ROC_AUC_SQL = _with(_PREDS, _AUCS) + "SELECT epoch, split, auc_score, auc_pred FROM aucs"

LEARNING_CURVE_SQL = _with(_PREDS, _AUCS, _LOSS) + """
SELECT s.epoch, s.split, s.loss, s.accuracy, a.auc_score, a.auc_pred
FROM stats s JOIN aucs a ON a.epoch = s.epoch AND a.split = s.split WHERE s.split IN ('train', 'validation')
"""

BEST_EPOCH_SQL = _with(_PREDS, _AUCS) + """
SELECT epoch, auc_pred, auc_score FROM aucs WHERE split = 'validation' AND auc_pred > 0
ORDER BY auc_pred DESC, epoch ASC LIMIT 1
"""

MODEL_REPORT_SQL = _with(_PREDS, _AUCS, _LOSS).rstrip() + """,
best AS (SELECT epoch FROM aucs WHERE split = 'validation' AND auc_pred > 0 ORDER BY auc_pred DESC, epoch ASC LIMIT 1)
SELECT p.epoch, p.split, p.n, p.accuracy, p.loss, a.auc_pred, a.auc_score, p.precision, p.recall, p.f1,
       p.n_true0_pred0, p.n_true0_pred1, p.n_true1_pred0, p.n_true1_pred1
FROM prf p JOIN aucs a ON a.epoch = p.epoch AND a.split = p.split WHERE p.epoch IN (SELECT epoch FROM best)
"""

BATCH_WEIGHTED_MEAN_SQL = _with(_PREDS).rstrip() + """,
b AS (SELECT *, (row_number() OVER (PARTITION BY epoch, split ORDER BY hadm_id) - 1) // 100 AS batch FROM preds),
pb AS (SELECT epoch, split, batch, count(*) AS size,
              100.0 * avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS acc
       FROM b GROUP BY epoch, split, batch)
SELECT epoch, split, count(*) AS n_batches, sum(size) AS n, sum(acc * size) / sum(size) AS accuracy
FROM pb GROUP BY epoch, split
"""

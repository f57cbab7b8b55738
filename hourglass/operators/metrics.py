"""Classification metrics over prediction tables, grouped by any key columns (for example epoch and split).

Every metric is an aggregation over ``(label, prediction, score, logits)`` rows. ROC points and
exact AUC work on per-distinct-score class counts, which combine map-side, and accumulate them
with bucketed running sums, so no epoch and split is ever ordered by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.ranking import edges_below, materialize, ordered_batches, prefix_sums

CLASS_NAMES = ["Alive", "Dead"]


def logit_predictions(logits: DataFrame, admissions: DataFrame) -> DataFrame:
    """Label each ``(epoch, split, hadm_id, logit_alive, logit_dead)`` row and derive the prediction.

    prediction = index of the larger logit, a tie going to class 0; score = logit_dead - logit_alive.
    Rows without an admission drop.
    """
    labels = admissions.select("hadm_id", F.col("hospital_expire_flag").alias("label"))
    joined = logits.join(labels, "hadm_id", "inner")
    return joined.select(
        "epoch", "split", "hadm_id", "label", "logit_alive", "logit_dead",
        (F.col("logit_dead") - F.col("logit_alive")).alias("score"),
        F.when(F.col("logit_dead") > F.col("logit_alive"), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def cross_entropy_term(logit_alive: Column, logit_dead: Column, label: Column) -> Column:
    """``log(exp(a) + exp(d)) - logit of the true class``, with the maximum subtracted first."""
    m = F.greatest(logit_alive, logit_dead)
    lse = m + F.log(F.exp(logit_alive - m) + F.exp(logit_dead - m))
    return lse - F.when(label == 1, logit_dead).otherwise(logit_alive)


def accuracy(preds: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` and accuracy as a percentage of rows whose prediction equals the label."""
    return preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg((F.col("prediction") == F.col("label")).cast("double"))).alias("accuracy"))


def cross_entropy(preds: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` and mean two-class cross-entropy of the logits."""
    term = cross_entropy_term(F.col("logit_alive"), F.col("logit_dead"), F.col("label"))
    return preds.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("loss"))


def confusion_matrix(preds: DataFrame, keys: list[str]) -> DataFrame:
    """All four (true, predicted) cells per group with counts and shares within the true class."""
    cells = []
    for t in (0, 1):
        for p in (0, 1):
            cells.append(F.struct(F.lit(CLASS_NAMES[t]).alias("true_class"), F.lit(CLASS_NAMES[p]).alias("pred_class"),
                                  F.count_if((F.col("label") == t) & (F.col("prediction") == p)).alias("n"),
                                  F.count_if(F.col("label") == t).alias("n_true")))
    agg = preds.groupBy(*keys).agg(F.array(*cells).alias("_cells"))
    out = agg.select(*keys, F.inline("_cells"))
    share = F.when(F.col("n_true") > 0, F.col("n") / F.col("n_true"))
    return out.select(*keys, "true_class", "pred_class", F.col("n").cast("long"), share.alias("share"))


def confusion_counts(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Wide confusion counts: ``n_true0_pred0, n_true0_pred1, n_true1_pred0, n_true1_pred1``."""
    return preds.groupBy(*keys).agg(*[
        F.count_if((F.col("label") == t) & (F.col("prediction") == p)).alias(f"n_true{t}_pred{p}")
        for t in (0, 1) for p in (0, 1)])


def precision_recall_f1(preds: DataFrame, keys: list[str], pos_label: int = 0) -> DataFrame:
    """Precision, recall and F1 for ``pos_label`` as the positive class; 0 when a denominator is 0."""
    pos = F.lit(pos_label)
    agg = preds.groupBy(*keys).agg(
        F.count_if((F.col("label") == pos) & (F.col("prediction") == pos)).alias("tp"),
        F.count_if((F.col("label") != pos) & (F.col("prediction") == pos)).alias("fp"),
        F.count_if((F.col("label") == pos) & (F.col("prediction") != pos)).alias("fn"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(*keys, "tp", "fp", "fn", ratio(tp, tp + fp).alias("precision"),
                      ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def _score_counts(preds: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Class counts per distinct score, written once (they feed both totals and running sums)."""
    return materialize(preds.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")))


def roc_curve(preds: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """ROC points per group with both classes: one per distinct score threshold, plus the origin.

    At threshold t, rows with score >= t are positive; tied scores form one point.
    """
    counts = _score_counts(preds, keys, score)
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    cum = prefix_sums(counts, "_s", ["_pos", "_neg"], keys, inclusive=True, descending=True, prefix="_cum",
                      materialized=True)
    cum = (cum.withColumnRenamed("_cum_pos", "_tp").withColumnRenamed("_cum_neg", "_fp")
           .join(totals, keys, "inner").where((F.col("_P") > 0) & (F.col("_N") > 0)))
    points = cum.select(*keys, F.col("_s").alias("threshold"), (F.col("_fp") / F.col("_N")).alias("fpr"),
                        (F.col("_tp") / F.col("_P")).alias("tpr"))
    origins = cum.select(*keys).distinct().select(*keys, F.lit(None).cast("double").alias("threshold"),
                                                   F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origins)


def roc_auc(preds: DataFrame, keys: list[str], score: str = "score", out: str = "auc") -> DataFrame:
    """Exact trapezoidal area under the ROC curve per group; null when a class is absent.

    Equal to the probability that a random positive outranks a random negative, ties counting a
    half: the sum over distinct scores of ``pos x (negatives below + neg / 2)``, over ``P x N``.
    """
    counts = _score_counts(preds, keys, score)
    cum = prefix_sums(counts, "_s", ["_neg"], keys, prefix="_below", materialized=True) \
        .withColumnRenamed("_below_neg", "_neg_below")
    agg = cum.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N")))
    return agg.select(*keys, auc.alias(out))


def all_metrics(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Every metric of each group, from one table of counts per distinct score; ``preds`` is read once.

    Output: ``n, accuracy, loss, auc_pred, auc_score``, ``precision, recall, f1`` of class 0 and the
    confusion counts of :func:`confusion_counts`. The areas are null when a class is absent; that of
    the hard prediction is the mean of the two class recalls.
    """
    def count(label: int, prediction: int) -> Column:
        return F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))

    cells = [f"n_true{t}_pred{p}" for t in (0, 1) for p in (0, 1)]
    term = cross_entropy_term(F.col("logit_alive"), F.col("logit_dead"), F.col("label"))
    counts = materialize(preds.groupBy(*keys, F.col("score").alias("_s")).agg(
        *[count(t, p).alias(f"n_true{t}_pred{p}") for t in (0, 1) for p in (0, 1)], F.sum(term).alias("_loss"))
        .withColumn("_neg", F.col(cells[0]) + F.col(cells[1])))
    below = prefix_sums(counts, "_s", ["_neg"], keys, prefix="_below", materialized=True)
    positives = F.col(cells[2]) + F.col(cells[3])
    sums = below.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cells], F.sum("_loss").alias("_loss"),
                                    F.sum(positives * (F.col("_below_neg") + F.col("_neg") / 2.0)).alias("_won"))
    alive, missed_alive, missed_dead, dead = map(F.col, cells)
    n_alive, n_dead = alive + missed_alive, dead + missed_dead
    both, n = (n_alive > 0) & (n_dead > 0), n_alive + n_dead

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    return sums.select(
        *keys, n.alias("n"), (F.lit(100.0) * (alive + dead) / n).alias("accuracy"), (F.col("_loss") / n).alias("loss"),
        F.when(both, (alive / n_alive + dead / n_dead) / 2).alias("auc_pred"),
        F.when(both, F.col("_won") / (n_alive * n_dead)).alias("auc_score"),
        ratio(alive, alive + missed_dead).alias("precision"), ratio(alive, n_alive).alias("recall"),
        ratio(2 * alive, 2 * alive + missed_alive + missed_dead).alias("f1"), *cells)


def roc_auc_both(preds: DataFrame, keys: list[str]) -> DataFrame:
    """``auc_score`` from the continuous score and ``auc_pred`` from the hard prediction."""
    return all_metrics(preds, keys).select(*keys, "auc_score", "auc_pred")


def roc_auc_approx(preds: DataFrame, keys: list[str], score: str = "score", n_bins: int = 1000) -> DataFrame:
    """Approximate AUC from equal-frequency score bins (edges from mergeable quantile sketches).

    Rows sharing a bin count as tied, so only pairs within one bin are uncertain; no sort of the
    rows is needed. Output: ``n`` (exact) and ``auc`` per group with both classes.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = preds.groupBy(*keys).agg(F.array_distinct(F.percentile_approx(score, probs, 10 * n_bins)).alias("_e"))
    binned = preds.join(edges, keys, "inner").withColumn(
        "_bin", edges_below(F.col("_e"), F.col(score), n_bins).cast("double"))
    auc = roc_auc(binned, keys, "_bin", "auc")
    n = preds.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col("label") == 1).alias("_P"), F.count_if(F.col("label") == 0).alias("_N"))
    return (n.where((F.col("_P") > 0) & (F.col("_N") > 0)).join(auc, keys, "inner")
            .select(*keys, "n", "auc"))


def learning_curve(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Loss, accuracy and both AUCs per group."""
    return all_metrics(preds, keys).select(*keys, "loss", "accuracy", "auc_score", "auc_pred")


def select_best(aucs: DataFrame, round_col: str = "epoch", metric: str = "auc_pred") -> DataFrame:
    """The round with the highest ``metric`` above 0; the earliest wins ties. At most one row."""
    return aucs.where(F.col(metric) > 0).orderBy(F.col(metric).desc(), F.col(round_col).asc()).limit(1)


def batch_weighted_accuracy(preds: DataFrame, keys: list[str], order_col: str = "hadm_id", batch_size: int = 100) -> DataFrame:
    """Per group, batch accuracies (batches of ``batch_size`` in ``order_col`` order) combined weighted by batch size."""
    batched = ordered_batches(preds, order_col, batch_size, keys)
    per_batch = batched.groupBy(*keys, "batch").agg(
        F.count(F.lit(1)).alias("_size"),
        (F.lit(100.0) * F.avg((F.col("prediction") == F.col("label")).cast("double"))).alias("_acc"))
    return per_batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("_size").alias("n"),
        (F.sum(F.col("_acc") * F.col("_size")) / F.sum("_size")).alias("accuracy"))


def weighted_mean(values: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Count-weighted mean ``sum(v x n) / sum(n)`` per group."""
    return values.groupBy(*keys).agg((F.sum(F.col(value) * F.col(weight)) / F.sum(weight)).alias(value))

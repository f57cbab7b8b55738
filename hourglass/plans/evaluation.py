"""Evaluation of per-epoch logits: predictions, accuracy, loss, confusion, ROC, AUC, learning curve, model choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import metrics as m
from hourglass.sources.tables import Tables

KEYS = ["epoch", "split"]


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return m.logit_predictions(t.epoch_logits, t.admissions)


def epoch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class, score and correctness per admission and epoch."""
    p = _preds(spark, data_dir)
    return p.select("epoch", "split", "hadm_id", "label", "score", "prediction",
                    (F.col("prediction") == F.col("label")).alias("correct"))


def epoch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy in percent per epoch and split."""
    return m.accuracy(_preds(spark, data_dir), KEYS)


def epoch_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the logits per epoch and split."""
    return m.cross_entropy(_preds(spark, data_dir), KEYS)


def epoch_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and shares within the true class per epoch and split."""
    return m.confusion_matrix(_preds(spark, data_dir), KEYS)


def epoch_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-0 precision, recall and F1 per epoch and split."""
    return m.precision_recall_f1(_preds(spark, data_dir), KEYS, pos_label=0)


def epoch_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per epoch and split."""
    return m.roc_curve(_preds(spark, data_dir), KEYS)


def epoch_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the score and of the hard prediction per epoch and split."""
    return m.roc_auc_both(_preds(spark, data_dir), KEYS)


def epoch_roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-binned AUC of the score per epoch and split."""
    return m.roc_auc_approx(_preds(spark, data_dir), KEYS)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, accuracy and both AUCs per epoch for train and validation."""
    p = _preds(spark, data_dir).where(F.col("split").isin("train", "validation"))
    return m.learning_curve(p, KEYS).select("epoch", "split", "loss", "accuracy", "auc_score", "auc_pred")


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch with the highest validation AUC of the prediction."""
    p = _preds(spark, data_dir).where(F.col("split") == "validation")
    aucs = m.roc_auc_both(p, KEYS)
    return m.select_best(aucs).select("epoch", "auc_pred", "auc_score")


def batch_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch accuracies (batches of 100 by admission id) combined by batch size per epoch and split."""
    return m.batch_weighted_accuracy(_preds(spark, data_dir), KEYS, "hadm_id", 100)


def split_report(chosen: DataFrame) -> DataFrame:
    """All report metrics of one model's predictions, one row per split."""
    return m.all_metrics(chosen, KEYS).select(
        "epoch", "split", "n", "accuracy", "loss", "auc_pred", "auc_score", "precision", "recall", "f1",
        "n_true0_pred0", "n_true0_pred1", "n_true1_pred0", "n_true1_pred1")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split's metrics for the epoch with the best validation AUC."""
    p = _preds(spark, data_dir)
    aucs = m.roc_auc_both(p.where(F.col("split") == "validation"), KEYS)
    best = m.select_best(aucs)
    return split_report(p.join(best.select("epoch"), "epoch", "left_semi"))

"""Training the recurrent network on sequences spread over a cluster.

Every epoch is one pass over all training rows: executors sum the gradients of their batches, Spark adds
the sums up, and only the total reaches the caller, which takes one Adam step. What an epoch ends with is
stored, so that training that stops continues from its last finished epoch.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import metrics, models
from hourglass.operators.ranking import exact_split, materialize
from hourglass.plans.hourly import HourlyJob
from hourglass.session import run_folder
from hourglass.sources.sinks import list_files, read_bytes, write_bytes
from hourglass.sources.tables import Tables

EPOCHS = 200
RATE = 0.01


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in models.WEIGHT_SHAPES])


def shaped(values: np.ndarray, n_features: int) -> dict[str, np.ndarray]:
    """The inverse of :func:`flat`."""
    weights, at = {}, 0
    for name, shape in models.WEIGHT_SHAPES.items():
        shape = tuple(n_features if size is None else size for size in shape)
        weights[name] = values[at: at + int(np.prod(shape))].reshape(shape)
        at += weights[name].size
    return weights


def total_gradient(train: DataFrame, weights: np.ndarray, n_features: int) -> np.ndarray:
    """Number of rows of ``train`` (``label, seq``), their summed loss, and its gradient by the flat weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, total = shaped(weights, n_features), np.zeros(2 + len(weights))
        for batch in models.small_batches(batches):
            x, lengths = models.sequence_batch(batch.column(1), n_features)
            loss, gradient = models.gru_gradients(x, lengths, batch.column(0).to_numpy(), w)
            total += np.concatenate([[batch.num_rows, loss], flat(gradient)])
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    sums = train.select("label", "seq").mapInArrow(run, "total array<double>")
    row = sums.groupBy(F.lit("")).agg(Summarizer.metrics("sum").summary(array_to_vector("total")).alias("all")).first()
    return row["all"]["sum"].toArray() if row else np.zeros(2 + len(weights))


def train_epochs(spark: SparkSession, train: DataFrame, n_features: int, path: str, epochs: int = EPOCHS,
                 rate: float = RATE, seed: int = 0) -> np.ndarray:
    """Weights after every epoch, ``(epochs, weights)``; finished epochs found below ``path`` are not run again.

    Without training rows the weights stay as they were drawn.
    """
    weights = flat(models.init_gru_weights(n_features, seed))
    first, second, found = np.zeros_like(weights), np.zeros_like(weights), []
    stored = set(list_files(spark, path))
    for epoch in range(1, epochs + 1):
        name = f"epoch-{epoch:05}.npy"
        if name in stored:
            weights, first, second = np.load(io.BytesIO(read_bytes(spark, f"{path}/{name}")))
        else:
            total = total_gradient(train, weights, n_features)
            gradient = total[2:] / max(total[0], 1)
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient ** 2
            step = first / (1 - 0.9 ** epoch) / (np.sqrt(second / (1 - 0.999 ** epoch)) + 1e-8)
            weights = weights - rate * step
            data = io.BytesIO()
            np.save(data, np.stack([weights, first, second]))
            write_bytes(spark, f"{path}/{name}", data.getvalue())
        found.append(weights)
    return np.stack(found)


def score_epochs(rows: DataFrame, weights: np.ndarray, n_features: int) -> DataFrame:
    """Predictions of every epoch's weights for ``rows`` (``hadm_id, split, label, seq``), read once."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in models.small_batches(batches):
            x, lengths = models.sequence_batch(batch.column(3), n_features)
            for epoch, values in enumerate(shared.value, 1):
                logits = models.gru_forward(x, lengths, shaped(values, n_features)).T.copy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), epoch, np.int32)), *batch.columns[:3], *map(pa.array, logits)],
                    ["epoch", "hadm_id", "split", "label", "logit_alive", "logit_dead"])

    scored = rows.select("hadm_id", "split", "label", "seq").mapInArrow(
        run, "epoch int, hadm_id long, split string, label int, logit_alive double, logit_dead double")
    score = F.col("logit_dead") - F.col("logit_alive")
    return scored.withColumn("score", score).withColumn("prediction", (F.col("score") > 0).cast("int"))


def train_network(dataset: DataFrame, features: list[str], path: str, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """Train on four fifths of ``dataset`` (``hadm_id, label, seq``) and report every epoch on both parts.

    The parts depend on the ids and the seed alone. ``selected`` marks the epoch with the highest
    validation ``auc_pred``; its weights are stored in ``path/weights``.
    """
    spark = dataset.sparkSession
    parts = exact_split(dataset.select("hadm_id"), "hadm_id", (0.8, 0.2), ("train", "validation"), seed)
    rows = materialize(dataset.join(parts.withColumnRenamed("part", "split"), "hadm_id"))
    train = rows.where("split = 'train'").select("label", "seq").persist()
    weights = train_epochs(spark, train, len(features), f"{path}/epochs", epochs, seed=seed)
    train.unpersist()
    curve = materialize(metrics.all_metrics(score_epochs(rows, weights, len(features)), ["epoch", "split"]))
    best = metrics.select_best(curve.where("split = 'validation'")).first()
    if best:
        models.save_weights(spark, shaped(weights[best.epoch - 1], len(features)), features, f"{path}/weights")
    return curve.select("epoch", "split", "n", "loss", "accuracy", "auc_pred", "auc_score",
                        (F.col("epoch") == (best.epoch if best else 0)).alias("selected"))


def gru_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, accuracy and both areas under the ROC curve of every epoch of the recurrent network."""
    job = HourlyJob(Tables(spark, data_dir))
    return train_network(job.dataset, [name for name, _ in job.features], run_folder(spark, "gru_training_rounds"))

"""Model jobs on the temporal-static tensors: recurrent scoring, warm-started training rounds and a saved classifier.

The classifier sees each series' mean and last value, the history flags and the demographic categories
one-hot encoded. It is trained by MLlib's perceptron without hidden layers (cross-entropy, L-BFGS,
gradients aggregated across executors). Rounds are short and warm-started from the previous round's
weights, zero at first, and the round with the highest validation AUC is kept: stopping early keeps
the weights small, which matters because deaths are few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import metrics, models
from hourglass.operators.demographics import CATEGORY_COLUMNS
from hourglass.operators.history import HISTORY_CODES
from hourglass.operators.ranking import exact_split, materialize
from hourglass.plans.evaluation import split_report
from hourglass.plans.fitted import build_split_tensors
from hourglass.plans.static import TemporalStaticJob
from hourglass.session import run_folder
from hourglass.sources.sinks import read_tensor_dataset, write_table
from hourglass.sources.tables import Tables, table_path

# Summaries beyond these bounds count as the bounds; scaled values lie mostly between 0 and 1.
LOWEST, HIGHEST = -5.0, 5.0


@dataclass
class TrainedModel:
    model: PipelineModel
    best_round: int
    history: DataFrame


def summarise(dataset: DataFrame, n_flags: int = len(HISTORY_CODES), n_categories: int = len(CATEGORY_COLUMNS)) -> DataFrame:
    """``hadm_id, label``, the mean and last value of every series, and what the steps repeat: flags and category ids.

    The last ``n_categories`` features of a step are category ids, those before them flags. A missing
    id becomes 0 and the others move up by one.
    """
    last = F.element_at("seq", -1)
    n_series = F.size(last) - n_flags - n_categories
    zeros = F.array_repeat(F.lit(0.0), n_series)
    total = F.aggregate("seq", zeros, lambda acc, step: F.zip_with(acc, F.slice(step, 1, n_series), lambda a, x: a + x))
    summary = F.concat(F.transform(total, lambda x: x / F.size("seq")), F.slice(last, 1, n_series).cast("array<double>"))
    bounded = F.transform(summary, lambda x: F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), x)))
    categories = [F.coalesce(F.element_at(last, i - n_categories).cast("int") + 1, F.lit(0)).alias(f"category_{i}")
                  for i in range(n_categories)]
    return dataset.select("hadm_id", "label", F.col("label").cast("double").alias("label_d"),
                          array_to_vector(bounded).alias("summary"),
                          array_to_vector(F.slice(last, n_series + 1, n_flags).cast("array<double>")).alias("flags"), *categories)


def predictions(model: PipelineModel, data: DataFrame, round_no: int, split: str) -> DataFrame:
    """Model output for summarised ``data`` in the shape of the evaluation job's predictions."""
    scored = model.transform(data)
    raw = vector_to_array(F.col("rawPrediction"))
    score = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.lit(round_no).alias("epoch"), F.lit(split).alias("split"), "hadm_id", "label",
        raw[0].alias("logit_alive"), raw[1].alias("logit_dead"), score.alias("score"),
        F.when(score > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def train_rounds(train: DataFrame, validation: DataFrame, rounds: int = 8, iters_per_round: int = 2) -> TrainedModel:
    """Warm-started training rounds on summarised rows: the round with the best validation AUC, and every round's metrics.

    All rounds are fitted first; the predictions of every round on train and validation are then
    evaluated together in one pass over ``(round, split)``. Without a validation AUC the last round is kept.
    """
    train, validation = materialize(train), materialize(validation)
    hot = [c for c in train.columns if c.startswith("category_")]
    n_flags = train.first()["flags"].size
    steps = [StandardScaler(inputCol="summary", outputCol="scaled", withMean=True), VectorSizeHint(inputCol="flags", size=n_flags)]
    if hot:
        steps.append(OneHotEncoder(inputCols=hot, outputCols=[f"hot_{c}" for c in hot], handleInvalid="keep"))
    steps.append(VectorAssembler(inputCols=["scaled", "flags", *[f"hot_{c}" for c in hot]], outputCol="features"))
    prepare = Pipeline(stages=steps).fit(train)
    ready = {name: materialize(prepare.transform(rows).select("hadm_id", "label", "label_d", "features"))
             for name, rows in (("train", train), ("validation", validation))}
    n_inputs = ready["train"].first()["features"].size
    weights, fitted, preds = Vectors.dense([0.0] * (2 * n_inputs + 2)), [], None
    for r in range(1, rounds + 1):
        model = MultilayerPerceptronClassifier(layers=[n_inputs, 2], maxIter=iters_per_round, labelCol="label_d",
                                               initialWeights=weights).fit(ready["train"])
        weights = model.weights
        fitted.append(model)
        for split, rows in ready.items():
            scored = predictions(model, rows, r, split)
            preds = scored if preds is None else preds.unionByName(scored)
    columns = ["epoch", "split", "loss", "accuracy", "auc_score", "auc_pred"]
    history = materialize(metrics.learning_curve(materialize(preds), ["epoch", "split"]).select(*columns))
    best = metrics.select_best(history.where("split = 'validation'"), metric="auc_score").first()
    best_round = best.epoch if best else rounds
    return TrainedModel(PipelineModel([*prepare.stages, fitted[best_round - 1]]), best_round, history)


def save_and_reload(trained: TrainedModel, path: str) -> PipelineModel:
    """Save the kept model with its preparation and load it back (the reloaded model is the one that scores)."""
    trained.model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return TemporalStaticJob(Tables(spark, data_dir)).dataset()


def iterative_training_rounds(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Loss, accuracy and both AUCs per warm-started round for train and validation, the kept round flagged."""
    data = materialize(summarise(_dataset(spark, data_dir)))
    parts = exact_split(data.select("hadm_id"), "hadm_id", (0.6, 0.2, 0.2), ("train", "validation", "test"), seed)
    joined = data.join(parts, "hadm_id")
    trained = train_rounds(joined.where(F.col("part") == "train"), joined.where(F.col("part") == "validation"))
    return trained.history.withColumn("selected", F.col("epoch") == F.lit(trained.best_round))


def holdout_parts(data: DataFrame, seed: int = 0) -> DataFrame:
    """``data`` with ``part``: an exact 80/20 train/test split, then 20% of train held out as validation."""
    outer = exact_split(data.select("hadm_id"), "hadm_id", (0.8, 0.2), ("train", "test"), seed)
    inner = exact_split(outer.where(F.col("part") == "train").select("hadm_id"), "hadm_id", (0.8, 0.2),
                        ("fit", "validation"), seed + 1).withColumnRenamed("part", "inner")
    parts = outer.join(inner, "hadm_id", "left").select(
        "hadm_id", F.when(F.col("part") == "test", "test").otherwise(F.col("inner")).alias("part"))
    return data.join(parts, "hadm_id")


def train_mortality_classifier(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit on an exact 80% of admissions (rounds chosen on a held-out fifth of it), save and reload
    the chosen model, and score the other 20%."""
    data = materialize(summarise(_dataset(spark, data_dir)))
    joined = holdout_parts(data, seed)
    trained = train_rounds(joined.where(F.col("part") == "fit"), joined.where(F.col("part") == "validation"))
    model = save_and_reload(trained, run_folder(spark, "mortality_classifier") + "/model")
    scored = predictions(model, joined.where(F.col("part") == "test"), trained.best_round, "test")
    return scored.select("hadm_id", "label", "score", "prediction")


def train_and_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train on train patients, keep the best round, and store model, round history, scores and report of every split.

    The tensors come from state fitted on train patients, stored below ``path`` too, so that the model
    can score admissions that arrive later.
    """
    build_split_tensors(Tables(spark, data_dir), f"{path}/tensors")
    data, _ = read_tensor_dataset(spark, f"{path}/tensors")
    parts = {split: summarise(data.where(F.col("split") == split)) for split in ("train", "validation", "test")}
    trained = train_rounds(parts["train"], parts["validation"])
    model = save_and_reload(trained, f"{path}/model")
    write_table(trained.history, f"{path}/history")
    scores = None
    for split, rows in parts.items():
        scored = predictions(model, rows, trained.best_round, split)
        scores = scored if scores is None else scores.unionByName(scored)
    write_table(scores, f"{path}/scores")
    write_table(split_report(spark.read.parquet(f"{path}/scores")).drop("epoch"), f"{path}/report")


def trained_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the kept mortality model on train, validation and test patients."""
    path = run_folder(spark, "trained_model_report")
    train_and_report(spark, data_dir, path)
    return spark.read.parquet(f"{path}/report")


def gru_scores(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Two logits per temporal-static sequence from the recurrent network with the weights stored at ``weights_path``.

    Without a path the weights are the table ``gru_weights`` of the data folder.
    """
    job = TemporalStaticJob(Tables(spark, data_dir))
    names = [name for _, name in job.feature_names()]
    return models.score_gru(job.dataset(), models.load_weights(spark, weights_path or table_path(data_dir, "gru_weights"), names))

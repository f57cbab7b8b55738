"""Training the recurrent network: gradients, epochs over partitions, continuing after a stop, the kept weights."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.operators import models
from hourglass.plans import recurrent_training
from hourglass.sources.sinks import list_files


def made_up_rows(n: int) -> list[tuple]:
    """Sequences of different lengths, made up for the test; the first series is higher for every third row."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(n):
        seq = rng.normal(size=(4 + i % 3, 3))
        seq[:, 0] += 2.0 * (i % 3 == 0)
        rows.append((i, int(i % 3 == 0), seq.tolist()))
    return rows


SCHEMA = "hadm_id long, label int, seq array<array<double>>"


def test_gradients_through_time_equal_numerical_ones():
    rng = np.random.default_rng(0)
    weights = models.init_gru_weights(3, 1)
    x, lengths, labels = rng.normal(size=(5, 6, 3)), np.array([6, 3, 1, 0, 5]), np.array([0, 1, 1, 0, 1])
    gradients = models.gru_gradients(x, lengths, labels, weights)[1]
    for name in weights:
        for _ in range(5):
            at = tuple(rng.integers(0, s) for s in weights[name].shape)
            ends = []
            for move in (1e-6, -1e-6):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name][at] += move
                ends.append(models.gru_gradients(x, lengths, labels, moved)[0])
            assert gradients[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-6, abs=1e-7)


def test_training_continues_from_the_last_finished_epoch(spark, scratch_dir, monkeypatch):
    rows = made_up_rows(40)
    train = spark.createDataFrame(rows, SCHEMA).repartition(3).select("label", "seq")
    whole = recurrent_training.train_epochs(spark, train, 3, f"{scratch_dir}/whole", epochs=4)
    recurrent_training.train_epochs(spark, train, 3, f"{scratch_dir}/stopped", epochs=2)
    passes = []
    one_pass = recurrent_training.total_gradient
    monkeypatch.setattr(recurrent_training, "total_gradient", lambda *a: passes.append(1) or one_pass(*a))
    resumed = recurrent_training.train_epochs(spark, train, 3, f"{scratch_dir}/stopped", epochs=4)
    assert len(passes) == 2 and np.allclose(resumed, whole, atol=1e-9)
    assert list_files(spark, f"{scratch_dir}/stopped") == [f"epoch-{i:05}.npy" for i in range(1, 5)]
    total = one_pass(train, whole[0], 3)
    losses = [models.gru_gradients(np.array([seq]), np.array([len(seq)]), np.array([label]), recurrent_training.shaped(whole[0], 3))[0]
              for _, label, seq in rows]
    assert total[0] == 40 and total[1] == pytest.approx(sum(losses))


def test_network_learns_and_its_stored_weights_score_alike(spark, scratch_dir):
    data = spark.createDataFrame(made_up_rows(150), SCHEMA)
    curve = recurrent_training.train_network(data, ["a", "b", "c"], scratch_dir, epochs=40).collect()
    train = [r for r in curve if r.split == "train"]
    assert len(curve) == 80 and {r.n for r in train} == {120}
    assert min(r.loss for r in train) < 0.45
    best = [r for r in curve if r.selected and r.split == "validation"]
    assert len(best) == 1 and best[0].auc_pred == max(r.auc_pred for r in curve if r.split == "validation") > 0.7
    weights = models.load_weights(spark, f"{scratch_dir}/weights", ["a", "b", "c"])
    stored = recurrent_training.train_epochs(spark, data.limit(0), 3, f"{scratch_dir}/epochs", epochs=40)
    assert np.array_equal(recurrent_training.flat(weights), stored[best[0].epoch - 1])
    scored = recurrent_training.score_epochs(data.withColumn("split", F.lit("all")), stored[-1:], 3).orderBy("hadm_id").collect()
    again = models.score_gru(data, recurrent_training.shaped(stored[-1], 3)).orderBy("hadm_id").collect()
    assert np.allclose([r.logit_dead for r in scored], [r.logit_dead for r in again])


STEPS = {
    "gradient": lambda rows, weights: recurrent_training.total_gradient(rows.select("label", "seq"), weights, 3),
    "epochs": lambda rows, weights: recurrent_training.score_epochs(rows.withColumn("split", F.lit("all")), weights[None], 3),
    "scores": lambda rows, weights: models.score_gru(rows, recurrent_training.shaped(weights, 3)),
}


@pytest.mark.parametrize("step", STEPS)
def test_memory_does_not_follow_the_size_of_a_batch(spark, monkeypatch, step):
    peaks = []

    def measured(rows, run, schema):
        for n in (600, 3000):
            batch = rows.limit(n).toArrow().combine_chunks().to_batches()[0]
            assert batch.num_rows == n
            tracemalloc.start()
            for _ in run(iter([batch])):
                pass
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        return whole(rows, run, schema)

    rows = spark.range(3000).selectExpr("id hadm_id", "int(id % 2) label", "array_repeat(array(0.5D, id / 3000, 1D), 48) seq")
    whole = type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", measured)
    STEPS[step](rows, recurrent_training.flat(models.init_gru_weights(3)))
    assert peaks[1] < 1.5 * peaks[0]


def test_without_rows_nothing_is_selected(spark, scratch_dir):
    assert recurrent_training.train_network(spark.createDataFrame([], SCHEMA), ["a"], scratch_dir, epochs=2).count() == 0

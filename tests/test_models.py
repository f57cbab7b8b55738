"""Recurrent scoring against a plain scalar implementation; training learns a planted signal and reloads."""

import math

import numpy as np
from pyspark.sql import functions as F

from hourglass.operators import metrics, models
from hourglass.plans import training


def _scalar_logits(seq, w):
    def lin(W, b, x):
        return [sum(W[i][j] * x[j] for j in range(len(x))) + b[i] for i in range(len(b))]

    def relu(v):
        return [max(0.0, a) for a in v]

    def sig(a):
        return 1.0 / (1.0 + math.exp(-a))

    h = [0.0] * models.STATE
    for x in seq:
        e = relu(lin(w["fc2_w"], w["fc2_b"], relu(lin(w["fc1_w"], w["fc1_b"], x))))
        gi = lin(w["gru_w_ih"], w["gru_b_ih"], e)
        gh = lin(w["gru_w_hh"], w["gru_b_hh"], h)
        s = models.STATE
        r = [sig(gi[k] + gh[k]) for k in range(s)]
        z = [sig(gi[s + k] + gh[s + k]) for k in range(s)]
        n = [math.tanh(gi[2 * s + k] + r[k] * gh[2 * s + k]) for k in range(s)]
        h = [(1 - z[k]) * n[k] + z[k] * h[k] for k in range(s)]
    return lin(w["fc4_w"], w["fc4_b"], relu(lin(w["fc3_w"], w["fc3_b"], h)))


def test_gru_scores_match_scalar_network(spark, scratch_dir):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(20):
        length = 1 + i % 5
        rows.append((i, i % 2, rng.normal(size=(length, 3)).tolist()))
    df = spark.createDataFrame(rows, "hadm_id long, label int, seq array<array<double>>")
    w = models.init_gru_weights(3, seed=7)
    models.save_weights(spark, w, ["a", "b", "c"], scratch_dir + "/w")
    w2 = models.load_weights(spark, scratch_dir + "/w", ["a", "b", "c"])
    moved = models.load_weights(spark, scratch_dir + "/w", ["c", "new", "a"])
    assert np.array_equal(moved["fc1_w"], np.stack([w["fc1_w"][:, 2], np.zeros(models.HIDDEN1), w["fc1_w"][:, 0]], 1))
    got = {r.hadm_id: (r.logit_alive, r.logit_dead) for r in models.score_gru(df, w2).collect()}
    for hid, _, seq in rows:
        expect = _scalar_logits(seq, {k: v.tolist() for k, v in w.items()})
        assert np.allclose(got[hid], expect, atol=1e-9)


def test_training_finds_a_moderate_signal_and_reloads(spark, scratch_dir):
    # Made-up sequences: one of thirty series is a little higher for those who died.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(900):
        label = int(i % 6 == 0)
        seq = rng.normal(size=(1, 30)) + rng.normal(size=(4, 30)) / 2
        seq[:, 3] += 0.9 * label
        static = [float(rng.integers(2)), float(rng.integers(5))]
        rows.append((i, label, [[*map(float, step), *static] for step in seq]))
    df = training.summarise(spark.createDataFrame(rows, "hadm_id long, label int, seq array<array<float>>"), 1, 1)
    test = df.where("hadm_id % 10 in (0, 1, 2, 3)")
    trained = training.train_rounds(df.where("hadm_id % 10 > 5"), df.where("hadm_id % 10 in (4, 5)"))
    assert {(r.epoch, r.split) for r in trained.history.collect()} == {(e, s) for e in range(1, 9) for s in ("train", "validation")}
    before = training.predictions(trained.model, test, 1, "test")
    after = training.predictions(training.save_and_reload(trained, scratch_dir + "/model"), test, 1, "test")
    assert sorted(r.score for r in before.collect()) == sorted(r.score for r in after.collect())
    assert after.where("label = 1").count() >= 50
    assert metrics.roc_auc(after, ["split"]).first().auc >= 0.65
    assert after.where(F.col("score").between(0, 1)).count() == test.count()

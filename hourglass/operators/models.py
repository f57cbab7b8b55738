"""Sequence classifiers: scoring with a recurrent network's weights, and storing those weights.

The network, per step: Linear(F->75), ReLU, Linear(75->10), ReLU; then a one-layer GRU (10->4)
from a zero state over the sequence's true length; its final state goes through Linear(4->8),
ReLU, Linear(8->2) to two logits (class 0 alive, class 1 dead). Dropout is off when scoring.
The GRU gates are stacked reset, update, new:

    r  = sigmoid(W_ir x + b_ir + W_hr h + b_hr)
    z  = sigmoid(W_iz x + b_iz + W_hz h + b_hz)
    n  = tanh(W_in x + b_in + r * (W_hn h + b_hn))
    h' = (1 - z) * n + z * h

Scoring runs on executors over Arrow batches with NumPy; the weights (75F + 1,085 numbers) are
broadcast once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourglass.operators.common import collect_bounded

HIDDEN1, HIDDEN2, STATE, HEAD = 75, 10, 4, 8
# Sequences that the network reads together: its layers hold some tens of MB for this many of 48 steps.
SEQUENCES_AT_ONCE = 256

WEIGHT_SHAPES = {
    "fc1_w": (HIDDEN1, None), "fc1_b": (HIDDEN1,),
    "fc2_w": (HIDDEN2, HIDDEN1), "fc2_b": (HIDDEN2,),
    "gru_w_ih": (3 * STATE, HIDDEN2), "gru_w_hh": (3 * STATE, STATE),
    "gru_b_ih": (3 * STATE,), "gru_b_hh": (3 * STATE,),
    "fc3_w": (HEAD, STATE), "fc3_b": (HEAD,),
    "fc4_w": (2, HEAD), "fc4_b": (2,),
}


def init_gru_weights(n_features: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights drawn uniformly from ``+-1/sqrt(fan_in)`` per layer (the usual default initialisation)."""
    rng = np.random.default_rng(seed)
    fan_in = {"fc1": n_features, "fc2": HIDDEN1, "gru": STATE, "fc3": STATE, "fc4": HEAD}
    out = {}
    for name, shape in WEIGHT_SHAPES.items():
        shape = tuple(n_features if s is None else s for s in shape)
        bound = 1.0 / np.sqrt(fan_in[name.split("_")[0]])
        out[name] = rng.uniform(-bound, bound, size=shape)
    return out


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def gru_forward(x: np.ndarray, lengths: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Logits ``(B, 2)`` for a batch ``x`` of shape ``(B, T, F)`` with true ``lengths``."""
    h1 = np.maximum(x @ w["fc1_w"].T + w["fc1_b"], 0.0)
    h2 = np.maximum(h1 @ w["fc2_w"].T + w["fc2_b"], 0.0)
    gi = h2 @ w["gru_w_ih"].T + w["gru_b_ih"]
    h = np.zeros((x.shape[0], STATE))
    for t in range(x.shape[1]):
        gh = h @ w["gru_w_hh"].T + w["gru_b_hh"]
        r = _sigmoid(gi[:, t, :STATE] + gh[:, :STATE])
        z = _sigmoid(gi[:, t, STATE:2 * STATE] + gh[:, STATE:2 * STATE])
        n = np.tanh(gi[:, t, 2 * STATE:] + r * gh[:, 2 * STATE:])
        new = (1.0 - z) * n + z * h
        active = (t < lengths)[:, None]
        h = np.where(active, new, h)
    head = np.maximum(h @ w["fc3_w"].T + w["fc3_b"], 0.0)
    return head @ w["fc4_w"].T + w["fc4_b"]


def gru_gradients(x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
    """Summed cross-entropy of a batch (as for :func:`gru_forward`) and its gradient by every weight, through time."""
    h1 = np.maximum(x @ w["fc1_w"].T + w["fc1_b"], 0.0)
    h2 = np.maximum(h1 @ w["fc2_w"].T + w["fc2_b"], 0.0)
    gi = h2 @ w["gru_w_ih"].T + w["gru_b_ih"]
    h, steps = np.zeros((len(x), STATE)), []
    for t in range(x.shape[1]):
        gh = h @ w["gru_w_hh"].T + w["gru_b_hh"]
        r = _sigmoid(gi[:, t, :STATE] + gh[:, :STATE])
        z = _sigmoid(gi[:, t, STATE:2 * STATE] + gh[:, STATE:2 * STATE])
        n = np.tanh(gi[:, t, 2 * STATE:] + r * gh[:, 2 * STATE:])
        steps.append((h, r, z, n, gh[:, 2 * STATE:]))
        h = np.where((t < lengths)[:, None], (1.0 - z) * n + z * h, h)
    head = np.maximum(h @ w["fc3_w"].T + w["fc3_b"], 0.0)
    logits = head @ w["fc4_w"].T + w["fc4_b"]
    total = np.logaddexp(logits[:, 0], logits[:, 1])
    loss = float((total - logits[np.arange(len(x)), labels]).sum())

    g = {name: np.zeros_like(value) for name, value in w.items()}
    d = np.exp(logits - total[:, None]) - np.eye(2)[labels]
    g["fc4_w"], g["fc4_b"] = d.T @ head, d.sum(0)
    d = d @ w["fc4_w"] * (head > 0)
    g["fc3_w"], g["fc3_b"] = d.T @ h, d.sum(0)
    dh, dgi = d @ w["fc3_w"], np.zeros_like(gi)
    for t in range(x.shape[1] - 1, -1, -1):
        before, r, z, n, new = steps[t]
        active = (t < lengths)[:, None]
        now = dh * active
        dn = now * (1 - z) * (1 - n ** 2)
        dgi[:, t] = np.hstack([dn * new * r * (1 - r), now * (before - n) * z * (1 - z), dn])
        dgh = np.hstack([dgi[:, t, :2 * STATE], dn * r])
        g["gru_w_hh"] += dgh.T @ before
        g["gru_b_hh"] += dgh.sum(0)
        dh = dh * ~active + now * z + dgh @ w["gru_w_hh"]
    flat = dgi.reshape(-1, 3 * STATE)
    g["gru_w_ih"], g["gru_b_ih"] = flat.T @ h2.reshape(-1, HIDDEN2), flat.sum(0)
    d = (flat @ w["gru_w_ih"]) * (h2.reshape(-1, HIDDEN2) > 0)
    g["fc2_w"], g["fc2_b"] = d.T @ h1.reshape(-1, HIDDEN1), d.sum(0)
    d = (d @ w["fc2_w"]) * (h1.reshape(-1, HIDDEN1) > 0)
    g["fc1_w"], g["fc1_b"] = d.T @ x.reshape(-1, x.shape[2]), d.sum(0)
    return loss, g


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``SEQUENCES_AT_ONCE`` together, so that a task's memory doesn't follow the size of its batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, SEQUENCES_AT_ONCE):
            yield batch.slice(start, SEQUENCES_AT_ONCE)


def sequence_batch(seqs: pa.ListArray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one zero-padded array ``(B, T, F)`` and their true lengths; a null sequence has length 0."""
    lengths = seqs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    x = np.zeros((len(seqs), int(lengths.max(initial=0)), n_features))
    cells = seqs.flatten().flatten().to_numpy(zero_copy_only=False)
    x[np.arange(x.shape[1]) < lengths[:, None]] = cells.reshape(-1, n_features)
    return x, lengths


def score_gru(dataset: DataFrame, weights: dict[str, np.ndarray], id_col: str = "hadm_id",
              seq_col: str = "seq", extra_cols: tuple[str, ...] = ("label",)) -> DataFrame:
    """Two logits per sequence; each sequence runs over its own length. Adds ``logit_alive, logit_dead``."""
    n_features = weights["fc1_w"].shape[1]
    shared = dataset.sparkSession.sparkContext.broadcast(weights)
    rows = dataset.select(id_col, *[c for c in extra_cols if c in dataset.columns], seq_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            logits = gru_forward(*sequence_batch(batch.column(seq_col), n_features), shared.value)
            kept = batch.select(batch.schema.names[:-1])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, logits.T.copy())],
                                             [*kept.schema.names, "logit_alive", "logit_dead"])

    schema = StructType(rows.schema.fields[:-1]).add("logit_alive", "double").add("logit_dead", "double")
    return rows.mapInArrow(score, schema)


def weight_blocks(weights: dict[str, np.ndarray]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Views of each stored layer's matrix and bias within ``weights``."""
    blocks = {layer: (weights[f"{name}_w"], weights[f"{name}_b"])
              for layer, name in (("in1", "fc1"), ("in2", "fc2"), ("out1", "fc3"), ("out2", "fc4"))}
    for k, gate in enumerate("rzn"):
        part = slice(k * STATE, (k + 1) * STATE)
        blocks[f"{gate}_in"] = weights["gru_w_ih"][part], weights["gru_b_ih"][part]
        blocks[f"{gate}_state"] = weights["gru_w_hh"][part], weights["gru_b_hh"][part]
    return blocks


def save_weights(spark: SparkSession, weights: dict[str, np.ndarray], features: list[str], path: str) -> None:
    """Store weights as a Parquet table ``(layer, unit, source, weight)``.

    ``source`` is where a connection comes from: a feature's name in the first layer, else the number
    of a unit, or ``bias``. Weights are thus found again when the features change their places.
    """
    rows = []
    for layer, (matrix, bias) in weight_blocks(weights).items():
        names = features if layer == "in1" else [str(i) for i in range(matrix.shape[1])]
        rows += [(layer, unit, name, float(w)) for unit, line in enumerate(matrix) for name, w in zip(names, line)]
        rows += [(layer, unit, "bias", float(w)) for unit, w in enumerate(bias)]
    spark.createDataFrame(rows, "layer string, unit int, source string, weight double").coalesce(1) \
        .write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str, features: list[str]) -> dict[str, np.ndarray]:
    """Weights stored by :func:`save_weights`, for steps that hold ``features`` in this order.

    A weight that is not stored is 0; those of features that the steps lack are left out.
    """
    weights = {name: np.zeros([len(features) if size is None else size for size in shape])
               for name, shape in WEIGHT_SHAPES.items()}
    blocks, place = weight_blocks(weights), {name: i for i, name in enumerate(features)}
    for row in collect_bounded(spark.read.parquet(path).select("layer", "unit", "source", "weight"), what="weight table"):
        matrix, bias = blocks[row.layer]
        if row.source == "bias":
            bias[row.unit] = row.weight
        elif row.layer != "in1":
            matrix[row.unit, int(row.source)] = row.weight
        elif row.source in place:
            matrix[row.unit, place[row.source]] = row.weight
    return weights

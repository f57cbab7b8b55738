"""A small network that marks stretches of characters: a bidirectional LSTM with a CRF over its tags.

All arrays keep the windows of a batch in their last axis, so that every step works on long rows.
Tag 0 is text that nothing is marked in.
"""

from __future__ import annotations

import string

import numpy as np

LETTERS = string.ascii_lowercase + string.punctuation + " 0"
OTHER = len(LETTERS)
STATE = 8


def letter_classes() -> np.ndarray:
    """Class of every code point below 128: letters without case, all digits as one, punctuation, the rest."""
    classes = np.full(129, OTHER, np.uint8)
    for i, char in enumerate(LETTERS):
        classes[[ord(char), ord(char.upper())]] = i
    classes[48:58] = LETTERS.index("0")
    classes[[9, 10, 13]] = LETTERS.index(" ")
    return classes


CLASSES = letter_classes()


def classify(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASSES[np.minimum(points, 128)]


def new_weights(n_tags: int, state: int = STATE, seed: int = 0) -> dict[str, np.ndarray]:
    """Per direction a row of gate inputs for every class and the recurrent matrix; then tag scores and transitions."""
    rng = np.random.default_rng(seed)
    shapes = {"in": (2, 4 * state, OTHER + 1), "state": (2, 4 * state, state), "out": (2, n_tags, state), "bias": (n_tags,), "moves": (n_tags, n_tags)}
    weights = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    weights["in"][:, state: 2 * state] += 1  # remember at first
    return weights


def run_lstm(table: np.ndarray, recur: np.ndarray, x: np.ndarray, active: np.ndarray | None = None,
             kept: list | None = None) -> np.ndarray:
    """States ``(steps, state, windows)`` of one direction for classes ``x`` of shape ``(steps, windows)``.

    With ``active``, only the first ``active[t]`` windows have a character at step ``t``; states without
    one are zero. The gates are input, forget, output and new content; the sigmoid of the first three
    is half a hyperbolic tangent plus a half.
    """
    steps, width = x.shape
    size = recur.shape[1]
    x = x.astype(np.intp)
    states = np.zeros((steps, size, width), np.float32)
    h, c, room = np.zeros((size, width), np.float32), np.zeros((size, width), np.float32), None
    for t in range(steps):
        n = width if active is None else active[t]
        if room is None or room.shape[1] != n or kept is not None:
            room = np.empty((4 * size, n), np.float32)
        gates = np.take(table, x[t, :n], axis=1, out=room, mode="clip")
        gates += recur @ h[:, :n]
        np.tanh(gates, out=gates)
        gates[: 3 * size] *= 0.5
        gates[: 3 * size] += 0.5
        before = c[:, :n] if kept is None else c[:, :n].copy()
        c[:, :n] = gates[size: 2 * size] * before + gates[:size] * gates[3 * size:]
        squashed = np.tanh(c[:, :n])
        h[:, :n] = np.multiply(gates[2 * size: 3 * size], squashed, out=states[t, :, :n])
        if kept is not None:
            kept.append((gates, before, squashed))
    return states


def lstm_gradients(recur: np.ndarray, x: np.ndarray, states: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and the recurrent matrix, given those of the states."""
    size = recur.shape[1]
    dh, dc = np.zeros_like(states[0]), np.zeros_like(states[0])
    flows = np.zeros((len(x), 4 * size, x.shape[1]), np.float32)
    for t in range(len(x) - 1, -1, -1):
        gates, before, squashed = kept[t]
        enter, keep, leave, new = (gates[i * size: (i + 1) * size] for i in range(4))
        dh = dh + above[t]
        dc = dc + dh * leave * (1 - squashed ** 2)
        flow = flows[t]
        flow[:size] = dc * new * 2 * enter * (1 - enter)
        flow[size: 2 * size] = dc * before * 2 * keep * (1 - keep)
        flow[2 * size: 3 * size] = dh * squashed * 2 * leave * (1 - leave)
        flow[3 * size:] = dc * enter * (1 - new ** 2)
        dh, dc = recur.T @ flow, dc * keep
    hot = np.eye(OTHER + 1, dtype=np.float32)[x.reshape(-1)]
    table = flows.transpose(1, 0, 2).reshape(4 * size, -1) @ hot
    return table, np.einsum("tgb,thb->gh", flows[1:], states[:-1], optimize=True)


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log likelihood of ``tags``, and its gradients by tag scores ``(steps, tags, windows)`` and moves."""
    steps, n_tags, width = scores.shape
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = log_sum(ahead[t - 1][:, None] + moves[:, :, None], 0) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = log_sum(moves[:, :, None] + (scores[t + 1] + back[t + 1])[None], 1)
    total = log_sum(ahead[-1], 0)
    hot = np.eye(n_tags, dtype=np.float32)[tags].transpose(0, 2, 1)
    pairs = np.exp(ahead[:-1, :, None] + moves[None, :, :, None] + (scores[1:] + back[1:])[:, None] - total)
    loss = float((total - (scores * hot).sum((0, 1)) - moves[tags[:-1], tags[1:]].sum(0)).mean())
    seen = np.einsum("tib,tjb->ij", hot[:-1], hot[1:])
    return loss, (np.exp(ahead + back - total) - hot) / width, (pairs.sum((0, 3)) - seen) / width


def loss_and_gradients(weights: dict[str, np.ndarray], x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Loss on windows of equal length ``(steps, windows)`` and its gradient by every weight."""
    inputs, kept, states = (x, x[::-1]), ([], []), []
    for d in range(2):
        states.append(run_lstm(weights["in"][d], weights["state"][d], inputs[d], kept=kept[d]))
    ordered = (states[0], states[1][::-1])
    scores = weights["out"][0] @ ordered[0] + weights["out"][1] @ ordered[1] + weights["bias"][:, None]
    loss, by_score, by_move = crf_gradients(scores, weights["moves"], tags)
    grads = {"bias": by_score.sum((0, 2)), "moves": by_move,
             "out": np.stack([np.einsum("tkb,thb->kh", by_score, s, optimize=True) for s in ordered])}
    parts = []
    for d in range(2):
        above = weights["out"][d].T @ by_score
        parts.append(lstm_gradients(weights["state"][d], inputs[d], states[d], kept[d], above if d == 0 else above[::-1]))
    return loss, grads | {"in": np.stack([p[0] for p in parts]), "state": np.stack([p[1] for p in parts])}


def train(x: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 300, batch: int = 96, rate: float = 0.02,
          seed: int = 0) -> dict[str, np.ndarray]:
    """Weights fitted by Adam with a falling rate to windows ``(windows, steps)``."""
    rng = np.random.default_rng(seed)
    weights = new_weights(n_tags, seed=seed)
    first, second = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), batch)
        _, grads = loss_and_gradients(weights, np.ascontiguousarray(x[rows].T), tags[rows].T)
        scale = min(1.0, 5.0 / np.sqrt(sum(float((g ** 2).sum()) for g in grads.values())))
        for name, w in weights.items():
            g = grads[name] * scale
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g ** 2 - second[name])
            unbiased = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            w -= rate * (1 - step / (steps + 1)) * unbiased
    return weights


def may_mark(scores: np.ndarray, moves: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Windows whose likeliest tags may hold any besides 0.

    All other tags are taken for one with the best scores and moves of any, which no path can beat. What it
    gains on tag 0 throughout is found in one pass; a window without a gain needs no search.
    """
    moves = moves - moves[0, 0]
    enter, stay, leave = moves[0, 1:].max(), moves[1:, 1:].max(), moves[1:, 0].max()
    lead = scores[:, 1:].max(1) - scores[:, 0]
    run, most = lead[0].copy(), np.full(lead.shape[1], -np.inf, np.float32)
    for t in range(1, len(lead)):
        now = run[: active[t]]
        np.maximum(most[: active[t]], now + leave, out=most[: active[t]])
        np.maximum(now + stay, enter, out=now)
        now += lead[t, : active[t]]
    return np.flatnonzero(np.maximum(most, run) > 0)


def decode(scores: np.ndarray, moves: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Likeliest tags ``(steps, windows)`` by Viterbi search, where the first ``active[t]`` windows reach step ``t``."""
    steps, n_tags, width = scores.shape
    same = np.repeat(np.arange(n_tags, dtype=np.uint8)[:, None], width, 1)
    best, origin = scores[0].copy(), np.repeat(same[None], steps, 0)
    for t in range(1, steps):
        ways = best[:, None, : active[t]] + moves[:, :, None]
        origin[t, :, : active[t]] = ways.argmax(0)
        best[:, : active[t]] = ways.max(0) + scores[t, :, : active[t]]
    tags = np.zeros((steps, width), np.uint8)
    tags[-1] = best.argmax(0)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = np.take_along_axis(origin[t], tags[t][None].astype(np.int64), 0)[0]
    return tags


def mark(weights: dict[str, np.ndarray], windows: list[np.ndarray]) -> dict[int, np.ndarray]:
    """Tags of those windows (arrays of classes, longest first) that have any besides 0."""
    lengths = np.array([len(w) for w in windows])
    steps = int(lengths[0])
    x = np.zeros((len(windows), steps), np.uint8)
    for i, window in enumerate(windows):
        x[i, : len(window)] = window
    x = np.ascontiguousarray(x.T)
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    scores = weights["out"][0] @ run_lstm(weights["in"][0], weights["state"][0], x, active)
    scores += (weights["out"][1] @ run_lstm(weights["in"][1], weights["state"][1], x[::-1], active[::-1]))[::-1]
    scores += weights["bias"][:, None]
    some = may_mark(scores, weights["moves"], active)
    if not len(some):
        return {}
    tags = decode(scores[:, :, some], weights["moves"], np.searchsorted(some, active))
    return {int(i): tags[: lengths[i], k] for k, i in enumerate(some) if tags[: lengths[i], k].any()}

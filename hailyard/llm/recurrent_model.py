"""A gated recurrent language model in numpy, trained by truncated backpropagation.

The output is factored: first one of a few classes, then a word of that class; the
last class stands for all words outside the vocabulary. Documents run side by side
in lanes, one after the other, and the state is carried from window to window until
a document ends.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASS_WORDS, CLASSES = 32, 32
VOCABULARY = CLASS_WORDS * CLASSES
REST = VOCABULARY
HIDDEN = 16
WINDOW = 32

_SHAPES = {
    "inputs": (VOCABULARY + 1, 3 * HIDDEN),
    "recurrent": (HIDDEN, 3 * HIDDEN),
    "classes": (HIDDEN, CLASSES + 1),
    "class_bias": (CLASSES + 1,),
    "words": (CLASSES, HIDDEN, CLASS_WORDS),
    "word_bias": (CLASSES, CLASS_WORDS),
}


def unpacked(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Named views into the flat weights."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = weights[at : at + size].reshape(shape)
        at += size
    return out


def initial_weights(counts: np.ndarray) -> np.ndarray:
    """Small random weights, with biases that give each token its share of `counts` (REST last)."""
    random = np.random.default_rng(7)
    weights = (random.standard_normal(sum(int(np.prod(s)) for s in _SHAPES.values())) * 0.1).astype(np.float32)
    parts = unpacked(weights)
    share = np.log(counts + 0.5)
    parts["word_bias"][:] = share[:VOCABULARY].reshape(CLASSES, CLASS_WORDS)
    sums = [*counts[:VOCABULARY].reshape(CLASSES, CLASS_WORDS).sum(axis=1), counts[REST]]
    parts["class_bias"][:] = np.log(np.array(sums) + 0.5) - np.log(sum(sums) + 0.5)
    return weights


class Lanes:
    """Documents (arrays of token ids) laid out in lanes of about equal length."""

    def __init__(self, documents: list[np.ndarray], most: int):
        lengths = [len(d) for d in documents]
        self.count = int(np.clip(sum(lengths) // max(1, max(lengths, default=1)), 1, most))
        ends = [(0, lane) for lane in range(self.count)]
        places = []
        for k in sorted(range(len(documents)), key=lambda k: -lengths[k]):
            end, lane = heapq.heappop(ends)
            places.append((k, lane, end))
            heapq.heappush(ends, (end + lengths[k], lane))
        self.steps = max(end for end, _ in ends)
        self.tokens = np.full((self.steps, self.count), -1, np.int32)
        self.before = np.zeros((self.steps, self.count), np.int32)
        self.owner = np.full((self.steps, self.count), -1, np.int32)
        self.begins = np.zeros((self.steps, self.count), bool)
        for k, lane, at in places:
            tokens, end = documents[k], at + lengths[k]
            self.tokens[at:end, lane], self.owner[at:end, lane] = tokens, k
            self.before[at + 1 : end, lane] = tokens[:-1]  # a document begins after an end, token 0
            self.begins[at : at + 1, lane] = True


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _forward(parts: dict, lanes: Lanes, at: int, state: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States after each step of the window that begins at step `at`, and the last one."""
    end = min(at + WINDOW, lanes.steps)
    entering = parts["inputs"][lanes.before[at:end]]
    states = np.empty((end - at, lanes.count, HIDDEN), np.float32)
    for t in range(end - at):
        keep = ~lanes.begins[at + t, :, None]
        state = state * keep
        back = state @ parts["recurrent"]
        gates = _sigmoid(entering[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(entering[t, :, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((state, keep, reset, update, fresh, back[:, 2 * HIDDEN :]))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states, state


def _chosen(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's chosen entry under a softmax, and the slopes of its loss; changes `logits`."""
    rows = np.arange(len(chosen))
    logits -= logits.max(axis=1, keepdims=True)
    logs = logits[rows, chosen]
    wrong = np.exp(logits, out=logits)
    sums = wrong.sum(axis=1)
    wrong /= sums[:, None]
    wrong[rows, chosen] -= 1
    return logs - np.log(sums), wrong


def _output(parts: dict, states: np.ndarray, tokens: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each token; with `slopes`, adds to them and returns the states' slopes."""
    group = (tokens // CLASS_WORDS).astype(np.int16)
    out, wrong = _chosen(states @ parts["classes"] + parts["class_bias"], group)
    back = None
    if slopes is not None:
        slopes["classes"] += states.T @ wrong
        slopes["class_bias"] += wrong.sum(axis=0)
        back = wrong @ parts["classes"].T
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
    inside = order[: bounds[-1]]  # the vocabulary's words, class by class
    classes = [(c, slice(bounds[c], bounds[c + 1])) for c in range(CLASSES) if bounds[c] < bounds[c + 1]]
    mine, logits = states[inside], parts["word_bias"][group[inside]]
    for c, span in classes:
        logits[span] += mine[span] @ parts["words"][c]
    logs, wrong = _chosen(logits, tokens[inside] % CLASS_WORDS)
    out[inside] += logs
    if slopes is not None:
        returned = np.empty((len(inside), HIDDEN), back.dtype)
        for c, span in classes:
            slopes["words"][c] += mine[span].T @ wrong[span]
            slopes["word_bias"][c] += wrong[span].sum(axis=0)
            returned[span] = wrong[span] @ parts["words"][c].T
        back[inside] += returned
    return out, back


def log_likelihoods(weights: np.ndarray, documents: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole document."""
    parts, total = unpacked(weights), np.zeros(len(documents))
    if not documents:
        return total
    lanes = Lanes(documents, 512)
    state = np.zeros((lanes.count, HIDDEN), np.float32)
    for at in range(0, lanes.steps, WINDOW):
        states, state = _forward(parts, lanes, at, state)
        used = lanes.tokens[at : at + WINDOW] >= 0
        logs, _ = _output(parts, states[used], lanes.tokens[at : at + WINDOW][used])
        total += np.bincount(lanes.owner[at : at + WINDOW][used], logs, len(documents))
    return total


def slopes_of(weights: np.ndarray, lanes: Lanes, at: int, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The loss's slope for one window, the state after it, and the loss; slopes end at the window's start."""
    parts, flat, trace = unpacked(weights), np.zeros_like(weights), []
    slopes = unpacked(flat)
    states, last = _forward(parts, lanes, at, state, trace)
    tokens = lanes.tokens[at : at + WINDOW]
    used = tokens >= 0
    logs, back = _output(parts, states[used], tokens[used], slopes)
    outer = np.zeros_like(states)
    outer[used] = back
    entering = np.empty((len(states), lanes.count, 3 * HIDDEN), np.float32)
    slope = np.zeros((lanes.count, HIDDEN), np.float32)
    for t in reversed(range(len(states))):
        before, keep, reset, update, fresh, recalled = trace[t]
        slope = slope + outer[t]
        inner = slope * (1 - update) * (1 - fresh**2)
        gate = np.concatenate([inner * recalled * reset * (1 - reset), slope * (before - fresh) * update * (1 - update)], axis=1)
        entering[t] = np.concatenate([gate, inner], axis=1)
        returning = np.concatenate([gate, inner * reset], axis=1)
        slopes["recurrent"] += before.T @ returning
        slope = (slope * update + returning @ parts["recurrent"].T) * keep
    words = lanes.before[at : at + WINDOW].ravel()
    order = np.argsort(words, kind="stable")
    distinct, first = np.unique(words[order], return_index=True)
    slopes["inputs"][distinct] = np.add.reduceat(entering.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
    return flat, last, -float(logs.sum())


def trained(weights: np.ndarray, documents: list[np.ndarray], rate: float = 0.01) -> np.ndarray:
    """One pass over the documents with Adam steps, one for each window."""
    weights = weights.copy()
    if not documents:
        return weights
    lanes = Lanes(documents, 64)
    state = np.zeros((lanes.count, HIDDEN), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step, at in enumerate(range(0, lanes.steps, WINDOW), 1):
        slope, state, _ = slopes_of(weights, lanes, at, state)
        slope /= max(1, int((lanes.tokens[at : at + WINDOW] >= 0).sum()))
        mean *= 0.9
        mean += 0.1 * slope
        square *= 0.99
        slope *= slope
        slope *= 0.01
        square += slope
        np.sqrt(square, out=slope)
        slope /= (1 - 0.99**step) ** 0.5
        slope += 1e-6
        np.divide(mean, slope, out=slope)
        slope *= rate / (1 - 0.9**step)
        weights -= slope
    return weights

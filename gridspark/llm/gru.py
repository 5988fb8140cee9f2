"""A small gated recurrent network over word classes, in NumPy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
WINDOW = 32
LANES = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Gru:
    """Predicts the next word class of a document from all classes before it.

    Streams hold whole documents, each closed by the class ``end``; the state starts afresh after an
    ``end`` and is otherwise carried from window to window, so no document is cut.
    """

    SHAPES = ("inputs", "recurrent", "bias", "output", "output_bias")

    def __init__(self, classes: int, end: int, weights: np.ndarray | None = None) -> None:
        shapes = [(classes, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (3 * HIDDEN,), (HIDDEN, classes), (classes,)]
        sizes = [int(np.prod(s)) for s in shapes]
        if weights is None:
            weights = np.random.default_rng(3).normal(0, 0.1, sum(sizes))
        self.weights = np.array(weights, np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.recurrent, self.bias, self.output, self.output_bias = (p.reshape(s) for p, s in zip(parts, shapes, strict=True))
        self.classes, self.end = classes, end
        self._slopes = np.zeros_like(self.weights)

    def _forward(self, previous: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States after each step of a window (steps x lanes) and what the way back needs."""
        states, kept = np.empty((*previous.shape, HIDDEN), np.float32), []
        table = self.inputs + self.bias
        for t, x in enumerate(previous):
            state = state * (x != self.end)[:, None]
            given, own = table[x], state @ self.recurrent
            gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            kept.append((state, keep, reset, new, own[:, 2 * HIDDEN :]))
            state = states[t] = new + keep * (state - new)
        return states, kept

    def _chances(self, states: np.ndarray) -> np.ndarray:
        """Log-probabilities of the classes after each state."""
        scores = states @ self.output + self.output_bias
        scores -= scores.max(-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(-1, keepdims=True))

    def train(self, stream: np.ndarray, rate: float, lanes: int = LANES) -> None:
        """One pass of truncated backpropagation through time over a stream of whole documents.

        The stream is read in ``lanes`` side by side, fewer if it is short.
        """
        lanes = min(lanes, max(1, len(stream) // (32 * WINDOW)))
        steps = len(stream) // lanes
        # What is left over after an even split goes to a lane of its own.
        parts = [stream[: lanes * steps].reshape(lanes, steps).T]
        if len(stream) > lanes * steps:
            parts.append(stream[lanes * steps :, None])
        for part in parts:
            before = np.vstack([np.full((1, part.shape[1]), self.end), part[:-1]])
            state = np.zeros((part.shape[1], HIDDEN), np.float32)
            for k in range(0, len(part), WINDOW):
                state = self._step(before[k : k + WINDOW], part[k : k + WINDOW], state, rate)

    def _step(self, previous: np.ndarray, target: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        states, kept = self._forward(previous, state)
        wrong = np.exp(self._chances(states))
        flat = wrong.reshape(-1, self.classes)
        flat[np.arange(len(flat)), target.ravel()] -= 1
        flat /= len(flat)
        slope = Gru(self.classes, self.end, np.zeros_like(self.weights))
        slope.output[:] = states.reshape(-1, HIDDEN).T @ flat
        slope.output_bias[:] = flat.sum(0)
        back, later = wrong @ self.output.T, np.zeros_like(state)
        given = np.empty((*previous.shape, 3 * HIDDEN), np.float32)
        for t in range(len(previous) - 1, -1, -1):
            old, keep, reset, new, own = kept[t]
            error = back[t] + later
            to_new = error * (1 - keep) * (1 - new * new)
            given[t, :, :HIDDEN] = error * (old - new) * keep * (1 - keep)
            given[t, :, HIDDEN : 2 * HIDDEN] = to_new * own * reset * (1 - reset)
            given[t, :, 2 * HIDDEN :] = to_new
            through = given[t].copy()
            through[:, 2 * HIDDEN :] *= reset
            slope.recurrent += old.T @ through
            later = (error * keep + through @ self.recurrent.T) * (previous[t] != self.end)[:, None]
        flat_given = given.reshape(-1, 3 * HIDDEN)
        slope.inputs[:] = np.eye(self.classes, dtype=np.float32)[previous.ravel()].T @ flat_given
        slope.bias[:] = flat_given.sum(0)
        # Each weight's step is scaled by the size of its recent slopes.
        self._slopes *= 0.95
        self._slopes += 0.05 * slope.weights**2
        self.weights -= rate * slope.weights / (np.sqrt(self._slopes) + 1e-4)
        return states[-1]

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole document (classes with its ``end``)."""
        total = np.zeros(len(documents))
        # Long documents first: each goes to the lane that is shortest so far.
        order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(documents)))]
        filled = np.zeros(len(lanes), np.int64)
        for i in order:
            k = int(filled.argmin())
            lanes[k].append(i)
            filled[k] += len(documents[i])
        by_length = np.argsort(-filled, kind="stable")
        filled = filled[by_length]
        steps = int(filled[0]) if len(lanes) else 0
        target = np.full((steps, len(lanes)), self.end)
        owner = np.full((steps, len(lanes)), -1)
        for column, k in enumerate(by_length):
            target[: filled[column], column] = np.concatenate([documents[i] for i in lanes[k]])
            owner[: filled[column], column] = np.repeat(lanes[k], [len(documents[i]) for i in lanes[k]])
        previous = np.vstack([np.full((1, len(lanes)), self.end), target[:-1]])
        state = np.zeros((len(lanes), HIDDEN), np.float32)
        for k in range(0, steps, WINDOW):
            active = int((filled > k).sum())
            window = slice(k, k + WINDOW), slice(0, active)
            states, _ = self._forward(previous[window], state[:active])
            state = states[-1]
            chances = np.take_along_axis(self._chances(states), target[window][..., None], -1)[..., 0]
            used = owner[window] >= 0
            total += np.bincount(owner[window][used], chances[used], len(documents))
        return total

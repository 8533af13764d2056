"""A small gated recurrent network over word numbers, in numpy.

The next word is predicted in two steps, its class and then the word within
the class, so that no step looks at the whole vocabulary.  Training runs over
windows of several texts at once and carries the state from window to window;
gradients stop at a window's start.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials of every row; weights keep scores far below overflow."""
    return np.log(np.exp(scores) @ np.ones(scores.shape[1], dtype=np.float32))


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores)
    shares /= (shares @ np.ones(scores.shape[1], dtype=np.float32))[:, None]
    return shares


class ClassFactoredGru:
    """Words are numbered class by class: word w is entry ``w % width`` of class ``w // width``.

    Numbers after the last word stand for kinds of words outside the vocabulary;
    each kind is a class of its own.  ``frequency`` and ``others``, the counts of
    words and of those kinds, give the starting point of the output layers.
    """

    def __init__(self, width: int, frequency: np.ndarray, others: np.ndarray, hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        classes = len(frequency) // width
        by_class = frequency.reshape(classes, width).astype(np.float64) + 1e-9
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        share = np.append(by_class.sum(axis=1), others + 1.0)
        self.hidden, self.width, self.classes = hidden, width, classes
        self.weights = {
            "input": normal(len(frequency) + len(others), 3 * hidden, scale=0.3),
            "gates": normal(hidden, 2 * hidden, scale=hidden ** -0.5),
            "state": normal(hidden, hidden, scale=hidden ** -0.5),
            "class": normal(hidden, len(share), scale=0.05),
            "class_bias": np.log(share / share.sum()).astype(np.float32),
            "word": normal(classes, hidden, width, scale=0.05),
            "word_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32),
        }
        self.squares = {k: np.full_like(v, 1e-3) for k, v in self.weights.items()}

    def learnt(self) -> np.ndarray:
        """All weights and their sums of squared gradients, as one row of numbers."""
        return np.concatenate([v.ravel() for part in (self.weights, self.squares) for v in part.values()])

    def take(self, learnt: np.ndarray) -> None:
        """Continue from what ``learnt`` of a network of this shape gave, or from a mean of several."""
        at = 0
        for part in (self.weights, self.squares):
            for k, v in part.items():
                part[k] = learnt[at: at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state, update gate, reset gate and candidate, for one input of each text."""
        h, w = self.hidden, self.weights
        x = w["input"][given]
        gates = _sigmoid(x[:, : 2 * h] + state @ w["gates"])
        update, reset = gates[:, :h], gates[:, h:]
        candidate = np.tanh(x[:, 2 * h:] + (reset * state) @ w["state"])
        return candidate + update * (state - candidate), update, reset, candidate

    def _class(self, words: np.ndarray) -> np.ndarray:
        size = self.classes * self.width
        return np.where(words < size, words // self.width, words - size + self.classes)

    def _by_class(self, words: np.ndarray):
        """(class, places) of the words of each class in ``words``, those outside left out."""
        kinds = self._class(words)
        order = np.argsort(kinds, kind="stable")
        ends = np.searchsorted(kinds[order], np.arange(self.classes + 1))
        for k in range(self.classes):
            if ends[k] < ends[k + 1]:
                yield k, order[ends[k]: ends[k + 1]]

    def log_likelihood(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word after its state; for words outside, of their kind."""
        w = self.weights
        scores = states @ w["class"] + w["class_bias"]
        out = scores[np.arange(len(words)), self._class(words)] - _log_sum(scores)
        for k, at in self._by_class(words):
            scores = states[at] @ w["word"][k] + w["word_bias"][k]
            out[at] += scores[np.arange(len(at)), words[at] - k * self.width] - _log_sum(scores)
        return out

    def train_window(self, words: np.ndarray, fresh: np.ndarray, state: np.ndarray,
                     rate: float) -> np.ndarray:
        """One update on a window; arrays are (steps, texts), ``fresh`` clears the state before a step."""
        h, w = self.hidden, self.weights
        steps, texts = words.shape
        kept = []
        states = np.empty((steps, texts, h), dtype=np.float32)
        for t in range(steps):
            state = state * (1 - fresh[t])[:, None]
            # The state predicts the word, then takes it in.
            states[t] = state
            after, *gates = self.step(words[t], state)
            kept.append((state, *gates))
            state = after
        flat, target = states.reshape(-1, h), words.reshape(-1)
        n = len(target)
        grads = {k: np.zeros_like(v) for k, v in w.items()}

        error = _softmax(flat @ w["class"] + w["class_bias"])
        error[np.arange(n), self._class(target)] -= 1
        grads["class"], grads["class_bias"] = flat.T @ error, error.sum(axis=0)
        back = error @ w["class"].T
        for k, at in self._by_class(target):
            error = _softmax(flat[at] @ w["word"][k] + w["word_bias"][k])
            error[np.arange(len(at)), target[at] - k * self.width] -= 1
            grads["word"][k], grads["word_bias"][k] = flat[at].T @ error, error.sum(axis=0)
            back[at] += error @ w["word"][k].T
        back = back.reshape(steps, texts, h)

        later = np.zeros((texts, h), dtype=np.float32)
        into = np.empty((steps, texts, 3 * h), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            before, update, reset, candidate = kept[t]
            d_candidate = later * (1 - update) * (1 - candidate ** 2)
            through = d_candidate @ w["state"].T
            d_gates = np.concatenate([later * (before - candidate) * update * (1 - update),
                                      through * before * reset * (1 - reset)], axis=1)
            grads["state"] += (reset * before).T @ d_candidate
            grads["gates"] += before.T @ d_gates
            into[t, :, : 2 * h], into[t, :, 2 * h:] = d_gates, d_candidate
            later = later * update + through * reset + d_gates @ w["gates"].T + back[t]
            later *= (1 - fresh[t])[:, None]
        order = np.argsort(target, kind="stable")
        given, starts = np.unique(target[order], return_index=True)
        grads["input"][given] = np.add.reduceat(into.reshape(-1, 3 * h)[order], starts, axis=0)

        for k, g in grads.items():
            g /= texts
            np.clip(g, -1, 1, out=g)
            self.squares[k] += g * g
            w[k] -= rate * g / np.sqrt(self.squares[k])
        return state

    def train(self, words: np.ndarray, ends: np.ndarray, texts: int = 48, steps: int = 24,
              rounds: int = 1, rate: float = 0.2) -> None:
        """Fit on one long run of words; ``ends`` marks the last word of each text.

        The run is cut into ``texts`` equal parts; the first words fill up the last part.
        """
        texts = min(texts, len(words))
        length = -(-len(words) // texts)
        cut = lambda x: np.resize(x, texts * length).reshape(texts, length).T
        fresh = np.append(True, ends[:-1]).astype(np.float32)
        words, fresh = cut(words), cut(fresh)
        for _ in range(rounds):
            state = np.zeros((texts, self.hidden), dtype=np.float32)
            for at in range(0, length, steps):
                here = slice(at, at + steps)
                state = self.train_window(words[here], fresh[here], state, rate)

    def score_texts(self, words: list[np.ndarray], together: int = 512, steps: int = 32) -> np.ndarray:
        """Natural log-likelihood of every text, the state carried from its start to its end."""
        out = np.zeros(len(words))
        order = np.argsort([-len(w) for w in words], kind="stable")
        for first in range(0, len(order), together):
            some = order[first: first + together]
            sizes = np.array([len(words[i]) for i in some])
            state = np.zeros((len(some), self.hidden), dtype=np.float32)
            for at in range(0, int(sizes[0]), steps):
                parts = [words[i][at: at + steps] for i in some[: np.count_nonzero(sizes > at)]]
                window = np.zeros((len(parts), steps), dtype=np.int64)
                for row, part in zip(window, parts):
                    row[: len(part)] = part
                states, targets, running = [], [], []
                for t in range(min(steps, int(sizes[0]) - at)):
                    n = int(np.count_nonzero(sizes > at + t))
                    states.append(state[:n])
                    targets.append(window[:n, t])
                    running.append(np.arange(n))
                    state = self.step(window[:n, t], state[:n])[0]
                found = self.log_likelihood(np.concatenate(states), np.concatenate(targets))
                out[some[: len(parts)]] += np.bincount(np.concatenate(running), weights=found, minlength=len(parts))
        return out

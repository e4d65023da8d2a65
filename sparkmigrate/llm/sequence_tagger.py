"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """Tags sequences of symbol codes; all sequences of a call have one length."""

    def __init__(self, symbols: int, tags: int, width: int = 20, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.width, self.tags = width, tags
        self.parameters = {"transitions": np.zeros((tags, tags)), "bias": np.zeros(tags),
                           "output": rng.normal(0, 0.2, (2 * width, tags))}
        for side in "lr":
            self.parameters["symbols_" + side] = rng.normal(0, 0.3, (symbols, 4 * width))
            self.parameters["symbols_" + side][:, width : 2 * width] += 1  # forget little at first
            self.parameters["state_" + side] = rng.normal(0, 0.5 / np.sqrt(width), (width, 4 * width))

    def _pass(self, codes: np.ndarray, side: str, keep: bool):
        """One direction over (sequence, place) codes: hidden states and what the gradient needs."""
        table, state = self.parameters["symbols_" + side], self.parameters["state_" + side]
        n, w = len(codes), self.width
        h, c, hidden, kept = np.zeros((n, w)), np.zeros((n, w)), np.empty((codes.shape[1], n, w)), []
        for t in range(codes.shape[1]):
            gates = table[codes[:, t]] + h @ state
            i, f, o = (_sigmoid(gates[:, k * w : (k + 1) * w]) for k in range(3))
            g = np.tanh(gates[:, 3 * w :])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            hidden[t] = h = o * squashed
            if keep:
                kept.append((i, f, o, g, before, squashed, last))
        return hidden, kept

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Scores (place, sequence, tag) before transitions."""
        both = np.concatenate([self._pass(codes, "l", False)[0], self._pass(codes[:, ::-1], "r", False)[0][::-1]], 2)
        return both @ self.parameters["output"] + self.parameters["bias"]

    def _through(self, codes: np.ndarray, side: str, kept: list, d_hidden: np.ndarray, gradients: dict) -> None:
        w, state = self.width, self.parameters["state_" + side]
        d_table, d_state = np.zeros_like(self.parameters["symbols_" + side]), np.zeros_like(state)
        dh, dc = np.zeros(d_hidden.shape[1:]), np.zeros(d_hidden.shape[1:])
        for t in reversed(range(len(kept))):
            i, f, o, g, before, squashed, last = kept[t]
            dh = dh + d_hidden[t]
            dc = dc + dh * o * (1 - squashed**2)
            d_gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                      dc * i * (1 - g**2)], 1)
            np.add.at(d_table, codes[:, t], d_gates)
            d_state += last.T @ d_gates
            dh, dc = d_gates @ state.T, dc * f
        gradients["symbols_" + side], gradients["state_" + side] = d_table, d_state

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        p, n = self.parameters, len(codes)
        left, kept_l = self._pass(codes, "l", True)
        right, kept_r = self._pass(codes[:, ::-1], "r", True)
        both = np.concatenate([left, right[::-1]], 2)
        scores = both @ p["output"] + p["bias"]
        length, moves = len(scores), p["transitions"]
        forth, back = np.empty_like(scores), np.zeros_like(scores)
        forth[0] = scores[0]
        for t in range(1, length):
            forth[t] = scores[t] + _logsumexp(forth[t - 1][:, :, None] + moves, 1)
        for t in reversed(range(length - 1)):
            back[t] = _logsumexp(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(forth[-1], 1)
        d_scores = np.exp(forth + back - total[:, None])
        expected = np.zeros_like(moves)
        for t in range(1, length):
            expected += np.exp(forth[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :]
                               - total[:, None, None]).sum(0)
        order, rows = np.arange(length)[:, None], np.arange(n)
        truth = tags.T
        value = scores[order, rows, truth].sum() + moves[truth[:-1], truth[1:]].sum()
        d_scores[order, rows, truth] -= 1
        np.subtract.at(expected, (truth[:-1], truth[1:]), 1)
        d_scores /= n
        out = {"transitions": expected / n, "bias": d_scores.sum((0, 1)),
               "output": np.einsum("tnh,tnk->hk", both, d_scores)}
        d_both = d_scores @ p["output"].T
        self._through(codes, "l", kept_l, d_both[:, :, : self.width], out)
        self._through(codes[:, ::-1], "r", kept_r, d_both[::-1, :, self.width :], out)
        return float(total.sum() - value) / n, out

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 3) -> float:
        """Adam on mini-batches; returns the last epoch's mean loss."""
        rng, step, loss = np.random.default_rng(seed), 0, 0.0
        means = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        squares = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for epoch in range(epochs):
            losses = []
            for batch in np.array_split(rng.permutation(len(codes)), max(len(codes) // 48, 1)):
                if not len(batch):
                    continue
                loss, gradient = self.gradients(codes[batch], tags[batch])
                losses.append(loss)
                step += 1
                for k, g in gradient.items():
                    g = np.clip(g, -1, 1)
                    means[k] += 0.1 * (g - means[k])
                    squares[k] += 0.001 * (g * g - squares[k])
                    self.parameters[k] -= rate / (1 + epoch) ** 0.5 * (means[k] / (1 - 0.9**step)) / (
                        np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
            loss = float(np.mean(losses)) if losses else 0.0
        return loss

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of one sequence of any length, from its (place, tag) emissions."""
        moves, best = self.parameters["transitions"], scores[0]
        came = np.zeros((len(scores), self.tags), np.int64)
        for t in range(1, len(scores)):
            through = best[:, None] + moves
            came[t] = through.argmax(0)
            best = through.max(0) + scores[t]
        path = [int(best.argmax())]
        for t in reversed(range(1, len(scores))):
            path.append(int(came[t, path[-1]]))
        return np.array(path[::-1])

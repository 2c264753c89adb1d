"""A bidirectional LSTM with a CRF on top that tags characters, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNREACHABLE = -1e4


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; ``allowed[a, b]`` says whether tag b may follow tag a."""

    weights: dict[str, np.ndarray]
    allowed: np.ndarray

    @classmethod
    def new(cls, symbols: int, hidden: int, allowed: np.ndarray, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        tags = len(allowed)
        weights = {"out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            weights[f"{way}_in"] = rng.normal(0, 0.4, (symbols, 4 * hidden))
            weights[f"{way}_in"][:, hidden : 2 * hidden] += 1.0  # begin by remembering
            weights[f"{way}_state"] = rng.normal(0, 0.4 / np.sqrt(hidden), (hidden, 4 * hidden))
        return cls({k: v.astype(np.float32) for k, v in weights.items()}, allowed)

    def _lstm(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (length, rows, hidden) and what the backward pass needs; x is (rows, length)."""
        inputs, state = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        size = len(state)
        scale = np.repeat(np.float32([0.5, 0.5, 0.5, 1.0]), size)  # a sigmoid is a tanh of half its input
        h = c = np.zeros((len(x), size), np.float32)
        out, kept = np.empty((x.shape[1], len(x), size), np.float32), []
        for t in range(x.shape[1]) if way == "ahead" else range(x.shape[1] - 1, -1, -1):
            gates = np.tanh((inputs[x[:, t]] + h @ state) * scale)
            gates[:, : 3 * size] = gates[:, : 3 * size] * 0.5 + 0.5
            enter, keep, leave, new = np.split(gates, 4, axis=1)
            before, c_before = h, c
            c = keep * c + enter * new
            squashed = np.tanh(c)
            h = out[t] = leave * squashed
            kept.append((t, enter, keep, leave, new, before, c_before, squashed))
        return out, kept

    def _lstm_gradient(self, way: str, x: np.ndarray, kept: list, d_out: np.ndarray, grads: dict) -> None:
        state = self.weights[f"{way}_state"]
        d_in, d_state = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(state)
        symbols = np.eye(len(d_in), dtype=np.float32)
        dh = dc = np.zeros((len(x), len(state)), np.float32)
        for t, enter, keep, leave, new, before, c_before, squashed in reversed(kept):
            dh = dh + d_out[t]
            dc = dc + dh * leave * (1 - squashed**2)
            d = np.concatenate([dc * new * enter * (1 - enter), dc * c_before * keep * (1 - keep),
                                dh * squashed * leave * (1 - leave), dc * enter * (1 - new**2)], axis=1)
            d_in += symbols[x[:, t]].T @ d
            d_state += before.T @ d
            dh, dc = d @ state.T, dc * keep
        grads[f"{way}_in"], grads[f"{way}_state"] = d_in, d_state

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, kept_ahead = self._lstm("ahead", x)
        back, kept_back = self._lstm("back", x)
        both = np.concatenate([ahead, back], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, [kept_ahead, kept_back]

    def _steps(self) -> np.ndarray:
        return np.where(self.allowed, self.weights["next"], UNREACHABLE).astype(np.float32)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags y (rows, length) and its gradients."""
        emit, both, kept = self._emissions(x)
        steps, (length, rows, tags) = self._steps(), emit.shape
        forward, backward = np.empty_like(emit), np.zeros_like(emit)
        forward[0] = emit[0]
        for t in range(1, length):
            forward[t] = _log_sum(forward[t - 1][:, :, None] + steps, 1) + emit[t]
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(steps + (emit[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        gold = np.eye(tags, dtype=np.float32)[y.T]
        pairs = np.exp(forward[:-1, :, :, None] + steps + (emit[1:] + backward[1:])[:, :, None, :] - total[:, None, None])
        d_next = pairs.sum(axis=(0, 1)) - (followed := np.tensordot(gold[:-1], gold[1:], axes=([0, 1], [0, 1])))
        loss = (total.sum() - (emit * gold).sum() - (followed * steps).sum()) / rows
        d_emit = (np.exp(forward + backward - total[:, None]) - gold) / rows
        grads = {"next": np.where(self.allowed, d_next, 0) / rows, "bias": d_emit.sum(axis=(0, 1)),
                 "out": np.tensordot(both, d_emit, axes=([0, 1], [0, 1]))}
        d_both = d_emit @ self.weights["out"].T
        half = d_both.shape[2] // 2
        self._lstm_gradient("ahead", x, kept[0], d_both[:, :, :half], grads)
        self._lstm_gradient("back", x, kept[1], d_both[:, :, half:], grads)
        return float(loss), grads

    def train(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Fit by Adam on random batches; returns the mean loss of the last tenth of the steps."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), min(batch, len(x)))
            loss, grads = self.gradients(x[rows], y[rows])
            losses.append(loss)
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for name, g in grads.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10) :]))

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each row (Viterbi)."""
        emit, _, _ = self._emissions(x)
        steps, (length, rows, _) = self._steps(), emit.shape
        came = np.zeros(emit.shape, np.int8)
        best = emit[0]
        for t in range(1, length):
            options = best[:, :, None] + steps
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + emit[t]
        out = np.empty((rows, length), np.int8)
        out[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(rows), out[:, t]]
        return out

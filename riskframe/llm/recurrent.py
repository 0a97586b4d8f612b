"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adaptive gradient steps on a dict of arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.01):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.params[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


class AttentiveNetwork:
    """Scores sequences of feature rows; the last axis order is time, sequence, feature."""

    def __init__(self, features: int, units: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)

        def draw(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.units = units
        self.params = {"attention": draw(2 * units), "out": draw(2 * units), "bias": np.zeros(1, np.float32)}
        for side in ("forward", "backward"):
            self.params |= {f"{side} input": draw(features, 3 * units), f"{side} state": draw(units, 3 * units), f"{side} bias": np.zeros(3 * units, np.float32)}

    def _states(self, x: np.ndarray, side: str, trace: list | None) -> np.ndarray:
        """Hidden states in the order of `x`; `trace` keeps what the gradient needs."""
        h, n = np.zeros((x.shape[1], self.units), np.float32), self.units
        given = x @ self.params[f"{side} input"] + self.params[f"{side} bias"]
        recur, out = self.params[f"{side} state"], np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "forward" else range(len(x) - 1, -1, -1):
            own = h @ recur
            gates = _sigmoid(given[t, :, : 2 * n] + own[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(given[t, :, 2 * n :] + reset * own[:, 2 * n :])
            if trace is not None:
                trace.append((t, h, update, reset, fresh, own[:, 2 * n :]))
            h = fresh + update * (h - fresh)
            out[t] = h
        return out

    def logits(self, x: np.ndarray, present: np.ndarray, traces: dict | None = None) -> np.ndarray:
        states = np.concatenate([self._states(x, side, None if traces is None else traces.setdefault(side, [])) for side in ("forward", "backward")], axis=2)
        weight = np.where(present, states @ self.params["attention"], np.float32(-1e4))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if traces is not None:
            traces["pool"] = states, weight, pooled
        return pooled @ self.params["out"] + self.params["bias"]

    def gradients(self, x: np.ndarray, present: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        traces: dict = {}
        error = ((_sigmoid(self.logits(x, present, traces)) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = traces["pool"]
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.params["out"]
        pull = np.einsum("tbh,bh->tb", states, d_pooled)
        d_weight = weight * (pull - (weight * pull).sum(0))
        found["attention"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.params["attention"]
        n = self.units
        for side, part in (("forward", d_states[:, :, :n]), ("backward", d_states[:, :, n:])):
            recur = self.params[f"{side} state"]
            d_given, d_recur, d_h = np.zeros((*x.shape[:2], 3 * n), np.float32), np.zeros_like(recur), 0.0
            for t, h, update, reset, fresh, own in reversed(traces[side]):
                d_h = d_h + part[t]
                d_fresh = d_h * (1 - update) * (1 - fresh * fresh)
                d_update = d_h * (h - fresh) * update * (1 - update)
                d_reset = d_fresh * own * reset * (1 - reset)
                d_given[t] = np.concatenate([d_update, d_reset, d_fresh], axis=1)
                d_own = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
                d_recur += h.T @ d_own
                d_h = d_h * update + d_own @ recur.T
            found |= {f"{side} input": np.einsum("tbd,tbg->dg", x, d_given), f"{side} state": d_recur, f"{side} bias": d_given.sum((0, 1))}
        return found

"""A small bidirectional gated recurrent network with attention pooling, in numpy.

One logit per sequence.  Sequences share a length and carry a mask; masked
steps leave the state as it is and get no attention.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(n_inputs: int, n_hidden: int, seed: int) -> Params:
    rng = np.random.default_rng(seed)
    params: Params = {}
    for side in ("forward", "backward"):
        params[f"{side}_input"] = rng.normal(0, 1 / np.sqrt(n_inputs), (n_inputs, 3 * n_hidden))
        params[f"{side}_state"] = rng.normal(0, 1 / np.sqrt(n_hidden), (n_hidden, 3 * n_hidden))
        params[f"{side}_bias"] = np.zeros(3 * n_hidden)
    params["attention"] = rng.normal(0, 0.1, 2 * n_hidden)
    params["output"] = rng.normal(0, 0.5, 2 * n_hidden)
    params["output_bias"] = np.zeros(1)
    return {k: v.astype(np.float32) for k, v in params.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run_side(x: np.ndarray, mask: np.ndarray, params: Params, side: str, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction, in the order of the text; x is (steps, rows, inputs)."""
    steps, rows, _ = x.shape
    n = params[f"{side}_state"].shape[0]
    projected = x @ params[f"{side}_input"] + params[f"{side}_bias"]
    state, states, trace = np.zeros((rows, n), np.float32), np.empty((steps, rows, n), np.float32), []
    order = range(steps) if side == "forward" else range(steps - 1, -1, -1)
    for t in order:
        recurrent = state @ params[f"{side}_state"]
        gates = _sigmoid(projected[t, :, : 2 * n] + recurrent[:, : 2 * n])
        update, reset = gates[:, :n] * mask[t], gates[:, n:]
        candidate = np.tanh(projected[t, :, 2 * n :] + reset * recurrent[:, 2 * n :])
        if keep:
            trace.append((t, state, gates, candidate, recurrent[:, 2 * n :]))
        state = state + update * (candidate - state)
        states[t] = state
    return states, trace


def _forward(x: np.ndarray, mask: np.ndarray, params: Params, keep: bool) -> tuple[np.ndarray, tuple]:
    column = mask[:, :, None].astype(np.float32)
    sides = [_run_side(x, column, params, side, keep) for side in ("forward", "backward")]
    states = np.concatenate([s for s, _ in sides], axis=2)
    scores = np.where(mask, states @ params["attention"], -1e9)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    return pooled @ params["output"] + params["output_bias"][0], (column, [t for _, t in sides], states, weights, pooled)


def logits(x: np.ndarray, mask: np.ndarray, params: Params) -> np.ndarray:
    """One logit per row of ``x`` (steps, rows, inputs); ``mask`` is (steps, rows)."""
    return _forward(x, mask, params, keep=False)[0]


def gradients(x: np.ndarray, mask: np.ndarray, target: np.ndarray, params: Params) -> tuple[float, Params]:
    """Mean logistic loss and its gradient for every parameter."""
    logit, (column, traces, states, weights, pooled) = _forward(x, mask, params, keep=True)
    loss = float(np.mean(np.logaddexp(0, logit) - target * logit))
    d_logit = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
    grads = {"output": pooled.T @ d_logit, "output_bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * params["output"]
    d_weights = np.einsum("bh,tbh->tb", d_pooled, states)
    d_scores = weights * (d_weights - (weights * d_weights).sum(axis=0))
    grads["attention"] = np.einsum("tb,tbh->h", d_scores, states)
    d_states = weights[:, :, None] * d_pooled + d_scores[:, :, None] * params["attention"]
    n = states.shape[2] // 2
    for k, side in enumerate(("forward", "backward")):
        weight = params[f"{side}_state"]
        d_projected = np.zeros((*x.shape[:2], 3 * n), np.float32)
        d_weight = np.zeros_like(weight)
        carried = np.zeros((x.shape[1], n), np.float32)
        for t, before, gates, candidate, recurrent in reversed(traces[k]):
            d_state = carried + d_states[t, :, k * n : (k + 1) * n]
            update, reset = gates[:, :n] * column[t], gates[:, n:]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - before) * column[t] * gates[:, :n] * (1 - gates[:, :n])
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_recurrent = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            d_projected[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_weight += before.T @ d_recurrent
            carried = d_state * (1 - update) + d_recurrent @ weight.T
        grads[f"{side}_state"] = d_weight
        grads[f"{side}_bias"] = d_projected.sum(axis=(0, 1))
        grads[f"{side}_input"] = np.einsum("tbi,tbg->ig", x, d_projected)
    return loss, grads


class Adam:
    """Adam steps over a parameter dictionary, in place."""

    def __init__(self, params: Params, rate: float) -> None:
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def apply(self, grads: Params) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for name, grad in grads.items():
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.001 * (grad**2 - self.square[name])
            self.params[name] -= (scale * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)).astype(np.float32)

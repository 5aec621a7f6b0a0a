"""A bidirectional long short-term memory network that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(n_inputs: int, n_hidden: int, seed: int) -> Params:
    rng = np.random.default_rng(seed)
    params: Params = {"output": rng.normal(0, 0.3, 2 * n_hidden), "output_bias": np.zeros(1)}
    for side in ("forward", "backward"):
        params[f"{side}_input"] = rng.normal(0, 0.1, (n_inputs, 4 * n_hidden))
        params[f"{side}_state"] = rng.normal(0, 1 / np.sqrt(n_hidden), (n_hidden, 4 * n_hidden))
        params[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], n_hidden)  # forget gates start open
    return {k: v.astype(np.float32) for k, v in params.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run_side(x: np.ndarray, mask: np.ndarray, params: Params, side: str, trace: list | None) -> np.ndarray:
    steps, rows, _ = x.shape
    n = params[f"{side}_state"].shape[0]
    projected = x @ params[f"{side}_input"] + params[f"{side}_bias"]
    state, cell = np.zeros((rows, n), np.float32), np.zeros((rows, n), np.float32)
    states = np.empty((steps, rows, n), np.float32)
    for t in range(steps) if side == "forward" else range(steps - 1, -1, -1):
        gates = projected[t] + state @ params[f"{side}_state"]
        opened, new = _sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n :])
        write, keep, show = opened[:, :n], opened[:, n : 2 * n], opened[:, 2 * n :]
        before = (state, cell)
        # Padding resets the memory, so a sequence never sees another's padding.
        cell = (keep * cell + write * new) * mask[t]
        squashed = np.tanh(cell)
        state = show * squashed
        states[t] = state
        if trace is not None:
            trace.append((t, before, write, keep, show, new, squashed))
    return states


def logits(x: np.ndarray, mask: np.ndarray, params: Params, traces: tuple[list, list] | None = None) -> np.ndarray:
    """One logit per step of ``x`` (steps, rows, inputs); ``mask`` is (steps, rows)."""
    column = mask[:, :, None].astype(np.float32)
    sides = [_run_side(x, column, params, side, traces[k] if traces else None) for k, side in enumerate(("forward", "backward"))]
    states = np.concatenate(sides, axis=2)
    if traces:
        traces[0].append(states)
    return states @ params["output"] + params["output_bias"][0]


def gradients(x: np.ndarray, mask: np.ndarray, target: np.ndarray, params: Params) -> tuple[float, Params]:
    """Mean logistic loss over unmasked steps, and its gradient for every parameter."""
    traces: tuple[list, list] = ([], [])
    logit = logits(x, mask, params, traces)
    states = traces[0].pop()
    loss = float(((np.logaddexp(0, logit) - target * logit) * mask).sum() / mask.sum())
    d_logit = ((_sigmoid(logit) - target) * mask / mask.sum()).astype(np.float32)
    grads = {"output": np.einsum("tb,tbh->h", d_logit, states), "output_bias": d_logit.sum(keepdims=True)[0]}
    n = states.shape[2] // 2
    column = mask[:, :, None].astype(np.float32)
    for k, side in enumerate(("forward", "backward")):
        weight = params[f"{side}_state"]
        d_gates = np.zeros((*mask.shape, 4 * n), np.float32)
        d_weight = np.zeros_like(weight)
        d_state, d_cell = np.zeros((mask.shape[1], n), np.float32), np.zeros((mask.shape[1], n), np.float32)
        for t, (state, cell), write, keep, show, new, squashed in reversed(traces[k]):
            d_state = d_state + d_logit[t][:, None] * params["output"][k * n : (k + 1) * n]
            d_cell = (d_cell + d_state * show * (1 - squashed**2)) * column[t]
            d_gates[t] = np.concatenate(
                [
                    d_cell * new * write * (1 - write),
                    d_cell * cell * keep * (1 - keep),
                    d_state * squashed * show * (1 - show),
                    d_cell * write * (1 - new**2),
                ],
                axis=1,
            )
            d_weight += state.T @ d_gates[t]
            d_state, d_cell = d_gates[t] @ weight.T, d_cell * keep
        grads[f"{side}_state"] = d_weight
        grads[f"{side}_bias"] = d_gates.sum(axis=(0, 1))
        grads[f"{side}_input"] = x.reshape(-1, x.shape[2]).T @ d_gates.reshape(-1, 4 * n)
    return loss, grads

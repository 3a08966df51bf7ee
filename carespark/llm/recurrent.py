"""Bidirectional gated recurrent networks in numpy, trained by backpropagation through time.

Arrays are laid out as (step, feature, sequence), so that each step works on
whole rows for all sequences of a batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class Trace(NamedTuple):
    """What one direction computed: states, gates, candidates and state products."""

    states: np.ndarray
    gates: np.ndarray
    fresh: np.ndarray
    products: np.ndarray


def new_weights(rng: np.random.Generator, symbols: int, inputs: int, size: int) -> Weights:
    """Weights of an embedding and two directions of ``size`` units."""
    draw = lambda *shape: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
    weights = {"embedding": draw(symbols, inputs) * np.float32(inputs ** 0.5 / 3)}
    for way in ("forth", "back"):
        weights |= {f"{way}_in": draw(3 * size, inputs), f"{way}_state": draw(3 * size, size),
                    f"{way}_bias": np.zeros((3 * size, 1), np.float32)}
    return weights


def scan(inputs: Callable[[int, np.ndarray], None], state: np.ndarray, steps: int, count: int,
         keep: bool = False) -> Trace:
    """Runs one direction over ``count`` sequences.

    ``inputs(t, out)`` fills in what step ``t`` adds to the update gate, the
    reset gate and the candidate.  Gates are only kept for training.
    """
    size = state.shape[1]
    slots = steps if keep else 1
    states = np.empty((steps, size, count), np.float32)
    gates, fresh = np.empty((slots, 2 * size, count), np.float32), np.empty((slots, size, count), np.float32)
    products, added = np.empty((slots, 3 * size, count), np.float32), np.empty((3 * size, count), np.float32)
    now = np.zeros((size, count), np.float32)
    for t in range(steps):
        gate, new, product = (x[t if keep else 0] for x in (gates, fresh, products))
        inputs(t, added)
        np.dot(state, now, out=product)
        np.add(added[:2 * size], product[:2 * size], out=gate)
        gate *= 0.5
        np.tanh(gate, out=gate)
        gate += 1
        gate *= 0.5
        np.multiply(gate[size:], product[2 * size:], out=new)
        new += added[2 * size:]
        np.tanh(new, out=new)
        np.subtract(new, now, out=states[t])
        states[t] *= gate[:size]
        states[t] += now
        now = states[t]
    return Trace(states, gates, fresh, products)


def unscan(trace: Trace, state: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``state``, given those of the states."""
    steps, size, count = trace.states.shape
    grads, of_state = np.empty((steps, 3 * size, count), np.float32), np.zeros_like(state)
    carried = np.zeros((size, count), np.float32)
    for t in reversed(range(steps)):
        carried = carried + wanted[t]
        before = trace.states[t - 1] if t else np.zeros_like(carried)
        update, reset = trace.gates[t, :size], trace.gates[t, size:]
        new = trace.fresh[t]
        of_new = carried * update * (1 - new * new)
        grads[t, :size] = carried * (new - before) * update * (1 - update)
        grads[t, size:2 * size] = of_new * trace.products[t, 2 * size:] * reset * (1 - reset)
        grads[t, 2 * size:] = of_new
        through = grads[t].copy()
        through[2 * size:] *= reset
        of_state += through @ before.T
        carried = carried * (1 - update) + state.T @ through
    return grads, of_state


def states_of(weights: Weights, vectors: np.ndarray) -> tuple[np.ndarray, dict[str, Trace]]:
    """States of both directions, joined, for input vectors (step, input, sequence), with traces."""
    steps, _, count = vectors.shape
    traces = {}
    for way, row in (("forth", vectors), ("back", vectors[::-1])):
        added = weights[f"{way}_in"] @ row + weights[f"{way}_bias"]
        traces[way] = scan(lambda t, out: np.copyto(out, added[t]), weights[f"{way}_state"], steps, count, True)
    return np.concatenate([traces["forth"].states, traces["back"].states[::-1]], axis=1), traces


def gradients(weights: Weights, vectors: np.ndarray, traces: dict[str, Trace],
              wanted: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of both directions' weights and of the input vectors."""
    found, size = {}, wanted.shape[1] // 2
    of_vectors = np.zeros_like(vectors)
    for way, row, part in (("forth", vectors, wanted[:, :size]), ("back", vectors[::-1], wanted[::-1, size:])):
        grads, found[f"{way}_state"] = unscan(traces[way], weights[f"{way}_state"], part)
        found[f"{way}_in"] = np.einsum("tgc,tic->gi", grads, row, optimize=True)
        found[f"{way}_bias"] = grads.sum(axis=(0, 2))[:, None]
        back = weights[f"{way}_in"].T @ grads
        of_vectors += back if way == "forth" else back[::-1]
    return found, of_vectors


def symbol_states(weights: Weights, table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """States (step, both directions, sequence) for ``codes`` (step, sequence) into rows of ``table``."""
    steps, count = codes.shape
    found = []
    for way, row in (("forth", codes), ("back", codes[::-1])):
        added = np.ascontiguousarray(weights[f"{way}_in"] @ table.T + weights[f"{way}_bias"])
        found.append(scan(lambda t, out: added.take(row[t], axis=1, out=out, mode="clip"),
                          weights[f"{way}_state"], steps, count).states)
    return np.concatenate([found[0], found[1][::-1]], axis=1)


def train(weights: Weights, batches: Iterator, loss: Callable[[Weights, object], Weights],
          rate: float = 0.01) -> Weights:
    """Adam steps over ``batches``; ``loss`` returns gradients by name."""
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step, batch in enumerate(batches, 1):
        found = loss(weights, batch)
        norm = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
        for name, grad in found.items():
            grad = grad * min(1.0, 5.0 / (norm + 1e-9))
            mean[name] += 0.1 * (grad - mean[name])
            square[name] += 0.01 * (grad * grad - square[name])
            pace = rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            weights[name] -= (pace * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return weights

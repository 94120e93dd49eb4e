"""A small dense network in NumPy: forward pass, gradients and Adam steps.

These are the per-task kernels of the regressor jobs.  Spark decides which rows reach a
task; this module only turns one batch of standardised features into predictions or one
shard of training rows into updated parameters.

Parameters are a list of layers; each layer is a dict with ``act`` (activation name),
``w`` (n_out x n_in), ``b`` (n_out) and ``alpha`` (n_out, the PReLU slopes, zero for other
activations).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# The regressor: seven inputs, five hidden layers of 100 units, one linear output.
HIDDEN_WIDTH = 100
HIDDEN_ACTIVATIONS = ["relu", "relu", "relu", "prelu", "swish"]
OUTPUT_ACTIVATION = "linear"

# Adam defaults.
LEARNING_RATE = 0.001
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-7

# Decoupled weight decay, as a multiple of the learning rate.  Chosen by cross-validation on
# training and validation rows of panels with 300 to 1,500 rows: weaker decay lets the
# networks of hardly predictable measures follow noise.
WEIGHT_DECAY = 10.0

# Weight decay shrinks the parameters of idle units until they, their gradients or moments are
# subnormal numbers, with which processors calculate many times more slowly.  So training
# magnifies gradients by a power of two, which cancels out in the steps, and every so many
# steps sets to zero what is too small to change a prediction.
MAGNIFIED = 2.0**30
TRACE = 1e-15
STEPS_BETWEEN_CLEANING = 100


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def activate(act: str, z: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    if act == "relu":
        return np.maximum(z, 0.0)
    if act == "prelu":
        return np.where(z > 0, z, alpha * z)
    if act == "swish":
        return z * _sigmoid(z)
    if act == "linear":
        return z
    raise ValueError(f"unknown activation {act!r}")


def forward(layers: list[dict], x: np.ndarray, block_rows: int = 500) -> np.ndarray:
    """Network output for the rows of ``x`` (n x n_in), as a vector of length n.

    Rows pass through in blocks whose values stay in the processor's cache.
    """
    found = []
    for start in range(0, max(len(x), 1), block_rows):
        a = x[start : start + block_rows]
        for layer in layers:
            z = a @ layer["w"].T
            z += layer["b"]
            a = activate(layer["act"], z, layer["alpha"])
        found.append(a[:, 0])
    return np.concatenate(found)


def glorot_layers(sizes: list[int], acts: list[str], seed: int) -> list[dict]:
    """Glorot-uniform weights, zero biases and zero PReLU slopes."""
    rng = np.random.default_rng(seed)
    layers = []
    for n_in, n_out, act in zip(sizes[:-1], sizes[1:], acts):
        limit = np.sqrt(6.0 / (n_in + n_out))
        layers.append(
            {
                "act": act,
                "w": rng.uniform(-limit, limit, size=(n_out, n_in)),
                "b": np.zeros(n_out),
                "alpha": np.zeros(n_out),
            }
        )
    return layers


def regressor_layers(n_features: int, seed: int) -> list[dict]:
    sizes = [n_features] + [HIDDEN_WIDTH] * len(HIDDEN_ACTIVATIONS) + [1]
    return glorot_layers(sizes, HIDDEN_ACTIVATIONS + [OUTPUT_ACTIVATION], seed)


def _gradients(
    layers: list[dict], x: np.ndarray, y: np.ndarray, grads: list[dict] | None = None, factor: float = 1.0
) -> list[dict]:
    """Gradients of the mean squared error, times ``factor``, with respect to every parameter.

    They are written into ``grads`` if given, whose ``alpha`` must be zero where the layer has
    no slopes to learn.
    """
    if grads is None:
        grads = _views(np.zeros(len(flatten(layers))), layers)
    # Per layer: its input, and the derivative of its activation (None where that is 1).
    inputs, rates, dips = [], [], []
    a = x
    for layer in layers:
        inputs.append(a)
        z = a @ layer["w"].T
        z += layer["b"]
        act, dip = layer["act"], None
        if act == "relu":
            a = np.maximum(z, 0.0, out=z)
            rate = a > 0
        elif act == "prelu":
            rate, dip = np.where(z > 0, 1.0, layer["alpha"]), np.minimum(z, 0.0)
            a = z * rate
        elif act == "swish":
            s = _sigmoid(z)
            a = z * s
            rate = s + a * (1.0 - s)
        else:
            a, rate = z, None
        rates.append(rate)
        dips.append(dip)
    grad = (a - y[:, None]) * (2.0 * factor / x.shape[0])
    for i in range(len(layers) - 1, -1, -1):
        out = grads[i]
        if dips[i] is not None:
            (grad * dips[i]).sum(axis=0, out=out["alpha"])
        if rates[i] is not None:
            grad *= rates[i]
        np.matmul(grad.T, inputs[i], out=out["w"])
        grad.sum(axis=0, out=out["b"])
        if i:
            w = layers[i]["w"]
            grad = grad * w if len(w) == 1 else grad @ w
    return grads


def mse(layers: list[dict], x: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean((forward(layers, x) - y) ** 2))


def _views(flat: np.ndarray, template: list[dict]) -> list[dict]:
    """Layers whose arrays are views into one flat parameter vector."""
    out, at = [], 0
    for layer in template:
        n_out, n_in = layer["w"].shape
        w = flat[at : at + n_out * n_in].reshape(n_out, n_in)
        at += n_out * n_in
        b = flat[at : at + n_out]
        at += n_out
        alpha = flat[at : at + n_out]
        at += n_out
        out.append({"act": layer["act"], "w": w, "b": b, "alpha": alpha})
    return out


def fresh_state(layers: list[dict]) -> np.ndarray:
    """The optimiser's state before training: parameters, both moments and the step count."""
    params = flatten(layers).astype(float)
    return np.concatenate([params, np.zeros(2 * len(params) + 1)])


def state_layers(state: np.ndarray, template: list[dict]) -> list[dict]:
    """The network inside an optimiser state."""
    return unflatten(state, template)


def _adam_step(params, m, v, grad, spare, rate: float, epsilon: float, keep: float) -> None:
    """Update the parameters and their moments in place; ``spare`` is scratch."""
    m *= BETA1
    m += grad
    v *= BETA2
    v += np.multiply(grad, grad, out=spare)
    np.sqrt(v, out=spare)
    spare += epsilon
    np.divide(m, spare, out=spare)
    spare *= rate
    params *= keep
    params -= spare


def adam_epochs(
    state: np.ndarray,
    template: list[dict],
    x: np.ndarray,
    y: np.ndarray,
    epochs: range,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = LEARNING_RATE,
    weight_decay: float = WEIGHT_DECAY,
) -> Iterator[np.ndarray]:
    """Mini-batch Adam on the mean squared error; yields the state after each epoch.

    The order of an epoch's rows depends on ``seed`` and the epoch's number only, so
    training may stop after any epoch and go on from the state it left.  All parameters
    live in one flat vector, and steps write into arrays that are made once per epoch.  Steps
    calculate in single precision; states are doubles, so they can be averaged exactly.
    Units that have become idle are left out of an epoch's steps.
    """
    steps = float(state[-1])
    magnified = np.repeat([1.0, MAGNIFIED, MAGNIFIED**2], len(state) // 3)
    values = (state[:-1] * magnified).astype(np.float32).reshape(3, -1)
    x, y = x.astype(np.float32), y.astype(np.float32)
    # The moments are kept as plain sums; their factors 1 - beta enter through these numbers.
    epsilon = MAGNIFIED * EPSILON / math.sqrt(1.0 - BETA2)
    keep = 1.0 - learning_rate * weight_decay
    for epoch in epochs:
        order = np.random.default_rng([seed, epoch]).permutation(len(y))
        rows, labels = x[order], y[order]
        values[np.abs(values) < TRACE] = 0.0
        used, smaller = _used_part(values, template)
        part = np.compress(used, values, axis=1)
        params, m, v = part
        net = _views(params, smaller)
        grad, spare = np.zeros_like(params), np.empty_like(params)
        grads = _views(grad, smaller)
        before = steps
        for start in range(0, len(y), batch_size):
            if start and start % (STEPS_BETWEEN_CLEANING * batch_size) == 0:
                part[np.abs(part) < TRACE] = 0.0
            batch = slice(start, start + batch_size)
            _gradients(net, rows[batch], labels[batch], grads, MAGNIFIED)
            steps += 1
            unbias = math.sqrt(1.0 - BETA2**steps) / (1.0 - BETA1**steps)
            rate = learning_rate * unbias * (1.0 - BETA1) / math.sqrt(1.0 - BETA2)
            _adam_step(params, m, v, grad, spare, rate, epsilon, keep)
        values[2] *= BETA2 ** (steps - before)
        values[:, used] = part
        yield np.append(values.ravel() / magnified, steps)


def _used_part(values: np.ndarray, template: list[dict]) -> tuple[np.ndarray, list[dict]]:
    """Which parameters belong to units in use, and layers of these units' sizes.

    A hidden unit is idle once its parameters, the weights of its output and their first
    moments are all zero.  Its output and all its gradients are then zero for good, whatever
    the rows, so steps give the same results without it.
    """
    busy = _views((values[:2] != 0).any(axis=0), template)
    kept, smaller = [], []
    before = np.ones(template[0]["w"].shape[1], dtype=bool)
    for i, layer in enumerate(busy):
        units = layer["w"].any(axis=1) | layer["b"] | layer["alpha"]
        units |= busy[i + 1]["w"].any(axis=0) if i + 1 < len(busy) else True
        kept += [np.outer(units, before).ravel(), units, units]
        smaller.append({"act": layer["act"], "w": np.empty((units.sum(), before.sum()))})
        before = units
    return np.concatenate(kept), smaller


def flatten(layers: list[dict]) -> np.ndarray:
    return np.concatenate([np.concatenate([l["w"].ravel(), l["b"], l["alpha"]]) for l in layers])


def unflatten(flat: np.ndarray, template: list[dict]) -> list[dict]:
    out, at = [], 0
    for layer in template:
        n_out, n_in = layer["w"].shape
        w = flat[at : at + n_out * n_in].reshape(n_out, n_in)
        at += n_out * n_in
        b = flat[at : at + n_out]
        at += n_out
        alpha = flat[at : at + n_out]
        at += n_out
        out.append({"act": layer["act"], "w": w, "b": b, "alpha": alpha})
    return out


def fold_label_scale(layers: list[dict], mean: float, scale: float) -> list[dict]:
    """Fold a label standardisation into the linear output layer."""
    last = dict(layers[-1])
    last["w"] = last["w"] * scale
    last["b"] = last["b"] * scale + mean
    return layers[:-1] + [last]

"""A small stacked LSTM regressor in numpy: forward, backward and Adam.

Architecture: LSTM(u1, full sequence) -> dropout -> LSTM(u2, last step) ->
dropout -> Dense(d, ReLU) -> Dense(1).  The loss is mean squared error;
dropout is applied only while training.  Weights are a flat
vector plus a shape table, so Spark tasks can return them and the driver can
average them.
"""

from __future__ import annotations

import numpy as np


def shapes(n_in: int, u1: int, u2: int, d: int) -> list[tuple[str, tuple[int, ...]]]:
    return [
        ("W1", (n_in, 4 * u1)), ("R1", (u1, 4 * u1)), ("b1", (4 * u1,)),
        ("W2", (u1, 4 * u2)), ("R2", (u2, 4 * u2)), ("b2", (4 * u2,)),
        ("Wd", (u2, d)), ("bd", (d,)), ("Wo", (d, 1)), ("bo", (1,)),
    ]


def init(n_in: int, u1: int, u2: int, d: int, seed: int = 42) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for name, shp in shapes(n_in, u1, u2, d):
        if name.startswith("b"):
            v = np.zeros(shp)
            if name in ("b1", "b2"):
                u = shp[0] // 4
                v[u:2 * u] = 1.0  # forget-gate bias
        else:
            v = rng.normal(0, np.sqrt(1.0 / shp[0]), shp)
        parts.append(v.ravel())
    return np.concatenate(parts)


def unpack(theta: np.ndarray, n_in: int, u1: int, u2: int, d: int) -> dict[str, np.ndarray]:
    out, k = {}, 0
    for name, shp in shapes(n_in, u1, u2, d):
        n = int(np.prod(shp))
        out[name] = theta[k:k + n].reshape(shp)
        k += n
    return out


def _sigmoid(z):
    """Replace ``z`` by its sigmoid."""
    np.clip(z, -30, 30, out=z)
    np.exp(np.negative(z, out=z), out=z)
    z += 1
    np.divide(1, z, out=z)


def _lstm_forward(X, W, R, b):
    """Outputs of all steps, and what the backward pass needs of each step.

    Steps come first in the kept arrays, so that one step's rows lie together.
    """
    N, T, _ = X.shape
    U = R.shape[0]
    gates = np.empty((T, N, 4 * U), X.dtype)
    np.add((X @ W).swapaxes(0, 1), b, out=gates)
    H = np.zeros((T + 1, N, U), X.dtype)  # H[t] is the state before step t
    C = np.zeros((T + 1, N, U), X.dtype)
    bent = np.empty((T, N, U), X.dtype)  # tanh of the cells after step t
    for t in range(T):
        z = gates[t]
        z += H[t] @ R
        i, f, g, o = z[:, :U], z[:, U:2 * U], z[:, 2 * U:3 * U], z[:, 3 * U:]
        g *= 2  # tanh(x) = 2 sigmoid(2x) - 1
        _sigmoid(z)
        g *= 2
        g -= 1
        np.multiply(f, C[t], out=C[t + 1])
        C[t + 1] += i * g
        np.tanh(C[t + 1], out=bent[t])
        np.multiply(o, bent[t], out=H[t + 1])
    return H[1:].swapaxes(0, 1), (X, H, C, gates, bent)


def _lstm_backward(dH, cache, R):
    """Gradients of the gates' inputs, and of both weight tables and the bias."""
    X, H, C, gates, bent = cache
    N, T, U = dH.shape
    dZ = np.empty((N, T, 4 * U), X.dtype)
    dz, slope = np.empty((2, N, 4 * U), X.dtype)
    dh = np.zeros((N, U), X.dtype)
    dc = np.zeros((N, U), X.dtype)
    for t in reversed(range(T)):
        z, tc = gates[t], bent[t]
        i, f, g, o = z[:, :U], z[:, U:2 * U], z[:, 2 * U:3 * U], z[:, 3 * U:]
        dh += dH[:, t]
        dc += dh * o * (1 - tc * tc)
        np.subtract(1, z, out=slope)
        slope *= z
        slope[:, 2 * U:3 * U] = 1 - g * g
        np.multiply(dc, g, out=dz[:, :U])
        np.multiply(dc, C[t], out=dz[:, U:2 * U])
        np.multiply(dc, i, out=dz[:, 2 * U:3 * U])
        np.multiply(dh, tc, out=dz[:, 3 * U:])
        dz *= slope
        dZ[:, t] = dz
        dc *= f
        np.matmul(dz, R.T, out=dh)
    flat = dZ.reshape(N * T, 4 * U)
    before = H[:-1].swapaxes(0, 1).reshape(N * T, U)
    return dZ, X.reshape(N * T, -1).T @ flat, before.T @ flat, flat.sum(axis=0)


def _mask(shape, rate, dtype, rng):
    """Inverted dropout: 0 at ``rate`` of the places, else what keeps the mean."""
    return (rng.random(shape, np.float32) >= rate) * dtype.type(1.0 / (1.0 - rate))


def loss_and_grad(theta, X, y, dims, dropout: float | tuple[float, float] = 0.0, rng=None):
    """MSE and its gradient; with ``dropout`` the outputs of both recurrent
    layers are masked (inverted dropout) for this pass, at one rate each."""
    first, second = dropout if isinstance(dropout, tuple) else (dropout, dropout)
    p = unpack(theta, *dims)
    H1, c1 = _lstm_forward(X, p["W1"], p["R1"], p["b1"])
    m1 = m2 = None
    if first > 0:
        m1 = _mask(H1.shape, first, X.dtype, rng)
        H1 = H1 * m1
    H2, c2 = _lstm_forward(H1, p["W2"], p["R2"], p["b2"])
    last = H2[:, -1, :]
    if second > 0:
        m2 = _mask(last.shape, second, X.dtype, rng)
        last = last * m2
    a = last @ p["Wd"] + p["bd"]
    r = np.maximum(a, 0)
    out = (r @ p["Wo"] + p["bo"]).ravel()
    err = out - y
    loss = float(np.mean(err ** 2))
    N = len(y)
    dout = (2.0 / N) * err[:, None]
    g = {"Wo": r.T @ dout, "bo": dout.sum(axis=0)}
    dr = dout @ p["Wo"].T
    da = dr * (a > 0)
    g["Wd"], g["bd"] = last.T @ da, da.sum(axis=0)
    dH2 = np.zeros(H2.shape, X.dtype)
    dH2[:, -1, :] = da @ p["Wd"].T
    if m2 is not None:
        dH2[:, -1, :] *= m2
    dZ2, g["W2"], g["R2"], g["b2"] = _lstm_backward(dH2, c2, p["R2"])
    dH1 = dZ2 @ p["W2"].T
    if m1 is not None:
        dH1 = dH1 * m1
    _, g["W1"], g["R1"], g["b1"] = _lstm_backward(dH1, c1, p["R1"])
    flat = np.concatenate([g[name].ravel() for name, _ in shapes(*dims)])
    return loss, flat


def predict(theta, X, dims):
    p = unpack(theta, *dims)
    H1, _ = _lstm_forward(X, p["W1"], p["R1"], p["b1"])
    H2, _ = _lstm_forward(H1, p["W2"], p["R2"], p["b2"])
    r = np.maximum(H2[:, -1, :] @ p["Wd"] + p["bd"], 0)
    return (r @ p["Wo"] + p["bo"]).ravel()


def adam_start(theta: np.ndarray) -> np.ndarray:
    """Weights with both of Adam's running means, as three rows."""
    return np.stack([theta, np.zeros_like(theta), np.zeros_like(theta)])


def adam_epoch(state: np.ndarray, steps: int, X, y, dims, lr, batch=64, seed=0, dropout=0.0):
    """One pass of mini-batch Adam over the rows; returns state and step count."""
    rng = np.random.default_rng(seed)
    theta, m, v = state.copy()
    order = rng.permutation(len(y))
    for s in range(0, len(y), batch):
        rows = order[s:s + batch]
        _, g = loss_and_grad(theta, X[rows], y[rows], dims, dropout, rng)
        steps += 1
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        theta -= lr * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-7)
    return np.stack([theta, m, v]), steps


def local_epoch(theta, X, y, dims, lr, batch=32, seed=0, dropout=0.0):
    """One pass of mini-batch Adam over local rows, from ``theta``."""
    return adam_epoch(adam_start(theta), 0, X, y, dims, lr, batch, seed, dropout)[0][0]

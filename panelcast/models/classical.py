"""Classical per-series forecasters, small enough to run inside one task.

* Seasonal ARIMA (1,1,1)(1,1,1) with period 12, fitted by conditional least
  squares (Box and Jenkins): residuals are computed recursively with
  pre-sample errors at zero and the sum of squares is minimised with a
  Nelder-Mead search; no stationarity or invertibility constraint is imposed.
  Months without a value stay gaps: they add no residual, and later months see
  the model's own prediction in their place.
* A piecewise-linear trend with multiplicative yearly seasonality (in the
  spirit of Taylor and Letham, 2018): the trend is a ridge regression on
  changepoint hinge functions, the seasonality a ridge regression of
  y / trend - 1 on Fourier terms, alternated a few times.
"""

from __future__ import annotations

import numpy as np


def nelder_mead(f, x0: np.ndarray, step: float = 0.1, iters: int = 400, tol: float = 1e-10):
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    n = len(x0)
    pts = [np.asarray(x0, float)]
    for i in range(n):
        p = np.array(x0, float)
        p[i] += step
        pts.append(p)
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (1 + abs(vals[0])):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, len(pts)):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
    best = int(np.argmin(vals))
    return pts[best], vals[best]


def _sarima_run(y: np.ndarray, params: np.ndarray, s: int = 12) -> tuple[float, np.ndarray]:
    """Sum of squared one-step errors, and ``y`` with predictions for its gaps (NaN)."""
    phi, Phi, theta, Theta = params
    h = y.tolist()
    w = [0.0] * len(h)  # differenced values, then errors; both 0 before the first forecast
    e = [0.0] * len(h)
    total = 0.0
    for t in range(s + 1, len(h)):
        base = h[t - 1] + h[t - s] - h[t - s - 1]
        expected = phi * w[t - 1] + Phi * w[t - s] - phi * Phi * w[t - s - 1] \
            + theta * e[t - 1] + Theta * e[t - s] + theta * Theta * e[t - s - 1]
        if h[t] != h[t]:
            h[t], w[t] = base + expected, expected
        else:
            w[t] = h[t] - base
            e[t] = w[t] - expected
            total += e[t] * e[t]
    return total, np.array(h)


def sarima_forecast(y: np.ndarray, steps: int, s: int = 12) -> np.ndarray:
    """Mean forecast of SARIMA(1,1,1)(1,1,1)_s fitted by conditional least squares.

    ``y`` has one value per month, NaN where none is known; the first and the
    last are known.  Gaps in the first ``s + 1`` months are interpolated.
    """
    y = np.asarray(y, float)
    known = np.isfinite(y)
    if known[s + 1:].sum() < 3:
        return np.full(steps, y[-1])
    scale = float(np.std(y[known])) or 1.0
    start = np.interp(np.arange(s + 1), np.flatnonzero(known), y[known])
    z = np.r_[start, y[s + 1:]] / scale

    def sse(p):
        total, _ = _sarima_run(z, p, s)
        return total if np.isfinite(total) else 1e300

    params, _ = nelder_mead(sse, np.zeros(4))
    _, whole = _sarima_run(np.r_[z, np.full(steps, np.nan)], params, s)
    out = whole[-steps:] * scale
    return np.where(np.isfinite(out), out, y[-1])


def _fourier(t_years: np.ndarray, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        cols.append(np.sin(2 * np.pi * k * t_years))
        cols.append(np.cos(2 * np.pi * k * t_years))
    return np.column_stack(cols) if cols else np.zeros((len(t_years), 0))


def _ridge(X: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    A = X.T @ X + np.diag(penalty)
    return np.linalg.solve(A, X.T @ y)


def trend_seasonal_forecast(t_months: np.ndarray, y: np.ndarray, future_months: np.ndarray,
                            n_changepoints: int = 10, order: int = 5,
                            changepoint_range: float = 0.8, trend_penalty: float = 10.0,
                            season_penalty: float = 1.0, rounds: int = 5) -> np.ndarray:
    """Piecewise-linear trend times (1 + yearly Fourier seasonality)."""
    t = np.asarray(t_months, float)
    y = np.asarray(y, float)
    scale = float(np.max(np.abs(y))) or 1.0
    yz = y / scale
    t0, span = t.min(), max(t.max() - t.min(), 1.0)
    tt = (t - t0) / span
    n_cp = min(n_changepoints, max(len(t) - 2, 0))
    cps = np.linspace(0, changepoint_range, n_cp + 2)[1:-1] if n_cp else np.zeros(0)

    def trend_basis(x):
        return np.column_stack([np.ones_like(x), x] + [np.maximum(x - c, 0.0) for c in cps])

    Tb = trend_basis(tt)
    S = _fourier(t / 12.0, order)
    tpen = np.r_[1e-6, 1e-6, np.full(len(cps), trend_penalty)]
    spen = np.full(S.shape[1], season_penalty)
    season = np.zeros(len(t))
    beta = _ridge(Tb, yz, tpen)
    for _ in range(rounds):
        beta = _ridge(Tb * (1 + season)[:, None], yz, tpen)
        g = Tb @ beta
        g = np.where(np.abs(g) < 1e-9, 1e-9, g)
        gamma = _ridge(S * g[:, None], yz - g, spen) if S.shape[1] else np.zeros(0)
        season = S @ gamma if S.shape[1] else np.zeros(len(t))
    tf = (np.asarray(future_months, float) - t0) / span
    gf = trend_basis(tf) @ beta
    sf = _fourier(np.asarray(future_months, float) / 12.0, order) @ gamma if S.shape[1] else 0.0
    out = gf * (1 + sf) * scale
    return np.where(np.isfinite(out), out, y[-1])

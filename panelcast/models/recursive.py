"""Recursive multi-step forecasting inside one series' task.

Each step builds the next month's feature row from the series' history
(observations followed by the earlier predictions of the same path), scores
it, and appends the prediction.  Two feature builders are provided: row lags
(the kind used to train the per-series and interval models) and calendar
lags (exactly k months earlier, else the oldest value).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np


def add_months(d: dt.date, k: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + k
    return dt.date(m // 12, m % 12 + 1, 1)


def month_number(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def row_lag_features(values: list[float], month: dt.date, counts: Sequence[float],
                     with_year: bool = True, means: Sequence[int] = (3,),
                     stds: Sequence[int] = (3,)) -> list[float]:
    """[ano], mes, trimestre, lag 1/3/12 (rows), rolling means/stds, counts."""
    h = values
    row = [float(month.year)] if with_year else []
    row += [float(month.month), float((month.month - 1) // 3 + 1)]
    row += [h[-1], h[-3], h[-12]]
    for n in means:
        row.append(float(np.mean(h[-n:])))
    for n in stds:
        row.append(float(np.std(h[-n:], ddof=1)))
    row += [float(c) for c in counts]
    return row


def calendar_lag_features(months: list[int], values: list[float], month: dt.date,
                          counts: Sequence[float], one_hot: Sequence[float] = ()) -> list[float]:
    """mes, trimestre, month lags 1/3/12 (earliest value when absent), mean
    and sample std of up to the last 3 values, counts, one-hot; nulls as 0."""
    by_month = dict(zip(months, values))
    earliest = values[0] if values else 0.0
    m = month_number(month)
    lags = [by_month.get(m - k, earliest) for k in (1, 3, 12)]
    last = values[-3:]
    mean3 = float(np.mean(last)) if last else 0.0
    std3 = float(np.std(last, ddof=1)) if len(last) > 1 else 0.0
    row = [float(month.month), float((month.month - 1) // 3 + 1), *lags, mean3, std3]
    row += [float(c) for c in counts]
    row += [float(v) for v in one_hot]
    return [0.0 if (v is None or not np.isfinite(v)) else v for v in row]


def recurse(months: list[int], values: list[float], last: dt.date, horizon: int,
            build: Callable[[list[int], list[float], dt.date], list[float]],
            predict: Callable[[np.ndarray], float]) -> list[tuple[int, dt.date, float]]:
    """Run ``horizon`` steps; returns (step, month, prediction) tuples."""
    months, values = list(months), list(values)
    out = []
    for h in range(1, horizon + 1):
        month = add_months(last, h)
        x = np.asarray(build(months, values, month), dtype=float)[None, :]
        p = float(predict(x))
        out.append((h, month, p))
        months.append(month_number(month))
        values.append(p)
    return out

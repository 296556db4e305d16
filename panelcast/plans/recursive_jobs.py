"""Recursive multi-step forecasts of every series with any step model.

The step model maps the calendar-lag feature row [mes, trimestre, mlag_1,
mlag_3, mlag_12, mean_3, std_3] to a prediction; each series runs in its own
``applyInPandas`` group and feeds every prediction back into its history.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.config import DEFAULT_HORIZON
from panelcast.models.recursive import calendar_lag_features, month_number, recurse
from panelcast.session import spread_by

KEYS = ["uf", "especie_normalizada"]
STEP_FEATURES = ("mes", "trimestre", "mlag_1", "mlag_3", "mlag_12", "mean_3", "std_3")
DDL = "uf string, especie_normalizada string, step int, data date, prediction double"


def recursive_forecast(master: DataFrame, step_model: Callable[[np.ndarray], float],
                       horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``horizon`` steps per series; step h lands at the month h after the last."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("data")
        months = [month_number(pd.Timestamp(d).date()) for d in pdf["data"]]
        values = pdf["quantidade_cabecas"].astype(float).tolist()
        last = pd.Timestamp(pdf["data"].iloc[-1]).date()
        steps = recurse(months, values, last, horizon,
                        lambda ms, vs, mo: calendar_lag_features(ms, vs, mo, ()),
                        lambda x: step_model(x[0]))
        uf, cl = pdf["uf"].iloc[0], pdf["especie_normalizada"].iloc[0]
        return pd.DataFrame([{"uf": uf, "especie_normalizada": cl, "step": h, "data": mo,
                              "prediction": p} for h, mo, p in steps])

    base = master.select(*KEYS, "data", "quantidade_cabecas")
    return spread_by(base, *KEYS).groupBy(*KEYS).applyInPandas(run, DDL)


def linear_step_model(weights: dict[str, float]) -> Callable[[np.ndarray], float]:
    """A step model that is a fixed linear combination of named features."""
    idx = {n: i for i, n in enumerate(STEP_FEATURES)}
    pairs = [(idx[n], float(w)) for n, w in weights.items()]

    def predict(x: np.ndarray) -> float:
        return float(sum(w * x[i] for i, w in pairs))

    return predict

"""Holdout forecasts of classical models per series, and their comparison.

Each series is one ``applyInPandas`` group: its last 12 rows are held out,
the model is fitted on the rest, and the 12 months after the last training
month are forecast.  A comparison forecasts on to the last held-out month, which
is later in a series with gaps, so that every held-out row is scored.  Scoring
and ranking run back in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models import classical
from panelcast.models.recursive import add_months, month_number
from panelcast.operators import metrics as mt
from panelcast.operators.features import month_index
from panelcast.plans.master import stored_master
from panelcast.session import spread_by

KEYS = ["uf", "especie_normalizada"]
HOLDOUT = 12
DDL = ("uf string, especie_normalizada string, model string, step int, data date, "
       "actual double, prediction double")


def holdout_forecasts(master: DataFrame, models: tuple[str, ...], min_rows: dict[str, int],
                      holdout: int = HOLDOUT, to_last_row: bool = False) -> DataFrame:
    """Per series and model: the ``holdout`` months after the training part, or
    with ``to_last_row`` all months up to the series' last row."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("data")
        uf, cl = pdf["uf"].iloc[0], pdf["especie_normalizada"].iloc[0]
        dates = [pd.Timestamp(d).date() for d in pdf["data"]]
        y = pdf["quantidade_cabecas"].astype(float).to_numpy()
        actual = dict(zip([month_number(d) for d in dates], y))
        train_y, last = y[:-holdout], dates[-holdout - 1] if len(dates) > holdout else None
        train_t = [month_number(d) for d in dates[:-holdout]]
        rows = []
        if last is None:
            return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in DDL.split(", ")])
        steps = max(holdout, month_number(dates[-1]) - train_t[-1]) if to_last_row else holdout
        monthly = np.full(train_t[-1] - train_t[0] + 1, np.nan)
        monthly[np.array(train_t) - train_t[0]] = train_y
        for name in models:
            if len(pdf) < min_rows[name]:
                continue
            future = [add_months(last, h) for h in range(1, steps + 1)]
            fm = [month_number(d) for d in future]
            if name == "sarima":
                pred = classical.sarima_forecast(monthly, steps)
            else:
                pred = classical.trend_seasonal_forecast(train_t, train_y, fm)
            for h, (d, m, p) in enumerate(zip(future, fm, pred), start=1):
                rows.append({"uf": uf, "especie_normalizada": cl, "model": name, "step": h,
                             "data": d, "actual": actual.get(m), "prediction": float(p)})
        return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in DDL.split(", ")])

    base = master.select(*KEYS, "data", "quantidade_cabecas")
    return spread_by(base, *KEYS).groupBy(*KEYS).applyInPandas(run, DDL)


def sarima_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal ARIMA holdout forecast per series with at least 37 rows."""
    out = holdout_forecasts(stored_master(spark, source_dir), ("sarima",), {"sarima": 37})
    return out.drop("model")


def trend_seasonal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend-times-seasonality holdout forecast per series with at least 25 rows."""
    out = holdout_forecasts(stored_master(spark, source_dir), ("trend_seasonal",),
                            {"trend_seasonal": 25})
    return out.drop("model")


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three models scored on the same 12-row holdout and ranked by RMSE.

    The seasonal-naive model leaves out months without a value a year earlier.
    """
    master = stored_master(spark, source_dir)
    w_desc = Window.partitionBy(*KEYS).orderBy(F.col("data").desc())
    w_all = Window.partitionBy(*KEYS)
    ranked = master.select(*KEYS, "data", "quantidade_cabecas",
                           F.row_number().over(w_desc).alias("_rn"),
                           F.count(F.lit(1)).over(w_all).alias("_n"))
    eligible = ranked.where(F.col("_n") >= 37)
    held = eligible.where(F.col("_rn") <= HOLDOUT)
    w_m = Window.partitionBy(*KEYS).orderBy("_m").rangeBetween(-12, -12)
    naive = eligible.withColumn("_m", month_index("data")) \
        .withColumn("prediction", F.first("quantidade_cabecas").over(w_m)) \
        .where((F.col("_rn") <= HOLDOUT) & F.col("prediction").isNotNull()) \
        .select(*KEYS, F.lit("seasonal_naive").alias("model"), "data",
                F.col("quantidade_cabecas").alias("actual"), "prediction")
    fc = holdout_forecasts(eligible.select(*KEYS, "data", "quantidade_cabecas"),
                           ("sarima", "trend_seasonal"), {"sarima": 37, "trend_seasonal": 37}, to_last_row=True)
    fitted = fc.join(held.select(*KEYS, "data"), KEYS + ["data"], "left_semi") \
        .where(F.col("actual").isNotNull()).select(*KEYS, "model", "data", "actual", "prediction")
    pairs = naive.unionByName(fitted)
    scores = pairs.groupBy(*KEYS, "model").agg(*mt.mae_rmse_columns("actual", "prediction"),
                                               mt.mape_column("actual", "prediction"))
    w = Window.partitionBy(*KEYS).orderBy("rmse", "model")
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))

"""Display tables: the forecast timeline and per-series summary indicators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import SERIES_KEYS, TARGET_COL, TIME_COL, VALIDATION_START
from panelcast.operators.features import month_index

KEYS = list(SERIES_KEYS)


def forecast_timeline(master: DataFrame, forecast: DataFrame,
                      cutoff: dt.date = VALIDATION_START, keys: Sequence[str] = KEYS,
                      target: str = TARGET_COL, time_col: str = TIME_COL) -> DataFrame:
    """Training actuals, test actuals and the forecast band on one time axis."""
    actual = master.select(
        *keys, time_col,
        F.when(F.col(time_col) < F.lit(cutoff), "train").otherwise("test").alias("segment"),
        F.col(target).cast("double").alias("value"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    fc = forecast.select(*keys, time_col, F.lit("forecast").alias("segment"),
                         F.col("q50").alias("value"), F.col("q05").alias("lower"),
                         F.col("q95").alias("upper"))
    return actual.unionByName(fc)


def peak_month(forecast: DataFrame, keys: Sequence[str] = KEYS,
               time_col: str = TIME_COL, value: str = "q50") -> DataFrame:
    """Month of the highest non-null forecast, earliest on ties."""
    best = forecast.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.max(F.struct(F.col(value), (-month_index(time_col)).alias("_neg"),
                       F.col(time_col))).alias("_b"))
    return best.select(*keys, F.col(f"_b.{time_col}").alias("peak_month"),
                       F.col(f"_b.{value}").alias("peak_value"))


def _pct(new: Column, base: Column) -> Column:
    return F.when(base != 0, F.lit(100.0) * (new - base) / base)


def _direction(pct: Column) -> Column:
    return F.when(pct > 0, "up").when(pct < 0, "down").when(pct == 0, "flat")


def dashboard_kpis(master: DataFrame, forecast: DataFrame, keys: Sequence[str] = KEYS,
                   target: str = TARGET_COL, time_col: str = TIME_COL) -> DataFrame:
    """Per series: final forecast and growth from the first actual, latest
    actual and its change from the previous one, and the peak forecast month.

    Percentages are rounded half-up to one decimal and are null when their
    base is 0; a direction is null when its percentage is, and otherwise that
    of the change before rounding.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    hist = master.select(*keys, time_col, F.col(target).alias("_y"),
                         F.lag(target).over(w).alias("_prev"))
    h = hist.groupBy(*keys).agg(
        F.min_by("_y", time_col).alias("_first"),
        F.max_by("_y", time_col).alias("latest_actual"),
        F.max_by("_prev", time_col).alias("_prev"),
    )
    fc = forecast.where(F.col("q50").isNotNull()).groupBy(*keys).agg(
        F.max_by("q50", time_col).alias("final_forecast"))
    peak = peak_month(forecast, keys, time_col)
    out = h.join(fc, list(keys), "left").join(peak.drop("peak_value"), list(keys), "left")
    growth = _pct(F.col("final_forecast"), F.col("_first"))
    recent = _pct(F.col("latest_actual"), F.col("_prev"))
    return out.select(
        *keys,
        "final_forecast",
        F.round(growth, 1).alias("growth_pct"),
        _direction(growth).alias("growth_direction"),
        "latest_actual",
        F.round(recent, 1).alias("recent_change_pct"),
        _direction(recent).alias("recent_direction"),
        "peak_month",
    )

"""Economic regressors: revision merge, monthly completion, lags, and the
monthly exogenous table aligned with an annual target.

Regressors are kept long (indicator, month, value) while they are filled and
lagged, so every window is partitioned by indicator; they are pivoted wide
only at the end, over a fixed list of indicator names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import (
    CLASS_COLUMNS,
    INDICATOR_END,
    INDICATOR_LAGS,
    INDICATOR_START,
    MONTHLY_INDICATORS,
)
from panelcast.operators.features import month_index


def latest_indicator_values(readings: DataFrame) -> DataFrame:
    """Current reading per (indicator, period): latest publication, then
    larger reading id.  Null values are kept as published."""
    best = readings.groupBy("indicator", "period").agg(
        F.max(F.struct("published_at", "reading_id", "frequency", "value")).alias("v"))
    return best.select(
        "indicator", "period",
        F.col("v.frequency").alias("frequency"),
        F.col("v.value").alias("value"),
        F.col("v.reading_id").alias("reading_id"),
    )


def month_axis(start: dt.date, end: dt.date) -> F.Column:
    """Array of month starts from ``start`` to ``end`` inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))


def fill_monthly(latest: DataFrame, start: dt.date = INDICATOR_START,
                 end: dt.date = INDICATOR_END) -> DataFrame:
    """Every month of each monthly indicator, forward- then backward-filled.

    ``filled`` is true when the month had no non-null observed value.
    """
    monthly = latest.where(F.col("frequency") == "M")
    names = monthly.select("indicator").distinct()
    axis = names.select("indicator", F.explode(month_axis(start, end)).alias("data"))
    obs = monthly.select("indicator", F.col("period").alias("data"), "value")
    joined = axis.join(obs, ["indicator", "data"], "left")
    return fill_long(joined)


def fill_long(df: DataFrame, key: str = "indicator", time_col: str = "data",
              value: str = "value") -> DataFrame:
    """Forward fill, then backward fill, per ``key`` over ``time_col``."""
    w = Window.partitionBy(key).orderBy(time_col)
    fwd = F.last(value, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bwd = F.first(value, ignorenulls=True).over(
        w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return df.select(key, time_col, F.coalesce(fwd, bwd).alias(value),
                     F.col(value).isNull().alias("filled"))


def exact_month_lags(df: DataFrame, lags: Sequence[int] = INDICATOR_LAGS,
                     key: str = "indicator", time_col: str = "data",
                     value: str = "value") -> DataFrame:
    """``lag_{k}m``: the value exactly ``k`` months earlier, else null."""
    m = df.withColumn("_m", month_index(time_col))
    w = Window.partitionBy(key).orderBy("_m")
    cols = {f"lag_{k}m": F.first(value).over(w.rangeBetween(-k, -k)) for k in lags}
    return m.withColumns(cols).drop("_m")


def wide_indicators(long: DataFrame, names: Sequence[str] = MONTHLY_INDICATORS,
                    value_cols: Sequence[str] = ("value",), time_col: str = "data") -> DataFrame:
    """Pivot long regressors to one column per indicator (and per value column)."""
    aggs = []
    for v in value_cols:
        for n in names:
            alias = n if v == "value" else f"{n}_{v}"
            aggs.append(F.first(F.when(F.col("indicator") == n, F.col(v)), ignorenulls=True)
                        .alias(alias))
    return long.groupBy(time_col).agg(*aggs)


def upsample_years(wide: DataFrame, value_cols: Sequence[str],
                   fill_missing_years: bool, last_month: int = 12) -> DataFrame:
    """Annual rows to monthly rows repeating each year's values.

    With ``fill_missing_years`` a year absent from the table repeats the
    latest earlier year (a backward as-of join); otherwise each present year
    expands to its own 12 months only.  The window runs over the years table,
    which holds one row per year.
    """
    nxt = F.lead("ano").over(Window.orderBy("ano"))
    if fill_missing_years:
        # every year runs to the month before the next present year; the
        # last one runs to ``last_month``
        end = F.when(nxt.isNotNull(), F.add_months(F.make_date(nxt, F.lit(1), F.lit(1)), -1)) \
            .otherwise(F.make_date("ano", F.lit(last_month), F.lit(1)))
    else:
        end = F.make_date("ano", F.lit(12), F.lit(1))
    spans = wide.select("ano", *value_cols, end.alias("_end"))
    return spans.select(
        F.explode(F.sequence(F.make_date("ano", F.lit(1), F.lit(1)), F.col("_end"),
                             F.expr("INTERVAL 1 MONTH"))).alias("data"),
        *value_cols,
    )


def exogenous_table(pivot: DataFrame, latest: DataFrame,
                    names: Sequence[str] = MONTHLY_INDICATORS,
                    lags: Sequence[int] = INDICATOR_LAGS, join_first: bool = False) -> DataFrame:
    """Monthly annual-target columns with regressors and their lags.

    By default the annual target is expanded to months first, so every month
    of a year gets its own regressor values.  Regressors are joined on the
    month, filled forward and backward over the table's months, lagged by
    calendar months, and months with any null column are dropped.

    With ``join_first`` the regressors are joined to the annual rows (their
    1 January values) and the result is carried forward month by month up
    to the last January, so each regressor repeats its January value.
    """
    target_cols = [c for _, c in CLASS_COLUMNS]
    if join_first:
        return _exogenous_join_first(pivot, latest, names, lags, target_cols)
    monthly_target = upsample_years(pivot, target_cols, fill_missing_years=False)
    months = monthly_target.select("data").distinct()
    wanted = F.array(*[F.lit(n) for n in names])
    axis = months.select("data", F.explode(wanted).alias("indicator"))
    obs = latest.where(F.col("indicator").isin(*names)).select(
        "indicator", F.col("period").alias("data"), "value")
    long = fill_long(axis.join(obs, ["indicator", "data"], "left"))
    lagged = exact_month_lags(long, lags)
    lag_names = [f"lag_{k}m" for k in lags]
    aggs = []
    for n in names:
        sel = F.col("indicator") == n
        aggs.append(F.first(F.when(sel, F.col("value")), ignorenulls=True).alias(n))
    for n in names:
        sel = F.col("indicator") == n
        for lc in lag_names:
            aggs.append(F.first(F.when(sel, F.col(lc)), ignorenulls=True).alias(f"{n}_{lc}"))
    wide = lagged.groupBy("data").agg(*aggs)
    out = monthly_target.join(wide, "data", "left")
    return out.na.drop()


def join_exogenous_values(panel: DataFrame, latest: DataFrame,
                          names: Sequence[str] = MONTHLY_INDICATORS) -> DataFrame:
    """Panel rows with each indicator's value of the same month; no filling."""
    obs = latest.where(F.col("indicator").isin(*names)).select(
        "indicator", F.col("period").alias("data"), "value")
    wide = wide_indicators(obs, names)
    return panel.join(wide, "data", "left")


def _exogenous_join_first(pivot: DataFrame, latest: DataFrame, names: Sequence[str],
                          lags: Sequence[int], target_cols: list[str]) -> DataFrame:
    obs = latest.where(F.col("indicator").isin(*names)).select(
        "indicator", F.col("period").alias("data"), "value")
    jan = wide_indicators(obs, names)
    annual = pivot.withColumn("data", F.make_date("ano", F.lit(1), F.lit(1))) \
        .join(jan, "data", "left")
    monthly = upsample_years(annual, target_cols + list(names), fill_missing_years=True,
                             last_month=1)
    long = monthly.select("data", F.explode(F.array(*[
        F.struct(F.lit(n).alias("indicator"), F.col(n).alias("value")) for n in names]))
        .alias("r")).select("r.indicator", "data", "r.value")
    lagged = exact_month_lags(long, lags)
    aggs = [F.first(F.when(F.col("indicator") == n, F.col(f"lag_{k}m")), ignorenulls=True)
            .alias(f"{n}_lag_{k}m") for n in names for k in lags]
    out = monthly.join(lagged.groupBy("data").agg(*aggs), "data", "left")
    return out.select("data", *target_cols, *names,
                      *[f"{n}_lag_{k}m" for n in names for k in lags]).na.drop()

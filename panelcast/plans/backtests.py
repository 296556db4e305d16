"""Backtests of the global model: with the data of the time, and with regressors.

``vintage_backtest`` forecasts past years from only what had landed by then.
All vintages come from one pass over the report lines: sums are kept per month
and the first origin that knows them, and every later origin adds them up.

``exogenous_gain`` compares the same model with and without economic regressors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import (
    DEFAULT_TREE_PARAMS,
    INDICATOR_LAGS,
    MONTHLY_INDICATORS,
    VALIDATION_START,
    TreeParams,
)
from panelcast.models.quantile_boosting import fit_quantile_trees
from panelcast.models.recursive import month_number
from panelcast.operators import features as ft
from panelcast.operators import metrics as mt
from panelcast.operators.aggregate import active_fertilizer_per_state, establishments_per_state
from panelcast.operators.clean import clean_report_lines
from panelcast.operators.joins import enrich_left_join, fill_zero
from panelcast.plans.global_models import KEYS, encoded_features, recursive_paths
from panelcast.plans.master import load_master_inputs
from panelcast.plans.panel import stored_features
from panelcast.plans.reporting import exogenous_table
from panelcast.session import dataset_store, run_folder, spread_by

ORIGINS = tuple(dt.date(year, 1, 1) for year in range(2020, 2025))
SPLIT_POINTS = 256
EXOGENOUS_LAGS = [f"{n}_lag_{k}m" for n in MONTHLY_INDICATORS for k in INDICATOR_LAGS]
BACKTEST_DDL = ("origin date, uf string, especie_normalizada string, data date, last_known date, "
                "prediction double")


def landed_totals(lines: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    """Head counts per month, series and ``known``: the number of the first
    origin after the lines landed (the number of origins, if none is)."""
    clean = clean_report_lines(lines, keep=("data", *KEYS, "quantidade_cabecas", "loaded_at"))
    late = [(F.col("loaded_at") >= F.lit(o).cast("timestamp_ntz")).cast("int") for o in sorted(origins)]
    known = sum(late, F.lit(0)).alias("known")
    return clean.where("uf IS NOT NULL").groupBy("data", *KEYS, known) \
        .agg(F.sum("quantidade_cabecas").alias("total"))


def vintages(totals: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    """Monthly panel of every origin: months before it, from lines landed before it.

    Sums are rounded to six decimals, so that they do not depend on the order
    in which lines are added.
    """
    number = F.explode(F.sequence(F.col("known"), F.lit(len(origins) - 1)))
    origin = F.element_at(F.array(*[F.lit(o) for o in sorted(origins)]), F.col("number") + 1)
    seen = totals.where(F.col("known") < len(origins)).select("*", number.alias("number")) \
        .withColumn("origin", origin).where("data < origin")
    return seen.groupBy("origin", "data", *KEYS).agg(F.round(F.sum("total"), 6).alias("quantidade_cabecas"))


def forecast_vintages(panels: DataFrame, origins: Sequence[dt.date] = ORIGINS,
                      params: TreeParams = DEFAULT_TREE_PARAMS) -> DataFrame:
    """Forecasts of each origin's year by a model fitted on that origin's panel.

    Every series of a panel is forecast from the month after its last one; only
    months of the origin's year are returned.  An origin whose panel has no
    complete feature row gives no rows.
    """
    def fit(origin: dt.date):
        feats = ft.feature_table(panels.where(F.col("origin") == F.lit(origin)).drop("origin"))
        vocabularies = ft.vocabulary(feats, "uf"), ft.vocabulary(feats, "especie_normalizada")
        rows, names = encoded_features(feats, *vocabularies)
        model = fit_quantile_trees(rows, names, "quantidade_cabecas", [*KEYS, "data"], [None], params,
                                   SPLIT_POINTS)[0]
        return origin, (*vocabularies, model)

    with ThreadPoolExecutor(len(origins)) as pool:  # small fits take one task each
        models = {o: m for o, m in pool.map(fit, origins) if m[0]}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        origin, last = pdf["origin"].iloc[0], pdf["data"].max()
        if origin not in models:
            return pd.DataFrame(columns=BACKTEST_COLS)
        uf_vocab, class_vocab, model = models[origin]
        year_end = dt.date(origin.year, 12, 1)
        out = recursive_paths(uf_vocab, class_vocab, model.predict)(pdf, month_number(year_end) - month_number(last))
        return out[out["data"] >= origin].assign(origin=origin, last_known=last)[BACKTEST_COLS]

    return spread_by(panels, "origin", *KEYS).groupBy("origin", *KEYS).applyInPandas(run, BACKTEST_DDL)


BACKTEST_COLS = [c.split(" ")[0] for c in BACKTEST_DDL.split(", ")]


def vintage_backtest(spark: SparkSession, source_dir: str, params: TreeParams = DEFAULT_TREE_PARAMS) -> DataFrame:
    """Forecasts of past years from what had landed by their start, beside what
    was finally reported; MAE, RMSE and MAPE per origin and series are stored."""
    lines, establishments, fertilizer = load_master_inputs(spark, source_dir)
    store = run_folder(spark, "vintages")
    landed_totals(lines, ORIGINS).write.parquet(f"{store}/totals")
    totals = spark.read.parquet(f"{store}/totals")
    counts = [establishments_per_state(establishments) if establishments is not None else None,
              active_fertilizer_per_state(fertilizer) if fertilizer is not None else None]
    panels = enrich_left_join(vintages(totals, ORIGINS), [c for c in counts if c is not None])
    for c in ("n_estabelecimentos_sif", "n_estab_fert_ativos"):
        if c not in panels.columns:
            panels = panels.withColumn(c, F.lit(None).cast("bigint"))
    fill_zero(panels).write.parquet(f"{store}/panels")
    forecast_vintages(spark.read.parquet(f"{store}/panels"), params=params).write.parquet(f"{store}/forecasts")
    final = totals.groupBy("data", *KEYS).agg(F.sum("total").alias("actual"))
    found = spark.read.parquet(f"{store}/forecasts").join(final, ["data", *KEYS], "left") \
        .select(*BACKTEST_COLS, "actual")
    report = found.where("actual IS NOT NULL").groupBy("origin", *KEYS).agg(
        *mt.mae_rmse_columns("actual", "prediction"), mt.mape_column("actual", "prediction"))
    report.write.mode("overwrite").parquet(f"{dataset_store(spark, source_dir)}/reports/vintage_errors")
    return found


def compare_regressors(rows: DataFrame, extra: Sequence[str], cutoff: dt.date = VALIDATION_START,
                       params: TreeParams = DEFAULT_TREE_PARAMS) -> DataFrame:
    """One-step errors per series of two global models over the same rows from
    ``cutoff`` on: with the panel's features, and with the ``extra`` columns too."""
    early = F.col("data") < F.lit(cutoff)
    train = rows.where(early)
    coded, names = encoded_features(rows, ft.vocabulary(train, "uf"), ft.vocabulary(train, "especie_normalizada"))
    choices = [names, [*names, *extra]]

    def fit(columns: list[str]):
        return fit_quantile_trees(coded.where(early), columns, "quantidade_cabecas", [*KEYS, "data"], [None], params,
                                  SPLIT_POINTS)[0]

    with ThreadPoolExecutor(2) as pool:
        models = list(pool.map(fit, choices))
    if not len(models[0].value):
        return rows.sparkSession.createDataFrame([], GAIN_DDL)

    def score(batches):
        for pdf in batches:
            errors = [m.predict(pdf[c].to_numpy(float)) - pdf["quantidade_cabecas"] for m, c in zip(models, choices)]
            yield pdf[KEYS].assign(base=errors[0] ** 2, exogenous=errors[1] ** 2)

    late = coded.where(~early).select(*KEYS, *choices[1], F.col("quantidade_cabecas").cast("double"))
    squares = late.mapInPandas(score, "uf string, especie_normalizada string, base double, exogenous double")
    return squares.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.bround(F.sqrt(F.avg(c)), 4).alias(f"rmse_{c}") for c in ("base", "exogenous")])


GAIN_DDL = "uf string, especie_normalizada string, n bigint, rmse_base double, rmse_exogenous double"


def exogenous_gain(spark: SparkSession, source_dir: str, params: TreeParams = DEFAULT_TREE_PARAMS) -> DataFrame:
    """Validation error per series without and with lagged economic regressors."""
    months = exogenous_table(spark, source_dir).select("data", *EXOGENOUS_LAGS)
    path = f"{run_folder(spark, 'exogenous_gain')}/rows"
    stored_features(spark, source_dir).join(months, "data").write.parquet(path)
    return compare_regressors(spark.read.parquet(path), EXOGENOUS_LAGS, params=params)

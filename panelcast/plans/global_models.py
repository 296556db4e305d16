"""Global boosted-tree models over all series at once.

The squared-error model and the quantile models come from
:mod:`panelcast.models.quantile_boosting`, with the same boosting parameters.
MLlib's ``GBTRegressor`` starts several jobs per tree level, which takes minutes
for 500 trees however small the panel is, and it has no pinball loss.

Fitted models are stored once per input folder and reused.  Recursive
forecasts score the trees inside ``applyInPandas`` tasks, one series per group.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import (
    DEFAULT_HORIZON,
    DEFAULT_TREE_PARAMS,
    POINT_HORIZON,
    QUANTILES,
    REPORT_TASK,
    VALIDATION_START,
)
from panelcast.functions.text import scenario_key
from panelcast.models.quantile_boosting import (
    QuantileTrees,
    fit_quantile_trees,
    load_quantile_trees,
    save_quantile_trees,
)
from panelcast.models.recursive import add_months, calendar_lag_features, month_number, recurse
from panelcast.operators import features as ft
from panelcast.operators import metrics as mt
from panelcast.operators.splits import split_by_fraction
from panelcast.plans.master import stored_master
from panelcast.session import dataset_store, path_exists, ship_package, spread_by
from panelcast.sources import json_report

log = logging.getLogger(__name__)

KEYS = ["uf", "especie_normalizada"]
BASE_FEATURES = ["mes", "trimestre", "lag_1", "lag_3", "lag_12", "rolling_mean_3",
                 "rolling_std_3", "n_estabelecimentos_sif", "n_estab_fert_ativos"]
QUANTILE_BASE = ["mes", "ano", "lag_1", "lag_3", "lag_12", "rolling_mean_3", "rolling_mean_6",
                 "n_estabelecimentos_sif", "n_estab_fert_ativos"]


def encoded_features(feats: DataFrame, uf_vocab, class_vocab,
                     base=BASE_FEATURES) -> tuple[DataFrame, list[str]]:
    """Feature rows with one-hot key columns; returns (frame, feature columns).

    Key values may hold characters that are not valid in column names, so
    the indicator columns get positional names; :func:`feature_names` gives
    the display names ``uf_<value>`` and ``especie_<value>``.
    """
    dummies = ft.one_hot_columns(uf_vocab, class_vocab)
    safe = {f"_onehot_{i}": col for i, col in enumerate(dummies.values())}
    out = feats.withColumns(safe)
    return out, list(base) + list(safe)


def feature_names(uf_vocab, class_vocab, base=BASE_FEATURES) -> list[str]:
    """Display names of the columns returned by :func:`encoded_features`."""
    return list(base) + [f"uf_{v}" for v in uf_vocab] + [f"especie_{v}" for v in class_vocab]


def fit_point_model(train: DataFrame, names: list[str], path: str,
                    label: str = "quantidade_cabecas", params=DEFAULT_TREE_PARAMS) -> QuantileTrees:
    """Fit the squared-error model and store it at ``path``."""
    data = train.select(*KEYS, "data", *names, label).persist()
    model = fit_quantile_trees(data, names, label, [*KEYS, "data"], [None], params)[0]
    data.unpersist()
    save_quantile_trees(train.sparkSession, model, path)
    return model


def stored_point_model(spark: SparkSession, train: DataFrame, names: list[str],
                       path: str) -> QuantileTrees:
    """The stored model at ``path`` when complete, else a fresh fit."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        return load_quantile_trees(spark, path)
    return fit_point_model(train, names, path)


SCORED_DDL = "uf string, especie_normalizada string, data date, actual double, prediction double"


def score_rows(rows: DataFrame, names: list[str], model: QuantileTrees) -> DataFrame:
    """Actual head count and prediction of every feature row."""
    ship_package(rows.sparkSession)

    def run(batches):
        for pdf in batches:
            yield pdf[[*KEYS, "data", "actual"]].assign(prediction=model.predict(pdf[names].to_numpy(float)))

    actual = F.col("quantidade_cabecas").cast("double").alias("actual")
    return rows.select(*KEYS, "data", actual, *names).mapInPandas(run, SCORED_DDL)


def _holdout(spark: SparkSession, source_dir: str):
    from panelcast.plans.panel import stored_features

    feats = stored_features(spark, source_dir)
    train = feats.where(F.col("data") < F.lit(VALIDATION_START))
    uv, cv = ft.vocabulary(train, "uf"), ft.vocabulary(train, "especie_normalizada")
    enc, names = encoded_features(feats, uv, cv)
    path = f"{dataset_store(spark, source_dir)}/models/holdout_gbt"
    model = stored_point_model(spark, enc.where(F.col("data") < F.lit(VALIDATION_START)),
                               names, path)
    return enc, names, feature_names(uv, cv), model


def batch_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-step predictions on validation rows, using their true lags."""
    enc, names, _, model = _holdout(spark, source_dir)
    return score_rows(enc.where(F.col("data") >= F.lit(VALIDATION_START)), names, model)


def holdout_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy per series of the global model on validation months."""
    scored = batch_score(spark, source_dir)
    report = mt.accuracy_report(scored, KEYS, "actual", "prediction")
    path = f"{dataset_store(spark, source_dir)}/reports/holdout_metrics"
    json_report.write_report(
        report.select(F.lit(REPORT_TASK).alias("task"), scenario_key(*KEYS).alias("scenario"),
                      F.create_map(F.lit("MAE"), "mae", F.lit("RMSE"), "rmse",
                                   F.lit("MAPE (%)"), "mape", F.lit("R2"), "r2").alias("metrics")),
        path)
    return report


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of total split gain of every named feature of the global model."""
    _, _, names, model = _holdout(spark, source_dir)
    rows = list(zip(names, model.importances(len(names)).tolist()))
    return spark.createDataFrame(rows, "feature string, importance double")


def top_features(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important features, ranked."""
    from pyspark.sql import Window

    imp = feature_importance(spark, source_dir)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance") \
        .where(F.col("rank") <= k)


POINT_DDL = "uf string, especie_normalizada string, step int, data date, prediction double"


def recursive_paths(uf_vocab, class_vocab, predict):
    """Function that forecasts one series of panel rows ``horizon`` months on,
    each step fed with the earlier ones; ``predict`` scores feature rows."""
    uf_index = {v: i for i, v in enumerate(uf_vocab)}
    cl_index = {v: i for i, v in enumerate(class_vocab)}

    def run(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
        pdf = pdf.sort_values("data")
        uf, cl = pdf["uf"].iloc[0], pdf["especie_normalizada"].iloc[0]
        hot = [0.0] * (len(uf_vocab) + len(class_vocab))
        if uf in uf_index:
            hot[uf_index[uf]] = 1.0
        if cl in cl_index:
            hot[len(uf_vocab) + cl_index[cl]] = 1.0
        counts = [float(pdf["n_estabelecimentos_sif"].iloc[-1]),
                  float(pdf["n_estab_fert_ativos"].iloc[-1])]
        months = [month_number(pd.Timestamp(d).date()) for d in pdf["data"]]
        values = pdf["quantidade_cabecas"].astype(float).tolist()
        last = pd.Timestamp(pdf["data"].iloc[-1]).date()
        steps = recurse(months, values, last, horizon,
                        lambda ms, vs, mo: calendar_lag_features(ms, vs, mo, counts, hot),
                        lambda x: predict(x)[0])
        return pd.DataFrame([{"uf": uf, "especie_normalizada": cl, "step": h, "data": mo,
                              "prediction": p} for h, mo, p in steps])

    return run


def _recursive_point(master: DataFrame, model: QuantileTrees, uf_vocab, class_vocab,
                     horizon: int) -> DataFrame:
    forecast = recursive_paths(uf_vocab, class_vocab, model.predict)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return forecast(pdf, horizon)

    cols = KEYS + ["data", "quantidade_cabecas", "n_estabelecimentos_sif", "n_estab_fert_ativos"]
    return spread_by(master.select(*cols), *KEYS).groupBy(*KEYS).applyInPandas(run, POINT_DDL)


def global_point_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global model on the first 80% of dates, test metrics, 60-month forecasts."""
    from panelcast.plans.panel import stored_features

    feats = stored_features(spark, source_dir)
    split = split_by_fraction(feats.select(*KEYS, "data"))
    labelled = feats.join(split.select(*KEYS, "data", "tree_split"), KEYS + ["data"])
    train = labelled.where(F.col("tree_split") == "train")
    uv, cv = ft.vocabulary(train, "uf"), ft.vocabulary(train, "especie_normalizada")
    enc, names = encoded_features(labelled, uv, cv)
    store = dataset_store(spark, source_dir)
    model = stored_point_model(spark, enc.where(F.col("tree_split") == "train"), names,
                               f"{store}/models/point_gbt")
    test = score_rows(enc.where(F.col("tree_split") == "test"), names, model)
    e = F.col("actual") - F.col("prediction")
    metrics = test.agg(F.avg(F.abs(e)).alias("MAE"), F.sqrt(F.avg(e * e)).alias("RMSE"),
                       mt.r2_column("actual", "prediction").alias("R2"))
    json_report.write_report(
        metrics.select(F.lit(REPORT_TASK).alias("task"), F.lit("global").alias("scenario"),
                       F.create_map(F.lit("MAE"), "MAE", F.lit("RMSE"), "RMSE", F.lit("R2"), "R2")
                       .alias("metrics")),
        f"{store}/reports/point_test_metrics")
    out = _recursive_point(stored_master(spark, source_dir), model, uv, cv, POINT_HORIZON)
    fpath = f"{store}/forecasts/point_forecast"
    out.write.mode("overwrite").parquet(fpath)
    return spark.read.parquet(fpath)


# ---------------------------------------------------------------- quantiles

def quantile_features(master: DataFrame) -> DataFrame:
    """Interval-model features: month, year, row lags 1/3/12, means of the
    previous 3 and 6 rows and registry counts; warm-up rows dropped."""
    feats = ft.feature_table(master, rolling_means=(3, 6), rolling_stds=())
    return feats


def quantile_path(folder: str, quantile: float) -> str:
    return f"{folder}/q{int(quantile * 100):02d}"


def fit_quantile_models(spark: SparkSession, enc: DataFrame, names: list[str], folder: str,
                        params=DEFAULT_TREE_PARAMS) -> list[QuantileTrees]:
    """Fit one model per quantile on all feature rows and store each in ``folder``."""
    data = enc.select(*KEYS, "data", *names, "quantidade_cabecas").persist()
    models = fit_quantile_trees(data, names, "quantidade_cabecas", [*KEYS, "data"], QUANTILES, params)
    data.unpersist()
    for q, m in zip(QUANTILES, models):
        save_quantile_trees(spark, m, quantile_path(folder, q))
    return models


def load_quantile_models(spark: SparkSession, folder: str) -> list[QuantileTrees]:
    return [load_quantile_trees(spark, quantile_path(folder, q)) for q in QUANTILES]


def quantile_store_complete(spark: SparkSession, folder: str) -> bool:
    return all(path_exists(spark, f"{quantile_path(folder, q)}/_SUCCESS") for q in QUANTILES)


def quantile_models(spark: SparkSession, master: DataFrame, folder: str,
                    force: bool = False, params=DEFAULT_TREE_PARAMS):
    """The three stored quantile models of ``folder``; refit when forced or
    when any quantile is missing."""
    feats = quantile_features(master)
    uv, cv = ft.vocabulary(master, "uf"), ft.vocabulary(master, "especie_normalizada")
    enc, names = encoded_features(feats, uv, cv, QUANTILE_BASE)
    if force or not quantile_store_complete(spark, folder):
        fit_quantile_models(spark, enc, names, folder, params)
    return load_quantile_models(spark, folder), uv, cv


INTERVAL_DDL = ("uf string, especie_normalizada string, step int, data date, q05 double, "
                "q50 double, q95 double, status string")


def interval_forecast(master: DataFrame, models, uv, cv, horizon: int = DEFAULT_HORIZON,
                      min_rows: int = 12) -> DataFrame:
    """Per series and quantile, a recursive path fed its own predictions;
    series with fewer than ``min_rows`` rows get status short."""
    uf_index = {v: i for i, v in enumerate(uv)}
    cl_index = {v: i for i, v in enumerate(cv)}

    def features(months, values, month, counts, hot):
        h = values
        row = [float(month.month), float(month.year), h[-1], h[-3], h[-12],
               float(np.mean(h[-3:])), float(np.mean(h[-6:])), *counts, *hot]
        return row

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("data")
        uf, cl = pdf["uf"].iloc[0], pdf["especie_normalizada"].iloc[0]
        last = pd.Timestamp(pdf["data"].iloc[-1]).date()
        if len(pdf) < max(min_rows, 12):
            return pd.DataFrame([{"uf": uf, "especie_normalizada": cl, "step": h,
                                  "data": add_months(last, h), "q05": None, "q50": None,
                                  "q95": None, "status": "short"} for h in range(1, horizon + 1)])
        hot = [0.0] * (len(uv) + len(cv))
        if uf in uf_index:
            hot[uf_index[uf]] = 1.0
        if cl in cl_index:
            hot[len(uv) + cl_index[cl]] = 1.0
        counts = [float(pdf["n_estabelecimentos_sif"].iloc[-1]),
                  float(pdf["n_estab_fert_ativos"].iloc[-1])]
        months = [month_number(pd.Timestamp(d).date()) for d in pdf["data"]]
        values = pdf["quantidade_cabecas"].astype(float).tolist()
        paths = [recurse(months, values, last, horizon,
                         lambda ms, vs, mo: features(ms, vs, mo, counts, hot),
                         lambda x, m=m: m.predict(x)[0]) for m in models]
        rows = []
        for i in range(horizon):
            h, mo, _ = paths[0][i]
            qs = sorted(p[i][2] for p in paths)
            rows.append({"uf": uf, "especie_normalizada": cl, "step": h, "data": mo,
                         "q05": qs[0], "q50": qs[1], "q95": qs[2], "status": "ok"})
        return pd.DataFrame(rows)

    cols = KEYS + ["data", "quantidade_cabecas", "n_estabelecimentos_sif", "n_estab_fert_ativos"]
    return spread_by(master.select(*cols), *KEYS).groupBy(*KEYS).applyInPandas(run, INTERVAL_DDL)


def global_quantile_forecast(spark: SparkSession, source_dir: str,
                             force_retrain: bool = False) -> DataFrame:
    """Quantile models over all series (stored, reused) and a 36-month band."""
    master = stored_master(spark, source_dir)
    folder = f"{dataset_store(spark, source_dir)}/models/quantile_gbt"
    models, uv, cv = quantile_models(spark, master, folder, force_retrain)
    out = interval_forecast(master, models, uv, cv)
    path = f"{dataset_store(spark, source_dir)}/forecasts/interval_forecast"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_store(spark: SparkSession, source_dir: str, params=DEFAULT_TREE_PARAMS) -> DataFrame:
    """Fit the three quantile models, store them, reload the store and score
    the feature rows with the reloaded models; ``same`` compares each
    prediction with that of the model still in memory."""
    from panelcast.session import run_folder

    master = stored_master(spark, source_dir)
    folder = run_folder(spark, "quantile_models")
    uv, cv = ft.vocabulary(master, "uf"), ft.vocabulary(master, "especie_normalizada")
    enc, names = encoded_features(quantile_features(master), uv, cv, QUANTILE_BASE)
    fitted = fit_quantile_models(spark, enc, names, folder, params)
    if not quantile_store_complete(spark, folder):
        raise RuntimeError("quantile model store is incomplete")
    pairs = list(zip(QUANTILES, fitted, load_quantile_models(spark, folder)))

    def score(batches):
        for pdf in batches:
            X = pdf[names].to_numpy(float)
            for q, in_memory, reloaded in pairs:
                p = reloaded.predict(X)
                yield pdf[[*KEYS, "data"]].assign(quantile=q, prediction=p,
                                                  same=p == in_memory.predict(X))

    return enc.select(*KEYS, "data", *names).mapInPandas(
        score, "uf string, especie_normalizada string, data date, quantile double, "
               "prediction double, same boolean")

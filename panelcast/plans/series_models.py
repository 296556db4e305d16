"""Per-series boosted-tree jobs: tuning, quantile forecasts, user requests.

Every series is one ``applyInPandas`` group, so the work spreads over the
cluster by series key and a group never holds more than one series' months.
Only the seeded trial table (a few parameter sets) is built on the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import (
    DEFAULT_HORIZON,
    DEFAULT_TREE_PARAMS,
    QUANTILES,
    REPORT_TASK,
    VALIDATION_START,
    SearchSpace,
)
from panelcast.functions.text import normalize_key, scenario_key
from panelcast.models import boosting as bst
from panelcast.models.recursive import month_number, recurse, row_lag_features
from panelcast.operators import features as ft
from panelcast.operators.joins import resolve_params as _resolve_params
from panelcast.plans.master import stored_master
from panelcast.session import dataset_store, read_table, spread_by
from panelcast.sources import json_report
from panelcast.sources.tables import is_complete

log = logging.getLogger(__name__)

KEYS = ["uf", "especie_normalizada"]
SERIES_FEATURES = ["ano", "mes", "trimestre", "lag_1", "lag_3", "lag_12", "rolling_mean_3",
                   "rolling_std_3", "n_estabelecimentos_sif", "n_estab_fert_ativos"]
PARAM_FIELDS = ["n_estimators", "learning_rate", "max_depth", "subsample", "colsample_bytree",
                "gamma", "min_child_weight"]
CALIBRATION_ROWS = 12
MIN_TRAINING_ROWS = 12


def params_struct():
    """The seven tree parameters of a row as one struct column."""
    return F.struct(
        F.col("n_estimators").cast("int").alias("n_estimators"),
        F.col("learning_rate").cast("double").alias("learning_rate"),
        F.col("max_depth").cast("int").alias("max_depth"),
        F.col("subsample").cast("double").alias("subsample"),
        F.col("colsample_bytree").cast("double").alias("colsample_bytree"),
        F.col("gamma").cast("double").alias("gamma"),
        F.col("min_child_weight").cast("int").alias("min_child_weight"),
    )


def trial_table(space: SearchSpace = SearchSpace()) -> list[dict]:
    """Seeded random parameter sets (uniform, log-uniform for rates)."""
    rng = np.random.default_rng(space.seed)
    out = []
    for i in range(space.n_trials):
        out.append({
            "trial_id": i,
            "n_estimators": int(rng.integers(space.n_estimators[0], space.n_estimators[1] + 1)),
            "learning_rate": float(math.exp(rng.uniform(*map(math.log, space.learning_rate)))),
            "max_depth": int(rng.integers(space.max_depth[0], space.max_depth[1] + 1)),
            "subsample": float(rng.uniform(*space.subsample)),
            "colsample_bytree": float(rng.uniform(*space.colsample_bytree)),
            "gamma": float(math.exp(rng.uniform(*map(math.log, space.gamma)))),
            "min_child_weight": int(rng.integers(space.min_child_weight[0],
                                                 space.min_child_weight[1] + 1)),
        })
    return out


def _fit_kwargs(p: dict) -> dict:
    return {k: (int(p[k]) if k in ("n_estimators", "max_depth") else float(p[k]))
            for k in PARAM_FIELDS}


TRIALS_DDL = ("uf string, especie_normalizada string, trial_id int, rmse double, "
              "best_round int, n_estimators int, learning_rate double, max_depth int, "
              "subsample double, colsample_bytree double, gamma double, min_child_weight int")


def tune_series(features: DataFrame, cutoff: dt.date = VALIDATION_START,
                space: SearchSpace = SearchSpace(), fit_seed: int = 42,
                parts: int | None = None) -> DataFrame:
    """All trials of every series with training and validation rows.

    Each trial fits on rows before ``cutoff`` and early-stops on the rest;
    its rmse is the best validation RMSE and best_round the tree count there.
    Trials don't depend on each other, so a series' trials are dealt to
    ``parts`` groups: by default just enough to give every task slot two.
    """
    trials = trial_table(space)
    if parts is None:
        slots = features.sparkSession.sparkContext.defaultParallelism
        parts = min(len(trials), -(-2 * slots // max(1, features.select(*KEYS).distinct().count())))
    es = space.early_stopping_rounds
    cut = pd.Timestamp(cutoff)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("data")
        d = pd.to_datetime(pdf["data"])
        tr, va = pdf[d < cut], pdf[d >= cut]
        if tr.empty or va.empty:
            return pd.DataFrame(columns=TRIALS_DDL_COLS)
        X, y = tr[SERIES_FEATURES].to_numpy(float), tr["quantidade_cabecas"].to_numpy(float)
        Xv, yv = va[SERIES_FEATURES].to_numpy(float), va["quantidade_cabecas"].to_numpy(float)
        rows = []
        own = trials[int(pdf["part"].iloc[0])::parts]
        results = bst.tune_many(X, y, Xv, yv, own, seed=fit_seed, early_stopping_rounds=es)
        for t, (rmse, best_round) in zip(own, results):
            rows.append({"uf": pdf["uf"].iloc[0],
                         "especie_normalizada": pdf["especie_normalizada"].iloc[0],
                         "trial_id": t["trial_id"], "rmse": rmse, "best_round": best_round,
                         **{k: t[k] for k in PARAM_FIELDS}})
        return pd.DataFrame(rows, columns=TRIALS_DDL_COLS)

    cols = KEYS + ["data", "quantidade_cabecas"] + [c for c in SERIES_FEATURES]
    dealt = features.select(*cols, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return spread_by(dealt, *KEYS, "part").groupBy(*KEYS, "part").applyInPandas(run, TRIALS_DDL)


TRIALS_DDL_COLS = [c.strip().split(" ")[0] for c in TRIALS_DDL.split(",")]


def best_trial(trials: DataFrame) -> DataFrame:
    """Lowest-rmse trial per series, ties to the smallest trial id; trials
    with null or NaN rmse are ignored."""
    ok = trials.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    best = ok.groupBy(*KEYS).agg(F.min(F.struct(
        "rmse", "trial_id", "best_round", params_struct().alias("params"))).alias("b"))
    return best.select(*KEYS, F.col("b.trial_id").alias("trial_id"),
                       F.col("b.rmse").alias("rmse"), F.col("b.best_round").alias("best_round"),
                       F.col("b.params").alias("params"))


def _trials_path(spark, source_dir):
    return f"{dataset_store(spark, source_dir)}/tuning_trials"


def stored_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tuning trials of ``source_dir``'s master panel, run once and stored."""
    from panelcast.plans.panel import stored_features

    path = _trials_path(spark, source_dir)
    if not is_complete(spark, path):
        tune_series(stored_features(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_trial_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best tuning trial per series."""
    return best_trial(stored_trials(spark, source_dir)).select(
        *KEYS, "trial_id", "rmse", "params")


def tune_and_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best validation RMSE and parameters per series, written as a JSON report."""
    best = best_trial(stored_trials(spark, source_dir))
    report = best.select(
        *KEYS,
        scenario_key(*KEYS).alias("scenario"),
        F.col("rmse").alias("best_score_rmse"),
        F.col("best_round").cast("int").alias("best_round"),
        F.col("params").alias("best_params"),
    )
    path = f"{dataset_store(spark, source_dir)}/tuning_report"
    json_report.write_report(
        report.select(F.lit(REPORT_TASK).alias("task"), "scenario",
                      F.struct("best_score_rmse", "best_round", "best_params").alias("metrics")),
        path)
    return report


def with_series_features(panel: DataFrame) -> DataFrame:
    """Panel rows with the per-series model features (null in the warm-up).

    The lag and rolling columns are windows over the series, so they share
    the series exchange that the per-series groups use anyway.
    """
    cols = {"ano": F.year("data"), "mes": F.month("data"), "trimestre": F.quarter("data")}
    cols.update(ft.lag_columns())
    cols["rolling_mean_3"] = ft.rolling_mean("quantidade_cabecas", 3)
    cols["rolling_std_3"] = ft.rolling_std("quantidade_cabecas", 3)
    return panel.withColumns(cols)


FORECAST_DDL = ("uf string, especie_normalizada string, step int, data date, q05 double, "
                "q50 double, q95 double, status string")
FORECAST_COLS = [c.strip().split(" ")[0] for c in FORECAST_DDL.split(",")]


def _quantile_paths(pdf: pd.DataFrame, params: dict, seed: int, horizon: int) -> pd.DataFrame:
    """Months after ``pdf``'s last, with the sorted quantiles of three recursive forecasts."""
    last = pd.Timestamp(pdf["data"].iloc[-1]).date()
    months = [month_number(pd.Timestamp(d).date()) for d in pdf["data"]]
    values = pdf["quantidade_cabecas"].astype(float).tolist()
    counts = [float(pdf["n_estabelecimentos_sif"].iloc[-1]), float(pdf["n_estab_fert_ativos"].iloc[-1])]
    feats = pdf.dropna(subset=SERIES_FEATURES)
    X = feats[SERIES_FEATURES].to_numpy(float)
    y = feats["quantidade_cabecas"].to_numpy(float)
    paths = []
    for q in QUANTILES:
        model, _, _ = bst.fit(X, y, **_fit_kwargs(params), loss="pinball", alpha=q, seed=seed)
        paths.append(recurse(months, values, last, horizon,
                             lambda ms, vs, mo: row_lag_features(vs, mo, counts),
                             lambda x, m=model: m.predict(x)[0]))
    band = np.sort([[value for _, _, value in path] for path in paths], axis=0)
    return pd.DataFrame({"data": [mo for _, mo, _ in paths[0]], "q05": band[0], "q50": band[1],
                         "q95": band[2]})


def _band_margin(pdf: pd.DataFrame, params: dict, seed: int) -> float:
    """How far the band must widen to hold 90% of held-out rows.

    The models are fitted without the last rows and forecast them; the margin
    is the matching quantile of the distances by which actual values miss the
    band (split conformal regression; Romano and others, 2019).  Series too
    short to hold rows out get no margin.
    """
    early, late = pdf.iloc[:-CALIBRATION_ROWS], pdf.iloc[-CALIBRATION_ROWS:]
    if len(early.dropna(subset=SERIES_FEATURES)) < MIN_TRAINING_ROWS:
        return 0.0
    months = [month_number(pd.Timestamp(d).date()) for d in late["data"]]
    start = month_number(pd.Timestamp(early["data"].iloc[-1]).date())
    band = _quantile_paths(early, params, seed, months[-1] - start).iloc[[m - start - 1 for m in months]]
    actual = late["quantidade_cabecas"].to_numpy(float)
    missed = np.sort(np.maximum(band["q05"].to_numpy() - actual, actual - band["q95"].to_numpy()))
    rank = math.ceil((len(missed) + 1) * (QUANTILES[-1] - QUANTILES[0]))
    return max(0.0, float(missed[min(rank, len(missed)) - 1]))


def _forecast_group(pdf: pd.DataFrame, horizon: int, min_rows: int, key_cols: list[str]) -> list[dict]:
    pdf = pdf.sort_values("data")
    first = pdf.iloc[0]
    ident = {c: first[c] for c in key_cols}
    last = pd.Timestamp(pdf["data"].iloc[-1]).date()
    steps = []
    if len(pdf) < min_rows or pdf.dropna(subset=SERIES_FEATURES).empty:
        for h in range(1, horizon + 1):
            m = month_number(last) + h
            steps.append({**ident, "step": h, "data": dt.date(m // 12, m % 12 + 1, 1),
                          "q05": None, "q50": None, "q95": None, "status": "short"})
        return steps
    params = {k: first[k] for k in PARAM_FIELDS}
    seed = int(first.get("seed", 42))
    margin = _band_margin(pdf, params, seed)
    for h, row in enumerate(_quantile_paths(pdf, params, seed, horizon).itertuples(), start=1):
        low = min(row.q50, max(0.0, row.q05 - margin))  # head counts are never negative
        steps.append({**ident, "step": h, "data": row.data, "q05": low, "q50": row.q50,
                      "q95": row.q95 + margin, "status": "ok"})
    return steps


def quantile_forecasts(panel: DataFrame, params: DataFrame | None, horizon: int = DEFAULT_HORIZON,
                       min_rows: int = 13) -> DataFrame:
    """Three pinball-loss models per series on all its history, each path fed
    its own predictions; quantiles are sorted per row and the outer two widened
    by what held-out rows call for.

    ``params`` holds per-series parameters (keys plus the seven fields);
    missing series or fields take the defaults.
    """
    d = DEFAULT_TREE_PARAMS
    # partition by series once: the feature windows, the parameter join and
    # the per-series groups below all reuse this partitioning
    base = with_series_features(spread_by(panel, *KEYS))
    if params is not None:
        base = base.join(params, KEYS, "left")
    for k in PARAM_FIELDS:
        default = getattr(d, k)
        if k in base.columns:
            base = base.withColumn(k, F.coalesce(F.col(k), F.lit(default)))
        else:
            base = base.withColumn(k, F.lit(default))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_forecast_group(pdf, horizon, min_rows, KEYS),
                            columns=FORECAST_COLS)

    return base.groupBy(*KEYS).applyInPandas(run, FORECAST_DDL)


def tune_and_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tuned (over default) per-series quantile models and a 36-month band."""
    m = stored_master(spark, source_dir)
    best = best_trial(stored_trials(spark, source_dir))
    params = best.select(*KEYS, *[F.col(f"params.{k}").alias(k) for k in PARAM_FIELDS])
    tune_and_report(spark, source_dir)
    out = quantile_forecasts(m, params, DEFAULT_HORIZON)
    path = f"{dataset_store(spark, source_dir)}/tuned_forecast"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FIT_DDL = FORECAST_DDL + (", n_estimators int, learning_rate double, max_depth int, subsample double, "
                          "colsample_bytree double, gamma double, min_child_weight int")
FIT_COLS = [c.strip().split(" ")[0] for c in FIT_DDL.split(",")]


def request_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quantile forecast for every distinct forecast request.

    Requests for the same series with the same parameters share one fit, run
    to their longest horizon.
    """
    raw = read_table(spark, source_dir, "forecast_requests").dropDuplicates(["request_id"])
    req = raw.select("request_id", normalize_key("uf").alias("uf"),
                     normalize_key("especie").alias("especie_normalizada")) \
        .join(_resolve_params(raw), "request_id")
    master = stored_master(spark, source_dir)
    bad = req.where(F.col("especie_normalizada").isNull())
    good = req.where(F.col("especie_normalizada").isNotNull())
    series = master.select(*KEYS).distinct()
    no_data = good.join(series, KEYS, "left_anti")
    fit_keys = KEYS + PARAM_FIELDS
    fits = good.groupBy(*fit_keys).agg(F.max("horizon_months").alias("horizon"))
    joined = fits.join(with_series_features(master), KEYS)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _forecast_group(pdf, int(pdf["horizon"].iloc[0]), 13, fit_keys)
        return pd.DataFrame(rows, columns=FIT_COLS)

    forecasts = spread_by(joined, *fit_keys).groupBy(*fit_keys).applyInPandas(run, FIT_DDL)
    answered = good.join(forecasts, fit_keys).where(F.col("step") <= F.col("horizon_months")) \
        .select("request_id", *FORECAST_COLS)

    def status_rows(df, status):
        return df.select("request_id", *KEYS, F.lit(None).cast("int").alias("step"),
                         F.lit(None).cast("date").alias("data"),
                         *[F.lit(None).cast("double").alias(c) for c in ("q05", "q50", "q95")],
                         F.lit(status).alias("status"))

    return answered.unionByName(status_rows(no_data, "no_data")) \
        .unionByName(status_rows(bad, "bad_request"))


def interval_coverage(spark: SparkSession, source_dir: str,
                      cutoff: dt.date = VALIDATION_START) -> DataFrame:
    """Calibration of the per-series quantile bands on held-out months.

    Per series, the three pinball models are fitted on months before
    ``cutoff`` with default parameters and run recursively over the later
    months; the result counts the held-out months and the share whose actual
    lies inside [q05, q95], below q05 and above q95.
    """
    m = stored_master(spark, source_dir)
    train = m.where(F.col("data") < F.lit(cutoff))
    span = train.groupBy(*KEYS).agg(F.max("data").alias("_last")) \
        .agg(F.min("_last").alias("lo")).first()["lo"]
    last = m.agg(F.max("data").alias("hi")).first()["hi"]
    if span is None or last is None:
        return spark.createDataFrame([], "uf string, especie_normalizada string, n bigint, "
                                         "coverage double, below double, above double")
    horizon = max(1, (last.year - span.year) * 12 + last.month - span.month)
    bands = quantile_forecasts(train, None, horizon).where(F.col("status") == "ok")
    held = m.where(F.col("data") >= F.lit(cutoff)).select(*KEYS, "data", "quantidade_cabecas")
    pairs = bands.join(held, KEYS + ["data"])
    y = F.col("quantidade_cabecas")
    return pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((y >= F.col("q05")) & (y <= F.col("q95"))).cast("double")).alias("coverage"),
        F.avg((y < F.col("q05")).cast("double")).alias("below"),
        F.avg((y > F.col("q95")).cast("double")).alias("above"),
    )

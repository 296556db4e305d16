"""Per-series model jobs on a planted panel: shape, order, status, repeatability."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelcast.config import SearchSpace
from panelcast.models.recursive import add_months
from panelcast.operators import features as ft
from panelcast.plans.classical_jobs import holdout_forecasts
from panelcast.plans.series_models import best_trial, quantile_forecasts, request_forecasts, tune_series


def _panel(spark):
    rng = np.random.default_rng(7)
    rows = []
    start = dt.date(2016, 1, 1)
    for uf, scale in (("AA", 1.0), ("BB", 50.0)):
        for t in range(84):
            v = scale * (100 + 2 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 12)) + rng.normal(0, 1)
            rows.append((add_months(start, t), uf, "AVES", float(v), 3, 1))
    for t in range(84):  # a constant series
        rows.append((add_months(start, t), "CC", "AVES", 500.0, 0, 0))
    for t in range(5):  # a series too short to model
        rows.append((add_months(start, t), "DD", "AVES", 10.0 + t, 1, 1))
    return spark.createDataFrame(rows, "data date, uf string, especie_normalizada string, "
                                       "quantidade_cabecas double, n_estabelecimentos_sif long, "
                                       "n_estab_fert_ativos long").withColumn("ano", F.year("data"))


def _params(spark):
    rows = [(uf, "AVES", 60, 0.1, 3, 0.8, 0.7, 0.0, 1) for uf in ("AA", "BB", "CC", "DD")]
    return spark.createDataFrame(rows, "uf string, especie_normalizada string, n_estimators int, "
                                       "learning_rate double, max_depth int, subsample double, "
                                       "colsample_bytree double, gamma double, min_child_weight int")


def test_quantile_forecasts_shape_order_and_status(spark):
    out = quantile_forecasts(_panel(spark), _params(spark), horizon=12).collect()
    by = {}
    for r in out:
        by.setdefault(r["uf"], []).append(r)
    assert sorted(by) == ["AA", "BB", "CC", "DD"]
    for uf, rows in by.items():
        assert sorted(r["step"] for r in rows) == list(range(1, 13))
    assert all(r["status"] == "short" and r["q50"] is None for r in by["DD"])
    for r in by["AA"] + by["BB"] + by["CC"]:
        assert r["status"] == "ok"
        assert r["q05"] <= r["q50"] <= r["q95"]
    assert all(abs(r["q50"] - 500.0) < 1e-6 for r in by["CC"])
    first = min(by["AA"], key=lambda r: r["step"])
    assert first["data"] == dt.date(2023, 1, 1)


def test_tuning_repeats_under_one_seed(spark):
    space = SearchSpace(n_trials=3, n_estimators=(20, 40))
    feats = ft.feature_table(_panel(spark))
    cutoff = dt.date(2021, 1, 1)
    a = best_trial(tune_series(feats, cutoff, space)).orderBy("uf").collect()
    b = best_trial(tune_series(feats, cutoff, space)).orderBy("uf").collect()
    assert a == b
    assert [r["uf"] for r in a] == ["AA", "BB", "CC"]


def test_trials_of_a_series_run_apart_with_the_same_results(spark):
    space = SearchSpace(n_trials=5, n_estimators=(10, 20))
    feats = ft.feature_table(_panel(spark)).where("uf = 'AA'")
    together, apart = (tune_series(feats, dt.date(2021, 1, 1), space, parts=n).orderBy("trial_id").collect() for n in (1, 3))
    assert together == apart and len(apart) == 5


def test_band_widens_to_what_held_out_rows_call_for(spark):
    """Models fitted to noise follow it closely, so their raw band is too narrow."""
    rng = np.random.default_rng(3)
    start = dt.date(2012, 1, 1)
    rows = [(add_months(start, t), uf, "AVES", float(1000 + rng.normal(0, 100)), 3, 1)
            for uf in ("AA", "BB", "CC", "DD", "EE", "FF") for t in range(108)]
    panel = spark.createDataFrame(rows, "data date, uf string, especie_normalizada string, "
                                        "quantidade_cabecas double, n_estabelecimentos_sif long, "
                                        "n_estab_fert_ativos long").withColumn("ano", F.year("data"))
    cut = dt.date(2020, 1, 1)
    bands = quantile_forecasts(panel.where(F.col("data") < F.lit(cut)), None, 12)
    inside = bands.join(panel, ["uf", "especie_normalizada", "data"]).agg(
        F.count("*").alias("n"), F.avg(F.expr("double(quantidade_cabecas BETWEEN q05 AND q95)")).alias("share")).first()
    assert inside["n"] == 72
    assert inside["share"] >= 0.8


def test_requests_share_fits_and_need_no_registries(spark, scratch_dir):
    folder = f"{scratch_dir}/requests"
    months = [add_months(dt.date(2018, 1, 1), t) for t in range(40)]
    lines = [(i, f"{m.month:02d}/{m.year}", "PR", "FRANGO", str(100 + i)) for i, m in enumerate(months)]
    spark.createDataFrame(lines, "line_id long, mes_ano string, uf_procedencia string, categoria string, qtd string") \
        .selectExpr("*", "'1' AS sif_id", "timestamp_ntz'2022-01-01 00:00:00' AS loaded_at") \
        .write.parquet(f"{folder}/slaughter_rows.parquet")
    requests = [(1, " pr ", "aves", 3), (2, "PR", "AVES", 5), (2, "PR", "AVES", 5), (3, "XX", "AVES", 5), (4, "PR", None, 5)]
    spark.createDataFrame(requests, "request_id long, uf string, especie string, horizon_months int").selectExpr(
        "*", "date'2021-01-01' AS validation_start",
        "named_struct('n_estimators', 15, 'learning_rate', 0.1D, 'max_depth', 3, 'subsample', 0.8D, "
        "'colsample_bytree', 0.7D, 'gamma', 0.0D, 'min_child_weight', 1) AS params",
    ).write.parquet(f"{folder}/forecast_requests.parquet")
    out = request_forecasts(spark, folder).collect()
    steps = {i: sorted((r["step"], r["data"], r["q50"]) for r in out if r["request_id"] == i) for i in (1, 2)}
    assert [s for s, *_ in steps[2]] == [1, 2, 3, 4, 5]
    assert steps[1] == steps[2][:3]
    assert steps[1][0][1] == dt.date(2021, 5, 1)
    assert {(r["request_id"], r["status"]) for r in out if r["step"] is None} == {(3, "no_data"), (4, "bad_request")}


def test_classical_models_forecast_every_held_out_row_of_a_series_with_gaps(spark):
    start = dt.date(2014, 1, 1)
    absent = {20, 41, 75, 77, 80}
    rows = [("AA", "AVES", add_months(start, t), 100.0 + t + 20 * np.sin(2 * np.pi * t / 12))
            for t in range(84) if t not in absent]
    panel = spark.createDataFrame([(a, b, c, float(d)) for a, b, c, d in rows],
                                  "uf string, especie_normalizada string, data date, quantidade_cabecas double")
    models = {"sarima": 37, "trend_seasonal": 37}
    out = holdout_forecasts(panel, tuple(models), models, to_last_row=True).where("actual IS NOT NULL").collect()
    held = [r[2] for r in rows[-12:]]
    for name in models:
        own = sorted((r["data"], r["actual"], r["prediction"]) for r in out if r["model"] == name)
        assert [d for d, *_ in own] == held
        assert all(abs(p - a) < 0.15 * a for _, a, p in own)

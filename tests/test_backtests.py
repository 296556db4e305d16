"""Vintage backtests and the regressor comparison on invented series."""

import datetime as dt
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_TREE_PARAMS
from panelcast.models import quantile_boosting as qb
from panelcast.models.recursive import add_months
from panelcast.operators import features as ft
from panelcast.plans.backtests import compare_regressors, forecast_vintages, landed_totals, vintages

FEW_TREES = replace(DEFAULT_TREE_PARAMS, n_estimators=12, learning_rate=0.3)
LINES = ("line_id long, mes_ano string, uf_procedencia string, categoria string, qtd string, sif_id long, "
         "overflow string, loaded_at timestamp_ntz")
ORIGINS = (dt.date(2020, 1, 1), dt.date(2021, 1, 1))


def _line(i, month, state, count, landed):
    return i, f"{month:%m/%Y}", state, "FRANGO", str(count), 1, None, dt.datetime.combine(landed, dt.time())


def _backtest(spark, rows):
    panels = vintages(landed_totals(spark.createDataFrame(rows, LINES), ORIGINS), ORIGINS) \
        .withColumns({"n_estabelecimentos_sif": F.lit(1), "n_estab_fert_ativos": F.lit(0)}).cache()
    found = forecast_vintages(panels, ORIGINS, FEW_TREES).collect()
    return {(r.origin, r.data): r.quantidade_cabecas for r in panels.collect() if r.uf == "PR"}, \
        {(r.origin, r.uf, r.data): (r.last_known, r.prediction) for r in found}


def test_later_lines_never_change_a_past_forecast(spark):
    months = [add_months(dt.date(2016, 1, 1), t) for t in range(54)]
    rows = [_line(1000 * s + t, m, state, 100 + 10 * s + m.month, add_months(m, 2))
            for s, state in enumerate(("PR", "SC")) for t, m in enumerate(months)]
    late = [_line(9000, dt.date(2019, 3, 1), "PR", 7, dt.date(2020, 1, 1)),  # lands at the first origin
            _line(9001, dt.date(2018, 3, 1), "RS", 7, dt.date(2023, 1, 1))]
    panel, found = _backtest(spark, rows)
    again, later = _backtest(spark, rows + late + rows[:3])
    first, second = ORIGINS
    assert panel[first, dt.date(2019, 3, 1)] == again[first, dt.date(2019, 3, 1)] == 103
    assert again[second, dt.date(2019, 3, 1)] == 110
    assert {k: v for k, v in found.items() if k[0] == first} == {k: v for k, v in later.items() if k[0] == first}
    assert {k[1] for k in later} == {"PR", "SC"}
    # November and December 2019 had not landed by January 2020
    assert {v[0] for k, v in found.items() if k[0] == first} == {dt.date(2019, 10, 1)}
    assert sorted(k[2] for k in found if k[:2] == (first, "PR")) == [add_months(first, h) for h in range(12)]


def test_origin_without_training_rows_gives_none(spark):
    rows = [_line(t, add_months(dt.date(2020, 1, 1), t), "PR", 5 + t, dt.date(2020, 12, 1)) for t in range(11)]
    assert _backtest(spark, rows)[1] == {}


def test_useful_regressor_lowers_the_error(spark):
    rng = np.random.default_rng(5)
    rows = []
    for uf in ("PR", "SC"):
        for t in range(108):
            signal = float(rng.normal())
            rows.append((add_months(dt.date(2016, 1, 1), t), uf, "AVES", 1000 + 300 * signal, 1, 0, signal, float(rng.normal())))
    panel = spark.createDataFrame(rows, "data date, uf string, especie_normalizada string, quantidade_cabecas double, "
                                        "n_estabelecimentos_sif long, n_estab_fert_ativos long, signal double, noise double")
    features = ft.feature_table(panel)
    params = replace(FEW_TREES, n_estimators=40)
    with_signal = compare_regressors(features, ["signal"], params=params).collect()
    assert [(r.n, r.rmse_exogenous < 0.7 * r.rmse_base) for r in with_signal] == [(24, True)] * 2
    assert compare_regressors(features.where("data >= '2023-01-01'"), ["signal"], params=params).count() == 0


def test_blocks_of_any_size_give_the_same_trees(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 2))
    rows = [(i, float(a), float(b), float(50 * (a > 0) + b)) for i, (a, b) in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, a double, b double, y double").repartition(7)
    def fit():
        return qb.fit_quantile_trees(table, ["a", "b"], "y", ["id"], [0.5, None], replace(FEW_TREES, n_estimators=4))

    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("one block", "")
    one = fit()
    few = len(jobs.getJobIdsForGroup("one block"))
    monkeypatch.setattr(qb, "BLOCK_ROWS", 200)
    many = fit()
    for a, b in zip(one, many):
        assert np.array_equal(a.threshold, b.threshold) and np.array_equal(a.value, b.value)
    assert few < 10  # a small table isn't fitted by a job for every tree level


def test_mean_model_follows_a_step(spark):
    rows = [(i, float(i % 10), 100.0 * (i % 10 > 4)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, a double, y double")
    model = qb.fit_quantile_trees(table, ["a"], "y", ["id"], [None], FEW_TREES)[0]
    assert np.abs(model.predict(np.array([[1.0], [8.0]])) - [0, 100]).max() < 3

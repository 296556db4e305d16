"""Model kernels: planted signals, quantile order, repeatability, exact refits."""

import datetime as dt

import numpy as np
import pytest

from panelcast.models import boosting as bst
from panelcast.models import classical
from panelcast.models.recursive import add_months, calendar_lag_features, month_number, recurse
from panelcast.plans.recursive_jobs import linear_step_model, recursive_forecast
from panelcast.plans.series_models import trial_table


def planted(n=96, seed=0, scale=1.0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return scale * (100 + 2 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 12)) + rng.normal(0, 1, n)


def lag_matrix(y):
    t = np.arange(len(y))
    rows = [[t[i] % 12 + 1, y[i - 1], y[i - 3], y[i - 12], np.mean(y[i - 3:i])]
            for i in range(12, len(y))]
    return np.asarray(rows), y[12:]


def test_booster_beats_last_value_and_repeats():
    X, y = lag_matrix(planted())
    tr, te = slice(0, 70), slice(70, None)
    m, _, _ = bst.fit(X[tr], y[tr], n_estimators=300)
    err = np.sqrt(np.mean((m.predict(X[te]) - y[te]) ** 2))
    naive = np.sqrt(np.mean((X[te][:, 1] - y[te]) ** 2))
    assert err < naive
    m2, _, _ = bst.fit(X[tr], y[tr], n_estimators=300)
    assert np.array_equal(m.predict(X[te]), m2.predict(X[te]))


def test_quantile_models_are_ordered_on_average():
    X, y = lag_matrix(planted())
    preds = [bst.fit(X, y, n_estimators=200, loss="pinball", alpha=q)[0].predict(X)
             for q in (0.05, 0.5, 0.95)]
    assert np.mean(preds[0]) < np.mean(preds[1]) < np.mean(preds[2])
    assert 0.85 <= np.mean(y <= preds[2]) and np.mean(y <= preds[0]) <= 0.15


def test_batched_trials_equal_single_refits():
    X, y = lag_matrix(planted(80))
    trials = trial_table()[:6]
    got = bst.tune_many(X[:50], y[:50], X[50:], y[50:], trials, early_stopping_rounds=50)
    keys = ["n_estimators", "learning_rate", "max_depth", "subsample", "colsample_bytree",
            "gamma", "min_child_weight"]
    for t, (rmse, rounds) in zip(trials, got):
        _, r2, e2 = bst.fit(X[:50], y[:50], **{k: t[k] for k in keys}, X_val=X[50:],
                            y_val=y[50:], early_stopping_rounds=50)
        assert (rounds, rmse) == (r2, e2)


@pytest.mark.parametrize("scale", [1.0, 1000.0])
def test_trend_seasonal_recovers_planted_signal(scale):
    y = planted(96, scale=scale)
    t = np.arange(96)
    pred = classical.trend_seasonal_forecast(t[:84], y[:84], t[84:])
    mape = np.mean(np.abs(pred - y[84:]) / y[84:])
    assert mape < 0.05


def test_sarima_forecast_is_finite_and_seasonal():
    y = planted(96)
    pred = classical.sarima_forecast(y[:84], 12)
    assert np.all(np.isfinite(pred))
    assert np.mean(np.abs(pred - y[84:]) / y[84:]) < 0.1


def test_sarima_constant_series():
    pred = classical.sarima_forecast(np.full(40, 7.0), 12)
    assert np.allclose(pred, 7.0)


def test_recursive_linear_forecast_matches_brute_force(spark):
    rows = [("MT", "AVES", dt.date(2020, m, 1), float(m * 10)) for m in (1, 2, 3, 5, 6)]
    df = spark.createDataFrame(rows, "uf string, especie_normalizada string, data date, "
                                     "quantidade_cabecas double")
    model = linear_step_model({"mlag_1": 0.5, "mlag_12": 0.3, "mean_3": 0.2})
    got = [r["prediction"] for r in recursive_forecast(df, model, 4).orderBy("step").collect()]
    hist = {month_number(d): v for _, _, d, v in rows}
    order = [month_number(d) for _, _, d, _ in rows]
    vals = [v for *_, v in rows]
    earliest = vals[0]
    want = []
    last = dt.date(2020, 6, 1)
    for h in range(1, 5):
        m = month_number(add_months(last, h))
        lag1 = hist.get(m - 1, earliest)
        lag12 = hist.get(m - 12, earliest)
        p = 0.5 * lag1 + 0.3 * lag12 + 0.2 * np.mean(vals[-3:])
        want.append(p)
        hist[m] = p
        order.append(m)
        vals.append(p)
    assert got == pytest.approx(want)


def test_recurse_appends_predictions():
    out = recurse([12, 13, 14], [1.0, 2.0, 3.0], dt.date(1, 3, 1), 3,
                  lambda ms, vs, mo: calendar_lag_features(ms, vs, mo, ()),
                  lambda x: x[0][2] + 1.0)
    assert [p for *_, p in out] == [4.0, 5.0, 6.0]


def test_lstm_gradient_matches_finite_differences():
    from panelcast.models import lstm

    rng = np.random.default_rng(1)
    dims = (3, 4, 3, 2)
    theta = lstm.init(*dims, seed=3)
    X = rng.normal(size=(5, 6, 3))
    y = rng.normal(size=5)
    _, g = lstm.loss_and_grad(theta, X, y, dims)
    for k in rng.choice(len(theta), size=12, replace=False):
        e = np.zeros_like(theta)
        e[k] = 1e-6
        num = (lstm.loss_and_grad(theta + e, X, y, dims)[0]
               - lstm.loss_and_grad(theta - e, X, y, dims)[0]) / 2e-6
        assert num == pytest.approx(g[k], rel=1e-4, abs=1e-7)


def test_lstm_local_epochs_reduce_loss():
    from panelcast.models import lstm

    y = planted(120)
    y = (y - y.min()) / (y.max() - y.min())
    X = np.stack([np.column_stack([y[i - 12:i], np.zeros(12), np.zeros(12)]) for i in range(12, 120)])
    t = y[12:]
    dims = (3, 8, 6, 4)
    theta = lstm.init(*dims)
    before = np.mean((lstm.predict(theta, X, dims) - t) ** 2)
    for e in range(5):
        theta = lstm.local_epoch(theta, X, t, dims, 0.01, seed=e)
    assert np.mean((lstm.predict(theta, X, dims) - t) ** 2) < before


def test_lstm_gradient_with_dropout_masks():
    from panelcast.models import lstm

    rng = np.random.default_rng(2)
    dims = (3, 4, 3, 2)
    theta = lstm.init(*dims, seed=5)
    X = rng.normal(size=(6, 5, 3))
    y = rng.normal(size=6)

    def run(t):
        return lstm.loss_and_grad(t, X, y, dims, 0.3, np.random.default_rng(9))

    _, g = run(theta)
    for k in rng.choice(len(theta), size=10, replace=False):
        e = np.zeros_like(theta)
        e[k] = 1e-6
        num = (run(theta + e)[0] - run(theta - e)[0]) / 2e-6
        assert num == pytest.approx(g[k], rel=1e-4, abs=1e-7)

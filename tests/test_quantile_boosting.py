"""Quantile ensembles: coverage, independence of partitioning, exact storage."""

import os
import tempfile
from dataclasses import replace

import numpy as np

from panelcast.config import DEFAULT_TREE_PARAMS
from panelcast.models import quantile_boosting as qb
from panelcast.plans.global_models import fit_point_model, model_store

ALPHAS = (0.05, 0.5, 0.95)


def _planted(spark, n=3000):
    # invented rows: the spread of y grows with a, its centre with b
    rng = np.random.default_rng(1)
    a, b = rng.uniform(1, 5, n), rng.integers(0, 4, n).astype(float)
    y = 100 * b + a * rng.normal(size=n) * 10
    rows = [(i, float(p), float(q), float(r)) for i, (p, q, r) in enumerate(zip(a, b, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, y double"), np.c_[a, b], y


def test_bands_hold_their_share_whatever_the_partitioning(spark):
    df, X, y = _planted(spark)
    params = replace(DEFAULT_TREE_PARAMS, n_estimators=40, learning_rate=0.2, max_depth=3)
    models = qb.fit_quantile_trees(df.coalesce(2), ["a", "b"], "y", ["id"], ALPHAS, params)
    low, mid, high = (m.predict(X) for m in models)
    assert all(len(m.value) == 40 for m in models)
    assert 0.86 < np.mean((y >= low) & (y <= high)) < 0.94
    assert 0.45 < np.mean(y <= mid) < 0.55
    assert np.mean((low <= mid) & (mid <= high)) > 0.99
    few = replace(params, n_estimators=3)
    one, other = (qb.fit_quantile_trees(df.repartition(n), ["a", "b"], "y", ["id"], ALPHAS, few)
                  for n in (1, 5))
    for m, k in zip(one, other):
        assert np.abs(m.predict(X) - k.predict(X)).max() < 5


def test_stored_ensemble_predicts_the_same(spark):
    df, X, _ = _planted(spark, 300)
    params = replace(DEFAULT_TREE_PARAMS, n_estimators=3)
    model = qb.fit_quantile_trees(df, ["a", "b"], "y", ["id"], (0.5,), params)[0]
    path = tempfile.mkdtemp(prefix="qmodel-")
    qb.save_quantile_trees(spark, model, path)
    odd = np.vstack([X, [[np.nan, 0.0], [np.inf, -np.inf]]])
    assert np.array_equal(qb.load_quantile_trees(spark, path).predict(odd), model.predict(odd))


def test_no_rows_give_an_empty_ensemble(spark):
    df = _planted(spark, 5)[0].where("id < 0")
    model = qb.fit_quantile_trees(df, ["a", "b"], "y", ["id"], (0.5,))[0]
    assert model.predict(np.zeros((2, 2))).tolist() == [0.0, 0.0]


def test_reloaded_models_score_every_feature_row_the_same(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    params = replace(DEFAULT_TREE_PARAMS, n_estimators=2)
    rows = model_store(spark, folder, params).collect()
    assert {r["quantile"] for r in rows} == set(ALPHAS)
    assert rows and all(r["same"] for r in rows)


def test_point_model_of_a_small_panel_needs_few_jobs(spark, tmp_path):
    # invented rows: y follows b, and a only a little
    df, X, y = _planted(spark, 400)
    rows = df.selectExpr("'MT' uf", "'AVES' especie_normalizada", "date_add(DATE'2000-01-01', int(id)) data", "a",
                         "b", "y quantidade_cabecas")
    spark.sparkContext.setJobGroup("point-model", "fit")
    try:
        model = fit_point_model(rows, ["a", "b"], str(tmp_path / "model"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("point-model")) < 30
    assert len(model.value) == DEFAULT_TREE_PARAMS.n_estimators
    assert np.mean((model.predict(X) - y) ** 2) < 0.1 * np.var(y)
    share = qb.load_quantile_trees(spark, str(tmp_path / "model")).importances(2)
    assert share[1] > share[0] > 0 and abs(share.sum() - 1) < 1e-9

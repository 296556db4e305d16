"""Hyperband promotions by hand, early stopping, and reloaded network weights."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import lstm
from panelcast.models.recursive import add_months
from panelcast.plans import sequence_search as ss


def test_brackets_spend_about_the_same_epochs():
    assert ss.brackets(30, 3) == [
        [(27, 1), (9, 3), (3, 10), (1, 30)],
        [(12, 3), (4, 10), (1, 30)],
        [(6, 10), (2, 30)],
        [(4, 30)],
    ]


def test_best_third_is_promoted():
    """With 9 epochs there are brackets of 9, 5 and 3 settings; a setting's loss
    is its number, less a tenth for every epoch."""
    asked = []

    def advance(trial, epochs):
        asked.append((trial.trial_id, epochs))
        return replace(trial, epochs=epochs, loss=trial.trial_id - epochs / 10)

    rows, best = ss.hyperband(ss.sample_setting, advance, 9, 3, 2)
    first = [(r["rung"], r["trial_id"]) for r in rows if r["bracket"] == 0 and r["promoted"]]
    assert first == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert [(r["rung"], r["trial_id"]) for r in rows if r["bracket"] == 1 and r["promoted"]] == [(0, 9)]
    assert sorted(asked) == sorted(
        [(i, 1) for i in range(9)] + [(i, 3) for i in range(3)] + [(0, 9)]
        + [(i, 3) for i in range(9, 14)] + [(9, 9)] + [(i, 9) for i in range(14, 17)])
    assert (best.trial_id, best.epochs) == (0, 9)


def test_training_stops_after_five_epochs_without_gain():
    trial, weights = ss.sample_setting(1), np.arange(3.0)[:, None]
    for epoch, loss in enumerate([3.0, 2.0, 2.5, float("inf"), 2.0, 4.0, 4.0], start=1):
        assert trial.goes_on(30)
        trial = trial.after_epoch(weights + epoch, epoch, loss)
    assert not trial.goes_on(30)
    assert (trial.epochs, trial.loss, trial.best.tolist()) == (7, 2.0, [2.0])


@pytest.fixture(scope="module")
def samples(spark):
    rng = np.random.default_rng(4)
    rows = [(add_months(dt.date(2018, 1, 1), t), uf, "AVES", float(100 * scale * (2 + np.sin(t / 2)) + rng.normal()), scale, 0)
            for scale, uf in enumerate(("PR", "RS", "SC"), start=1) for t in range(60 if uf != "SC" else 10)]
    panel = spark.createDataFrame(rows, "data date, uf string, especie_normalizada string, quantidade_cabecas double, "
                                        "n_estabelecimentos_sif long, n_estab_fert_ativos long")
    return ss.split_samples(panel).cache()


def test_first_samples_by_month_train(samples):
    rows = samples.orderBy("position").collect()
    assert [(r.data, r.uf) for r in rows] == sorted((r.data, r.uf) for r in rows)
    assert len(rows) == 96 and [r.train for r in rows] == [True] * 76 + [False] * 20


def test_reloaded_weights_predict_in_heads(spark, samples, scratch_dir):
    folder = f"{scratch_dir}/sequence"
    ss.search_and_store(samples, folder, max_epochs=3)
    model = spark.read.parquet(f"{folder}/model").first()
    inputs = ss.fit_inputs(samples)
    late = samples.where("NOT train").orderBy("position").toPandas()
    X, y = inputs.arrays(late)
    scaled = lstm.predict(np.array(model.weights, np.float32), X, (model.width, model.units_1, model.units_2, model.dense))
    assert model.val_mse == pytest.approx(np.mean((scaled - y) ** 2), rel=1e-4)
    assert model.val_mse == spark.read.parquet(f"{folder}/search").agg(F.min("val_mse")).first()[0]
    found = {(r.uf, r.data): r for r in ss.predict_stored(samples, folder).collect()}
    low, high = inputs.low[0], inputs.high[0]
    for row, value in zip(late.itertuples(), scaled):
        r = found[row.uf, row.data]
        assert r.actual == row.y and r.prediction == pytest.approx(low + float(value) * (high - low), rel=1e-5)


def test_blocks_train_together(samples, monkeypatch):
    monkeypatch.setattr(ss, "BLOCK_ROWS", 30)
    trial = replace(ss.sample_setting(3), learning_rate=0.01, units_1=20, units_2=10)
    inputs = ss.fit_inputs(samples)
    one, more = (ss.advance(samples, inputs, 3, trial, n) for n in (1, 6))
    assert (one.epochs, more.epochs) == (1, 6) and more.loss < one.loss


def test_no_samples_give_no_predictions(spark, samples, scratch_dir):
    ss.search_and_store(samples.limit(0), f"{scratch_dir}/none")
    assert ss.predict_stored(samples, f"{scratch_dir}/none").count() == 0

"""Recurrent sequence model of all series: search, stored weights, validation.

Samples are windows of 12 panel rows.  Settings are searched by Hyperband (Li
et al., 2018): brackets start from many settings with few epochs or few settings
with many, and each rung trains the best third three times as long.  A fit stops
after five epochs without a lower validation loss and keeps its best weights.

Samples lie in blocks of bounded size.  With one block, a fit runs its epochs
inside one task, and the fits of a rung share the cluster.  With more, every
epoch is a job in which each block trains from the same weights; their average,
weighted by rows, is the next epoch's start.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import REPORT_TASK
from panelcast.models import lstm
from panelcast.operators import features as ft
from panelcast.operators import metrics as mt
from panelcast.operators.splits import global_position
from panelcast.plans.master import stored_master
from panelcast.session import dataset_store, run_folder, ship_package
from panelcast.sources import json_report
from panelcast.sources.tables import is_complete

KEYS = ["uf", "especie_normalizada"]
COUNTS = ["n_estabelecimentos_sif", "n_estab_fert_ativos"]
TRAIN_SHARE = 0.8
BLOCK_ROWS = 50_000
PATIENCE = 5


@dataclass(frozen=True)
class Inputs:
    """What turns stored samples into network inputs: sizes of both key
    vocabularies and the training range of the target and the counts."""

    states: int
    classes: int
    low: tuple[float, ...]
    high: tuple[float, ...]

    @property
    def width(self) -> int:
        return 5 + self.states + self.classes

    def arrays(self, pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Steps of [target, month, quarter, counts, keys] in 0 to 1, and labels."""
        low, span = np.array(self.low), np.maximum(np.array(self.high) - self.low, 1e-9)
        steps = np.array([[v.tolist() for v in x] for x in pdf["x"]], float).reshape(len(pdf), -1, 3)
        X = np.zeros((*steps.shape[:2], self.width), np.float32)
        X[:, :, 0] = (steps[:, :, 0] - low[0]) / span[0]
        X[:, :, 1:3] = (steps[:, :, 1:] - 1) / [11, 3]
        X[:, :, 3:5] = ((pdf[COUNTS].to_numpy(float) - low[1:]) / span[1:])[:, None]
        for column, start in (("uf_index", 5), ("especie_index", 5 + self.states)):
            known = np.flatnonzero(pdf[column].notna())
            X[known, :, start + pdf[column].to_numpy()[known].astype(int)] = 1
        return X, ((pdf["y"].to_numpy(float) - low[0]) / span[0]).astype(np.float32)

    def heads(self, scaled: np.ndarray) -> np.ndarray:
        return scaled.astype(float) * (self.high[0] - self.low[0]) + self.low[0]


def split_samples(master: DataFrame) -> DataFrame:
    """Windows with their static inputs and position; by month, then series,
    the first 80% train."""
    windows = ft.sequence_windows(master).join(master.select(*KEYS, "data", *COUNTS), [*KEYS, "data"])
    placed = global_position(windows, ["data"], KEYS)
    n_train = int(TRAIN_SHARE * placed.count() + 1e-9)
    train = F.col("position") <= n_train
    for key, name in zip(KEYS, ("uf_index", "especie_index")):
        placed = placed.join(ft.key_index(placed.where(train), key, name), key, "left")
    return placed.withColumn("train", train)


def fit_inputs(samples: DataFrame) -> Inputs:
    """Vocabulary sizes and value ranges of the training samples."""
    target = F.concat(F.transform("x", lambda v: v[0]), F.array("y"))
    row = samples.where("train").agg(
        F.max("uf_index"), F.max("especie_index"), F.min(F.array_min(target)), *[F.min(c) for c in COUNTS],
        F.max(F.array_max(target)), *[F.max(c) for c in COUNTS]).first()
    return Inputs(row[0] + 1, row[1] + 1, tuple(map(float, row[2:5])), tuple(map(float, row[5:8])))


@dataclass(frozen=True)
class Trial:
    """One setting, and how far its training has come."""

    trial_id: int
    units_1: int
    units_2: int
    dense: int
    dropout_1: float
    dropout_2: float
    learning_rate: float
    state: np.ndarray | None = None
    steps: int = 0
    epochs: int = 0
    best: np.ndarray | None = None
    loss: float = math.inf
    waited: int = 0

    def dims(self, inputs: Inputs) -> tuple[int, int, int, int]:
        return inputs.width, self.units_1, self.units_2, self.dense

    def started(self, inputs: Inputs, seed: int) -> Trial:
        if self.state is not None:
            return self
        theta = lstm.init(*self.dims(inputs), seed=seed + self.trial_id).astype(np.float32)
        return replace(self, state=lstm.adam_start(theta), best=theta)

    def after_epoch(self, state: np.ndarray, steps: int, loss: float) -> Trial:
        """Keep the best weights; count epochs without a lower loss."""
        now = replace(self, state=state, steps=steps, epochs=self.epochs + 1)
        if loss < self.loss:
            return replace(now, best=state[0], loss=float(loss), waited=0)
        return replace(now, waited=self.waited + 1)

    def goes_on(self, epochs: int) -> bool:
        return self.epochs < epochs and self.waited < PATIENCE


def sample_setting(trial_id: int, seed: int = 42) -> Trial:
    """A random setting of the search space; the same for the same arguments."""
    rng = np.random.default_rng((seed, trial_id))
    return Trial(trial_id, int(rng.choice(np.arange(50, 151, 25))), int(rng.choice(np.arange(30, 91, 20))),
                 int(rng.choice(np.arange(20, 51, 10))), *(float(d) for d in rng.choice([0.2, 0.3, 0.4, 0.5], 2)),
                 float(rng.choice([0.01, 0.001, 0.0001])))


def brackets(max_epochs: int = 30, factor: int = 3) -> list[list[tuple[int, int]]]:
    """Per bracket its rungs, as (number of settings, epochs in all)."""
    top = int(math.log(max_epochs, factor) + 1e-9)
    found = []
    for s in range(top, -1, -1):
        n = math.ceil((top + 1) / (s + 1) * factor**s)
        found.append([(n // factor**i, round(max_epochs / factor ** (s - i))) for i in range(s + 1)])
    return found


def hyperband(sample: Callable[[int], Trial], advance: Callable[[Trial, int], Trial], max_epochs: int = 30,
              factor: int = 3, workers: int = 8) -> tuple[list[dict], Trial]:
    """Run all brackets; returns a row per fit and rung, and the best fit."""
    plan = brackets(max_epochs, factor)
    first = np.cumsum([0] + [rungs[0][0] for rungs in plan]).tolist()

    def run(bracket: int, pool: ThreadPoolExecutor) -> tuple[list[dict], list[Trial]]:
        rungs, rows, seen = plan[bracket], [], []
        alive = [sample(i) for i in range(first[bracket], first[bracket + 1])]
        for rung, (_, epochs) in enumerate(rungs):
            alive = sorted(pool.map(lambda t: advance(t, epochs), alive), key=lambda t: (t.loss, t.trial_id))
            stay = rungs[rung + 1][0] if rung + 1 < len(rungs) else 0
            rows += [{"bracket": bracket, "rung": rung, "trial_id": t.trial_id, "units_1": t.units_1,
                      "units_2": t.units_2, "dense": t.dense, "dropout_1": t.dropout_1, "dropout_2": t.dropout_2,
                      "learning_rate": t.learning_rate, "epochs": t.epochs, "val_mse": t.loss, "promoted": k < stay}
                     for k, t in enumerate(alive)]
            seen += alive[stay:]
            alive = alive[:stay]
        return rows, seen

    with ThreadPoolExecutor(len(plan)) as outer, ThreadPoolExecutor(workers) as pool:
        results = list(outer.map(lambda b: run(b, pool), range(len(plan))))
    best = min((t for _, seen in results for t in seen), key=lambda t: (t.loss, t.trial_id))
    return [row for rows, _ in results for row in rows], best


def _epoch(trial: Trial, X, y, inputs: Inputs, seed: int) -> tuple[np.ndarray, int]:
    return lstm.adam_epoch(trial.state, trial.steps, X, y, trial.dims(inputs), trial.learning_rate,
                           seed=seed + 1000 * trial.epochs, dropout=(trial.dropout_1, trial.dropout_2))


def _squares(trial: Trial, state: np.ndarray, X, y, inputs: Inputs) -> float:
    with np.errstate(all="ignore"):
        error = lstm.predict(state[0], X, trial.dims(inputs)) - y
        total = float((error.astype(float) ** 2).sum())
    return total if math.isfinite(total) else math.inf


def _fit_in_task(batches: Iterator[pd.DataFrame], trial: Trial, epochs: int, inputs: Inputs,
                 seed: int) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches)).sort_values("position")
    (X, y), (V, w) = (inputs.arrays(rows[rows["train"] == part]) for part in (True, False))
    while trial.goes_on(epochs):
        state, steps = _epoch(trial, X, y, inputs, seed)
        trial = trial.after_epoch(state, steps, _squares(trial, state, V, w, inputs) / max(1, len(w)))
    yield pd.DataFrame({"trial": [pickle.dumps(trial)]})


def _fit_block(batches: Iterator[pd.DataFrame], trial: Trial, inputs: Inputs, seed: int) -> Iterator[pd.DataFrame]:
    frames = [pdf for pdf in batches if len(pdf)]
    if frames:
        rows = pd.concat(frames).sort_values("position")
        state, steps = _epoch(trial, *inputs.arrays(rows), inputs, seed)
        yield pd.DataFrame({"part": [pickle.dumps((len(rows) * state.astype(float), len(rows), steps))]})


def _check_block(batches: Iterator[pd.DataFrame], trial: Trial, inputs: Inputs) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"squares": [_squares(trial, trial.state, *inputs.arrays(pdf), inputs)], "n": [len(pdf)]})


def advance(samples: DataFrame, inputs: Inputs, blocks: int, trial: Trial, epochs: int, seed: int = 42) -> Trial:
    """Train ``trial`` up to ``epochs`` epochs in all, unless it stops early."""
    trial = trial.started(inputs, seed)
    if not trial.goes_on(epochs):
        return trial
    if blocks == 1:
        task = partial(_fit_in_task, trial=trial, epochs=epochs, inputs=inputs, seed=seed)
        return pickle.loads(samples.coalesce(1).mapInPandas(task, "trial binary").collect()[0][0])
    block = F.floor((F.col("position") - 1) / BLOCK_ROWS)
    train = samples.where("train").repartition(blocks, block)
    while trial.goes_on(epochs):
        parts = train.mapInPandas(partial(_fit_block, trial=trial, inputs=inputs, seed=seed), "part binary")
        total, n, steps = parts.rdd.map(lambda r: pickle.loads(r[0])).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1], max(a[2], b[2])))
        state = (total / n).astype(np.float32)
        check = partial(_check_block, trial=replace(trial, state=state), inputs=inputs)
        squares, rows = samples.where("NOT train").mapInPandas(check, "squares double, n long") \
            .agg(F.sum("squares"), F.sum("n")).first()
        trial = trial.after_epoch(state, steps, (squares or 0.0) / max(1, rows or 0))
    return trial


MODEL_DDL = ("trial_id int, width int, units_1 int, units_2 int, dense int, val_mse double, states int, classes int, "
             "low array<double>, high array<double>, weights array<float>")
SEARCH_DDL = ("bracket int, rung int, trial_id int, units_1 int, units_2 int, dense int, dropout_1 double, "
              "dropout_2 double, learning_rate double, epochs int, val_mse double, promoted boolean")


def search_and_store(samples: DataFrame, folder: str, max_epochs: int = 30, seed: int = 42) -> None:
    """Search on stored ``samples``; write the search table and the best weights."""
    spark = samples.sparkSession
    ship_package(spark)
    n = samples.where("train").count()
    rows, model = [], []
    if n:
        inputs = fit_inputs(samples)
        fit = partial(advance, samples, inputs, -(-n // BLOCK_ROWS), seed=seed)
        rows, best = hyperband(lambda i: sample_setting(i, seed), lambda t, epochs: fit(t, epochs), max_epochs,
                               workers=spark.sparkContext.defaultParallelism)
        model = [(best.trial_id, *best.dims(inputs), best.loss, inputs.states, inputs.classes, list(inputs.low),
                  list(inputs.high), best.best.tolist())]
    columns = [c.split(" ")[0] for c in SEARCH_DDL.split(", ")]
    spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], SEARCH_DDL) \
        .write.mode("overwrite").parquet(f"{folder}/search")
    spark.createDataFrame(model, MODEL_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/model")


def predict_stored(samples: DataFrame, folder: str) -> DataFrame:
    """Predictions in heads for validation samples, by the weights in ``folder``."""
    ship_package(samples.sparkSession)
    stored = samples.sparkSession.read.parquet(f"{folder}/model").first()
    ddl = "uf string, especie_normalizada string, data date, actual double, prediction double"
    if stored is None:
        return samples.sparkSession.createDataFrame([], ddl)
    inputs = Inputs(stored["states"], stored["classes"], tuple(stored["low"]), tuple(stored["high"]))
    theta = np.array(stored["weights"], np.float32)
    dims = tuple(stored[c] for c in ("width", "units_1", "units_2", "dense"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            scaled = lstm.predict(theta, inputs.arrays(pdf)[0], dims)
            yield pdf[[*KEYS, "data"]].assign(actual=pdf["y"], prediction=inputs.heads(scaled))

    return samples.where("NOT train").mapInPandas(run, ddl)


def stored_search(spark: SparkSession, source_dir: str) -> str:
    """Folder of the samples, search table and best weights of ``source_dir``."""
    folder = f"{dataset_store(spark, source_dir)}/models/sequence"
    if not is_complete(spark, f"{folder}/model"):
        split_samples(stored_master(spark, source_dir)).write.mode("overwrite").parquet(f"{folder}/samples")
        search_and_store(spark.read.parquet(f"{folder}/samples"), folder)
    return folder


def sequence_model_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fit of the search per bracket and rung, with its best validation loss."""
    return spark.read.parquet(f"{stored_search(spark, source_dir)}/search")


def sequence_model_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation predictions of the best stored network; its MAE, RMSE, MAPE and
    R2 over all validation samples are written as a report."""
    folder = stored_search(spark, source_dir)
    path = run_folder(spark, "sequence_validation")
    predict_stored(spark.read.parquet(f"{folder}/samples"), folder).write.parquet(path)
    found = spark.read.parquet(path)
    report = found.agg(*mt.mae_rmse_columns("actual", "prediction"), mt.mape_column("actual", "prediction"),
                       mt.r2_column("actual", "prediction"))
    scores = F.create_map(F.lit("MAE"), "mae", F.lit("RMSE"), "rmse", F.lit("MAPE (%)"), "mape", F.lit("R2"), "r2")
    json_report.write_report(
        report.select(F.lit(REPORT_TASK).alias("task"), F.lit("sequence_model").alias("scenario"), scores.alias("metrics")),
        f"{dataset_store(spark, source_dir)}/reports/sequence_validation")
    return found

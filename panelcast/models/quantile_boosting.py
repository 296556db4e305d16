"""Boosted trees for quantiles or the mean, fitted over all rows of a DataFrame.

Rows are binned once into numpy blocks of bounded size.  For every tree level,
rows and the pull of their label (above or below its prediction, or by how
much) are counted per node and feature bin; residual counts then give the leaf
values.  All of these are integers of bounded number that merge in any order,
and bins come from rows chosen by their key, so a fit depends neither on how
rows are partitioned nor on their order.

A table of one block is fitted inside one task.  A larger one is cached as an RDD
of blocks, because each block hands a whole array to a tree reduction,
thousands of times; a checkpoint every few trees bounds what a lost executor
costs.  Both run the same steps.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_TREE_PARAMS, TreeParams
from panelcast.session import checkpoint_dir, ship_package

TREES_PER_CHECKPOINT = 25
BLOCK_ROWS = 50_000
SAMPLE_ROWS = 50_000  # that decide the borders of bins
NO_SPLIT = np.iinfo(np.int64).max
# Residual buckets: width factor, smallest size told from zero, buckets per sign.
WIDTH, SMALLEST, BUCKETS = 1.01, 1e-6, 4096
STEPS = 2.0**30  # to which residuals are rounded within the labels' span


@dataclass
class QuantileTrees:
    """Ensemble of one quantile, or of the mean (``alpha`` is None): complete
    trees, their nodes in level order.  ``gain`` is what each split gained."""

    alpha: float | None
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        tree = np.arange(len(self.value))
        node = np.zeros((len(X), len(tree)), dtype=np.int64)
        inner = self.feature.shape[1]
        for _ in range(int(np.log2(inner + 1))):
            x = np.take_along_axis(X, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (x > self.threshold[tree, node])
        return self.base + self.value[tree, node - inner].sum(axis=1)

    def importances(self, n_features: int) -> np.ndarray:
        """Share of every feature in the gain of all splits; 0 without splits."""
        total = np.bincount(self.feature.ravel(), self.gain.ravel(), n_features)
        return total / (total.sum() or 1.0)


@dataclass
class Block:
    """Binned rows: bin codes per feature, label, sampling key, predictions."""

    codes: np.ndarray
    y: np.ndarray
    key: np.ndarray
    fitted: np.ndarray

    def nodes(self, levels) -> np.ndarray:
        """Position of every row within the level below ``levels``."""
        node = np.zeros(len(self.y), dtype=np.int64)
        for feature, code in levels:
            own = self.codes[np.arange(len(node)), feature[node]]
            node = 2 * node + (own > code[node])
        return node

    def drawn(self, tree: int, share: float) -> np.ndarray:
        """The rows a tree learns from, chosen by their key alone."""
        z = self.key + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z ^= z >> np.uint64(27)
        return (z >> np.uint64(40)).astype(float) < share * 2.0**24


def _encode(batches: Iterator[pd.DataFrame], names, edges, starts, bases) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        codes = np.empty((len(pdf), len(names)), dtype=np.int32)
        for i, name in enumerate(names):
            x = pdf[name].to_numpy(float)
            codes[:, i] = starts[i] + np.where(np.isnan(x), 0, np.searchsorted(edges[i], x))
        y = pdf["_label"].to_numpy(float)
        block = Block(codes, y, pdf["_key"].to_numpy(np.int64).view(np.uint64),
                      np.repeat(np.asarray(bases)[:, None], len(y), axis=1))
        yield pd.DataFrame({"block": [pickle.dumps(block)]})


def _level_counts(blocks, trees, columns, tree, fit):
    """[quantile, (rows, pull of their labels), node, code] of a partition."""
    nodes = 2 ** len(trees[0])
    total = np.zeros((len(trees), 2, nodes * fit.n_codes), dtype=np.int64)
    for b in blocks:
        use = b.drawn(tree, fit.params.subsample)
        codes = b.codes[use][:, columns].astype(np.int64)
        for q, levels in enumerate(trees):
            cell = (b.nodes(levels)[use][:, None] * fit.n_codes + codes).ravel()
            pull = (b.y - b.fitted[q])[use]
            pull = pull > 0 if fit.alphas[q] is not None else np.rint(pull / fit.unit)
            total[q, 0] += np.bincount(cell, minlength=nodes * fit.n_codes)
            total[q, 1] += np.bincount(cell, np.repeat(pull, len(columns)), nodes * fit.n_codes).astype(np.int64)
    yield total.reshape(len(trees), 2, nodes, fit.n_codes)


def _leaf_residuals(blocks, trees, tree, fit):
    """Counts of residual buckets per quantile and leaf, as (cells, counts)."""
    leaves = 2 ** len(trees[0])
    found = (np.empty(0, np.int64), np.empty(0, np.int64))
    for b in blocks:
        use = b.drawn(tree, fit.params.subsample)
        for q, levels in enumerate(trees):
            if fit.alphas[q] is None:
                continue
            r = (b.y - b.fitted[q])[use]
            size = np.ceil(np.log(np.maximum(np.abs(r), SMALLEST) / SMALLEST) / np.log(WIDTH))
            bucket = (np.sign(r) * np.minimum(size, BUCKETS)).astype(np.int64)
            cell = (q * leaves + b.nodes(levels)[use]) * (2 * BUCKETS + 1) + bucket + BUCKETS
            found = _merge(found, np.unique(cell, return_counts=True))
    yield found


def _merge(a, b):
    cells, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return cells, np.bincount(at, np.concatenate([a[1], b[1]]), len(cells)).astype(np.int64)


def _add_tree(block: Block, trees, values) -> Block:
    fitted = np.stack([f + v[block.nodes(levels)]
                       for f, levels, v in zip(block.fitted, trees, values)])
    return Block(block.codes, block.y, block.key, fitted)


def best_splits(counts: np.ndarray, alpha: float | None, starts: np.ndarray, min_rows: int,
                min_gain: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and last left-hand code with the largest gain, and that gain."""
    ends = np.append(starts[1:], counts.shape[2])
    feature_of = np.repeat(np.arange(len(starts)), ends - starts)
    running = np.concatenate([np.zeros_like(counts[:, :, :1]), counts.cumsum(axis=2)], axis=2)
    left = running[:, :, 1:] - running[:, :, starts[feature_of]]
    whole = running[:, :, ends[feature_of]] - running[:, :, starts[feature_of]]

    def score(part):
        # the pinball gradient is alpha above the prediction, alpha - 1 below
        shift = 0.0 if alpha is None else 1 - alpha
        return (part[1] - shift * part[0]) ** 2 / (part[0] + 1.0)

    right = whole - left
    gain = score(left) + score(right) - score(whole)
    gain[(left[0] < min_rows) | (right[0] < min_rows)] = -np.inf
    code = gain.argmax(axis=1)
    best = gain[np.arange(len(code)), code]
    split = best > min_gain
    return np.where(split, feature_of[code], 0), np.where(split, code, NO_SPLIT), np.where(split, best, 0.0)


def leaf_quantiles(found, alphas: Sequence[float], leaves: int) -> np.ndarray:
    """The wanted quantile of every leaf's residuals; 0 for a leaf without rows."""
    out = np.zeros((len(alphas), leaves))
    owner, bucket = np.divmod(found[0], 2 * BUCKETS + 1)
    for cell in np.unique(owner):
        q, leaf = divmod(int(cell), leaves)
        mine = owner == cell
        upto = found[1][mine].cumsum()
        b = bucket[mine][np.searchsorted(upto, alphas[q] * upto[-1])] - BUCKETS
        out[q, leaf] = np.sign(b) * SMALLEST * WIDTH ** (abs(b) - 0.5) if b else 0.0
    return out


@dataclass
class Fit:
    """What every task needs to know of a fit."""

    alphas: Sequence[float | None]
    starts: np.ndarray
    limits: np.ndarray
    unit: float
    params: TreeParams

    @property
    def n_codes(self) -> int:
        return len(self.limits)


class HeldRows:
    """Blocks of one task."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks

    def total(self, count, merge):
        return next(count(self.blocks))

    def add(self, trees, values) -> None:
        self.blocks = [_add_tree(b, trees, values) for b in self.blocks]


class SpreadRows:
    """Blocks of many tasks, cached after every tree."""

    def __init__(self, blocks):
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.before, self.trees = None, 0

    def total(self, count, merge):
        found = self.blocks.mapPartitions(count).treeReduce(merge)
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return found

    def add(self, trees, values) -> None:
        self.before, self.trees = self.blocks, self.trees + 1
        self.blocks = self.blocks.map(partial(_add_tree, trees=trees, values=values)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        if self.trees % TREES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()

    def release(self) -> None:
        for cached in (self.before, self.blocks):
            if cached is not None:
                cached.unpersist()


def _boost(rows: HeldRows | SpreadRows, fit: Fit) -> list[tuple[np.ndarray, ...]]:
    """Per quantile the features, thresholds, leaf values and gains of all trees."""
    p, n_features = fit.params, len(fit.starts)
    leaves, ensembles = 2**p.max_depth, [([], [], [], []) for _ in fit.alphas]
    weight = [1.0 if a is not None else fit.unit for a in fit.alphas]
    for t in range(p.n_estimators):
        rng = np.random.default_rng((p.seed, t))
        columns = np.sort(rng.permutation(n_features)[:max(1, round(p.colsample_bytree * n_features))])
        trees, gains = [[] for _ in fit.alphas], [[] for _ in fit.alphas]
        for _ in range(p.max_depth):
            counts = rows.total(partial(_level_counts, trees=trees, columns=columns, tree=t, fit=fit), np.add)
            scaled = [np.stack([c[0], c[1] * w]) for c, w in zip(counts, weight)]
            splits = [best_splits(c, a, fit.starts, p.min_child_weight, p.gamma) for c, a in zip(scaled, fit.alphas)]
            trees = [levels + [(feature, code)] for levels, (feature, code, _) in zip(trees, splits)]
            gains = [before + [gain] for before, (_, _, gain) in zip(gains, splits)]
        values = np.zeros((len(trees), leaves))
        if any(a is not None for a in fit.alphas):
            found = rows.total(partial(_leaf_residuals, trees=trees, tree=t, fit=fit), _merge)
            values = leaf_quantiles(found, fit.alphas, leaves)
        if None in fit.alphas:
            counts = rows.total(partial(_level_counts, trees=trees, columns=columns[:1], tree=t, fit=fit), np.add)
            for q in [q for q, a in enumerate(fit.alphas) if a is None]:
                n, pull = counts[q].sum(axis=2)
                values[q] = pull * fit.unit / (n + 1.0)
        values *= p.learning_rate
        for (feature, threshold, value, gain), levels, v, g in zip(ensembles, trees, values, gains):
            code = np.concatenate([c for _, c in levels])
            feature.append(np.concatenate([f for f, _ in levels]))
            threshold.append(np.where(code == NO_SPLIT, np.inf, fit.limits[np.minimum(code, fit.n_codes - 1)]))
            value.append(v)
            gain.append(np.concatenate(g))
        rows.add(trees, values)
    return [tuple(map(np.array, parts)) for parts in ensembles]


def _boost_in_task(batches: Iterator[pd.DataFrame], fit: Fit) -> Iterator[pd.DataFrame]:
    blocks = [pickle.loads(b) for pdf in batches for b in pdf["block"]]
    if blocks:
        yield pd.DataFrame({"trees": [pickle.dumps(_boost(HeldRows(blocks), fit))]})


def fit_quantile_trees(data: DataFrame, names: Sequence[str], label: str, id_cols: Sequence[str],
                       alphas: Sequence[float | None], params: TreeParams = DEFAULT_TREE_PARAMS,
                       max_bins: int = 64) -> list[QuantileTrees]:
    """Fit one ensemble per entry of ``alphas``: by pinball loss for a quantile,
    by squared error for None.

    ``max_bins`` bounds the split points tried per feature.  Rows without a
    label are left out; without any row the ensembles have no tree and
    predict 0.  The number of partitions follows the number of rows.
    """
    spark = data.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    rows = data.where(F.col(label).isNotNull()).select(
        *[F.col(n).cast("double").alias(n) for n in names],
        F.col(label).cast("double").alias("_label"), F.xxhash64(*id_cols).alias("_key"))
    n, low, high = rows.agg(F.count("*"), F.min("_label"), F.max("_label")).first()
    if not n:
        inner = 2**params.max_depth - 1
        return [QuantileTrees(a, 0.0, np.empty((0, inner), np.int64), np.empty((0, inner)),
                              np.empty((0, inner + 1)), np.empty((0, inner))) for a in alphas]
    share = min(1.0, SAMPLE_ROWS / n)
    sample = rows.where(F.expr("pmod(xxhash64(_key), 1L << 40)") <= int(share * 2**40)).toPandas()
    y = np.sort(sample["_label"].to_numpy()) if len(sample) else np.array([low, high])
    bases = [float(y.mean() if a is None else np.quantile(y, a, method="inverted_cdf")) for a in alphas]
    ranks = np.arange(1, max_bins) / max_bins
    columns = [sample[name].dropna().to_numpy() for name in names]
    edges = [np.unique(np.quantile(x, ranks, method="inverted_cdf")) if len(x) else x for x in columns]
    starts = np.cumsum([0] + [len(e) + 1 for e in edges])[:-1]
    limits = np.concatenate([np.append(e, np.inf) for e in edges])
    fit = Fit(tuple(alphas), starts, limits, max(high - low, SMALLEST) / STEPS, params)
    parts = -(-n // BLOCK_ROWS)
    blocks = rows.repartition(parts).mapInPandas(
        partial(_encode, names=list(names), edges=edges, starts=starts, bases=bases), "block binary")
    if parts == 1:
        fitted = pickle.loads(blocks.mapInPandas(partial(_boost_in_task, fit=fit), "trees binary").collect()[0][0])
    else:
        spread = SpreadRows(blocks.rdd.map(lambda r: pickle.loads(r[0])))
        fitted = _boost(spread, fit)
        spread.release()
    return [QuantileTrees(a, b, *arrays) for a, b, arrays in zip(alphas, bases, fitted)]


def save_quantile_trees(spark: SparkSession, model: QuantileTrees, path: str) -> None:
    """Store one ensemble as a Parquet table with a row per tree."""
    rows = [(model.alpha, model.base, i, f.tolist(), t.tolist(), v.tolist(), g.tolist())
            for i, (f, t, v, g) in enumerate(zip(model.feature, model.threshold, model.value, model.gain))]
    spark.createDataFrame(rows, "alpha double, base double, tree int, feature array<int>, "
                                "threshold array<double>, value array<double>, gain array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def load_quantile_trees(spark: SparkSession, path: str) -> QuantileTrees:
    """Load an ensemble stored by :func:`save_quantile_trees`."""
    rows = spark.read.parquet(path).orderBy("tree").collect()
    if not rows:
        return QuantileTrees(0.5, 0.0, np.empty((0, 1), np.int64), np.empty((0, 1)), np.empty((0, 2)),
                             np.empty((0, 1)))
    return QuantileTrees(rows[0]["alpha"], rows[0]["base"],
                         *(np.array([r[c] for r in rows]) for c in ("feature", "threshold", "value", "gain")))

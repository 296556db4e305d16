"""Tree ensembles exported from saved MLlib models, for scoring in workers.

MLlib models cannot be called from a Python worker, and a recursive
forecast needs one call per step.  A saved tree model stores its nodes as a
Parquet table; that table is small (bounded by trees × nodes, not by data),
so it is read once, turned into flat numpy arrays and shipped to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession


@dataclass
class FlatTree:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        node = np.zeros(X.shape[0], dtype=np.int64)
        rows = np.arange(X.shape[0])
        while True:
            inner = self.left[node] >= 0
            if not inner.any():
                return self.value[node]
            f = self.feature[node[inner]]
            go_left = X[rows[inner], f] <= self.threshold[node[inner]]
            node[inner] = np.where(go_left, self.left[node[inner]], self.right[node[inner]])


def _flatten(nodes: list[dict]) -> FlatTree:
    by_id = {r["id"]: r for r in nodes}
    ids = sorted(by_id)
    pos = {i: k for k, i in enumerate(ids)}
    n = len(ids)
    feat = np.zeros(n, dtype=np.int64)
    thr = np.zeros(n)
    left = np.full(n, -1, dtype=np.int64)
    right = np.full(n, -1, dtype=np.int64)
    val = np.zeros(n)
    for i in ids:
        r = by_id[i]
        k = pos[i]
        val[k] = r["prediction"]
        if r["leftChild"] >= 0:
            left[k], right[k] = pos[r["leftChild"]], pos[r["rightChild"]]
            feat[k] = r["split"]["featureIndex"]
            thr[k] = r["split"]["leftCategoriesOrThreshold"][0]
    root = pos[min(ids)]
    if root != 0:
        raise ValueError("unexpected node numbering")
    return FlatTree(feat, thr, left, right, val)


def load_ensemble(spark: SparkSession, path: str) -> tuple[list[FlatTree], np.ndarray]:
    """Trees and weights of a saved MLlib tree model (single tree or GBT)."""
    data = spark.read.parquet(f"{path}/data")
    rows = [r.asDict(recursive=True) for r in data.collect()]
    if "treeID" in rows[0]:
        groups: dict[int, list[dict]] = {}
        for r in rows:
            groups.setdefault(r["treeID"], []).append(r["nodeData"])
        meta = spark.read.parquet(f"{path}/treesMetadata").collect()
        weights = {m[0]: float(m[2]) for m in meta}
        ids = sorted(groups)
        return [_flatten(groups[i]) for i in ids], np.array([weights[i] for i in ids])
    return [_flatten(rows)], np.array([1.0])


def predict_ensemble(trees: list[FlatTree], weights: np.ndarray, X: np.ndarray) -> np.ndarray:
    out = np.zeros(X.shape[0])
    for t, w in zip(trees, weights):
        out += w * t.predict(X)
    return out

"""A compact histogram gradient-boosting kernel for one small series.

It runs inside Spark tasks (``applyInPandas`` over one series at a time), so
it only ever sees a few hundred rows.  Trees are grown level-wise on binned
features; each level is one vectorised ``bincount`` over all nodes at once.
Two losses are supported: squared error and the pinball (quantile) loss,
whose leaf values are the quantile of the residuals in the leaf.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LAMBDA = 1.0


def make_edges(X: np.ndarray, max_bins: int = 64) -> list[np.ndarray]:
    """Candidate split values per feature: unique values, or quantiles."""
    edges = []
    for j in range(X.shape[1]):
        col = X[:, j]
        col = col[np.isfinite(col)]
        u = np.unique(col)
        if len(u) > max_bins:
            u = np.unique(np.quantile(col, np.linspace(0, 1, max_bins)))
        edges.append(u.astype(float))
    return edges


def bin_matrix(X: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin index per value: x <= edges[b] exactly when bin(x) <= b."""
    out = np.empty(X.shape, dtype=np.int64)
    for j, e in enumerate(edges):
        col = np.nan_to_num(X[:, j], nan=-np.inf)
        out[:, j] = np.searchsorted(e, col, side="left")
    return out


class _ValidPositions(dict):
    """Flat (feature, bin) histogram positions where a split can fall, for a
    given tuple of feature columns: bins below each feature's last edge.
    Positions keep their flat order, so the first best split is unchanged."""

    def __init__(self, edges: list[np.ndarray], nb: int):
        super().__init__()
        self.edges, self.nb = edges, nb

    def __missing__(self, cols: tuple) -> np.ndarray:
        pos = [k * self.nb + b for k, j in enumerate(cols)
               for b in range(max(len(self.edges[j]) - 1, 0))]
        arr = np.asarray(pos, dtype=np.int64)
        self[cols] = arr
        return arr


@dataclass
class Booster:
    """Fitted ensemble: complete binary trees stored as flat arrays."""

    edges: list[np.ndarray]
    depth: int
    base: float
    learning_rate: float
    feats: list[np.ndarray] = field(default_factory=list)
    thrs: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    gains: np.ndarray | None = None

    def predict_binned(self, B: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        out = np.full(B.shape[0], self.base, dtype=float)
        k = len(self.feats) if n_trees is None else n_trees
        rows = np.arange(B.shape[0])
        for t in range(k):
            node = np.zeros(B.shape[0], dtype=np.int64)
            f, th = self.feats[t], self.thrs[t]
            for _ in range(self.depth):
                node = 2 * node + 1 + (B[rows, f[node]] > th[node])
            out += self.learning_rate * self.leaves[t][node - (2 ** self.depth - 1)]
        return out

    def predict(self, X: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        return self.predict_binned(bin_matrix(X, self.edges), n_trees)


def _tree_output(B, rows, f, th, depth):
    node = np.zeros(len(rows), dtype=np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (B[rows, f[node]] > th[node])
    return node - (2 ** depth - 1)


def _leaf_values(leaf: np.ndarray, resid: np.ndarray, n_leaves: int, loss: str,
                 alpha: float) -> np.ndarray:
    vals = np.zeros(n_leaves)
    if loss == "squared":
        s = np.bincount(leaf, weights=resid, minlength=n_leaves)
        c = np.bincount(leaf, minlength=n_leaves)
        return s / (c + LAMBDA)
    order = np.lexsort((resid, leaf))
    lv, rv = leaf[order], resid[order]
    starts = np.searchsorted(lv, np.arange(n_leaves), side="left")
    ends = np.searchsorted(lv, np.arange(n_leaves), side="right")
    for i in np.nonzero(ends > starts)[0]:
        vals[i] = np.quantile(rv[starts[i]:ends[i]], alpha)
    return vals


def fit(
    X: np.ndarray,
    y: np.ndarray,
    n_estimators: int = 500,
    learning_rate: float = 0.05,
    max_depth: int = 5,
    subsample: float = 0.8,
    colsample_bytree: float = 0.7,
    gamma: float = 0.0,
    min_child_weight: float = 1.0,
    loss: str = "squared",
    alpha: float = 0.5,
    seed: int = 42,
    X_val: np.ndarray | None = None,
    y_val: np.ndarray | None = None,
    early_stopping_rounds: int | None = None,
    max_bins: int = 64,
) -> tuple[Booster, int, float | None]:
    """Fit a booster; returns (model, best round count, best validation RMSE).

    With validation data and ``early_stopping_rounds`` the fit stops once the
    validation RMSE has not improved for that many rounds and keeps the trees
    up to the best round.
    """
    rng = np.random.default_rng(seed)
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, p = X.shape
    edges = make_edges(X, max_bins)
    B = bin_matrix(X, edges)
    nb = max(len(e) for e in edges) + 1 if edges else 1
    depth = int(max_depth)
    base = float(np.mean(y)) if loss == "squared" else float(np.quantile(y, alpha))
    model = Booster(edges, depth, base, learning_rate)
    valid_flat = _ValidPositions(edges, nb)
    cols_key = tuple
    gains = np.zeros(p)
    pred = np.full(n, base)
    has_val = X_val is not None and y_val is not None and len(y_val) > 0
    if has_val:
        Bv = bin_matrix(np.asarray(X_val, dtype=float), edges)
        yv = np.asarray(y_val, dtype=float)
        pv = np.full(len(yv), base)
    best_rmse, best_round, since = np.inf, 0, 0
    n_internal = 2 ** depth - 1
    n_cols = max(1, int(round(colsample_bytree * p)))
    for t in range(int(n_estimators)):
        if subsample < 1.0:
            rows = np.nonzero(rng.random(n) < subsample)[0]
            if len(rows) == 0:
                rows = np.arange(n)
        else:
            rows = np.arange(n)
        cols = np.sort(rng.choice(p, size=n_cols, replace=False)) if n_cols < p else np.arange(p)
        if loss == "squared":
            g = pred[rows] - y[rows]
        else:
            g = np.where(y[rows] < pred[rows], 1.0 - alpha, -alpha)
        f_arr = np.zeros(n_internal, dtype=np.int64)
        th_arr = np.full(n_internal, nb + 1, dtype=np.int64)
        node = np.zeros(len(rows), dtype=np.int64)
        Bs = B[rows][:, cols]
        for level in range(depth):
            first = 2 ** level - 1
            active, local, cnt = np.unique(node, return_inverse=True, return_counts=True)
            # a node with fewer than 2 * min_child_weight rows cannot split
            can = cnt >= 2 * min_child_weight
            if not can.any():
                node = (node + 1) * 2 ** (depth - level) - 1
                break
            if not can.all():
                keep = can[local]
                active, local = np.unique(node[keep], return_inverse=True)
            else:
                keep = slice(None)
            n_act = len(active)
            idx = (local[:, None] * len(cols) + np.arange(len(cols))[None, :]) * nb + Bs[keep]
            size = n_act * len(cols) * nb
            G = np.bincount(idx.ravel(), weights=np.repeat(g[keep], len(cols)),
                            minlength=size).reshape(n_act, len(cols), nb)
            H = np.bincount(idx.ravel(), minlength=size).reshape(n_act, len(cols), nb).astype(float)
            GL, HL = np.cumsum(G, axis=2), np.cumsum(H, axis=2)
            Gt, Ht = GL[:, :, -1:], HL[:, :, -1:]
            vi = valid_flat[cols_key(cols)]
            GLv, HLv = GL.reshape(n_act, -1)[:, vi], HL.reshape(n_act, -1)[:, vi]
            fi = vi // nb
            Gtv, Htv = Gt[:, fi, 0], Ht[:, fi, 0]
            GR, HR = Gtv - GLv, Htv - HLv
            gain = GLv ** 2 / (HLv + LAMBDA) + GR ** 2 / (HR + LAMBDA) - Gtv ** 2 / (Htv + LAMBDA)
            ok = (HLv >= min_child_weight) & (HR >= min_child_weight)
            gain = np.where(ok, gain, -np.inf)
            if gain.shape[1] == 0:
                node = (node + 1) * 2 ** (depth - level) - 1
                break
            bk = np.argmax(gain, axis=1)
            bgain = gain[np.arange(n_act), bk]
            best = vi[bk]
            split = np.isfinite(bgain) & (0.5 * bgain > gamma)
            if not split.any():
                # no node can split: every row descends left to the last level
                node = (node + 1) * 2 ** (depth - level) - 1
                break
            bf, bb = best // nb, best % nb
            ks = np.nonzero(split)[0]
            f_arr[active[ks]] = cols[bf[ks]]
            th_arr[active[ks]] = bb[ks]
            np.add.at(gains, cols[bf[ks]], 0.5 * bgain[ks])
            node = 2 * node + 1 + (B[rows, f_arr[node]] > th_arr[node])
        leaf = node - n_internal
        resid = y[rows] - pred[rows]
        vals = _leaf_values(leaf, resid, 2 ** depth, loss, alpha)
        model.feats.append(f_arr)
        model.thrs.append(th_arr)
        model.leaves.append(vals)
        all_leaf = _tree_output(B, np.arange(n), f_arr, th_arr, depth)
        pred = pred + learning_rate * vals[all_leaf]
        if has_val:
            pv = pv + learning_rate * vals[_tree_output(Bv, np.arange(len(yv)), f_arr, th_arr, depth)]
            rmse = float(np.sqrt(np.mean((yv - pv) ** 2)))
            if rmse < best_rmse - 1e-12:
                best_rmse, best_round, since = rmse, t + 1, 0
            else:
                since += 1
                if early_stopping_rounds and since >= early_stopping_rounds:
                    break
    if has_val and early_stopping_rounds:
        keep = max(best_round, 1)
        model.feats, model.thrs, model.leaves = model.feats[:keep], model.thrs[:keep], model.leaves[:keep]
    else:
        best_round = len(model.feats)
    model.gains = gains
    return model, best_round, (best_rmse if has_val else None)


def tune_many(X: np.ndarray, y: np.ndarray, X_val: np.ndarray, y_val: np.ndarray,
              trials: list[dict], seed: int = 42, early_stopping_rounds: int = 50,
              max_bins: int = 64) -> list[tuple[float, int]]:
    """Fit many squared-error trials on one series at once.

    All trials advance one boosting round together: each level's histograms
    of every (trial, node) pair come from one ``bincount``.  Every trial uses
    its own random stream, drawn exactly as :func:`fit` draws it, so refitting
    a trial's parameters with :func:`fit` reproduces its validation RMSE.
    Returns (best validation RMSE, best round count) per trial.
    """
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, p = X.shape
    edges = make_edges(X, max_bins)
    B = bin_matrix(X, edges)
    Bv = bin_matrix(np.asarray(X_val, dtype=float), edges)
    yv = np.asarray(y_val, dtype=float)
    nv = len(yv)
    nb = max(len(e) for e in edges) + 1 if edges else 1
    T = len(trials)
    n_est = np.array([int(t["n_estimators"]) for t in trials])
    lr = np.array([float(t["learning_rate"]) for t in trials])
    depth = np.array([int(t["max_depth"]) for t in trials])
    sub = np.array([float(t["subsample"]) for t in trials])
    colf = np.array([float(t["colsample_bytree"]) for t in trials])
    gam = np.array([float(t["gamma"]) for t in trials])
    mcw = np.array([float(t["min_child_weight"]) for t in trials])
    rngs = [np.random.default_rng(seed) for _ in trials]
    D = int(depth.max())
    n_int = 2 ** D - 1
    base = float(np.mean(y))
    pred = np.full((T, n), base)
    pv = np.full((T, nv), base)
    best = np.full(T, np.inf)
    best_round = np.zeros(T, dtype=np.int64)
    since = np.zeros(T, dtype=np.int64)
    alive = np.ones(T, dtype=bool)
    n_cols = np.maximum(1, np.round(colf * p).astype(int))
    for r in range(int(n_est.max())):
        alive &= r < n_est
        act = np.nonzero(alive)[0]
        if len(act) == 0:
            break
        A = len(act)
        w = np.zeros((A, n), dtype=bool)
        cmask = np.zeros((A, p), dtype=bool)
        for i, a in enumerate(act):
            rg = rngs[a]
            if sub[a] < 1.0:
                m = rg.random(n) < sub[a]
                if not m.any():
                    m[:] = True
            else:
                m = np.ones(n, dtype=bool)
            w[i] = m
            if n_cols[a] < p:
                cmask[i, rg.choice(p, size=n_cols[a], replace=False)] = True
            else:
                cmask[i] = True
        g_all = pred[act] - y[None, :]
        feat = np.zeros((A, n_int), dtype=np.int64)
        thr = np.full((A, n_int), nb + 1, dtype=np.int64)
        ti, ri = np.nonzero(w)
        gi = g_all[ti, ri]
        node = np.zeros(len(ti), dtype=np.int64)
        for level in range(D):
            grow = depth[act[ti]] > level
            if not grow.any():
                break
            sel = np.nonzero(grow)[0]
            key = ti[sel] * (2 ** level) + (node[sel] - (2 ** level - 1))
            cnt = np.bincount(key, minlength=A * 2 ** level)
            # a node with fewer than 2 * min_child_weight rows cannot split
            can = (cnt > 0) & (cnt >= 2 * np.repeat(mcw[act], 2 ** level))
            if not can.any():
                break
            keep = can[key]
            sel = sel[keep]
            groups, local = np.flatnonzero(can), (np.cumsum(can) - 1)[key[keep]]
            ng = len(groups)
            idx = ((local[:, None] * p + np.arange(p)[None, :]) * nb + B[ri[sel]]).ravel()
            size = ng * p * nb
            G = np.bincount(idx, weights=np.repeat(gi[sel], p), minlength=size).reshape(-1, nb)
            H = np.bincount(idx, minlength=size).reshape(-1, nb)
            # Most bins of a small node hold no row, and a split there equals the one
            # at the last bin before that does: only bins with rows are compared.
            used = np.flatnonzero(H)
            GL, HL = np.cumsum(G, axis=1), np.cumsum(H, axis=1)
            row = used // nb
            of = row // p
            Gt, Ht = GL[row, -1], HL[row, -1]
            GL, HL = GL.ravel()[used], HL.ravel()[used]
            GR, HR = Gt - GL, Ht - HL
            gain = GL ** 2 / (HL + LAMBDA) + GR ** 2 / (HR + LAMBDA) - Gt ** 2 / (Ht + LAMBDA)
            g_trial = groups // (2 ** level)
            g_node = groups % (2 ** level) + (2 ** level - 1)
            mc = mcw[act[g_trial]][of]
            ok = (HL >= mc) & (HR >= mc) & cmask[g_trial].ravel()[row]
            gain = np.where(ok, gain, -np.inf)
            bg = np.maximum.reduceat(gain, np.searchsorted(of, np.arange(ng)))
            top = np.flatnonzero(gain == bg[of])
            bi = used[top[np.searchsorted(of[top], np.arange(ng))]]  # the first best of each node
            split = np.isfinite(bg) & (0.5 * bg > gam[act[g_trial]])
            ks = np.nonzero(split)[0]
            feat[g_trial[ks], g_node[ks]] = bi[ks] // nb % p
            thr[g_trial[ks], g_node[ks]] = bi[ks] % nb
            node = 2 * node + 1 + (B[ri, feat[ti, node]] > thr[ti, node])
        # rows of trees that stopped early keep descending left to depth D
        while True:
            short = node < n_int
            if not short.any():
                break
            node[short] = 2 * node[short] + 1 + (B[ri[short], feat[ti[short], node[short]]]
                                                  > thr[ti[short], node[short]])
        L = 2 ** D
        leaf = node - n_int
        resid = -gi
        s = np.bincount(ti * L + leaf, weights=resid, minlength=A * L).reshape(A, L)
        c = np.bincount(ti * L + leaf, minlength=A * L).reshape(A, L)
        vals = s / (c + LAMBDA)

        def traverse(BB, m):
            nd = np.zeros((A, m), dtype=np.int64)
            ar = np.arange(A)[:, None]
            cols_idx = np.arange(m)[None, :]
            for _ in range(D):
                f = feat[ar, nd]
                nd = 2 * nd + 1 + (BB[cols_idx, f] > thr[ar, nd])
            return nd - n_int

        lt = traverse(B, n)
        pred[act] += lr[act][:, None] * vals[np.arange(A)[:, None], lt]
        lvv = traverse(Bv, nv)
        pv[act] += lr[act][:, None] * vals[np.arange(A)[:, None], lvv]
        rmse = np.sqrt(np.mean((yv[None, :] - pv[act]) ** 2, axis=1))
        improved = rmse < best[act] - 1e-12
        best[act[improved]] = rmse[improved]
        best_round[act[improved]] = r + 1
        since[act[improved]] = 0
        since[act[~improved]] += 1
        if early_stopping_rounds:
            alive[act[since[act] >= early_stopping_rounds]] = False
    return [(float(best[i]), int(best_round[i])) for i in range(T)]

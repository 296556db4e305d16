"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics are computed for every whole text in Spark tasks.  The trees are
fitted on a bounded sample of labelled documents and flattened into arrays, so
that a task scores a batch with a few array look-ups per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import words as W
from panelcast.llm.tables import keep, lookup
from panelcast.session import ship_package

SAMPLE_ROWS = 20_000
TREES = 60
DEPTH = 4
HISTOGRAM_BINS = 64
RATE = 0.2
RIDGE = 1.0
FEATURE_SHARE = 0.5  # of the statistics, drawn anew for each tree

#: Byte classes counted per text: upper case, digits, sentence marks, other
#: signs, line ends, and bytes of letters beyond A-Z.
_CLASSES = np.zeros((6, 256), np.int8)
_CLASSES[0, 65:91] = 1
_CLASSES[1, 48:58] = 1
_CLASSES[2, [ord(c) for c in ".,;:'\"-"]] = 1
_CLASSES[3, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-"]] = 1
_CLASSES[4, 10] = 1
_CLASSES[5, 128:] = 1

STATISTICS = (
    "log_bytes", "upper", "digits", "marks", "signs", "line_ends", "other_letters", "log_words",
    "word_bytes", "distinct_words", "top_word", "same_as_before", "distinct_shingles",
)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares of an empty text are 0."""
    starts, body = W.utf8_buffers(column)
    n_bytes = np.diff(starts)
    counts = np.zeros((len(column), len(_CLASSES)))
    for at, to in W.pieces(starts, body):
        low, high = int(np.searchsorted(starts, at, "right")) - 1, int(np.searchsorted(starts, to, "left"))
        cuts = np.clip(starts[low : high + 1] - at, 0, to - at)
        for k, table in enumerate(_CLASSES):
            total = np.r_[0, np.cumsum(table[body[at:to]], dtype=np.int64)]
            counts[low:high, k] += total[cuts[1:]] - total[cuts[:-1]]
    words, bounds = W.word_hashes(column)
    n_words = np.diff(bounds)
    shingles, shingle_bounds = W.shingle_hashes(words, bounds)
    _, distinct = W.distinct_per_text(shingles, shingle_bounds)
    same = np.r_[0, np.cumsum(np.r_[False, words[1:] == words[:-1]])]
    same = same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])]
    kinds, top = np.zeros(len(column)), np.zeros(len(column))
    for i in np.flatnonzero(n_words):
        _, times = np.unique(words[bounds[i] : bounds[i + 1]], return_counts=True)
        kinds[i], top[i] = len(times), times.max()
    per_byte, per_word = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.log1p(n_bytes),
            *(counts / per_byte[:, None]).T,
            np.log1p(n_words),
            n_bytes / per_word,
            kinds / per_word,
            top / per_word,
            same / per_word,
            np.diff(distinct) / np.maximum(np.diff(shingle_bounds), 1),
        ]
    )


@dataclass(frozen=True)
class TreeModel:
    """Complete binary trees as arrays: one row a tree, nodes level by level."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray


def _edges(column: np.ndarray) -> np.ndarray:
    """Split points at about even ranks, each half-way to the next value."""
    values = np.unique(column)
    if len(values) > HISTOGRAM_BINS:
        chosen = np.unique(np.quantile(column, np.linspace(0, 1, HISTOGRAM_BINS + 1)[1:-1], method="lower"))
    else:
        chosen = values
    after = np.searchsorted(values, chosen[chosen < values[-1]], "right")
    return (values[after - 1] + values[after]) / 2


def fit_trees(x: np.ndarray, y: np.ndarray) -> TreeModel:
    """Boost depth-limited trees on the logistic loss of 0/1 labels ``y``.

    Without rows every score is one half; with one class only, near that class.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(rate / (1 - rate)))
    inner = (1 << DEPTH) - 1
    features = np.zeros((TREES, inner), np.int32)
    limits = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    if len(np.unique(y)) < 2:
        return TreeModel(start, features[:0], limits[:0], leaves[:0])
    edges = [_edges(column) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    n_features, raw = x.shape[1], np.full(len(y), start)
    rng = np.random.default_rng(11)
    for t in range(TREES):
        unused = rng.permutation(n_features)[int(FEATURE_SHARE * n_features) + 1 :]
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            width, first = 1 << level, (1 << level) - 1
            cell = ((node - first)[:, None] * n_features + np.arange(n_features)) * HISTOGRAM_BINS + binned
            shape = (width, n_features, HISTOGRAM_BINS)
            g, h = (
                np.bincount(cell.ravel(), np.repeat(v, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
                for v in (slope, bend)
            )
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain[:, unused] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                f, b = divmod(int(best[k]), HISTOGRAM_BINS)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    features[t, first + k], limits[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[t, node]] > limits[t, node])
        leaf = node - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (slope, bend)]
        leaves[t] = RATE * sums[0] / (sums[1] + RIDGE)
        raw += leaves[t, leaf]
    return TreeModel(start, features, limits, leaves)


def tree_scores(model: TreeModel, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row, by walking all flattened trees."""
    raw, rows = np.full(len(x), model.start), np.arange(len(x))
    for features, limits, leaves in zip(model.features, model.limits, model.leaves, strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
        raw += leaves[node - len(features)]
    return 1 / (1 + np.exp(-raw))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> TreeModel:
    """Fit trees on about ``sample_rows`` labelled documents, chosen by id hash.

    Labels that are null, and labels without a document, are ignored.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("int").alias("label")).where(
        "doc IS NOT NULL AND label IN (0, 1)"
    )
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.expr("pmod(xxhash64(doc, 9), 1000000)") < int(share * 1_000_000))
    chosen = keep(chosen.groupBy("doc").agg(F.min("label").alias("label")), "quality-sample")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], names=["doc", "label", "x"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    measured = rows.join(lookup(chosen, 20), "doc").select("doc", "text", "label")
    table = measured.mapInArrow(measure, "doc long, label int, x array<double>").toArrow().sort_by("doc")
    x = np.array(table.column("x").combine_chunks().flatten()).reshape(-1, len(STATISTICS))
    return fit_trees(x, table.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: TreeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``score`` (0 to 1), ``predicted`` (0 or 1).

    Null and empty texts are scored from their zero statistics.  Repeated rows
    score alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = tree_scores(model, text_statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, score double, predicted int")

"""Clusters of vectors around moving centroids, exact and with few distances.

Every vector is stored with an approximation of six bits per component: the cell
of that component's value range in which it lies.  For a centroid, one table
lookup per component gives the least and the greatest squared distance that the
cells allow.  All distances are taken less the distance to one common point
amid the centroids: that leaves their order as it is and makes the intervals
narrow.  Where one centroid's greatest distance lies below the least distance
of all others, it is the nearest; only where such intervals overlap are
distances computed from the full vector.  Results are those of an exhaustive
search.

Full vectors are otherwise read for a round's component sums, which tasks add up
before they shuffle them, and for the final distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import keep
from panelcast.session import ship_package

CELL_BITS = 6
#: Larger components count as this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def grid_points(column: Column, dims: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless there are ``dims``
    components, all finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    near = F.transform(
        column,
        lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"),
    )
    return F.when((F.size(column) == dims) & finite, near)


def cell_borders(points: DataFrame, dims: int) -> np.ndarray:
    """Per component the least value, the last value of every cell but the last
    (at about even ranks), and the greatest value."""
    cells = 1 << CELL_BITS
    ranks = [i / cells for i in range(1, cells)]
    stats = []
    for d in range(dims):
        x = F.col("point")[d]
        stats += [F.min(x), F.percentile_approx(x, ranks, 1000), F.max(x)]
    row = points.agg(*stats).first()
    return np.array([[row[3 * d] - 1, *row[3 * d + 1], row[3 * d + 2]] for d in range(dims)], np.int64)


def _cells(points: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Cell numbers of all components, one to a byte."""
    cells = [np.searchsorted(b[1:-1], x, "left") for b, x in zip(borders, points.T, strict=True)]
    return np.column_stack(cells).astype(np.uint8)


def _distance_tables(centroids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """[component, cell, bound, centroid]: least and greatest share of a
    component in the squared distance, less that to a point amid the centroids.

    The share is linear in the component, so a cell's ends bound it.
    """
    own, amid = centroids.T[:, None, :], np.rint(centroids.mean(axis=0)).astype(np.int64)[:, None, None]
    ends = [(x - own) ** 2 - (x - amid) ** 2 for x in (borders[:, :-1, None] + 1, borders[:, 1:, None])]
    return np.stack([np.minimum(*ends), np.maximum(*ends)], axis=2)


def _nearest(cells: np.ndarray, points: np.ndarray, centroids: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Nearest centroid of every vector; of equally near ones the first."""
    bounds = np.zeros((len(cells), *tables.shape[2:]), np.int64)
    for position, table in enumerate(tables):
        bounds += table[cells[:, position]]
    possible = bounds[:, 0] <= bounds[:, 1].min(axis=1)[:, None]
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    distance = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centroid] = ((points[open_rows[row]] - centroids[centroid]) ** 2).sum(axis=1)
    found[open_rows] = distance.argmin(axis=1)
    return found


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """A binary or list column of equally long rows as a matrix."""
    if pa.types.is_binary(column.type):
        column = column.cast(pa.binary(width))
        return np.frombuffer(column.buffers()[1], kind)[column.offset * width :][: len(column) * width].reshape(-1, width)
    return column.flatten().to_numpy().astype(kind).reshape(-1, width)


def _in_parts(batch: pa.RecordBatch, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _over(cells_and_points: DataFrame, centroids: np.ndarray, borders: np.ndarray, result: Callable, schema: str) -> DataFrame:
    """Apply ``result(ids, points, nearest)`` to parts of the stored table."""
    tables, dims = _distance_tables(centroids, borders), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch):
                points = _matrix(part.column(2), np.int64, dims)
                nearest = _nearest(_matrix(part.column(1), np.uint8, dims), points, centroids, tables)
                yield result(part.column(0), points, nearest)

    return cells_and_points.mapInArrow(run, schema)


def _moved(stored: DataFrame, centroids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Centroids after one round: means of their vectors, rounded down."""

    def add_up(_: pa.Array, points: np.ndarray, nearest: np.ndarray) -> pa.RecordBatch:
        used = np.unique(nearest)
        sums = np.stack([points[nearest == k].sum(axis=0) for k in used])
        lists = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * points.shape[1], sums.ravel())
        counts = np.bincount(nearest)[used]
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts), lists], names=["cluster", "n", "sums"])

    parts = _over(stored, centroids, borders, add_up, "cluster long, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(centroids.shape[1])]
    out = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        out[cluster] = [int(s) // n for s in sums]
    return out


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster of every vector after ``rounds`` moves of the centroids.

    Vectors lie on a grid: each component times ``scale``, rounded down.
    Rows whose vector is null, has not ``dims`` components or
    any that is null or not finite are left out.  Centroids start at the
    vectors whose ids have the smallest checksums (null ids last, ties by
    vector), so fewer vectors than ``clusters`` give fewer of them.  Ties in
    distance go to the smaller number, and a centroid without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (sums of distances) and ``centroid_sha256`` (of the
    components as text).  Repeated rows count each time; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "vec_id long, cluster int, distance long"
    points = vectors.select(F.col(id_col).cast("long").alias("vec_id"), grid_points(F.col(vector_col), dims, scale).alias("point"))
    points = points.where("point IS NOT NULL")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        none = spark.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
        return none
    centroids = np.array([r["point"] for r in first], np.int64)
    borders = cell_borders(points, dims)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(_matrix(batch.column(1), np.int64, dims), borders)
            packed = pa.array([row.tobytes() for row in cells], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, batch.column(1)], names=["vec_id", "cells", "point"])

    stored = keep(points.mapInArrow(approximate, "vec_id long, cells binary, point array<int>"), "vector-cells")
    for _ in range(rounds):
        centroids = _moved(stored, centroids, borders)

    def measure(ids: pa.Array, points: np.ndarray, nearest: np.ndarray) -> pa.RecordBatch:
        distance = ((points - centroids[nearest]) ** 2).sum(axis=1)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
        )

    found = keep(_over(stored, centroids, borders, measure, schema), "vector-clusters")
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(k, total, sum(sums.values()), digests[k]) for k, total in sums.items()]
    per_cluster = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

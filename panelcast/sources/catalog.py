"""Dataset catalog: which raw inputs a job loads, from where, and how.

A catalog entry names a dataset, its file, its role (the fact table or a
dimension) and optionally the table transform applied to it.  Loading a
catalog is lazy: each present entry becomes a DataFrame reader; an absent
dimension is logged and skipped, an absent fact table aborts the job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import path_exists

log = logging.getLogger(__name__)


class MissingFactError(FileNotFoundError):
    """The fact table of a catalog is absent."""


@dataclass(frozen=True)
class DatasetEntry:
    name: str
    file: str
    role: str = "dimension"  # "fact" or "dimension"
    fmt: str = "parquet"  # "parquet", "csv" or "report_csv"
    transform: str | None = None


def read_entry(spark: SparkSession, folder: str, entry: DatasetEntry) -> DataFrame:
    path = f"{folder.rstrip('/')}/{entry.file}"
    if entry.fmt == "report_csv":
        from panelcast.sources.report_files import read_report_csv

        return read_report_csv(spark, path)
    if entry.fmt == "csv":
        return (spark.read.option("header", True).option("sep", ";")
                .option("encoding", "ISO-8859-1").csv(path))
    return spark.read.parquet(path)


def load_catalog(
    spark: SparkSession,
    folder: str,
    entries: Sequence[DatasetEntry],
    reader: Callable[[SparkSession, str, DatasetEntry], DataFrame] = read_entry,
) -> dict[str, DataFrame | None]:
    """Readers for every entry; ``None`` for a skipped dimension.

    Raises :class:`MissingFactError` when a fact file is absent.
    """
    out: dict[str, DataFrame | None] = {}
    for e in entries:
        path = f"{folder.rstrip('/')}/{e.file}"
        if not path_exists(spark, path):
            if e.role == "fact":
                raise MissingFactError(f"fact dataset {e.name!r} not found at {path}")
            log.warning("dimension dataset %r not found at %s; skipped", e.name, path)
            out[e.name] = None
            continue
        out[e.name] = reader(spark, folder, e)
    return out


def catalog_status(spark: SparkSession, loaded: Mapping[str, DataFrame | None],
                   entries: Sequence[DatasetEntry]) -> DataFrame:
    """One row per entry: loaded with its row count, or skipped."""
    rows = []
    for e in entries:
        df = loaded.get(e.name)
        if df is None:
            rows.append(spark.createDataFrame([(e.name, "skipped", None)],
                                              "dataset string, status string, rows bigint"))
        else:
            rows.append(df.groupBy().count().selectExpr(
                f"'{e.name}' AS dataset", "'loaded' AS status", "count AS rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out

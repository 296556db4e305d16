"""The master panel: cleaned report lines summed per month, state and class,
enriched with per-state registry counts, and stored as Parquet.

The whole build is one lazy plan: scan, parse, filter, de-duplicate line ids,
partial aggregation, shuffle on the panel key, then two joins with per-state
aggregates.  Only the final write materialises it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.aggregate import (
    active_fertilizer_per_state,
    establishments_per_state,
    monthly_sum,
)
from panelcast.operators.clean import clean_report_lines
from panelcast.operators.joins import enrich_left_join, fill_zero
from panelcast.session import dataset_store, path_exists, read_table
from panelcast.sources.catalog import DatasetEntry, load_catalog

log = logging.getLogger(__name__)

MASTER_COLUMNS = (
    "data",
    "ano",
    "uf",
    "especie_normalizada",
    "quantidade_cabecas",
    "n_estabelecimentos_sif",
    "n_estab_fert_ativos",
)

# Per-dataset table transforms that a catalog entry may name.
TRANSFORMS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "establishments_per_state": establishments_per_state,
    "active_fertilizer_per_state": active_fertilizer_per_state,
}

# Raw inputs of the master table.
MASTER_CATALOG = (
    DatasetEntry("slaughter_rows", "slaughter_rows.parquet", "fact"),
    DatasetEntry("establishments", "establishments.parquet", "dimension",
                 transform="establishments_per_state"),
    DatasetEntry("fertilizer_registry", "fertilizer_registry.parquet", "dimension",
                 transform="active_fertilizer_per_state"),
)


class UnknownTransformError(KeyError):
    """A catalog entry names a transform that is not registered."""


def apply_named_transform(name: str | None, df: DataFrame,
                          registry: Mapping[str, Callable[[DataFrame], DataFrame]] = TRANSFORMS
                          ) -> DataFrame | None:
    """Apply the transform registered under ``name``; ``None`` skips it."""
    if name is None:
        return None
    if name not in registry:
        raise UnknownTransformError(f"no table transform named {name!r}")
    return df.transform(registry[name])


def master_from_frames(clean: DataFrame, dims: list[DataFrame]) -> DataFrame:
    """Master rows from cleaned lines and per-state count tables."""
    panel = monthly_sum(clean)
    enriched = enrich_left_join(panel, dims)
    for c in ("n_estabelecimentos_sif", "n_estab_fert_ativos"):
        if c not in enriched.columns:
            enriched = enriched.withColumn(c, F.lit(None).cast("bigint"))
    return fill_zero(enriched).select(*MASTER_COLUMNS)


def build_master(lines: DataFrame, establishments: DataFrame | None,
                 fertilizer: DataFrame | None) -> DataFrame:
    """Lazy master-table plan from the three raw inputs (dimensions optional)."""
    dims = []
    if establishments is not None:
        dims.append(establishments_per_state(establishments))
    if fertilizer is not None:
        dims.append(active_fertilizer_per_state(fertilizer))
    clean = clean_report_lines(lines, keep=("data", "uf", "especie_normalizada",
                                            "quantidade_cabecas"))
    return master_from_frames(clean, dims)


def load_master_inputs(spark: SparkSession, source_dir: str):
    """Catalog load of the master inputs; a missing dimension is ``None``."""
    loaded = load_catalog(spark, source_dir, MASTER_CATALOG)
    return (loaded["slaughter_rows"], loaded["establishments"],
            loaded["fertilizer_registry"])


def master_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master table of ``source_dir`` as a lazy plan (not stored)."""
    return build_master(*load_master_inputs(spark, source_dir))


def write_master(df: DataFrame, path: str) -> None:
    """Overwrite the stored master table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def master_path(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_store(spark, source_dir)}/master_table"


def master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the master table of ``source_dir``, store it, return the stored copy."""
    path = master_path(spark, source_dir)
    write_master(master_plan(spark, source_dir), path)
    return spark.read.parquet(path)


def stored_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored master table, built first when no complete copy exists."""
    path = master_path(spark, source_dir)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return master_table(spark, source_dir)


def reuse_or_build(spark: SparkSession, source_dir: str, store_path: str | None = None,
                   force: bool = False) -> DataFrame:
    """Return a complete stored master table, or build, store and return it.

    A write counts as complete only when its ``_SUCCESS`` marker exists, so a
    write interrupted part-way is rebuilt on the next run.
    """
    path = store_path or master_path(spark, source_dir)
    if not force and path_exists(spark, f"{path}/_SUCCESS"):
        log.info("reusing stored table at %s", path)
        return spark.read.parquet(path)
    write_master(master_plan(spark, source_dir), path)
    return spark.read.parquet(path)


def named_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per state of every dimension, through its configured transform."""
    out = None
    for e in MASTER_CATALOG:
        if e.role != "dimension":
            continue
        path = f"{source_dir.rstrip('/')}/{e.file}"
        if not path_exists(spark, path):
            continue
        t = apply_named_transform(e.transform, spark.read.parquet(path))
        if t is None:
            continue
        ncol = [c for c in t.columns if c != "uf"][0]
        part = t.select(F.lit(e.name).alias("dataset"), "uf", F.col(ncol).alias("n"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "dataset string, uf string, n bigint")
    return out


def clean_lines_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_report_lines(read_table(spark, source_dir, "slaughter_rows"))


# Raw delimited files of a delivery folder, as the catalog scan loads them.
RAW_FILE_CATALOG = (
    DatasetEntry("abates", "abates.csv", "fact", "report_csv"),
    DatasetEntry("estabelecimentos", "estabelecimentos.csv", "dimension", "csv"),
    DatasetEntry("fertilizantes_estab", "fertilizantes_estab.csv", "dimension", "csv"),
)


def catalog_scan(spark: SparkSession, folder: str, entries=RAW_FILE_CATALOG) -> DataFrame:
    """Load every configured dataset of ``folder`` and report what was read.

    An absent dimension is logged and reported as skipped; an absent fact
    file raises :class:`~panelcast.sources.catalog.MissingFactError`.
    """
    from panelcast.sources.catalog import catalog_status

    loaded = load_catalog(spark, folder, entries)
    return catalog_status(spark, loaded, entries)

"""Incremental refresh of the stored master table from a new batch of lines.

The store holds two tables partitioned by month: ``landing``, the cleaned
lines, which only ever grows, and ``panel``, their sums per month, state and
class.  A batch adds the lines that have not landed yet, then every month it
touches is summed again from ``landing`` and replaced; other months are
neither read nor rewritten.  Registry counts are joined when the table is
read, so a changed registry needs no rewrite.

A stop at any point loses nothing: ``panel`` is never an input of its own
refresh, and running the interrupted batch again recomputes all its months,
whether its lines had landed or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.aggregate import (
    active_fertilizer_per_state,
    establishments_per_state,
    monthly_sum,
)
from panelcast.operators.clean import clean_report_lines
from panelcast.operators.joins import enrich_left_join, fill_zero
from panelcast.plans.master import MASTER_COLUMNS
from panelcast.session import path_exists
from panelcast.sources.tables import materialize, replace_partitions

LANDING_COLUMNS = ["line_id", "uf", "especie_normalizada", "quantidade_cabecas", "data"]
PANEL_DDL = ("ano int, uf string, especie_normalizada string, quantidade_cabecas double, "
             "data date")


def initialise(spark: SparkSession, store: str, lines: DataFrame,
               establishments: DataFrame | None, fertilizer: DataFrame | None) -> DataFrame:
    """Start a store with its first lines; refuses a store that holds lines."""
    if path_exists(spark, f"{store}/landing"):
        raise ValueError(f"{store} already holds landed lines; use refresh")
    return refresh(spark, store, lines, establishments, fertilizer)


def refresh(spark: SparkSession, store: str, batch: DataFrame,
            establishments: DataFrame | None, fertilizer: DataFrame | None) -> DataFrame:
    """Merge ``batch`` into the store and return the refreshed master table."""
    cleaned = materialize(spark, clean_report_lines(batch).select(*LANDING_COLUMNS))
    months = cleaned.select("data").distinct()
    _land(spark, cleaned, months, f"{store}/landing")
    landed = spark.read.schema(cleaned.schema).parquet(f"{store}/landing")
    touched = landed.join(months, "data", "left_semi").withColumn("ano", F.year("data"))
    replace_partitions(monthly_sum(touched), f"{store}/panel", "data")
    return stored_panel(spark, store, establishments, fertilizer)


def _land(spark: SparkSession, cleaned: DataFrame, months: DataFrame, landing: str) -> None:
    """Append the lines of a batch whose ids have not landed yet."""
    new = cleaned
    if path_exists(spark, landing):
        # copies of a line share its month, so only the batch's months can hold them
        known = spark.read.schema(cleaned.schema).parquet(landing) \
            .join(months, "data", "left_semi").select("line_id")
        new = materialize(spark, cleaned.join(known, "line_id", "left_anti"))
    new.hint("rebalance", "data").write.mode("append").partitionBy("data").parquet(landing)


def stored_panel(spark: SparkSession, store: str, establishments: DataFrame | None,
                 fertilizer: DataFrame | None) -> DataFrame:
    """The stored sums with the registries' present counts per state."""
    dims = []
    if establishments is not None:
        dims.append(establishments_per_state(establishments))
    if fertilizer is not None:
        dims.append(active_fertilizer_per_state(fertilizer))
    enriched = enrich_left_join(spark.read.schema(PANEL_DDL).parquet(f"{store}/panel"), dims)
    for c in ("n_estabelecimentos_sif", "n_estab_fert_ativos"):
        if c not in enriched.columns:
            enriched = enriched.withColumn(c, F.lit(None).cast("bigint"))
    return fill_zero(enriched).select(*MASTER_COLUMNS)

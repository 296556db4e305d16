"""Aggregations to panel grain, registry counts, pivots and table profiles.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (one establishment or state holding a large share of lines) is
pre-combined inside each task before the shuffle and never lands whole on
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import ACTIVE_STATUS, CLASS_COLUMNS
from panelcast.functions.text import coerce_numeric, normalize_key, parse_month


def monthly_sum(clean: DataFrame) -> DataFrame:
    """Sum head counts per (data, uf, class); lines with a null state drop."""
    return (
        clean.where(F.col("uf").isNotNull())
        .groupBy("data", "uf", "especie_normalizada")
        .agg(F.sum("quantidade_cabecas").alias("quantidade_cabecas"))
        .select(
            "data",
            F.year("data").alias("ano"),
            "uf",
            "especie_normalizada",
            "quantidade_cabecas",
        )
    )


def annual_summary(clean: DataFrame) -> DataFrame:
    """Total per (year, class) over observed pairs; null states included."""
    return clean.groupBy(
        F.col("ano").cast("int").alias("ano"),
        F.col("especie_normalizada").alias("especie"),
    ).agg(F.sum("quantidade_cabecas").alias("quantidade_cabecas"))


def annual_by_category(lines: DataFrame) -> DataFrame:
    """Total per (year, raw category text) of landed lines, copies counted once.

    Categories of no class are included.  Lines without a valid count add
    nothing, so a category with only such lines has 0.
    """
    rows = lines.where("categoria IS NOT NULL").select(
        "line_id", F.year(parse_month("mes_ano")).alias("ano"), "categoria",
        coerce_numeric("qtd").alias("n"))
    return rows.where("ano IS NOT NULL").distinct().groupBy("ano", "categoria").agg(
        F.coalesce(F.sum("n"), F.lit(0.0)).alias("quantidade_cabecas"))


def class_series(clean: DataFrame) -> DataFrame:
    """National monthly total per class, over all states."""
    return clean.groupBy("especie_normalizada", "data").agg(
        F.sum("quantidade_cabecas").alias("quantidade_cabecas")
    )


def count_by_key(df: DataFrame, key_col: str, out_col: str) -> DataFrame:
    """Rows per normalised key, repeats included; null keys excluded."""
    return (
        df.select(normalize_key(key_col).alias("uf"))
        .where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(F.count(F.lit(1)).alias(out_col))
    )


def establishments_per_state(establishments: DataFrame) -> DataFrame:
    """Registered establishments per state, whatever their status."""
    return count_by_key(establishments, "uf", "n_estabelecimentos_sif")


def filter_status(df: DataFrame, status_col: str = "status_do_registro",
                  active: str = ACTIVE_STATUS) -> DataFrame:
    """Rows whose status equals the active value exactly."""
    return df.where(F.col(status_col) == F.lit(active))


def active_fertilizer_per_state(registry: DataFrame) -> DataFrame:
    """Active fertilizer-registry rows per state; states with none absent."""
    return count_by_key(filter_status(registry), "unidade_da_federacao",
                        "n_estab_fert_ativos")


def pivot_wide(annual: DataFrame,
               classes: Sequence[tuple[str, str]] = CLASS_COLUMNS) -> DataFrame:
    """Year-by-class matrix; a missing cell is null.

    The class list is fixed, so the pivot needs no extra pass to find its
    values.  A (year, class) pair with more than one row raises.
    """
    values = [c for c, _ in classes]
    checked = annual.groupBy("ano", "especie").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("quantidade_cabecas").alias("quantidade_cabecas"),
    ).select(
        "ano",
        "especie",
        F.when(F.col("_n") > 1, F.raise_error(F.lit("duplicate (year, class) cell")))
        .otherwise(F.col("quantidade_cabecas"))
        .alias("quantidade_cabecas"),
    )
    wide = checked.groupBy("ano").pivot("especie", values).agg(
        F.first("quantidade_cabecas")
    )
    return wide.select(
        F.col("ano").cast("int").alias("ano"),
        *[F.col(f"`{c}`").cast("double").alias(name) for c, name in classes],
    )


def distinct_values(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sorted domain of each key, with a 1-based ordinal per key name."""
    from pyspark.sql import Window

    stacked = None
    for k in key_cols:
        part = df.select(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    dom = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("key_name").orderBy("value")
    return dom.select("key_name", "value", F.row_number().over(w).cast("int").alias("ordinal"))


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, rows, non-null and distinct counts.

    Every column is read by itself and counted per value, so a task never
    holds the distinct values of more than one column; all counts are exact.
    """
    profiles = []
    for i, f in enumerate(df.schema.fields):
        values = df.groupBy(F.col(f"`{f.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        profiles.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.count("value").alias("distinct_values"),
        ).select(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows").cast("bigint"),
            F.col("non_null").cast("bigint"),
            "distinct_values",
        ))
    return reduce(DataFrame.unionByName, profiles)


def approx_profile(df: DataFrame, quantity_col: str = "qtd",
                   rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """Fast profile: exact counts, HyperLogLog distinct counts, and p50/p99
    of the parseable numbers of ``quantity_col``; a single pass, all sketches
    merged across tasks."""
    from panelcast.functions.text import coerce_numeric

    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"nn{i}"))
        aggs.append(F.approx_count_distinct(F.col(f"`{f.name}`"), rsd).alias(f"ad{i}"))
    aggs.append(
        F.percentile_approx(coerce_numeric(quantity_col), [0.5, 0.99], accuracy).alias("_pq")
    )
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_q = f.name == quantity_col
        rows.append(
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"nn{i}").alias("non_null"),
                F.col(f"ad{i}").alias("approx_distinct"),
                (F.col("_pq").getItem(0) if is_q else F.lit(None)).cast("double").alias("p50"),
                (F.col("_pq").getItem(1) if is_q else F.lit(None)).cast("double").alias("p99"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))

"""Cleaning of landed report lines: typing, classification, validation, merges.

Landed lines keep every raw field as text.  Cleaning parses the month, the
state key, the class and the head count with built-in expressions, drops the
lines that fail, and collapses exact repeats of a line id.  Everything here is
narrow (no shuffle) except the de-duplication, which shuffles only the few
typed columns that survive the filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import CLASS_RULES
from panelcast.functions.text import class_of_upper, classify, coerce_numeric, normalize_key, parse_month

CLEAN_COLUMNS = (
    "line_id",
    "data",
    "ano",
    "uf",
    "especie_normalizada",
    "quantidade_cabecas",
    "sif_id",
    "loaded_at",
)

NATURAL_KEY = ("mes_ano", "uf_procedencia", "categoria", "sif_id")

RAW_COLUMNS = (
    "line_id",
    "mes_ano",
    "uf_procedencia",
    "categoria",
    "qtd",
    "sif_id",
    "overflow",
    "loaded_at",
)


def typed_lines(
    lines: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = CLASS_RULES,
    last_match: bool = True,
) -> DataFrame:
    """Parse every landed line without dropping any (repeats kept).

    The parsed fields come out of a one-row ``inline`` generator: a later
    validity filter then stays above the parse instead of being pushed below
    it, where Catalyst would evaluate every parse expression twice.  Texts that
    the parse compares several times are prepared once, below the generator.
    """
    texts = lines.select("line_id", "sif_id", "loaded_at", "mes_ano", "qtd",
                         normalize_key("uf_procedencia").alias("_uf"), F.upper("categoria").alias("_category"))
    parsed = F.struct(
        parse_month("mes_ano").alias("data"),
        F.col("_uf").alias("uf"),
        class_of_upper(F.col("_category"), rules, last_match).alias("especie_normalizada"),
        coerce_numeric("qtd").alias("quantidade_cabecas"),
    )
    out = texts.select("line_id", "sif_id", "loaded_at", F.inline(F.array(parsed)))
    return out.select("line_id", "data", "uf", "especie_normalizada", "quantidade_cabecas",
                      "sif_id", "loaded_at")


def _valid(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("data").isNotNull()
        & F.col("especie_normalizada").isNotNull()
        & F.col("quantidade_cabecas").isNotNull()
    )


def drop_null_rows(lines: DataFrame) -> DataFrame:
    """Typed lines whose month, class and count all parse; repeats kept."""
    return _valid(typed_lines(lines)).select(
        "line_id", "data", "uf", "especie_normalizada", "quantidade_cabecas"
    )


def clean_report_lines(
    lines: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = CLASS_RULES,
    last_match: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Typed, classified lines ready to aggregate; one row per line id.

    Lines with an invalid month, no class or an invalid count are dropped;
    a null state is kept.  Exact repeats of a line id count once.  ``keep``
    limits the output to the line id and those typed columns, so a caller
    that needs fewer columns scans and shuffles fewer.
    """
    # Rows sharing a line id are exact copies, so a distinct over the typed
    # columns removes them.  Hash-partitioning by line id first spreads the
    # work evenly (ids are unique apart from copies) and lets the distinct
    # run after this single exchange.
    typed = _valid(typed_lines(lines, rules, last_match))
    if keep is not None:
        typed = typed.select("line_id", *[c for c in keep if c != "ano"])
    n = lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    kept = typed.repartition(int(n), "line_id").distinct()
    cols = [c for c in CLEAN_COLUMNS if keep is None or c == "line_id" or c in keep]
    return kept.select(*[F.year("data").alias("ano") if c == "ano" else c for c in cols])


def clean_rows(rows: DataFrame) -> DataFrame:
    """Clean canonical rows that have no line id (every row counts).

    Input columns: data (month text), uf, especie_original, quantidade_cabecas
    (text).  Output: data, ano, uf, especie_normalizada, quantidade_cabecas.
    """
    typed = rows.select(
        parse_month("data").alias("data"),
        normalize_key("uf").alias("uf"),
        classify("especie_original").alias("especie_normalizada"),
        coerce_numeric("quantidade_cabecas").alias("quantidade_cabecas"),
    )
    return _valid(typed).select(
        "data",
        F.year("data").alias("ano"),
        "uf",
        "especie_normalizada",
        "quantidade_cabecas",
    )


REJECT_REASONS = ("overlong", "bad_month", "no_class", "bad_quantity")


def quarantine_report_lines(lines: DataFrame) -> DataFrame:
    """Lines that cleaning drops or that are over-long, with the first reason.

    Checks run in the order overlong, bad_month, no_class, bad_quantity.  A
    null state alone never quarantines a line.  One row per line id.
    """
    checked = lines.select(
        "line_id",
        F.when(F.col("overflow").isNotNull(), "overlong")
        .when(parse_month("mes_ano").isNull(), "bad_month")
        .when(classify("categoria").isNull(), "no_class")
        .when(coerce_numeric("qtd").isNull(), "bad_quantity")
        .alias("reason"),
        "mes_ano",
        "uf_procedencia",
        "categoria",
        "qtd",
        "overflow",
    )
    return checked.where(F.col("reason").isNotNull()).distinct()


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined lines per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def current_report_lines(lines: DataFrame) -> DataFrame:
    """Keep, per natural key, the latest landed version of a report line.

    The natural key is (mes_ano, uf_procedencia, categoria, sif_id) as raw
    values with nulls equal to nulls; the latest loaded_at wins, ties go to
    the larger line id.  The merge is idempotent and order-independent, and
    its aggregation combines partially before the shuffle.
    """
    payload = F.struct(
        F.col("loaded_at"),
        F.col("line_id"),
        F.col("qtd"),
        F.col("overflow"),
    )
    merged = lines.groupBy(*NATURAL_KEY).agg(F.max(payload).alias("v"))
    return merged.select(
        F.col("v.line_id").alias("line_id"),
        "mes_ano",
        "uf_procedencia",
        "categoria",
        F.col("v.qtd").alias("qtd"),
        "sif_id",
        F.col("v.overflow").alias("overflow"),
        F.col("v.loaded_at").alias("loaded_at"),
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Per raw category text: its class, distinct lines and lines kept."""
    per_line = (
        lines.select(
            "line_id",
            "categoria",
            (
                parse_month("mes_ano").isNotNull()
                & classify("categoria").isNotNull()
                & coerce_numeric("qtd").isNotNull()
            ).alias("ok"),
        )
        .distinct()
    )
    return per_line.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ok")).alias("kept"),
    ).select(
        "categoria",
        classify("categoria").alias("especie_normalizada"),
        "lines",
        "kept",
    )

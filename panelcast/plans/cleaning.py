"""Jobs over landed report lines and registries: each takes a session and the
folder holding the input tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import CLASS_RULES
from panelcast.operators import aggregate as agg
from panelcast.operators import clean as cl
from panelcast.operators.joins import enrich_left_join, fill_zero as _fill_zero
from panelcast.operators.joins import select_scenarios as _select_scenarios
from panelcast.functions import text as tx
from panelcast.plans.master import stored_master
from panelcast.session import dataset_store, read_table

PANEL_COLUMNS = ("data", "ano", "uf", "especie_normalizada", "quantidade_cabecas",
                 "n_estabelecimentos_sif", "n_estab_fert_ativos")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "slaughter_rows")


def parse_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct month texts and their parsed first-of-month dates."""
    return _lines(spark, source_dir).select("mes_ano").distinct().select(
        "mes_ano", tx.parse_month("mes_ano").alias("data"))


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct head-count texts and their numeric values."""
    return _lines(spark, source_dir).select("qtd").distinct().select(
        "qtd", tx.coerce_numeric("qtd").alias("value"))


def normalize_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw state texts and their normalised keys."""
    return _lines(spark, source_dir).select("uf_procedencia").distinct().select(
        "uf_procedencia", tx.normalize_key("uf_procedencia").alias("uf"))


def classify_last_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category texts and their class, last matching rule winning."""
    return _lines(spark, source_dir).select("categoria").distinct().select(
        "categoria", tx.classify("categoria", last_match=True).alias("especie_normalizada"))


def classify_first_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category texts and their class, first matching rule winning."""
    return _lines(spark, source_dir).select("categoria").distinct().select(
        "categoria", tx.classify("categoria", last_match=False).alias("especie_normalizada"))


def clean_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, classified report lines, one per line id."""
    return cl.clean_report_lines(_lines(spark, source_dir))


def drop_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored lines whose month, class and count parse; repeats kept."""
    return cl.drop_null_rows(_lines(spark, source_dir))


def quarantine_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines with their first failing check.

    Writes the quarantine and the clean table under the dataset's store
    folder, then returns the stored quarantine table.
    """
    import logging

    lines = _lines(spark, source_dir)
    store = dataset_store(spark, source_dir)
    q = cl.quarantine_report_lines(lines)
    q.write.mode("overwrite").parquet(f"{store}/quarantine_lines")
    cl.clean_report_lines(lines).write.mode("overwrite").parquet(f"{store}/clean_lines")
    stored = spark.read.parquet(f"{store}/quarantine_lines")
    for row in cl.quarantine_counts(stored).collect():
        logging.getLogger(__name__).info("quarantined %s lines: %s", row["reason"], row["lines"])
    return stored


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of quarantined lines per rejection reason."""
    return cl.quarantine_counts(cl.quarantine_report_lines(_lines(spark, source_dir)))


def current_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest landed version per natural key, upserted into the current table."""
    from panelcast.sources.tables import upsert_current_lines

    path = f"{dataset_store(spark, source_dir)}/current_lines"
    return upsert_current_lines(spark, _lines(spark, source_dir), path, replace=True)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category text to class, with distinct and kept line counts."""
    return cl.cleaning_audit(_lines(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five stored lines with the smallest line ids."""
    return _lines(spark, source_dir).orderBy("line_id").limit(5)


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact per-column profile of the landed report lines."""
    return agg.profile_table(_lines(spark, source_dir))


def approx_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass sketch profile of the landed report lines."""
    return agg.approx_profile(_lines(spark, source_dir))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted domains of the series keys."""
    clean = cl.clean_report_lines(_lines(spark, source_dir))
    return agg.distinct_values(clean, ["uf", "especie_normalizada"])


def monthly_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head counts summed to month, state and class."""
    return agg.monthly_sum(cl.clean_report_lines(_lines(spark, source_dir)))


def annual_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head count per year and class, stored as Parquet."""
    out = agg.annual_summary(cl.clean_report_lines(_lines(spark, source_dir)))
    path = f"{dataset_store(spark, source_dir)}/annual_summary"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def annual_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head count per year and raw category, those of no class included."""
    return agg.annual_by_category(_lines(spark, source_dir))


def class_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """National monthly total per class."""
    return agg.class_series(cl.clean_report_lines(_lines(spark, source_dir)))


def pivot_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-by-class matrix of annual head counts."""
    return agg.pivot_wide(agg.annual_summary(cl.clean_report_lines(_lines(spark, source_dir))))


def year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year of the annual table with its 1 January date."""
    valid = cl.drop_null_rows(_lines(spark, source_dir))
    return valid.select(F.year("data").alias("ano")).distinct().select(
        "ano", F.make_date("ano", F.lit(1), F.lit(1)).alias("data"))


def establishments_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered establishments per state."""
    return agg.establishments_per_state(read_table(spark, source_dir, "establishments"))


def active_fertilizer_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active fertilizer-registry rows per state."""
    return agg.active_fertilizer_per_state(read_table(spark, source_dir, "fertilizer_registry"))


def filter_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fertilizer-registry rows with exactly the active status."""
    return agg.filter_status(read_table(spark, source_dir, "fertilizer_registry"))


def enrich_left_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sums with per-state registry counts; nulls where unmatched."""
    panel = agg.monthly_sum(cl.clean_report_lines(_lines(spark, source_dir)))
    dims = [
        agg.establishments_per_state(read_table(spark, source_dir, "establishments")),
        agg.active_fertilizer_per_state(read_table(spark, source_dir, "fertilizer_registry")),
    ]
    return enrich_left_join(panel, dims).select(*PANEL_COLUMNS)


def fill_zero_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched monthly sums with missing counts as 0."""
    return _fill_zero(enrich_left_join_job(spark, source_dir))


def scenario_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label per series of the master table."""
    m = stored_master(spark, source_dir)
    return m.select("uf", "especie_normalizada").distinct().select(
        "uf", "especie_normalizada",
        tx.scenario_key("uf", "especie_normalizada").alias("scenario"))


def select_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows of the series named in forecast requests."""
    req = read_table(spark, source_dir, "forecast_requests").where(F.col("especie").isNotNull())
    scen = req.select(tx.normalize_key("uf").alias("uf"),
                      tx.normalize_key("especie").alias("especie_normalizada"))
    return _select_scenarios(stored_master(spark, source_dir), scen).select(*PANEL_COLUMNS)



def reporting_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each class and month's head count that had landed after each
    delay in calendar months; lines of unknown landing time come last."""
    clean = cl.clean_report_lines(_lines(spark, source_dir), keep=(
        "data", "especie_normalizada", "quantidade_cabecas", "loaded_at"))
    late = ((F.year("loaded_at") - F.year("data")) * 12 + F.month("loaded_at") - F.month("data"))
    landed = clean.groupBy("especie_normalizada", "data", late.cast("int").alias("months_late")) \
        .agg(F.sum("quantidade_cabecas").alias("landed"))
    month = Window.partitionBy("especie_normalizada", "data")
    upto = month.orderBy(F.col("months_late").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.sum("landed").over(month)
    cumulative = F.sum("landed").over(upto)
    return landed.select("especie_normalizada", "data", "months_late", "landed",
                         cumulative.alias("cumulative"),
                         F.when(total != 0, cumulative / total).alias("share"))


def establishment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported volume per establishment and class, and whether the registry
    lists that establishment and that class."""
    volume = cl.clean_report_lines(_lines(spark, source_dir), keep=(
        "especie_normalizada", "quantidade_cabecas", "sif_id")) \
        .groupBy("sif_id", "especie_normalizada").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantidade_cabecas").alias("quantidade_cabecas"))
    known = F.col("_class").isin(*[name for name, _ in CLASS_RULES])
    registry = read_table(spark, source_dir, "establishments").where(F.col("sif_id").isNotNull()) \
        .select("sif_id", F.explode_outer("especies").alias("_class")) \
        .groupBy("sif_id").agg(F.collect_set(F.when(known, F.col("_class"))).alias("_classes"))
    return volume.join(registry, "sif_id", "left").select(
        "sif_id", "especie_normalizada", "lines", "quantidade_cabecas",
        F.col("_classes").isNotNull().alias("registered"),
        F.coalesce(F.array_contains("_classes", F.col("especie_normalizada")), F.lit(False))
        .alias("class_listed"))

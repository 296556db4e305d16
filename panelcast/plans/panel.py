"""Jobs over the stored master panel: features, encoders, splits, orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_HORIZON, VALIDATION_START
from panelcast.operators import features as ft
from panelcast.operators import splits as sp
from panelcast.plans.master import stored_master
from panelcast.session import dataset_store

KEYS = ["uf", "especie_normalizada"]
SCALED_COLUMNS = ("quantidade_cabecas", "lag_1", "lag_3", "lag_12", "rolling_mean_3",
                  "rolling_std_3", "mes")


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and quarter of every master row."""
    m = stored_master(spark, source_dir)
    return ft.calendar_features(m.select(*KEYS, "data"))


def target_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target 1, 3 and 12 rows earlier in each series."""
    m = stored_master(spark, source_dir).select(*KEYS, "data", "quantidade_cabecas")
    return m.withColumns(ft.lag_columns())


def rolling_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the previous 3 and 6 rows of each series."""
    m = stored_master(spark, source_dir)
    return m.select(*KEYS, "data",
                    ft.rolling_mean("quantidade_cabecas", 3).alias("rolling_mean_3"),
                    ft.rolling_mean("quantidade_cabecas", 6).alias("rolling_mean_6"))


def rolling_std(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample standard deviation of the previous 3 rows of each series."""
    m = stored_master(spark, source_dir)
    return m.select(*KEYS, "data",
                    ft.rolling_std("quantidade_cabecas", 3).alias("rolling_std_3"))


def calendar_lag_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target exactly 1, 3 and 12 months earlier, else the earliest value."""
    m = stored_master(spark, source_dir).select(*KEYS, "data", "quantidade_cabecas")
    return ft.calendar_lags(m).drop("quantidade_cabecas")


def feature_table_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training features of the master panel (lazy, not stored)."""
    return ft.feature_table(stored_master(spark, source_dir)).select(*ft.FEATURE_COLUMNS)


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training features per series, stored as Parquet."""
    path = f"{dataset_store(spark, source_dir)}/feature_table"
    feature_table_frame(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    from panelcast.sources.tables import is_complete

    path = f"{dataset_store(spark, source_dir)}/feature_table"
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return feature_table(spark, source_dir)


def next_step_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature row for the month after each series' last month."""
    return ft.next_step_features(stored_master(spark, source_dir))


def sequence_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-step input windows per series with the current target as label."""
    return ft.sequence_windows(stored_master(spark, source_dir))


def one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator vectors of the series keys over their sorted vocabularies."""
    m = stored_master(spark, source_dir)
    return ft.one_hot(m.select(*KEYS, "data"), m).select(*KEYS, "data", "uf_index", "especie_index", "one_hot")


def align_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation rows encoded with the training vocabularies."""
    m = stored_master(spark, source_dir)
    train = m.where(F.col("data") < F.lit(VALIDATION_START))
    val = m.where(F.col("data") >= F.lit(VALIDATION_START)).select(*KEYS, "data")
    return ft.one_hot(val, train).select(*KEYS, "data", "one_hot")


def _scaler(spark: SparkSession, source_dir: str):
    feats = stored_features(spark, source_dir)
    train = feats.where(F.col("data") < F.lit(VALIDATION_START))
    stats = ft.minmax_stats(train, SCALED_COLUMNS)
    path = f"{dataset_store(spark, source_dir)}/minmax_stats"
    rows = [(c, lo, hi) for c, (lo, hi) in stats.items()]
    spark.createDataFrame(rows, "column string, min double, max double") \
        .coalesce(1).write.mode("overwrite").parquet(path)
    return feats, path


def load_scaler(spark: SparkSession, path: str) -> dict[str, tuple[float, float]]:
    """Read stored per-column scaling statistics."""
    return {r["column"]: (r["min"], r["max"]) for r in spark.read.parquet(path).collect()}


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature columns scaled by statistics of the training rows."""
    feats, path = _scaler(spark, source_dir)
    stats = load_scaler(spark, path)
    base = feats.select(*KEYS, "data", *[F.col(c).cast("double").alias(c) for c in SCALED_COLUMNS])
    return ft.minmax_scale(base, stats)


def minmax_inverse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled columns returned to original units from the stored statistics."""
    scaled = minmax_scale(spark, source_dir)
    path = f"{dataset_store(spark, source_dir)}/minmax_stats"
    return ft.minmax_inverse(scaled, load_scaler(spark, path))


def select_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label and global / per-series feature vectors."""
    return ft.select_features(stored_features(spark, source_dir))


def sort_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows with their position in key then time order."""
    m = stored_master(spark, source_dir).select(*KEYS, "data", "quantidade_cabecas")
    return sp.sort_panel(m).select("position", *KEYS, "data", "quantidade_cabecas")


def split_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train / validation label at the validation cut-off."""
    m = stored_master(spark, source_dir).select(*KEYS, "data")
    return sp.split_by_date(m)


def split_last_n(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last 12 rows of each series as test."""
    m = stored_master(spark, source_dir).select(*KEYS, "data")
    return sp.split_last_n(m, 12)


def split_by_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chronological 80/20 split under the tree and sequence rules."""
    m = stored_master(spark, source_dir).select(*KEYS, "data")
    return sp.split_by_fraction(m).select(*KEYS, "data", "tree_split", "seq_split")


def future_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 36 forecast months after each series' last month."""
    return ft.future_months(stored_master(spark, source_dir), DEFAULT_HORIZON)


def parquet_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the master table twice in overwrite mode and read it back once."""
    from panelcast.plans.master import master_plan
    from panelcast.session import run_folder

    path = run_folder(spark, "parquet_roundtrip")
    m = master_plan(spark, source_dir)
    m.write.mode("overwrite").parquet(path)
    m.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)



def series_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: observed months, first and last month, span and gaps."""
    m = stored_master(spark, source_dir)
    per = m.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("months"),
                               F.min("data").alias("first_month"),
                               F.max("data").alias("last_month"))
    span = (ft.month_index("last_month") - ft.month_index("first_month") + 1).cast("bigint")
    return per.select(*KEYS, "months", "first_month", "last_month", span.alias("span_months"),
                      (span - F.col("months")).alias("gaps"))

"""Jobs for regressors, accuracy metrics, reports and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_HORIZON, REPORT_TASK
from panelcast.functions.text import scenario_key
from panelcast.models.baselines import repeat_last_season, seasonal_naive_pairs
from panelcast.operators import aggregate as agg
from panelcast.operators import indicators as ind
from panelcast.operators import kpis
from panelcast.operators import metrics as mt
from panelcast.operators.clean import clean_report_lines
from panelcast.operators.joins import resolve_params as _resolve_params
from panelcast.plans.master import stored_master
from panelcast.session import read_table, run_folder
from panelcast.sources import json_report

KEYS = ["uf", "especie_normalizada"]


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ind.latest_indicator_values(read_table(spark, source_dir, "indicator_readings"))


def latest_indicator_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current value per indicator and period after revisions."""
    return _latest(spark, source_dir)


def fill_forward_backward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete monthly regressors from 2005-01 to 2024-12."""
    return ind.fill_monthly(_latest(spark, source_dir))


def exogenous_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lags 1, 2, 3, 6 and 12 months of each completed monthly regressor."""
    filled = ind.fill_monthly(_latest(spark, source_dir)).drop("filled")
    return ind.exact_month_lags(filled)


def _pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_report_lines(read_table(spark, source_dir, "slaughter_rows"))
    return agg.pivot_wide(agg.annual_summary(clean))


def exogenous_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly annual targets aligned with regressors and their lags."""
    return ind.exogenous_table(_pivot(spark, source_dir), _latest(spark, source_dir))


def upsample_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual class matrix repeated into months, missing years carried."""
    return ind.upsample_years(_pivot(spark, source_dir), ["bovinos", "suinos", "aves"],
                              fill_missing_years=True)


def join_exogenous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows with the month's regressor values (no filling)."""
    m = stored_master(spark, source_dir).select("data", *KEYS, "quantidade_cabecas")
    return ind.join_exogenous_values(m, _latest(spark, source_dir))


def resolve_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective tree parameters of every forecast request."""
    return _resolve_params(read_table(spark, source_dir, "forecast_requests"))


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonal_naive_pairs(stored_master(spark, source_dir))


def error_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE and RMSE of the seasonal-naive forecast on validation months."""
    return mt.error_metrics(_pairs(spark, source_dir))


def mape(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAPE of the seasonal-naive forecast on validation months."""
    return mt.mape(_pairs(spark, source_dir))


def r2_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """R² of the seasonal-naive forecast on validation months."""
    return mt.r2_score(_pairs(spark, source_dir))


def _stand_in(spark: SparkSession, source_dir: str):
    m = stored_master(spark, source_dir)
    return m, repeat_last_season(m, DEFAULT_HORIZON)


def forecast_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test actuals plus a repeat-last-year forecast band."""
    m, fc = _stand_in(spark, source_dir)
    return kpis.forecast_timeline(m, fc)


def peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month of the highest forecast per series."""
    _, fc = _stand_in(spark, source_dir)
    return kpis.peak_month(fc)


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary indicators per series from actuals and the forecast."""
    m, fc = _stand_in(spark, source_dir)
    return kpis.dashboard_kpis(m, fc)


def json_report_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write seasonal-naive accuracy as a nested JSON report and read it back."""
    pairs = _pairs(spark, source_dir)
    metrics = pairs.groupBy(*KEYS).agg(*mt.mae_rmse_columns(), mt.mape_column())
    long = metrics.select(
        F.lit(REPORT_TASK).alias("task"),
        scenario_key(*KEYS).alias("scenario"),
        F.create_map(F.lit("MAE"), F.col("mae"), F.lit("RMSE"), F.col("rmse"),
                     F.lit("MAPE (%)"), F.col("mape")).alias("metrics"),
    )
    path = run_folder(spark, "metrics_report")
    json_report.write_report(long, path)
    return json_report.read_report(spark, path)

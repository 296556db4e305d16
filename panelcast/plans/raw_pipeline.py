"""The whole batch job: delivered files and registries to a forecast band.

1. Read every delivered file; files without the required columns are
   skipped and logged.
2. Type and classify the accepted rows; rejected lines, over-long ones and
   those of skipped files included, go to a quarantine table with the first
   failing check.
3. Sum to the monthly panel, join registry counts, store the master table.
4. Fit (or reuse) one pinball-loss model per quantile over all series and
   store them.
5. Forecast every series 36 months ahead and store the forecast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_HORIZON
from panelcast.operators.aggregate import active_fertilizer_per_state, establishments_per_state
from panelcast.operators.clean import clean_rows
from panelcast.plans.global_models import interval_forecast, quantile_models
from panelcast.plans.master import master_from_frames
from panelcast.sources.report_files import checked_lines, decode_files, ingest_lines, read_lines


def raw_files_to_forecast(spark: SparkSession, files_folder: str,
                          establishments: DataFrame | None, fertilizer: DataFrame | None,
                          store: str, horizon: int = DEFAULT_HORIZON,
                          force_retrain: bool = False) -> DataFrame:
    """Run the whole job; returns the stored forecast table."""
    lines = decode_files(read_lines(spark, files_folder))
    rows = ingest_lines(lines)
    checked_lines(lines).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{store}/quarantine")
    canon = rows.select(F.col("mes_ano").alias("data"), "uf",
                        F.col("categoria").alias("especie_original"),
                        F.col("qtd").alias("quantidade_cabecas"))
    dims = []
    if establishments is not None:
        dims.append(establishments_per_state(establishments))
    if fertilizer is not None:
        dims.append(active_fertilizer_per_state(fertilizer))
    master_from_frames(clean_rows(canon), dims).write.mode("overwrite").parquet(f"{store}/master")
    master = spark.read.parquet(f"{store}/master")
    models, uv, cv = quantile_models(spark, master, f"{store}/models", force_retrain)
    interval_forecast(master, models, uv, cv, horizon).write.mode("overwrite") \
        .parquet(f"{store}/forecast")
    return spark.read.parquet(f"{store}/forecast")

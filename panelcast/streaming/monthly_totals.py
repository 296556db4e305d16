"""Monthly totals kept up to date from a stream of landed report lines.

Structured Streaming reads landed lines as they arrive and hands each
micro-batch to ``foreachBatch``, which

1. appends the batch to the landed lines, partitioned by month, and
2. recomputes the totals of the months it touches from the current version
   of each landed line (latest landed wins, a repeated line id counts once)
   and replaces only those months of the totals table.

Landed lines are never rewritten and totals derive from them alone, so a
batch replayed after a stop at any point adds copies that count once and
produces the same totals.  Late lines simply touch an older month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.text import classify, coerce_numeric, normalize_key, parse_month
from panelcast.operators.clean import RAW_COLUMNS, current_report_lines
from panelcast.sources.tables import replace_partitions

TOTALS_COLUMNS = ["data", "uf", "especie_normalizada", "quantidade_cabecas", "lines"]


def month_totals(current: DataFrame) -> DataFrame:
    """Totals per (month, state, class) of cleaned current lines."""
    typed = current.select(
        F.col("data"),
        normalize_key("uf_procedencia").alias("uf"),
        classify("categoria").alias("especie_normalizada"),
        coerce_numeric("qtd").alias("quantidade_cabecas"),
    )
    ok = typed.where(F.col("uf").isNotNull() & F.col("especie_normalizada").isNotNull()
                     & F.col("quantidade_cabecas").isNotNull())
    return ok.groupBy("data", "uf", "especie_normalizada").agg(
        F.sum("quantidade_cabecas").alias("quantidade_cabecas"),
        F.count(F.lit(1)).alias("lines"))


def apply_batch(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Land one batch of report lines and refresh the totals of its months."""
    landed_path = f"{store}/landed_lines"
    lines = batch.select(*RAW_COLUMNS).withColumn("data", parse_month("mes_ano")) \
        .where(F.col("data").isNotNull())
    # few files per month, however many tasks read the batch
    lines.hint("rebalance", "data").write.mode("append").partitionBy("data").parquet(landed_path)
    months = lines.select("data").distinct()
    # named in the filter, so that folders of other months are not read
    touched = [row["data"] for row in months.collect()]
    landed = spark.read.schema(lines.schema).parquet(landed_path).where(F.col("data").isin(touched))
    current = current_report_lines(landed.drop("data")).withColumn("data", parse_month("mes_ano"))
    # one marker row per touched month makes every touched partition be
    # rewritten, also when none of its groups remains valid
    markers = months.select(
        "data", F.lit(None).cast("string").alias("uf"),
        F.lit(None).cast("string").alias("especie_normalizada"),
        F.lit(None).cast("double").alias("quantidade_cabecas"),
        F.lit(0).cast("bigint").alias("lines"))
    totals = month_totals(current).select(*TOTALS_COLUMNS).unionByName(markers)
    replace_partitions(totals, f"{store}/monthly_totals", "data")


def start_monthly_totals(spark: SparkSession, source: str, store: str, checkpoint: str,
                         schema, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, _id: apply_batch(spark, df, store)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current monthly totals table."""
    return spark.read.parquet(f"{store}/monthly_totals").where(F.col("uf").isNotNull()) \
        .select(*TOTALS_COLUMNS)

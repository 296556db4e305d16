"""Stored stage tables: overwrite, upsert by natural key, reuse when complete.

Before a table is overwritten with data derived from itself, the new content
is checkpointed into the session's shared checkpoint folder, which cuts the
lineage back to the old files so the overwrite never reads what it deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.clean import current_report_lines
from panelcast.session import checkpoint_dir, path_exists


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stored table is complete when its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def overwrite_parquet(spark: SparkSession, df: DataFrame, path: str,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of ``path`` whose ``column`` value is in ``df``.

    A stop while partitions are swapped can leave some of them missing, so
    ``df`` must not be derived from ``path``; then a second run restores them.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def upsert_current_lines(spark: SparkSession, batch: DataFrame, path: str,
                         replace: bool = False) -> DataFrame:
    """Merge ``batch`` into the current-lines table at ``path`` by natural key.

    The merge keeps the latest landed version per key, so re-applying a batch
    or applying batches in another order yields the same table.  With
    ``replace`` the stored table is ignored and rebuilt from ``batch``.
    """
    if not replace and is_complete(spark, path):
        merged = current_report_lines(spark.read.parquet(path).unionByName(batch))
        merged = materialize(spark, merged)
    else:
        merged = current_report_lines(batch)
    return overwrite_parquet(spark, merged, path)

"""Stored intermediate tables and size-checked lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import run_folder

BROADCAST_BYTES = 8 << 20


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    The stored copy cuts the lineage: a lost executor costs a reread, not a
    recomputation of everything before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit ``limit`` bytes.

    A larger table is returned as it is, and joins with it shuffle both sides.
    """
    fits = df.limit(limit // row_bytes + 1).count() <= limit // row_bytes
    return F.broadcast(df) if fits else df

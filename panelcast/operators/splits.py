"""Train/validation splits of the panel and explicit orderings.

Global positions are computed without a global window: a small table of
counts per group (per series or per month) gets running offsets, and each
row adds its rank inside its own group, so the big table is only ever
partitioned by series or by month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import SERIES_KEYS, TIME_COL, VALIDATION_START

KEYS = list(SERIES_KEYS)


def split_by_date(df: DataFrame, cutoff: dt.date = VALIDATION_START,
                  time_col: str = TIME_COL, label: str = "split") -> DataFrame:
    """``train`` before the cut-off, ``validation`` on or after it."""
    return df.withColumn(
        label, F.when(F.col(time_col) < F.lit(cutoff), "train").otherwise("validation"))


def split_last_n(df: DataFrame, n: int = 12, keys: Sequence[str] = KEYS,
                 time_col: str = TIME_COL, label: str = "split") -> DataFrame:
    """``test`` for the ``n`` latest rows of each series, ``train`` otherwise."""
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    return df.withColumn(label, F.when(F.row_number().over(w) <= n, "test").otherwise("train"))


def global_position(df: DataFrame, group_cols: Sequence[str], within: Sequence[str],
                    name: str = "position") -> DataFrame:
    """1-based position in the order (group_cols..., within...).

    Counts per group are small (one row per group); their running totals
    give each group's offset, joined back on the group columns.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*group_cols).orderBy(*within)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return ranked.join(offsets, list(group_cols), "inner").withColumn(
        name, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_off", "_rn")


def sort_panel(df: DataFrame, keys: Sequence[str] = KEYS,
               time_col: str = TIME_COL) -> DataFrame:
    """Rows with a 1-based position ordered by keys then time."""
    return global_position(df, keys, [time_col])


def split_by_fraction(df: DataFrame, fraction: float = 0.8, keys: Sequence[str] = KEYS,
                      time_col: str = TIME_COL) -> DataFrame:
    """Chronological split of the whole panel, ordered by time then keys.

    ``tree_split``: the last floor((1 - fraction) n) rows are test.
    ``seq_split``: the first floor(fraction n) rows are train.
    """
    pos = global_position(df, [time_col], keys, "_pos")
    n = df.count()
    n_test_tree = int((1.0 - fraction) * n + 1e-9)
    n_train_seq = int(fraction * n + 1e-9)
    return pos.withColumns({
        "tree_split": F.when(F.col("_pos") > F.lit(n - n_test_tree), "test").otherwise("train"),
        "seq_split": F.when(F.col("_pos") <= F.lit(n_train_seq), "train").otherwise("test"),
    }).drop("_pos")

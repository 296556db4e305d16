"""Per-series features of the monthly panel: calendar parts, row and calendar
lags, rolling statistics, next-step rows, sequence windows and encoders.

All windows are partitioned by the series keys and ordered by month, so
Spark shuffles the panel once by series and every window in a ``select``
shares that exchange and sort.  No window runs over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import SERIES_KEYS, TARGET_COL, TIME_COL

KEYS = list(SERIES_KEYS)


def month_index(c: str | Column = TIME_COL) -> Column:
    """Months since year 0: consecutive months differ by exactly 1."""
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 12 + F.month(d) - 1


def series_window(keys: Sequence[str] = KEYS, time_col: str = TIME_COL):
    return Window.partitionBy(*keys).orderBy(time_col)


def calendar_features(df: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Add ``ano``, ``mes`` and ``trimestre`` of the time column."""
    return df.withColumns({
        "ano": F.year(time_col),
        "mes": F.month(time_col),
        "trimestre": F.quarter(time_col),
    })


def lag_columns(target: str = TARGET_COL, lags: Sequence[int] = (1, 3, 12),
                keys: Sequence[str] = KEYS, time_col: str = TIME_COL,
                prefix: str = "lag_") -> dict[str, Column]:
    """Values ``k`` rows earlier in the same series (rows, not months)."""
    w = series_window(keys, time_col)
    return {f"{prefix}{k}": F.lag(target, k).over(w) for k in lags}


def rolling_mean(target: str, n: int, keys: Sequence[str] = KEYS,
                 time_col: str = TIME_COL) -> Column:
    """Mean of the ``n`` previous rows; null unless all ``n`` exist."""
    w = series_window(keys, time_col).rowsBetween(-n, -1)
    return F.when(F.count(target).over(w) == n, F.avg(target).over(w))


def rolling_std(target: str, n: int, keys: Sequence[str] = KEYS,
                time_col: str = TIME_COL) -> Column:
    """Sample standard deviation of the ``n`` previous rows (full window only)."""
    w = series_window(keys, time_col).rowsBetween(-n, -1)
    return F.when(F.count(target).over(w) == n, F.stddev_samp(target).over(w))


def calendar_lags(df: DataFrame, target: str = TARGET_COL,
                  lags: Sequence[int] = (1, 3, 12), keys: Sequence[str] = KEYS,
                  time_col: str = TIME_COL, prefix: str = "mlag_") -> DataFrame:
    """Value exactly ``k`` months earlier, else the series' earliest value."""
    m = "_m"
    out = df.withColumn(m, month_index(time_col))
    base = Window.partitionBy(*keys).orderBy(m)
    earliest = F.first(target).over(
        base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cols = {}
    for k in lags:
        exact = F.first(target).over(base.rangeBetween(-k, -k))
        cols[f"{prefix}{k}"] = F.coalesce(exact, earliest)
    return out.withColumns(cols).drop(m)


def feature_table(master: DataFrame, target: str = TARGET_COL,
                  keys: Sequence[str] = KEYS, time_col: str = TIME_COL,
                  rolling_means: Sequence[int] = (3,), rolling_stds: Sequence[int] = (3,),
                  lags: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Calendar, lag and rolling features per series; warm-up rows dropped."""
    cols = {"mes": F.month(time_col), "trimestre": F.quarter(time_col)}
    cols.update(lag_columns(target, lags, keys, time_col))
    for n in rolling_means:
        cols[f"rolling_mean_{n}"] = rolling_mean(target, n, keys, time_col)
    for n in rolling_stds:
        cols[f"rolling_std_{n}"] = rolling_std(target, n, keys, time_col)
    feats = master.withColumns(cols)
    return feats.na.drop(subset=list(cols))


FEATURE_COLUMNS = (
    "uf", "especie_normalizada", "data", "ano", "mes", "trimestre", "quantidade_cabecas",
    "lag_1", "lag_3", "lag_12", "rolling_mean_3", "rolling_std_3",
    "n_estabelecimentos_sif", "n_estab_fert_ativos",
)

GLOBAL_FEATURES = (
    "mes", "trimestre", "lag_1", "lag_3", "lag_12", "rolling_mean_3", "rolling_std_3",
    "n_estabelecimentos_sif", "n_estab_fert_ativos",
)


def select_features(features: DataFrame, label: str = TARGET_COL,
                    global_features: Sequence[str] = GLOBAL_FEATURES) -> DataFrame:
    """Label and feature vectors; per-series vectors also carry the year."""
    g = F.array(*[F.col(c).cast("double") for c in global_features])
    s = F.array(*([F.col("ano").cast("double")] + [F.col(c).cast("double") for c in global_features]))
    return features.select(*KEYS, TIME_COL, F.col(label).cast("double").alias("label"),
                           g.alias("features_global"), s.alias("features_series"))


def next_step_features(master: DataFrame, target: str = TARGET_COL,
                       keys: Sequence[str] = KEYS, time_col: str = TIME_COL,
                       count_cols: Sequence[str] = ("n_estabelecimentos_sif", "n_estab_fert_ativos"),
                       ) -> DataFrame:
    """Feature row for the month after each series' last observation.

    Calendar parts of that month, calendar lags 1, 3 and 12 (earliest value
    when the month is absent), mean and sample std of up to the last 3 rows,
    mean of up to the last 6, and the last row's registry counts; null
    features become 0.  One window pass and one aggregation per series.
    """
    w_desc = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    ranked = master.withColumns({
        "_rn": F.row_number().over(w_desc),
        "_m": month_index(time_col),
    })
    last_m = F.max("_m")
    aggs = [
        F.max(time_col).alias("_last"),
        F.min_by(target, time_col).alias("_earliest"),
        F.avg(F.when(F.col("_rn") <= 3, F.col(target))).alias("mean_3"),
        F.stddev_samp(F.when(F.col("_rn") <= 3, F.col(target))).alias("std_3"),
        F.avg(F.when(F.col("_rn") <= 6, F.col(target))).alias("mean_6"),
        last_m.alias("_lm"),
    ]
    for k in (1, 3, 12):
        # month L + 1 - k holds the value k months before the next month
        aggs.append(F.max(F.when(F.col("_m") == F.col("_lastm_") + 1 - k, F.col(target)))
                    .alias(f"_x{k}"))
    for c in count_cols:
        aggs.append(F.max_by(c, time_col).alias(c))
    with_last = ranked.withColumn("_lastm_", F.max("_m").over(Window.partitionBy(*keys)))
    per = with_last.groupBy(*keys).agg(*aggs)
    nxt = F.add_months(F.col("_last"), 1)
    out = per.select(
        *keys,
        nxt.alias(time_col),
        F.year(nxt).alias("ano"),
        F.month(nxt).alias("mes"),
        F.quarter(nxt).alias("trimestre"),
        *[F.coalesce(F.col(f"_x{k}"), F.col("_earliest")).alias(f"mlag_{k}") for k in (1, 3, 12)],
        "mean_3",
        "std_3",
        "mean_6",
        *count_cols,
    )
    fill = {c: 0.0 for c in ("mlag_1", "mlag_3", "mlag_12", "mean_3", "std_3", "mean_6")}
    fill.update({c: 0 for c in count_cols})
    return out.na.fill(fill)


def sequence_windows(master: DataFrame, length: int = 12, target: str = TARGET_COL,
                     keys: Sequence[str] = KEYS, time_col: str = TIME_COL) -> DataFrame:
    """Previous ``length`` row vectors [target, month, quarter] as input and the
    current target as label; windows never cross series."""
    w = series_window(keys, time_col).rowsBetween(-length, -1)
    vec = F.array(F.col(target).cast("double"), F.month(time_col).cast("double"),
                  F.quarter(time_col).cast("double"))
    out = master.select(*keys, time_col, F.collect_list(vec).over(w).alias("x"),
                        F.col(target).cast("double").alias("y"))
    return out.where(F.size("x") == length)


def vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of ``col`` (a small domain)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct()
            .orderBy(col).collect()]


def key_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based place in order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.withColumn(name, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def one_hot(df: DataFrame, known: DataFrame, uf_col: str = "uf",
            class_col: str = "especie_normalizada") -> DataFrame:
    """Indices and an indicator list over the key values that occur in ``known``.

    The list has one block per key; a value missing from ``known`` leaves its
    block all zero.  Values are joined with their indices, so only the two
    vocabulary sizes reach the plan.
    """
    ufs, classes = key_index(known, uf_col, "uf_index"), key_index(known, class_col, "especie_index")
    sizes = known.agg(F.count_distinct(uf_col), F.count_distinct(class_col)).first()
    place = F.array_compact(F.array("uf_index", F.col("especie_index") + sizes[0]))
    everywhere = F.sequence(F.lit(0), F.lit(sum(sizes) - 1)) if sum(sizes) else F.array().cast("array<int>")
    return df.join(ufs, uf_col, "left").join(classes, class_col, "left").withColumn(
        "one_hot", F.transform(everywhere, lambda i: F.array_contains(place, i).cast("int")))


def one_hot_columns(uf_vocab: Sequence[str], class_vocab: Sequence[str],
                    uf_col: str = "uf", class_col: str = "especie_normalizada") -> dict[str, Column]:
    """Dummy columns ``uf_<value>`` and ``especie_<value>`` as 0/1 integers."""
    cols = {}
    for v in uf_vocab:
        cols[f"uf_{v}"] = (F.col(uf_col) == F.lit(v)).cast("int")
    for v in class_vocab:
        cols[f"especie_{v}"] = (F.col(class_col) == F.lit(v)).cast("int")
    return cols


def minmax_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Per-column (min, max) over ``df``: the fitted scaler."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def minmax_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale each column to [0, 1] by the fitted stats; constant columns give 0."""
    cols = {}
    for c, (lo, hi) in stats.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(cols)


def minmax_inverse(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Return scaled columns to original units."""
    cols = {}
    for c, (lo, hi) in stats.items():
        if lo is None or hi is None:
            cols[c] = F.col(c)
        else:
            cols[c] = F.col(c) * F.lit(hi - lo) + F.lit(lo)
    return df.withColumns(cols)


def future_months(master: DataFrame, horizon: int, keys: Sequence[str] = KEYS,
                  time_col: str = TIME_COL) -> DataFrame:
    """One row per series and step 1..horizon after its last month."""
    last = master.groupBy(*keys).agg(F.max(time_col).alias("_last"))
    return last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                       "_last").select(*keys, F.col("step").cast("int").alias("step"),
                                       F.add_months("_last", F.col("step")).alias(time_col))

"""Joins of the panel with dimensions, regressors and parameter tables.

Dimensions here are aggregates with one row per state (or per month), so the
join never multiplies rows.  No side is forced into a broadcast: adaptive
execution measures the aggregated side at runtime and broadcasts it only when
it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to
a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_HORIZON, DEFAULT_TREE_PARAMS, VALIDATION_START


def enrich_left_join(panel: DataFrame, dims: Sequence[DataFrame],
                     on: Sequence[str] = ("uf",)) -> DataFrame:
    """Left-join each dimension onto the panel in turn."""
    out = panel
    for d in dims:
        out = out.join(d, list(on), "left")
    return out


def fill_zero(df: DataFrame, prefix: str = "n_") -> DataFrame:
    """Every column named ``prefix*`` becomes a bigint with null as 0."""
    return df.select(
        *[
            F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c)
            if c.startswith(prefix)
            else F.col(c)
            for c in df.columns
        ]
    )


def join_exogenous(panel: DataFrame, regressors: Sequence[DataFrame],
                   on: str = "data") -> DataFrame:
    """Left-join any number of monthly regressor tables on the month."""
    out = panel
    for r in regressors:
        out = out.join(r, on, "left")
    return out


def select_scenarios(panel: DataFrame, scenarios: DataFrame,
                     keys: Sequence[str] = ("uf", "especie_normalizada")) -> DataFrame:
    """Panel rows whose keys equal a requested scenario, each row once."""
    wanted = scenarios.select(*keys).where(
        F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    ).distinct()
    return panel.join(wanted, list(keys), "left_semi")


def resolve_params(requests: DataFrame) -> DataFrame:
    """Effective tree parameters per request: set fields over defaults.

    One row per request id (resubmitted copies collapse); ``from_defaults``
    counts the fields that fell back to the default.
    """
    d = DEFAULT_TREE_PARAMS
    defaults = {
        "n_estimators": (d.n_estimators, "int"),
        "learning_rate": (d.learning_rate, "double"),
        "max_depth": (d.max_depth, "int"),
        "subsample": (d.subsample, "double"),
        "colsample_bytree": (d.colsample_bytree, "double"),
        "gamma": (d.gamma, "double"),
        "min_child_weight": (d.min_child_weight, "int"),
    }
    reqs = requests.dropDuplicates(["request_id"])
    cols = [F.col("request_id")]
    missing = F.lit(0)
    for name, (val, typ) in defaults.items():
        field = F.col("params").getField(name)
        cols.append(F.coalesce(field.cast(typ), F.lit(val).cast(typ)).alias(name))
        missing = missing + F.when(field.isNull(), 1).otherwise(0)
    cols.append(
        F.coalesce(F.col("horizon_months"), F.lit(DEFAULT_HORIZON)).cast("int").alias("horizon_months")
    )
    cols.append(
        F.coalesce(F.col("validation_start"), F.lit(VALIDATION_START)).alias("validation_start")
    )
    cols.append(missing.cast("int").alias("from_defaults"))
    return reqs.select(*cols)

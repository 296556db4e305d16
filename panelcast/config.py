"""Shared constants: class rules, header aliases, model defaults and cut-offs.

These values define the semantics of the slaughter-report panel.  They are
plain data so that callers can pass their own rules to every operator.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Animal classes and the literal upper-case terms that select them, in rule
# order.  A class matches when the upper-cased category text contains one of
# its terms; accents matter.
CLASS_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("BOVINOS", ("BOVINO", "NOVILHO", "VACA", "VITELO")),
    ("SUÍNOS", ("SUINO", "LEITAO", "SUÍNA")),
    ("AVES", ("AVE", "FRANGO", "GALINHA", "PERU", "AVESTRUZ")),
)

# Wide-table column names for each class.
CLASS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("BOVINOS", "bovinos"),
    ("SUÍNOS", "suinos"),
    ("AVES", "aves"),
)

# Canonical column names and their header aliases in priority order.
HEADER_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("data", ("MÊS/ANO", "MES_ANO")),
    ("uf", ("UF", "UF_PROCEDENCIA")),
    ("especie_original", ("ANIMAL", "CATEGORIA")),
    ("quantidade_cabecas", ("QUANTIDADE", "QTD")),
)

# Exact header renames (after trimming) of the fact file.
HEADER_RENAMES: tuple[tuple[str, str], ...] = (
    ("MES_ANO", "data"),
    ("UF_PROCEDENCIA", "uf"),
    ("CATEGORIA", "especie_original"),
    ("QTD", "quantidade_cabecas"),
)

# Registry status that counts as active (exact, case-sensitive).
ACTIVE_STATUS = "ATIVO"

# Series keys of the panel, its time column and its target.
SERIES_KEYS: tuple[str, str] = ("uf", "especie_normalizada")
TIME_COL = "data"
TARGET_COL = "quantidade_cabecas"

# Default validation cut-off and forecast horizon.
VALIDATION_START = _dt.date(2023, 1, 1)
DEFAULT_HORIZON = 36
POINT_HORIZON = 60
QUANTILES: tuple[float, ...] = (0.05, 0.5, 0.95)

# Monthly regressors used by the exogenous table, and their lag offsets.
MONTHLY_INDICATORS: tuple[str, ...] = ("cambio_dolar", "ipca", "preco_milho")
INDICATOR_LAGS: tuple[int, ...] = (1, 2, 3, 6, 12)
INDICATOR_START = _dt.date(2005, 1, 1)
INDICATOR_END = _dt.date(2024, 12, 1)

# Report task name used in JSON reports.
REPORT_TASK = "abate_animais"


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree parameters; defaults are the library's standard model."""

    n_estimators: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    subsample: float = 0.8
    colsample_bytree: float = 0.7
    gamma: float = 0.0
    min_child_weight: int = 1
    seed: int = 42

    @staticmethod
    def field_names() -> tuple[str, ...]:
        return (
            "n_estimators",
            "learning_rate",
            "max_depth",
            "subsample",
            "colsample_bytree",
            "gamma",
            "min_child_weight",
        )


DEFAULT_TREE_PARAMS = TreeParams()

PARAMS_DDL = (
    "struct<n_estimators:int,learning_rate:double,max_depth:int,subsample:double,"
    "colsample_bytree:double,gamma:double,min_child_weight:int>"
)


@dataclass(frozen=True)
class SearchSpace:
    """Random-search ranges for per-series tree tuning."""

    n_estimators: tuple[int, int] = (100, 1000)
    learning_rate: tuple[float, float] = (0.001, 0.1)
    max_depth: tuple[int, int] = (3, 10)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample_bytree: tuple[float, float] = (0.6, 1.0)
    gamma: tuple[float, float] = (1e-8, 1.0)
    min_child_weight: tuple[int, int] = (1, 10)
    n_trials: int = 20
    early_stopping_rounds: int = 50
    seed: int = 42
    extra: dict = field(default_factory=dict)

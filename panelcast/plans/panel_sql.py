"""Reference SQL (DuckDB dialect) for the panel feature, encoder and split jobs."""

from panelcast.plans.master_sql import with_master

_W = "PARTITION BY uf, especie_normalizada ORDER BY data"


def _roll(fn: str, n: int) -> str:
    w = f"OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(quantidade_cabecas) {w} = {n} THEN {fn}(quantidade_cabecas) {w} END"


CALENDAR_FEATURES_SQL = with_master(
    "SELECT uf, especie_normalizada, data, year(data) AS ano, month(data) AS mes, "
    "quarter(data) AS trimestre FROM master"
)
TARGET_LAGS_SQL = with_master(f"""
SELECT uf, especie_normalizada, data, quantidade_cabecas,
  lag(quantidade_cabecas, 1) OVER ({_W}) AS lag_1,
  lag(quantidade_cabecas, 3) OVER ({_W}) AS lag_3,
  lag(quantidade_cabecas, 12) OVER ({_W}) AS lag_12
FROM master""")
ROLLING_MEAN_SQL = with_master(
    f"SELECT uf, especie_normalizada, data, {_roll('avg', 3)} AS rolling_mean_3, "
    f"{_roll('avg', 6)} AS rolling_mean_6 FROM master"
)
ROLLING_STD_SQL = with_master(
    f"SELECT uf, especie_normalizada, data, {_roll('stddev_samp', 3)} AS rolling_std_3 FROM master"
)

_FEAT_CTE = f""",
feat0 AS (
  SELECT uf, especie_normalizada, data, ano, month(data) AS mes, quarter(data) AS trimestre,
    quantidade_cabecas,
    lag(quantidade_cabecas, 1) OVER ({_W}) AS lag_1,
    lag(quantidade_cabecas, 3) OVER ({_W}) AS lag_3,
    lag(quantidade_cabecas, 12) OVER ({_W}) AS lag_12,
    {_roll('avg', 3)} AS rolling_mean_3,
    {_roll('stddev_samp', 3)} AS rolling_std_3,
    n_estabelecimentos_sif, n_estab_fert_ativos
  FROM master
),
feat AS (
  SELECT * FROM feat0 WHERE lag_1 IS NOT NULL AND lag_3 IS NOT NULL AND lag_12 IS NOT NULL
    AND rolling_mean_3 IS NOT NULL AND rolling_std_3 IS NOT NULL
)"""


def with_features(select: str) -> str:
    return with_master(_FEAT_CTE + "\n" + select)


def _with_master_ctes(ctes: str, select: str) -> str:
    return with_master(ctes + "\n" + select)


CALENDAR_LAG_LOOKUP_SQL = _with_master_ctes(""",
e AS (SELECT uf, especie_normalizada, arg_min(quantidade_cabecas, data) AS earliest
      FROM master GROUP BY 1, 2)""", """
SELECT a.uf, a.especie_normalizada, a.data,
  coalesce(b1.quantidade_cabecas, e.earliest) AS mlag_1,
  coalesce(b3.quantidade_cabecas, e.earliest) AS mlag_3,
  coalesce(b12.quantidade_cabecas, e.earliest) AS mlag_12
FROM master a JOIN e USING (uf, especie_normalizada)
LEFT JOIN master b1 ON b1.uf = a.uf AND b1.especie_normalizada = a.especie_normalizada
  AND b1.data = CAST(a.data - INTERVAL 1 MONTH AS DATE)
LEFT JOIN master b3 ON b3.uf = a.uf AND b3.especie_normalizada = a.especie_normalizada
  AND b3.data = CAST(a.data - INTERVAL 3 MONTH AS DATE)
LEFT JOIN master b12 ON b12.uf = a.uf AND b12.especie_normalizada = a.especie_normalizada
  AND b12.data = CAST(a.data - INTERVAL 12 MONTH AS DATE)
""")

FEATURE_TABLE_SQL = with_features("SELECT * FROM feat")

NEXT_STEP_FEATURES_SQL = _with_master_ctes(""",
r AS (SELECT *, row_number() OVER (PARTITION BY uf, especie_normalizada ORDER BY data DESC) AS rn
      FROM master),
s AS (SELECT uf, especie_normalizada, max(data) AS last, arg_min(quantidade_cabecas, data) AS earliest,
        avg(quantidade_cabecas) FILTER (WHERE rn <= 3) AS mean_3,
        stddev_samp(quantidade_cabecas) FILTER (WHERE rn <= 3) AS std_3,
        avg(quantidade_cabecas) FILTER (WHERE rn <= 6) AS mean_6,
        arg_max(n_estabelecimentos_sif, data) AS n_estabelecimentos_sif,
        arg_max(n_estab_fert_ativos, data) AS n_estab_fert_ativos
      FROM r GROUP BY 1, 2),
t AS (SELECT *, CAST(last + INTERVAL 1 MONTH AS DATE) AS nxt FROM s)""", """
SELECT t.uf, t.especie_normalizada, t.nxt AS data, year(t.nxt) AS ano, month(t.nxt) AS mes,
  quarter(t.nxt) AS trimestre,
  coalesce(b1.quantidade_cabecas, t.earliest, 0) AS mlag_1,
  coalesce(b3.quantidade_cabecas, t.earliest, 0) AS mlag_3,
  coalesce(b12.quantidade_cabecas, t.earliest, 0) AS mlag_12,
  coalesce(t.mean_3, 0) AS mean_3, coalesce(t.std_3, 0) AS std_3, coalesce(t.mean_6, 0) AS mean_6,
  coalesce(t.n_estabelecimentos_sif, 0) AS n_estabelecimentos_sif,
  coalesce(t.n_estab_fert_ativos, 0) AS n_estab_fert_ativos
FROM t
LEFT JOIN master b1 ON b1.uf = t.uf AND b1.especie_normalizada = t.especie_normalizada
  AND b1.data = CAST(t.nxt - INTERVAL 1 MONTH AS DATE)
LEFT JOIN master b3 ON b3.uf = t.uf AND b3.especie_normalizada = t.especie_normalizada
  AND b3.data = CAST(t.nxt - INTERVAL 3 MONTH AS DATE)
LEFT JOIN master b12 ON b12.uf = t.uf AND b12.especie_normalizada = t.especie_normalizada
  AND b12.data = CAST(t.nxt - INTERVAL 12 MONTH AS DATE)
""")

SEQUENCE_WINDOWS_SQL = with_master(f"""
SELECT * FROM (
  SELECT uf, especie_normalizada, data,
    list([quantidade_cabecas, CAST(month(data) AS DOUBLE), CAST(quarter(data) AS DOUBLE)])
      OVER ({_W} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS x,
    quantidade_cabecas AS y
  FROM master) WHERE len(x) = 12
""")

_ONE_HOT_CTES = """,
uv AS (SELECT uf, CAST(row_number() OVER (ORDER BY uf) - 1 AS INTEGER) AS ui
       FROM (SELECT DISTINCT uf FROM master {where})),
cv AS (SELECT especie_normalizada, CAST(row_number() OVER (ORDER BY especie_normalizada) - 1 AS INTEGER) AS ci
       FROM (SELECT DISTINCT especie_normalizada FROM master {where})),
sz AS (SELECT (SELECT count(*) FROM uv) AS nu, (SELECT count(*) FROM cv) AS nc)"""

ONE_HOT_SQL = _with_master_ctes(_ONE_HOT_CTES.format(where=""), """
SELECT m.uf, m.especie_normalizada, m.data, uv.ui AS uf_index, cv.ci AS especie_index,
  list_transform(range(sz.nu + sz.nc), lambda i: CASE WHEN i = uv.ui OR i = sz.nu + cv.ci THEN 1 ELSE 0 END) AS one_hot
FROM master m JOIN uv USING (uf) JOIN cv USING (especie_normalizada), sz
""")

ALIGN_SCHEMA_SQL = _with_master_ctes(_ONE_HOT_CTES.format(where="WHERE data < DATE '2023-01-01'"), """
SELECT m.uf, m.especie_normalizada, m.data,
  list_transform(range(sz.nu + sz.nc),
    lambda i: CASE WHEN i = uv.ui OR i = sz.nu + cv.ci THEN 1 ELSE 0 END) AS one_hot
FROM master m LEFT JOIN uv USING (uf) LEFT JOIN cv USING (especie_normalizada), sz
WHERE m.data >= DATE '2023-01-01'
""")

_SCALED = ("quantidade_cabecas", "lag_1", "lag_3", "lag_12", "rolling_mean_3", "rolling_std_3", "mes")
_STATS = ", ".join(
    f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}" for c in _SCALED
)
_SCALED_SEL = ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE (CAST({c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in _SCALED
)
MINMAX_SCALE_SQL = with_master(_FEAT_CTE + f""",
st AS (SELECT {_STATS} FROM feat WHERE data < DATE '2023-01-01')
SELECT uf, especie_normalizada, data, {_SCALED_SEL} FROM feat, st""")
MINMAX_INVERSE_SQL = with_features(
    "SELECT uf, especie_normalizada, data, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _SCALED)
    + " FROM feat"
)

_GLOBAL = ("mes", "trimestre", "lag_1", "lag_3", "lag_12", "rolling_mean_3", "rolling_std_3",
           "n_estabelecimentos_sif", "n_estab_fert_ativos")
_GVEC = ", ".join(f"CAST({c} AS DOUBLE)" for c in _GLOBAL)
SELECT_FEATURES_SQL = with_features(
    f"SELECT uf, especie_normalizada, data, quantidade_cabecas AS label, [{_GVEC}] AS features_global, "
    f"[CAST(ano AS DOUBLE), {_GVEC}] AS features_series FROM feat"
)

SORT_PANEL_SQL = with_master(
    "SELECT row_number() OVER (ORDER BY uf, especie_normalizada, data) AS position, "
    "uf, especie_normalizada, data, quantidade_cabecas FROM master"
)
SPLIT_BY_DATE_SQL = with_master(
    "SELECT uf, especie_normalizada, data, CASE WHEN data < DATE '2023-01-01' THEN 'train' "
    "ELSE 'validation' END AS split FROM master"
)
SPLIT_LAST_N_SQL = with_master(
    "SELECT uf, especie_normalizada, data, CASE WHEN row_number() OVER "
    "(PARTITION BY uf, especie_normalizada ORDER BY data DESC) <= 12 THEN 'test' ELSE 'train' END AS split "
    "FROM master"
)
SPLIT_BY_FRACTION_SQL = with_master("""
SELECT uf, especie_normalizada, data,
  CASE WHEN pos > n - CAST(floor(0.2 * n) AS BIGINT) THEN 'test' ELSE 'train' END AS tree_split,
  CASE WHEN pos <= CAST(floor(0.8 * n) AS BIGINT) THEN 'train' ELSE 'test' END AS seq_split
FROM (SELECT uf, especie_normalizada, data,
        row_number() OVER (ORDER BY data, uf, especie_normalizada) AS pos,
        count(*) OVER () AS n FROM master)
""")
FUTURE_MONTHS_SQL = with_master("""
SELECT uf, especie_normalizada, CAST(s.step AS INTEGER) AS step,
  CAST(last + s.step * INTERVAL 1 MONTH AS DATE) AS data
FROM (SELECT uf, especie_normalizada, max(data) AS last FROM master GROUP BY 1, 2),
     (SELECT unnest(range(1, 37)) AS step) s
""")

SERIES_PROFILE_SQL = with_master("""
SELECT uf, especie_normalizada, count(*) AS months, min(data) AS first_month, max(data) AS last_month,
  CAST(date_diff('month', min(data), max(data)) + 1 AS BIGINT) AS span_months,
  CAST(date_diff('month', min(data), max(data)) + 1 - count(*) AS BIGINT) AS gaps
FROM master GROUP BY 1, 2""")

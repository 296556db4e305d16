"""Reference SQL (DuckDB dialect) for regressor, metric and dashboard jobs."""

from panelcast.plans.master_sql import with_clean, with_master

LATEST_CTE = """
latest AS (
  SELECT indicator, period, frequency, value, reading_id FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, period
                                 ORDER BY published_at DESC, reading_id DESC) AS rn
    FROM indicator_readings) WHERE rn = 1
)"""

FILLED_CTE = LATEST_CTE + """,
axis AS (
  SELECT i.indicator, CAST(g.d AS DATE) AS data
  FROM (SELECT DISTINCT indicator FROM latest WHERE frequency = 'M') i,
       generate_series(DATE '2005-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
),
joined AS (
  SELECT a.indicator, a.data, l.value
  FROM axis a LEFT JOIN latest l ON l.indicator = a.indicator AND l.period = a.data AND l.frequency = 'M'
),
filled AS (
  SELECT indicator, data,
    coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY data
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(value IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY data
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value,
    value IS NULL AS filled
  FROM joined
)"""

LATEST_INDICATOR_VALUES_SQL = "WITH " + LATEST_CTE + " SELECT * FROM latest"
FILL_FORWARD_BACKWARD_SQL = "WITH " + FILLED_CTE + " SELECT * FROM filled"


def _lag_join(alias: str, k: int, src: str = "filled") -> str:
    return (f"LEFT JOIN {src} {alias} ON {alias}.indicator = f.indicator "
            f"AND {alias}.data = CAST(f.data - INTERVAL {k} MONTH AS DATE)")


EXOGENOUS_LAGS_SQL = "WITH " + FILLED_CTE + """
SELECT f.indicator, f.data, f.value, l1.value AS lag_1m, l2.value AS lag_2m, l3.value AS lag_3m,
  l6.value AS lag_6m, l12.value AS lag_12m
FROM filled f """ + " ".join(_lag_join(f"l{k}", k) for k in (1, 2, 3, 6, 12))

_PIVOT = """,
pv AS (
  SELECT ano,
    sum(quantidade_cabecas) FILTER (WHERE especie_normalizada = 'BOVINOS') AS bovinos,
    sum(quantidade_cabecas) FILTER (WHERE especie_normalizada = 'SUÍNOS') AS suinos,
    sum(quantidade_cabecas) FILTER (WHERE especie_normalizada = 'AVES') AS aves
  FROM clean GROUP BY ano
)"""

UPSAMPLE_ASOF_SQL = with_clean(_PIVOT + """,
months AS (
  SELECT CAST(g.d AS DATE) AS data FROM
    (SELECT min(ano) AS lo, max(ano) AS hi FROM pv) b,
    generate_series(make_date(b.lo, 1, 1), make_date(b.hi, 12, 1), INTERVAL 1 MONTH) g(d)
)
SELECT m.data, p.bovinos, p.suinos, p.aves
FROM months m JOIN pv p ON p.ano = (SELECT max(ano) FROM pv WHERE ano <= year(m.data))
""")

_IND = ("cambio_dolar", "ipca", "preco_milho")
_LAGS = (1, 2, 3, 6, 12)

EXOGENOUS_TABLE_SQL = with_clean(_PIVOT + "," + LATEST_CTE + """,
tm AS (
  SELECT CAST(g.d AS DATE) AS data, p.bovinos, p.suinos, p.aves
  FROM pv p, generate_series(make_date(p.ano, 1, 1), make_date(p.ano, 12, 1), INTERVAL 1 MONTH) g(d)
),
ax AS (
  SELECT t.data, i.indicator FROM tm t,
    (SELECT unnest(['cambio_dolar', 'ipca', 'preco_milho']) AS indicator) i
),
jn AS (
  SELECT ax.indicator, ax.data, l.value FROM ax
  LEFT JOIN latest l ON l.indicator = ax.indicator AND l.period = ax.data
),
fl AS (
  SELECT indicator, data,
    coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY data
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(value IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY data
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
  FROM jn
),
lg AS (
  SELECT f.indicator, f.data, f.value, """ + ", ".join(
    f"l{k}.value AS lag_{k}m" for k in _LAGS) + """
  FROM fl f """ + " ".join(_lag_join(f"l{k}", k, "fl") for k in _LAGS) + """
),
wide AS (
  SELECT data, """ + ", ".join(
    [f"max(value) FILTER (WHERE indicator = '{n}') AS {n}" for n in _IND]
    + [f"max(lag_{k}m) FILTER (WHERE indicator = '{n}') AS {n}_lag_{k}m" for n in _IND for k in _LAGS]
) + """
  FROM lg GROUP BY data
)
SELECT * FROM (SELECT tm.data, tm.bovinos, tm.suinos, tm.aves, """ + ", ".join(
    [f"w.{n}" for n in _IND] + [f"w.{n}_lag_{k}m" for n in _IND for k in _LAGS]) + """
  FROM tm LEFT JOIN wide w USING (data)) x
WHERE """ + " AND ".join(
    [f"{c} IS NOT NULL" for c in ("bovinos", "suinos", "aves", *_IND)]
    + [f"{n}_lag_{k}m IS NOT NULL" for n in _IND for k in _LAGS]))

JOIN_EXOGENOUS_SQL = with_master("," + LATEST_CTE + """
SELECT m.data, m.uf, m.especie_normalizada, m.quantidade_cabecas,
  c.value AS cambio_dolar, i.value AS ipca, p.value AS preco_milho
FROM master m
LEFT JOIN latest c ON c.indicator = 'cambio_dolar' AND c.period = m.data
LEFT JOIN latest i ON i.indicator = 'ipca' AND i.period = m.data
LEFT JOIN latest p ON p.indicator = 'preco_milho' AND p.period = m.data
""")

_PARAMS = (("n_estimators", 500, "INTEGER"), ("learning_rate", 0.05, "DOUBLE"),
           ("max_depth", 5, "INTEGER"), ("subsample", 0.8, "DOUBLE"),
           ("colsample_bytree", 0.7, "DOUBLE"), ("gamma", 0.0, "DOUBLE"),
           ("min_child_weight", 1, "INTEGER"))
RESOLVE_PARAMS_SQL = "SELECT request_id, " + ", ".join(
    f"CAST(coalesce(params.{n}, {v}) AS {t}) AS {n}" for n, v, t in _PARAMS
) + ", CAST(coalesce(horizon_months, 36) AS INTEGER) AS horizon_months, " \
    "coalesce(validation_start, DATE '2023-01-01') AS validation_start, CAST(" + " + ".join(
    f"(CASE WHEN params.{n} IS NULL THEN 1 ELSE 0 END)" for n, _, _ in _PARAMS
) + " AS INTEGER) AS from_defaults FROM (SELECT DISTINCT * FROM forecast_requests)"

PAIRS_CTE = """,
pairs AS (
  SELECT a.uf, a.especie_normalizada, a.data, a.quantidade_cabecas AS actual,
         b.quantidade_cabecas AS predicted
  FROM master a JOIN master b ON a.uf = b.uf AND a.especie_normalizada = b.especie_normalizada
   AND b.data = CAST(a.data - INTERVAL 12 MONTH AS DATE)
  WHERE a.data >= DATE '2023-01-01'
)"""

ERROR_METRICS_SQL = with_master(PAIRS_CTE + """
SELECT uf, especie_normalizada, count(*) AS n, round_even(avg(abs(actual - predicted)), 4) AS mae,
  round_even(sqrt(avg((actual - predicted) * (actual - predicted))), 4) AS rmse
FROM pairs GROUP BY 1, 2""")
MAPE_SQL = with_master(PAIRS_CTE + """
SELECT uf, especie_normalizada,
  coalesce(100 * avg(abs((actual - predicted) / actual)) FILTER (WHERE actual <> 0), 'inf'::DOUBLE) AS mape
FROM pairs GROUP BY 1, 2""")
R2_SCORE_SQL = with_master(PAIRS_CTE + """
SELECT uf, especie_normalizada,
  CASE WHEN max(actual) = min(actual) THEN NULL
       ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2
FROM pairs GROUP BY 1, 2""")
JSON_REPORT_ROUNDTRIP_SQL = with_master(PAIRS_CTE + """,
mt AS (SELECT uf || '_' || especie_normalizada AS scenario,
  round_even(avg(abs(actual - predicted)), 4) AS mae,
  round_even(sqrt(avg((actual - predicted) * (actual - predicted))), 4) AS rmse,
  coalesce(100 * avg(abs((actual - predicted) / actual)) FILTER (WHERE actual <> 0), 'inf'::DOUBLE) AS mape
  FROM pairs GROUP BY uf, especie_normalizada)
SELECT 'abate_animais' AS task, scenario, 'MAE' AS metric, mae AS value FROM mt
UNION ALL SELECT 'abate_animais', scenario, 'RMSE', rmse FROM mt
UNION ALL SELECT 'abate_animais', scenario, 'MAPE (%)', mape FROM mt""")

STANDIN_CTE = """,
lastm AS (SELECT uf, especie_normalizada, max(data) AS last FROM master GROUP BY 1, 2),
steps AS (
  SELECT l.uf, l.especie_normalizada, CAST(s.h AS INTEGER) AS step,
    CAST(l.last + s.h * INTERVAL 1 MONTH AS DATE) AS data,
    CAST(l.last + (-12 + ((s.h - 1) % 12) + 1) * INTERVAL 1 MONTH AS DATE) AS src
  FROM lastm l, (SELECT unnest(range(1, 37)) AS h) s
),
fc AS (
  SELECT s.uf, s.especie_normalizada, s.step, s.data, m.quantidade_cabecas * 0.9 AS q05,
    m.quantidade_cabecas AS q50, m.quantidade_cabecas * 1.1 AS q95
  FROM steps s LEFT JOIN master m ON m.uf = s.uf AND m.especie_normalizada = s.especie_normalizada
   AND m.data = s.src
)"""

FORECAST_TIMELINE_SQL = with_master(STANDIN_CTE + """
SELECT uf, especie_normalizada, data,
  CASE WHEN data < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS segment,
  quantidade_cabecas AS value, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM master
UNION ALL
SELECT uf, especie_normalizada, data, 'forecast', q50, q05, q95 FROM fc""")

PEAK_MONTH_SQL = with_master(STANDIN_CTE + """
SELECT uf, especie_normalizada, data AS peak_month, q50 AS peak_value FROM (
  SELECT *, row_number() OVER (PARTITION BY uf, especie_normalizada ORDER BY q50 DESC, data) AS rn
  FROM fc WHERE q50 IS NOT NULL) WHERE rn = 1""")

DASHBOARD_KPIS_SQL = with_master(STANDIN_CTE + """,
h AS (
  SELECT uf, especie_normalizada, arg_min(quantidade_cabecas, data) AS first_actual,
    arg_max(quantidade_cabecas, data) AS latest_actual, arg_max(prev, data) AS prev
  FROM (SELECT *, lag(quantidade_cabecas) OVER (PARTITION BY uf, especie_normalizada ORDER BY data) AS prev
        FROM master) GROUP BY 1, 2
),
f AS (SELECT uf, especie_normalizada, arg_max(q50, data) AS final_forecast
      FROM fc WHERE q50 IS NOT NULL GROUP BY 1, 2),
pk AS (SELECT uf, especie_normalizada, data AS peak_month FROM (
  SELECT *, row_number() OVER (PARTITION BY uf, especie_normalizada ORDER BY q50 DESC, data) AS rn
  FROM fc WHERE q50 IS NOT NULL) WHERE rn = 1),
k AS (
  SELECT h.uf, h.especie_normalizada, f.final_forecast,
    CASE WHEN h.first_actual <> 0 THEN 100 * (f.final_forecast - h.first_actual) / h.first_actual END AS growth,
    h.latest_actual,
    CASE WHEN h.prev <> 0 THEN 100 * (h.latest_actual - h.prev) / h.prev END AS recent,
    pk.peak_month
  FROM h LEFT JOIN f USING (uf, especie_normalizada) LEFT JOIN pk USING (uf, especie_normalizada)
)
SELECT uf, especie_normalizada, final_forecast, round(growth, 1) AS growth_pct,
  CASE WHEN growth > 0 THEN 'up' WHEN growth < 0 THEN 'down' WHEN growth = 0 THEN 'flat' END AS growth_direction,
  latest_actual, round(recent, 1) AS recent_change_pct,
  CASE WHEN recent > 0 THEN 'up' WHEN recent < 0 THEN 'down' WHEN recent = 0 THEN 'flat' END AS recent_direction,
  peak_month
FROM k""")

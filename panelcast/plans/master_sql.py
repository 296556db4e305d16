"""Reference SQL (DuckDB dialect) for the cleaning and master-table queries.

Each constant states what one query returns, written independently of the
Spark code, over views named after the input tables.  Tests run both and
compare the results.
"""

# Unicode white space, as a regular-expression character class.
WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def key_sql(expr: str) -> str:
    return f"NULLIF(upper({strip_sql(expr)}), '')"


def month_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '(0?[1-9]|1[0-2])/[0-9]{{4}}') "
        f"THEN make_date(CAST(split_part({expr}, '/', 2) AS INTEGER), "
        f"CAST(split_part({expr}, '/', 1) AS INTEGER), 1) END"
    )


def number_sql(expr: str) -> str:
    s = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) END"
    )


_RULES = (
    ("BOVINOS", ("BOVINO", "NOVILHO", "VACA", "VITELO")),
    ("SUÍNOS", ("SUINO", "LEITAO", "SUÍNA")),
    ("AVES", ("AVE", "FRANGO", "GALINHA", "PERU", "AVESTRUZ")),
)


def class_sql(expr: str, last_match: bool = True) -> str:
    rules = list(reversed(_RULES)) if last_match else list(_RULES)
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(upper({expr}), '{t}')" for t in terms) + f" THEN '{cls}'"
        for cls, terms in rules
    )
    return f"CASE {whens} END"


CLEAN_CTE = f"""
typed AS (
  SELECT line_id,
         {month_sql('mes_ano')} AS data,
         {key_sql('uf_procedencia')} AS uf,
         {class_sql('categoria')} AS especie_normalizada,
         {number_sql('qtd')} AS quantidade_cabecas,
         sif_id, loaded_at
  FROM slaughter_rows
),
clean AS (
  SELECT DISTINCT line_id, data, CAST(year(data) AS INTEGER) AS ano, uf, especie_normalizada,
         quantidade_cabecas, sif_id, loaded_at
  FROM typed
  WHERE data IS NOT NULL AND especie_normalizada IS NOT NULL AND quantidade_cabecas IS NOT NULL
)"""

MASTER_CTE = CLEAN_CTE + f""",
est AS (
  SELECT {key_sql('uf')} AS uf, count(*) AS n FROM establishments
  WHERE {key_sql('uf')} IS NOT NULL GROUP BY 1
),
fert AS (
  SELECT {key_sql('unidade_da_federacao')} AS uf, count(*) AS n FROM fertilizer_registry
  WHERE status_do_registro = 'ATIVO' AND {key_sql('unidade_da_federacao')} IS NOT NULL GROUP BY 1
),
msum AS (
  SELECT data, CAST(year(data) AS INTEGER) AS ano, uf, especie_normalizada,
         sum(quantidade_cabecas) AS quantidade_cabecas
  FROM clean WHERE uf IS NOT NULL GROUP BY data, uf, especie_normalizada
),
master AS (
  SELECT m.data, m.ano, m.uf, m.especie_normalizada, m.quantidade_cabecas,
         CAST(coalesce(e.n, 0) AS BIGINT) AS n_estabelecimentos_sif,
         CAST(coalesce(f.n, 0) AS BIGINT) AS n_estab_fert_ativos
  FROM msum m LEFT JOIN est e ON m.uf = e.uf LEFT JOIN fert f ON m.uf = f.uf
)"""


def with_clean(select: str) -> str:
    return "WITH " + CLEAN_CTE + "\n" + select


def with_master(select: str) -> str:
    return "WITH " + MASTER_CTE + "\n" + select


CLEAN_REPORT_LINES_SQL = with_clean("SELECT * FROM clean")
MASTER_TABLE_SQL = with_master("SELECT * FROM master")
MONTHLY_SUM_SQL = with_master("SELECT * FROM msum")
ENRICH_LEFT_JOIN_SQL = with_master(
    "SELECT m.*, e.n AS n_estabelecimentos_sif, f.n AS n_estab_fert_ativos "
    "FROM msum m LEFT JOIN est e ON m.uf = e.uf LEFT JOIN fert f ON m.uf = f.uf"
)
ESTABLISHMENTS_PER_STATE_SQL = with_master("SELECT uf, n AS n_estabelecimentos_sif FROM est")
ACTIVE_FERTILIZER_PER_STATE_SQL = with_master("SELECT uf, n AS n_estab_fert_ativos FROM fert")
NAMED_TRANSFORM_SQL = with_master(
    "SELECT 'establishments' AS dataset, uf, n FROM est "
    "UNION ALL SELECT 'fertilizer_registry', uf, n FROM fert"
)
FILTER_STATUS_SQL = "SELECT * FROM fertilizer_registry WHERE status_do_registro = 'ATIVO'"
ANNUAL_SUMMARY_SQL = with_clean(
    "SELECT ano, especie_normalizada AS especie, sum(quantidade_cabecas) AS quantidade_cabecas "
    "FROM clean GROUP BY 1, 2"
)
ANNUAL_BY_CATEGORY_SQL = (
    f"SELECT year({month_sql('mes_ano')})::INTEGER AS ano, categoria, "
    f"coalesce(sum({number_sql('qtd')}), 0)::DOUBLE AS quantidade_cabecas "
    "FROM (SELECT DISTINCT line_id, mes_ano, categoria, qtd FROM slaughter_rows) "
    f"WHERE categoria IS NOT NULL AND {month_sql('mes_ano')} IS NOT NULL GROUP BY 1, 2"
)
CLASS_SERIES_SQL = with_clean(
    "SELECT especie_normalizada, data, sum(quantidade_cabecas) AS quantidade_cabecas "
    "FROM clean GROUP BY 1, 2"
)
PIVOT_WIDE_SQL = with_clean(
    "SELECT ano, sum(quantidade_cabecas) FILTER (WHERE especie_normalizada = 'BOVINOS') AS bovinos, "
    "sum(quantidade_cabecas) FILTER (WHERE especie_normalizada = 'SUÍNOS') AS suinos, "
    "sum(quantidade_cabecas) FILTER (WHERE especie_normalizada = 'AVES') AS aves "
    "FROM clean GROUP BY ano"
)
YEAR_TO_DATE_SQL = with_clean("SELECT DISTINCT ano, make_date(ano, 1, 1) AS data FROM clean")
PARSE_MONTH_SQL = f"SELECT mes_ano, {month_sql('mes_ano')} AS data FROM (SELECT DISTINCT mes_ano FROM slaughter_rows)"
COERCE_NUMERIC_SQL = f"SELECT qtd, {number_sql('qtd')} AS value FROM (SELECT DISTINCT qtd FROM slaughter_rows)"
NORMALIZE_KEY_SQL = (
    f"SELECT uf_procedencia, {key_sql('uf_procedencia')} AS uf "
    "FROM (SELECT DISTINCT uf_procedencia FROM slaughter_rows)"
)
CLASSIFY_LAST_MATCH_SQL = (
    f"SELECT categoria, {class_sql('categoria', True)} AS especie_normalizada "
    "FROM (SELECT DISTINCT categoria FROM slaughter_rows)"
)
CLASSIFY_FIRST_MATCH_SQL = (
    f"SELECT categoria, {class_sql('categoria', False)} AS especie_normalizada "
    "FROM (SELECT DISTINCT categoria FROM slaughter_rows)"
)
DROP_NULL_ROWS_SQL = with_clean(
    "SELECT line_id, data, uf, especie_normalizada, quantidade_cabecas FROM typed "
    "WHERE data IS NOT NULL AND especie_normalizada IS NOT NULL AND quantidade_cabecas IS NOT NULL"
)
QUARANTINE_REPORT_LINES_SQL = f"""
SELECT DISTINCT line_id,
  CASE WHEN overflow IS NOT NULL THEN 'overlong'
       WHEN {month_sql('mes_ano')} IS NULL THEN 'bad_month'
       WHEN {class_sql('categoria')} IS NULL THEN 'no_class'
       WHEN {number_sql('qtd')} IS NULL THEN 'bad_quantity' END AS reason,
  mes_ano, uf_procedencia, categoria, qtd, overflow
FROM slaughter_rows
WHERE overflow IS NOT NULL OR {month_sql('mes_ano')} IS NULL OR {class_sql('categoria')} IS NULL
   OR {number_sql('qtd')} IS NULL
"""
CURRENT_REPORT_LINES_SQL = """
SELECT DISTINCT line_id, mes_ano, uf_procedencia, categoria, qtd, sif_id, overflow, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY mes_ano, uf_procedencia, categoria, sif_id
                               ORDER BY loaded_at DESC, line_id DESC) AS rn
  FROM slaughter_rows) WHERE rn = 1
"""
CLEANING_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT line_id, categoria, mes_ano, qtd FROM slaughter_rows)
SELECT categoria, {class_sql('categoria')} AS especie_normalizada, count(*) AS lines,
       count(*) FILTER (WHERE {month_sql('mes_ano')} IS NOT NULL AND {class_sql('categoria')} IS NOT NULL
                        AND {number_sql('qtd')} IS NOT NULL) AS kept
FROM d GROUP BY categoria
"""
DISTINCT_VALUES_SQL = with_clean("""
SELECT key_name, value, CAST(row_number() OVER (PARTITION BY key_name ORDER BY value) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT 'uf' AS key_name, uf AS value FROM clean WHERE uf IS NOT NULL
      UNION SELECT DISTINCT 'especie_normalizada', especie_normalizada FROM clean)
""")
PREVIEW_ROWS_SQL = "SELECT * FROM slaughter_rows ORDER BY line_id LIMIT 5"
SCENARIO_KEY_SQL = with_master(
    "SELECT DISTINCT uf, especie_normalizada, uf || '_' || especie_normalizada AS scenario FROM master"
)
SELECT_SCENARIOS_SQL = with_master(f"""
SELECT m.* FROM master m WHERE EXISTS (
  SELECT 1 FROM forecast_requests r
  WHERE r.especie IS NOT NULL AND {key_sql('r.uf')} = m.uf AND {key_sql('r.especie')} = m.especie_normalizada)
""")
QUARANTINE_SUMMARY_SQL = (
    "SELECT reason, count(*) AS lines FROM (" + QUARANTINE_REPORT_LINES_SQL + ") GROUP BY reason"
)

_PROFILE_COLUMNS = (("line_id", "bigint"), ("mes_ano", "string"), ("uf_procedencia", "string"),
                    ("categoria", "string"), ("qtd", "string"), ("sif_id", "bigint"),
                    ("overflow", "string"), ("loaded_at", "timestamp_ntz"))
PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM slaughter_rows"
    for i, (c, t) in enumerate(_PROFILE_COLUMNS)
)

REPORTING_COMPLETENESS_SQL = with_clean("""
SELECT especie_normalizada, data, months_late, landed, cumulative,
  CASE WHEN total <> 0 THEN cumulative / total END AS share
FROM (
  SELECT *, sum(landed) OVER (PARTITION BY especie_normalizada, data) AS total,
    sum(landed) OVER (PARTITION BY especie_normalizada, data ORDER BY months_late NULLS LAST) AS cumulative
  FROM (
    SELECT especie_normalizada, data,
      CAST(date_diff('month', data, CAST(loaded_at AS DATE)) AS INTEGER) AS months_late,
      sum(quantidade_cabecas) AS landed
    FROM clean GROUP BY ALL))""")
ESTABLISHMENT_RECONCILIATION_SQL = with_clean("""
SELECT v.*,
  EXISTS (SELECT 1 FROM establishments e WHERE e.sif_id = v.sif_id) AS registered,
  EXISTS (SELECT 1 FROM establishments e WHERE e.sif_id = v.sif_id
          AND list_contains(e.especies, v.especie_normalizada)) AS class_listed
FROM (SELECT sif_id, especie_normalizada, count(*) AS lines, sum(quantidade_cabecas) AS quantidade_cabecas
      FROM clean GROUP BY ALL) v""")

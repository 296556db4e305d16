"""Reference SQL (DuckDB dialect) for jobs over delivered report lines."""

from panelcast.plans.master_sql import strip_sql


def _fields(expr: str, sep: str) -> str:
    pat = f'{sep}("(?:[^"]|"")*"|[^{sep}]*)'
    toks = f"regexp_extract_all('{sep}' || {expr}, '{pat}', 1)"
    return (f"list_transform({toks}, lambda t: CASE WHEN t LIKE '\"%\"' AND length(t) >= 2 "
            f"THEN replace(t[2:length(t) - 1], '\"\"', '\"') ELSE t END)")


def _split(expr: str, sep_expr: str) -> str:
    return f"CASE WHEN {sep_expr} = ',' THEN {_fields(expr, ',')} ELSE {_fields(expr, ';')} END"


HEADER_CTE = f"""
hl AS (SELECT file_name, regexp_replace(line, '\\r$', '') AS h FROM source_lines WHERE line_no = 1),
hdr AS (
  SELECT file_name,
    CASE WHEN NOT contains(h, ';') AND contains(h, ',') THEN ',' ELSE ';' END AS separator, h
  FROM hl
),
hf AS (SELECT file_name, separator, {_split('h', 'separator')} AS fields FROM hdr)"""

_ALIASES = (("data", ("MÊS/ANO", "MES_ANO")), ("uf", ("UF", "UF_PROCEDENCIA")),
            ("especie_original", ("ANIMAL", "CATEGORIA")),
            ("quantidade_cabecas", ("QUANTIDADE", "QTD")))


def _pos_sql(names) -> str:
    norm = f"list_transform(fields, lambda f: upper({strip_sql('f')}))"
    cases = " ".join(
        f"WHEN list_position({norm}, '{n}') IS NOT NULL THEN list_position({norm}, '{n}')" for n in names
    )
    return f"CASE {cases} END"


RESOLVED_CTE = HEADER_CTE + ",\nres AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT file_name, '{c}' AS canonical, fields[{_pos_sql(n)}] AS source_column, "
    f"CAST({_pos_sql(n)} - 1 AS INTEGER) AS position, {i} AS ord FROM hf"
    for i, (c, n) in enumerate(_ALIASES)
) + "\n)"

RESOLVE_ALIASES_SQL = "WITH " + RESOLVED_CTE + \
    "\nSELECT file_name, canonical, source_column, position FROM res"

REQUIRE_COLUMNS_SQL = "WITH " + RESOLVED_CTE + """
SELECT file_name, count(*) FILTER (WHERE position IS NULL) = 0 AS accepted,
  coalesce(list(canonical ORDER BY ord) FILTER (WHERE position IS NULL), []) AS missing
FROM res GROUP BY file_name"""

_RENAMES = (("MES_ANO", "data"), ("UF_PROCEDENCIA", "uf"), ("CATEGORIA", "especie_original"),
            ("QTD", "quantidade_cabecas"))
_MAP = "MAP {" + ", ".join(f"'{a}': '{b}'" for a, b in _RENAMES) + "}"

RENAME_COLUMNS_SQL = "WITH " + HEADER_CTE + f""",
ex AS (SELECT file_name, unnest(fields) AS raw_name, unnest(range(1, len(fields) + 1)) AS position FROM hf)
SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
  coalesce({_MAP}[{strip_sql('raw_name')}], {strip_sql('raw_name')}) AS name,
  {_MAP}[{strip_sql('raw_name')}] IS NOT NULL AS renamed
FROM ex"""

_PARSED = "WITH " + RESOLVED_CTE + f""",
acc AS (
  SELECT file_name,
    max(position) FILTER (WHERE canonical = 'data') AS p_mes_ano,
    max(position) FILTER (WHERE canonical = 'uf') AS p_uf,
    max(position) FILTER (WHERE canonical = 'especie_original') AS p_categoria,
    max(position) FILTER (WHERE canonical = 'quantidade_cabecas') AS p_qtd
  FROM res GROUP BY file_name HAVING count(*) FILTER (WHERE position IS NULL) = 0
),
body AS (
  SELECT s.file_name, s.line_no, regexp_replace(s.line, '\\r$', '') AS l, hf.separator,
         len(hf.fields) AS nh
  FROM source_lines s JOIN hf USING (file_name) WHERE s.line_no > 1
),
tok AS (
  SELECT b.file_name, b.line_no, b.nh, {_split('b.l', 'b.separator')} AS f, a.*
  FROM body b JOIN acc a USING (file_name) WHERE b.l <> ''
),
parsed AS (
  SELECT file_name, line_no, f[p_mes_ano + 1] AS mes_ano, f[p_uf + 1] AS uf,
         f[p_categoria + 1] AS categoria, f[p_qtd + 1] AS qtd
  FROM tok WHERE len(f) <= nh
)"""

APPEND_ROWS_SQL = _PARSED + """
SELECT 'landed' AS source, line_id, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no,
  mes_ano, uf_procedencia AS uf, categoria, qtd, sif_id, loaded_at FROM slaughter_rows
UNION ALL
SELECT 'file', NULL, file_name, line_no, mes_ano, uf, categoria, qtd, NULL, NULL FROM parsed"""

PARSED_LINES_SQL = _PARSED + "\nSELECT * FROM parsed"

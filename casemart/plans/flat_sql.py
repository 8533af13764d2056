"""Flat-path questions restated in plain SQL (DuckDB dialect) over the raw tables.

Each constant is a complete query over the views ``notificacoes`` (and
``notificacoes_antigas`` where named) and computes the same result as the
DataFrame job of the same name; the tests compare the two.  They share the
CTE ``flat``, which restates the flat typing rules row by row.
"""

from __future__ import annotations

from casemart.vocabulary import COMORBIDITY_COLS, MISSING_TOKENS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKENS_SQL = ", ".join(_quote(t) for t in MISSING_TOKENS)


def _nulled(col: str) -> str:
    return f'CASE WHEN "{col}" IN ({TOKENS_SQL}) THEN NULL ELSE "{col}" END'


def _flat_cte(table: str, comorbidities: tuple[str, ...] = COMORBIDITY_COLS) -> str:
    como = ",\n    ".join(f'{_nulled(c)} AS "{c}"' for c in comorbidities)
    return f"""
typed AS (
  SELECT
    linha, arquivo, recebido_em,
    trim({_nulled("DataNotificacao")}) AS d,
    {_nulled("Municipio")} AS "Municipio",
    {_nulled("IdadeNaDataNotificacao")} AS idade_txt,
    {_nulled("Sexo")} AS "Sexo",
    {_nulled("Classificacao")} AS "Classificacao",
    {_nulled("Evolucao")} AS "Evolucao",
    {como}
  FROM {table}
),
flat AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
    END AS "DataNotificacao",
    COALESCE(
      CASE WHEN regexp_full_match(idade_txt, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(idade_txt) AS BIGINT)
           WHEN regexp_full_match(idade_txt, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
             THEN TRY_CAST(trunc(TRY_CAST(trim(idade_txt) AS DOUBLE)) AS BIGINT)
      END, 0) AS idade,
    CASE WHEN "Classificacao" = 'Confirmados' THEN 1 ELSE 0 END AS flag_confirmado,
    CASE WHEN "Evolucao" = 'Óbito pelo COVID-19' THEN 1 ELSE 0 END AS flag_obito
  FROM typed
),
flat2 AS (
  SELECT *,
    COALESCE(strftime("DataNotificacao", '%Y-%m'), 'NaT') AS ano_mes,
    CAST(COALESCE(year("DataNotificacao"), 0) AS INTEGER) AS ano,
    CASE WHEN idade >= 0 AND idade < 120 THEN
      CASE WHEN idade < 10 THEN '0-9' WHEN idade < 20 THEN '10-19' WHEN idade < 30 THEN '20-29'
           WHEN idade < 40 THEN '30-39' WHEN idade < 50 THEN '40-49' WHEN idade < 60 THEN '50-59'
           WHEN idade < 70 THEN '60-69' WHEN idade < 80 THEN '70-79' ELSE '80+' END
    END AS faixa
  FROM flat
)"""


FLAT_CTE = _flat_cte("notificacoes")
BANDS_CTE = """
bands(posicao, faixa_etaria) AS (
  VALUES (0, '0-9'), (1, '10-19'), (2, '20-29'), (3, '30-39'), (4, '40-49'),
         (5, '50-59'), (6, '60-69'), (7, '70-79'), (8, '80+')
)"""

FLAT_YEARS_SQL = f"""WITH {FLAT_CTE}
SELECT DISTINCT ano FROM flat2 WHERE ano <> 0 ORDER BY ano"""

FLAT_KPIS_SQL = f"""WITH {FLAT_CTE}
SELECT CAST(count(*) AS BIGINT) AS notificacoes,
       CAST(COALESCE(sum(flag_confirmado), 0) AS BIGINT) AS confirmados,
       CAST(COALESCE(sum(flag_obito), 0) AS BIGINT) AS obitos
FROM flat2"""

FLAT_KPIS_BY_YEAR_SQL = f"""WITH {FLAT_CTE}
SELECT ano, CAST(count(*) AS BIGINT) AS notificacoes,
       CAST(sum(flag_confirmado) AS BIGINT) AS confirmados,
       CAST(sum(flag_obito) AS BIGINT) AS obitos
FROM flat2 GROUP BY ano ORDER BY ano"""

FLAT_MONTHLY_SQL = f"""WITH {FLAT_CTE}
SELECT ano_mes, CAST(count(*) AS BIGINT) AS notificacoes
FROM flat2 GROUP BY ano_mes ORDER BY ano_mes = 'NaT', ano_mes"""

MUNICIPALITY_VALUE_COUNTS_SQL = f"""WITH {FLAT_CTE}
SELECT "Municipio" AS municipio, CAST(count(*) AS BIGINT) AS notificacoes
FROM flat2 WHERE "Municipio" IS NOT NULL GROUP BY "Municipio\""""

FLAT_TOP_MUNICIPALITIES_SQL = f"""WITH {FLAT_CTE}
SELECT "Municipio" AS municipio, CAST(count(*) AS BIGINT) AS notificacoes
FROM flat2 WHERE "Municipio" IS NOT NULL GROUP BY "Municipio"
ORDER BY notificacoes DESC, municipio LIMIT 10"""

FLAT_DEATH_PYRAMID_SQL = f"""WITH {FLAT_CTE}, {BANDS_CTE},
cells AS (
  SELECT faixa, count(*) FILTER (WHERE "Sexo" = 'M') AS m, count(*) FILTER (WHERE "Sexo" = 'F') AS f
  FROM flat2 WHERE flag_obito = 1 AND faixa IS NOT NULL GROUP BY faixa
)
SELECT b.posicao, b.faixa_etaria, CAST(COALESCE(c.m, 0) AS BIGINT) AS "M", CAST(COALESCE(c.f, 0) AS BIGINT) AS "F"
FROM bands b LEFT JOIN cells c ON c.faixa = b.faixa_etaria ORDER BY b.posicao"""


def _comorbidity_top(table: str, comorbidities: tuple[str, ...]) -> str:
    labels = dict(zip(COMORBIDITY_COLS, ("Cardiovascular", "Diabetes", "Obesidade", "Pulmonar", "Tabagismo", "Renal")))
    parts = "\n  UNION ALL ".join(
        f"""SELECT '{labels[c]}' AS comorbidade, count(*) FILTER (WHERE "{c}" = 'Sim') AS obitos FROM deaths"""
        for c in comorbidities)
    return f"""WITH {_flat_cte(table, comorbidities)},
deaths AS (SELECT * FROM flat2 WHERE flag_obito = 1)
SELECT comorbidade, CAST(obitos AS BIGINT) AS obitos FROM (
  {parts}
) ORDER BY obitos DESC, comorbidade LIMIT 5"""


FLAT_COMORBIDITIES_SQL = _comorbidity_top("notificacoes", COMORBIDITY_COLS)
FLAT_LEGACY_COMORBIDITIES_SQL = _comorbidity_top("notificacoes_antigas", COMORBIDITY_COLS[:-1])

COMBINED_FLAT_MONTHLY_SQL = f"""WITH
both_raw AS (
  SELECT linha, arquivo, recebido_em, "DataNotificacao", "Municipio", "IdadeNaDataNotificacao", "Sexo",
         "Classificacao", "Evolucao", {", ".join(f'"{c}"' for c in COMORBIDITY_COLS)}
  FROM notificacoes
  UNION ALL
  SELECT linha, arquivo, recebido_em, datanotificacao, municipio, idadenadatanotificacao, sexo,
         classificacao, evolucao, {", ".join(c.lower() for c in COMORBIDITY_COLS[:-1])}, NULL
  FROM notificacoes_antigas
), {_flat_cte("both_raw")}
SELECT ano_mes, CAST(count(*) AS BIGINT) AS notificacoes
FROM flat2 GROUP BY ano_mes ORDER BY ano_mes = 'NaT', ano_mes"""

TAKE_FIRST_ROWS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY recebido_em, arquivo, linha) AS BIGINT) AS posicao, linha, arquivo
  FROM notificacoes
) WHERE posicao <= 500000"""

DUPLICATE_NOTIFICATION_REPORT_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (arquivo, linha) * FROM notificacoes)
SELECT "DataNotificacao", "Municipio", "IdadeNaDataNotificacao", "Sexo", "Classificacao", "Evolucao",
       {", ".join(f'"{c}"' for c in COMORBIDITY_COLS)},
       CAST(count(*) AS BIGINT) AS copias, min(linha) AS primeira_linha
FROM lines
GROUP BY ALL
HAVING count(*) >= 2"""

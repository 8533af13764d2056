"""Warehouse-path questions restated in plain SQL (DuckDB dialect) over the raw tables.

The CTEs restate, row by row, the staging rules, the three dimensions of a
fresh load (keys numbered in code-point order), the calendar and the fact;
each constant then asks one question of that star.  The tests compare them
with the DataFrame jobs of the same name.
"""

from __future__ import annotations

from casemart.plans.flat_sql import FLAT_CTE, TOKENS_SQL
from casemart.vocabulary import COMORBIDITY_COLS, COMORBIDITY_DIM_COLS, USED_COLS

# Characters stripped from both ends of staged text: Unicode white space and U+001C-U+001F.
WS_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _clean(col: str) -> str:
    nulled = f'CASE WHEN "{col}" IN ({TOKENS_SQL}) THEN NULL ELSE "{col}" END'
    return f"regexp_replace(COALESCE({nulled}, 'DESCONHECIDO'), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _band(value: str) -> str:
    return (f"CASE WHEN {value} < 10 THEN '0-9' WHEN {value} < 20 THEN '10-19' WHEN {value} < 30 THEN '20-29' "
            f"WHEN {value} < 40 THEN '30-39' WHEN {value} < 50 THEN '40-49' WHEN {value} < 60 THEN '50-59' "
            f"WHEN {value} < 70 THEN '60-69' WHEN {value} < 80 THEN '70-79' ELSE '80+' END")


_STAGED = ",\n    ".join(f'{_clean(c)} AS "{c}"' for c in USED_COLS)
_FLAGS = ", ".join(f'"{s}" AS {d}' for s, d in zip(COMORBIDITY_COLS, COMORBIDITY_DIM_COLS))
_FLAG_MATCH = " AND ".join(f'c.{d} = s."{s}"' for s, d in zip(COMORBIDITY_COLS, COMORBIDITY_DIM_COLS))
_ALL_NO = " AND ".join(f"{d} = 'Não'" for d in COMORBIDITY_DIM_COLS)

STAR_CTE = f"""
stg AS (
  SELECT linha,
    {_STAGED}
  FROM notificacoes
),
stg2 AS (
  SELECT *,
    CASE WHEN regexp_full_match("IdadeNaDataNotificacao", '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN TRY_CAST(trim("IdadeNaDataNotificacao") AS DOUBLE) END AS idade_decimal,
    CASE WHEN regexp_full_match("IdadeNaDataNotificacao", '[0-9]+')
         THEN TRY_CAST("IdadeNaDataNotificacao" AS BIGINT) END AS idade_digitos,
    CASE WHEN regexp_full_match("DataNotificacao", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN CAST(try_strptime("DataNotificacao", '%d/%m/%Y') AS DATE) END AS data_estrita
  FROM stg
),
stg3 AS (
  SELECT *,
    CASE WHEN idade_decimal IS NULL OR isinf(idade_decimal) THEN 'DESCONHECIDO' ELSE {_band("idade_decimal")} END
      AS faixa_leniente,
    CASE WHEN idade_digitos IS NULL THEN 'DESCONHECIDO' ELSE {_band("idade_digitos")} END AS faixa_estrita,
    CASE WHEN data_estrita BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
         THEN CAST(strftime(data_estrita, '%Y%m%d') AS INTEGER) ELSE -1 END AS sk_data
  FROM stg2
),
loc AS (
  SELECT -1 AS sk_local, 'DESCONHECIDO' AS municipio
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY municipio) AS INTEGER), municipio
  FROM (SELECT DISTINCT "Municipio" AS municipio FROM stg WHERE "Municipio" <> 'DESCONHECIDO')
),
como AS (
  SELECT -1 AS sk_como, {", ".join(f"'Não' AS {d}" for d in COMORBIDITY_DIM_COLS)}
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY {", ".join(COMORBIDITY_DIM_COLS)}) AS INTEGER), *
  FROM (SELECT DISTINCT {_FLAGS} FROM stg) WHERE NOT ({_ALL_NO})
),
perfil AS (
  SELECT -1 AS sk_perfil, 'DESCONHECIDO' AS faixa_etaria, 'DESCONHECIDO' AS sexo
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY faixa_etaria, sexo) AS INTEGER), faixa_etaria, sexo
  FROM (SELECT DISTINCT faixa_leniente AS faixa_etaria, "Sexo" AS sexo FROM stg3)
  WHERE NOT (faixa_etaria = 'DESCONHECIDO' AND sexo = 'DESCONHECIDO')
),
cal AS (
  SELECT -1 AS sk_tempo, DATE '1900-01-01' AS data, 0 AS ano, 0 AS mes, 'N/A' AS ano_mes
  UNION ALL
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER), CAST(d AS DATE), CAST(year(d) AS INTEGER),
         CAST(month(d) AS INTEGER), strftime(d, '%Y-%m')
  FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)
),
fato AS (
  SELECT s.sk_data AS sk_data_notificacao,
         COALESCE(l.sk_local, -1) AS sk_local,
         COALESCE(p.sk_perfil, -1) AS sk_perfil,
         COALESCE(c.sk_como, -1) AS sk_como,
         1 AS qtd_notificacao,
         CASE WHEN s."Classificacao" = 'Confirmados' THEN 1 ELSE 0 END AS flag_confirmado,
         CASE WHEN s."Evolucao" = 'Óbito pelo COVID-19' THEN 1 ELSE 0 END AS flag_obito_covid,
         CASE WHEN s.sk_data > 0 THEN CAST(s.sk_data / 10000 AS INTEGER) ELSE 0 END AS ano
  FROM stg3 s
  LEFT JOIN loc l ON l.municipio = s."Municipio"
  LEFT JOIN perfil p ON p.faixa_etaria = s.faixa_estrita AND p.sexo = s."Sexo"
  LEFT JOIN como c ON {_FLAG_MATCH}
),
ft AS (
  SELECT f.*, t.ano AS cal_ano, t.ano_mes FROM fato f JOIN cal t ON t.sk_tempo = f.sk_data_notificacao
)"""

_BANDS = """
bands(posicao, faixa_etaria) AS (
  VALUES (0, '0-9'), (1, '10-19'), (2, '20-29'), (3, '30-39'), (4, '40-49'),
         (5, '50-59'), (6, '60-69'), (7, '70-79'), (8, '80+')
)"""

BUILD_LOCATION_DIMENSION_SQL = f"WITH {STAR_CTE}\nSELECT sk_local, municipio FROM loc"
BUILD_COMORBIDITY_DIMENSION_SQL = f"WITH {STAR_CTE}\nSELECT * FROM como"
BUILD_PROFILE_DIMENSION_SQL = f"WITH {STAR_CTE}\nSELECT * FROM perfil"
LOAD_FACT_SQL = f"WITH {STAR_CTE}\nSELECT * FROM fato"

DW_YEARS_SQL = f"WITH {STAR_CTE}\nSELECT DISTINCT ano FROM cal WHERE ano <> 0 ORDER BY ano"

DW_KPIS_SQL = f"""WITH {STAR_CTE}
SELECT CAST(COALESCE(sum(qtd_notificacao), 0) AS BIGINT) AS notificacoes,
       CAST(COALESCE(sum(flag_confirmado), 0) AS BIGINT) AS confirmados,
       CAST(COALESCE(sum(flag_obito_covid), 0) AS BIGINT) AS obitos
FROM ft"""

DW_KPIS_BY_YEAR_SQL = f"""WITH {STAR_CTE}
SELECT cal_ano AS ano, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes,
       CAST(sum(flag_confirmado) AS BIGINT) AS confirmados, CAST(sum(flag_obito_covid) AS BIGINT) AS obitos
FROM ft GROUP BY cal_ano ORDER BY cal_ano"""

DW_MONTHLY_SQL = f"""WITH {STAR_CTE}
SELECT ano_mes, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes
FROM ft WHERE sk_data_notificacao > 0 GROUP BY ano_mes ORDER BY ano_mes"""

DW_MONTHLY_OUTCOMES_SQL = f"""WITH {STAR_CTE}
SELECT ano_mes, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes,
       CAST(sum(flag_confirmado) AS BIGINT) AS confirmados, CAST(sum(flag_obito_covid) AS BIGINT) AS obitos
FROM ft WHERE sk_data_notificacao > 0 GROUP BY ano_mes ORDER BY ano_mes"""

DW_MONTHLY_BY_MUNICIPALITY_SQL = f"""WITH {STAR_CTE}
SELECT l.municipio, ft.ano_mes, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes
FROM ft JOIN loc l ON l.sk_local = ft.sk_local
WHERE sk_data_notificacao > 0 GROUP BY l.municipio, ft.ano_mes"""

DW_TOP_MUNICIPALITY_YEARS_SQL = f"""WITH {STAR_CTE}
SELECT l.municipio, CAST(ft.cal_ano AS VARCHAR) AS ano, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes
FROM ft JOIN loc l ON l.sk_local = ft.sk_local
WHERE sk_data_notificacao > 0 GROUP BY l.municipio, ft.cal_ano
ORDER BY notificacoes DESC, l.municipio, ano LIMIT 10"""

TOP_MUNICIPALITIES_PER_YEAR_SQL = f"""WITH {STAR_CTE},
pairs AS (
  SELECT ft.cal_ano AS ano, l.municipio, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes
  FROM ft JOIN loc l ON l.sk_local = ft.sk_local
  WHERE sk_data_notificacao > 0 GROUP BY ft.cal_ano, l.municipio
)
SELECT ano, posicao, municipio, notificacoes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano ORDER BY notificacoes DESC, municipio) AS INTEGER) AS posicao
  FROM pairs
) WHERE posicao <= 10 ORDER BY ano, posicao"""

DW_DEATHS_BY_PROFILE_SQL = f"""WITH {STAR_CTE}
SELECT p.faixa_etaria, p.sexo, CAST(count(*) AS BIGINT) AS obitos
FROM ft JOIN perfil p ON p.sk_perfil = ft.sk_perfil
WHERE flag_obito_covid = 1 GROUP BY p.faixa_etaria, p.sexo"""

_PYRAMID = f"""WITH {STAR_CTE}, {_BANDS},
profile AS (
  SELECT p.faixa_etaria, p.sexo, count(*) AS obitos
  FROM ft JOIN perfil p ON p.sk_perfil = ft.sk_perfil
  WHERE flag_obito_covid = 1 GROUP BY p.faixa_etaria, p.sexo
),
cells AS (
  SELECT faixa_etaria, sum(obitos) FILTER (WHERE sexo = 'M') AS m, sum(obitos) FILTER (WHERE sexo = 'F') AS f
  FROM profile GROUP BY faixa_etaria
),
pyramid AS (
  SELECT b.posicao, b.faixa_etaria, CAST(COALESCE(c.m, 0) AS BIGINT) AS "M", CAST(COALESCE(c.f, 0) AS BIGINT) AS "F"
  FROM bands b LEFT JOIN cells c ON c.faixa_etaria = b.faixa_etaria
)"""

DW_DEATH_PYRAMID_SQL = _PYRAMID + "\nSELECT * FROM pyramid ORDER BY posicao"
DW_DEATH_PYRAMID_MIRRORED_SQL = _PYRAMID + """
SELECT posicao, faixa_etaria, -"M" AS "M", "F", abs("M") AS "rotulo_M" FROM pyramid ORDER BY posicao"""

_COMO_TOTALS = f"""WITH {STAR_CTE},
totals AS (
  SELECT {", ".join(f"CAST(count(*) FILTER (WHERE c.{d} = 'Sim') AS BIGINT) AS \"{lab}\""
                    for d, lab in zip(COMORBIDITY_DIM_COLS,
                                      ("Cardiovascular", "Diabetes", "Obesidade", "Pulmonar", "Tabagismo", "Renal")))}
  FROM ft JOIN como c ON c.sk_como = ft.sk_como
  WHERE flag_obito_covid = 1
)"""

DW_COMORBIDITY_TOTALS_SQL = _COMO_TOTALS + "\nSELECT * FROM totals"
DW_COMORBIDITIES_SQL = _COMO_TOTALS + """
SELECT comorbidade, obitos FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME comorbidade VALUE obitos)
ORDER BY obitos, comorbidade"""

UNKNOWN_KEY_COUNTS_SQL = f"""WITH {STAR_CTE}
SELECT chave, CAST(linhas AS BIGINT) AS linhas FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE sk_data_notificacao = -1) AS sk_data_notificacao,
         count(*) FILTER (WHERE sk_local = -1) AS sk_local,
         count(*) FILTER (WHERE sk_perfil = -1) AS sk_perfil,
         count(*) FILTER (WHERE sk_como = -1) AS sk_como
  FROM fato) ON COLUMNS(*) INTO NAME chave VALUE linhas)"""

DIMENSION_SIZES_SQL = f"""WITH {STAR_CTE}
SELECT 'dim_tempo' AS tabela, CAST(count(*) AS BIGINT) AS linhas FROM cal
UNION ALL SELECT 'dim_localidade', count(*) FROM loc
UNION ALL SELECT 'dim_perfil_paciente', count(*) FROM perfil
UNION ALL SELECT 'dim_comorbidade', count(*) FROM como"""

LOAD_RECONCILIATION_SQL = f"""WITH {STAR_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM notificacoes) AS linhas_brutas,
       (SELECT CAST(count(*) AS BIGINT) FROM stg) AS linhas_staging,
       (SELECT CAST(count(*) AS BIGINT) FROM fato) AS linhas_fato,
       (SELECT CAST(sum(qtd_notificacao) AS BIGINT) FROM fato) AS notificacoes_fato"""

STAGED_VALUE_COUNTS_SQL = f"""WITH {STAR_CTE}
SELECT coluna, valor, CAST(count(*) AS BIGINT) AS linhas
FROM (UNPIVOT (SELECT {", ".join(f'"{c}"' for c in USED_COLS)} FROM stg)
      ON COLUMNS(*) INTO NAME coluna VALUE valor)
GROUP BY coluna, valor"""

NEW_LOCATION_MEMBERS_SQL = f"""WITH {STAR_CTE}
SELECT "Municipio" AS municipio, CAST(count(*) AS BIGINT) AS linhas FROM stg
WHERE "Municipio" <> 'DESCONHECIDO' AND "Municipio" NOT IN (SELECT municipio FROM dw_localidade)
GROUP BY "Municipio\""""

AGE_BAND_AUDIT_SQL = f"""
WITH ages AS (
  SELECT "IdadeNaDataNotificacao" AS idade, count(*) AS linhas FROM notificacoes GROUP BY 1
),
a2 AS (
  SELECT idade, linhas, CASE WHEN idade IN ({TOKENS_SQL}) THEN NULL ELSE idade END AS flat_txt,
         {_clean("IdadeNaDataNotificacao").replace('"IdadeNaDataNotificacao"', 'idade')} AS staged
  FROM ages
),
a3 AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(flat_txt, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(flat_txt) AS BIGINT)
           WHEN regexp_full_match(flat_txt, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
             THEN TRY_CAST(trunc(TRY_CAST(trim(flat_txt) AS DOUBLE)) AS BIGINT)
      END, 0) AS flat_age,
    CASE WHEN regexp_full_match(staged, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN TRY_CAST(trim(staged) AS DOUBLE) END AS dec,
    CASE WHEN regexp_full_match(staged, '[0-9]+') THEN TRY_CAST(staged AS BIGINT) END AS dig
  FROM a2
)
SELECT idade, CAST(linhas AS BIGINT) AS linhas,
  CASE WHEN flat_age >= 0 AND flat_age < 120 THEN {_band("flat_age")} END AS faixa_plana,
  CASE WHEN dec IS NULL OR isinf(dec) THEN 'DESCONHECIDO' ELSE {_band("dec")} END AS faixa_leniente,
  CASE WHEN dig IS NULL THEN 'DESCONHECIDO' ELSE {_band("dig")} END AS faixa_estrita
FROM a3"""

DATE_PARSE_AUDIT_SQL = f"""
WITH dates AS (
  SELECT "DataNotificacao" AS data_texto, count(*) AS linhas FROM notificacoes GROUP BY 1
),
d2 AS (
  SELECT data_texto, linhas,
    trim(CASE WHEN data_texto IN ({TOKENS_SQL}) THEN NULL ELSE data_texto END) AS flat_txt,
    {_clean("DataNotificacao").replace('"DataNotificacao"', 'data_texto')} AS staged
  FROM dates
),
d3 AS (
  SELECT *,
    CASE WHEN regexp_full_match(flat_txt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(flat_txt, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(flat_txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(flat_txt, '%Y-%m-%d') AS DATE)
    END AS flat_date,
    CASE WHEN regexp_full_match(staged, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(staged, '%d/%m/%Y') AS DATE) END AS strict_date
  FROM d2
)
SELECT data_texto, CAST(linhas AS BIGINT) AS linhas, COALESCE(strftime(flat_date, '%Y-%m'), 'NaT') AS ano_mes,
  CASE WHEN strict_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
       THEN CAST(strftime(strict_date, '%Y%m%d') AS INTEGER) ELSE -1 END AS sk_data
FROM d3"""

PATH_DISAGREEMENT_REPORT_SQL = f"""WITH {STAR_CTE}, {FLAT_CTE.strip()},
years(ano) AS (SELECT * FROM range(2020, 2027) UNION ALL SELECT NULL),
plano AS (
  SELECT y.ano, m.medida,
    CAST(CASE m.medida WHEN 'notificacoes' THEN count(f.ano) WHEN 'confirmados' THEN COALESCE(sum(f.flag_confirmado), 0)
         ELSE COALESCE(sum(f.flag_obito), 0) END AS BIGINT) AS plano
  FROM years y CROSS JOIN (VALUES ('notificacoes'), ('confirmados'), ('obitos')) m(medida)
  LEFT JOIN flat2 f ON y.ano IS NULL OR f.ano = y.ano
  GROUP BY y.ano, m.medida
),
armazem AS (
  SELECT y.ano, m.medida,
    CAST(CASE m.medida WHEN 'notificacoes' THEN COALESCE(sum(t.qtd_notificacao), 0)
         WHEN 'confirmados' THEN COALESCE(sum(t.flag_confirmado), 0)
         ELSE COALESCE(sum(t.flag_obito_covid), 0) END AS BIGINT) AS armazem
  FROM years y CROSS JOIN (VALUES ('notificacoes'), ('confirmados'), ('obitos')) m(medida)
  LEFT JOIN ft t ON y.ano IS NULL OR t.cal_ano = y.ano
  GROUP BY y.ano, m.medida
)
SELECT CAST(p.ano AS INTEGER) AS ano, p.medida, p.plano, a.armazem, p.plano - a.armazem AS diferenca
FROM plano p JOIN armazem a ON p.ano IS NOT DISTINCT FROM a.ano AND p.medida = a.medida"""

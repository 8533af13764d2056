"""Surveillance questions restated in plain SQL (DuckDB dialect) over the raw tables."""

from __future__ import annotations

from casemart.plans.star_sql import STAR_CTE, WS_CLASS

DW_DAILY_MOVING_AVERAGE_SQL = f"""WITH {STAR_CTE},
known AS (
  SELECT l.municipio, t.data, f.flag_confirmado, f.flag_obito_covid
  FROM fato f JOIN cal t ON t.sk_tempo = f.sk_data_notificacao JOIN loc l USING (sk_local)
  WHERE f.sk_data_notificacao > 0
),
grade AS (
  SELECT m.municipio, c.data FROM (SELECT DISTINCT municipio FROM known) m
  JOIN cal c ON c.data BETWEEN (SELECT min(data) FROM known) AND (SELECT max(data) FROM known)
),
diario AS (
  SELECT g.municipio, g.data, CAST(COALESCE(sum(flag_confirmado), 0) AS BIGINT) AS confirmados,
         CAST(COALESCE(sum(flag_obito_covid), 0) AS BIGINT) AS obitos
  FROM grade g LEFT JOIN known k ON k.municipio = g.municipio AND k.data = g.data
  GROUP BY g.municipio, g.data
)
SELECT municipio, data, confirmados, obitos, avg(confirmados) OVER semana AS media_confirmados,
       avg(obitos) OVER semana AS media_obitos
FROM diario
WINDOW semana AS (PARTITION BY municipio ORDER BY data RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

DW_DASHBOARD_CUBE_SQL = f"""WITH {STAR_CTE}
SELECT cal_ano AS ano, municipio, faixa_etaria, sexo, CAST(sum(qtd_notificacao) AS BIGINT) AS notificacoes,
       CAST(sum(flag_confirmado) AS BIGINT) AS confirmados, CAST(sum(flag_obito_covid) AS BIGINT) AS obitos
FROM ft JOIN loc USING (sk_local) JOIN perfil USING (sk_perfil)
GROUP BY CUBE (cal_ano, municipio, faixa_etaria, sexo)"""

DW_EXPECTED_DEATHS_SQL = f"""WITH {STAR_CTE},
caso AS (
  SELECT sk_local, flag_obito_covid, avg(flag_obito_covid) OVER (PARTITION BY sk_perfil) AS risco
  FROM fato WHERE flag_confirmado = 1
)
SELECT municipio, count(*) AS confirmados, CAST(sum(flag_obito_covid) AS BIGINT) AS obitos,
       sum(risco) AS obitos_esperados,
       CASE WHEN sum(risco) > 0 THEN sum(flag_obito_covid) / sum(risco) END AS razao
FROM caso JOIN loc USING (sk_local) GROUP BY municipio"""

MONTHLY_SERIES_VINTAGES_SQL = f"""WITH texto AS (
  SELECT regexp_replace("DataNotificacao", '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS dia, recebido_em FROM notificacoes
),
lida AS (
  SELECT CASE WHEN regexp_full_match(dia, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(dia, '%d/%m/%Y') AS DATE) END AS data, recebido_em
  FROM texto
),
recebida AS (
  SELECT strftime(data, '%Y-%m') AS ano_mes, strftime(recebido_em, '%Y-%m') AS mes_entrega
  FROM lida WHERE data BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
)
SELECT e.mes_entrega, r.ano_mes, count(*) AS notificacoes,
       count(*) FILTER (WHERE r.mes_entrega = e.mes_entrega) AS novas
FROM (SELECT DISTINCT mes_entrega FROM recebida) e JOIN recebida r ON r.mes_entrega <= e.mes_entrega
GROUP BY e.mes_entrega, r.ano_mes"""

EXPECTED_MONTHLY_TOTALS_SQL = f"""WITH texto AS (
  SELECT regexp_replace("DataNotificacao", '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS dia, recebido_em FROM notificacoes
),
lida AS (
  SELECT CASE WHEN regexp_full_match(dia, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(dia, '%d/%m/%Y') AS DATE) END AS data, CAST(recebido_em AS DATE) AS entrega
  FROM texto
),
linha AS (
  SELECT strftime(data, '%Y-%m') AS ano_mes, last_day(data) AS fim, entrega
  FROM lida WHERE data BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
),
mes AS (SELECT ano_mes, fim, count(*) AS notificacoes FROM linha GROUP BY ano_mes, fim),
passo AS (
  SELECT m.ano_mes, e.entrega, row_number() OVER (PARTITION BY m.ano_mes ORDER BY e.entrega) AS k
  FROM mes m JOIN (SELECT DISTINCT entrega FROM linha) e ON e.entrega > m.fim
),
ate AS (
  SELECT p.ano_mes, p.k, count(l.entrega) AS n
  FROM passo p LEFT JOIN linha l ON l.ano_mes = p.ano_mes AND l.entrega <= p.entrega GROUP BY p.ano_mes, p.k
),
cresce AS (
  SELECT a.k, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS g
  FROM ate a JOIN ate b ON b.ano_mes = a.ano_mes AND b.k = a.k + 1 GROUP BY a.k
),
tem AS (SELECT m.ano_mes, m.notificacoes, count(p.k) AS entregas FROM mes m LEFT JOIN passo p USING (ano_mes) GROUP BY ALL)
SELECT ano_mes, entregas, notificacoes, CASE WHEN entregas > 0 THEN
       notificacoes * COALESCE((SELECT product(g) FROM cresce WHERE k >= entregas), 1) END AS esperadas
FROM tem"""

CONFORM_MUNICIPALITY_NAMES_SQL = f"""WITH {STAR_CTE},
nome AS (
  SELECT "Municipio" AS municipio, count(*) AS linhas,
         regexp_replace(upper(strip_accents("Municipio")), '{WS_CLASS}+', ' ', 'g') AS chave
  FROM stg WHERE "Municipio" <> 'DESCONHECIDO' GROUP BY "Municipio"
)
SELECT municipio, linhas,
       first_value(municipio) OVER (PARTITION BY chave ORDER BY linhas DESC, municipio) AS municipio_padrao,
       CAST(sum(linhas) OVER (PARTITION BY chave) AS BIGINT) AS linhas_padrao
FROM nome"""

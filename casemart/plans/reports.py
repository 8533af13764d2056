"""Cross-path reports and ad-hoc SQL over the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.plans.flat import flat_kpis_by_year
from casemart.plans.star import Tables, dw_kpis_by_year

MEASURE_NAMES = ("notificacoes", "confirmados", "obitos")


def path_disagreement_report(flat: DataFrame, tables: Tables, years: range = range(2020, 2027)) -> DataFrame:
    """Flat and warehouse headline totals side by side, per year and for all years.

    One row per (ano, medida): ``plano`` from the flat path, ``armazem`` from
    the star, and their difference; ``ano`` null is all years.  Each path is
    aggregated once by year and the all-years row is the sum of its years.
    """
    spark = flat.sparkSession
    flat_by_year = flat_kpis_by_year(flat)
    dw_by_year = dw_kpis_by_year(tables)

    def with_total(by_year: DataFrame) -> DataFrame:
        total = by_year.agg(*[F.sum(m).alias(m) for m in MEASURE_NAMES]).select(
            F.lit(None).cast("int").alias("ano"), *MEASURE_NAMES)
        return by_year.select("ano", *MEASURE_NAMES).unionByName(total)

    frame = spark.createDataFrame([(y,) for y in years] + [(None,)], "y int")

    def long(by_year: DataFrame, name: str) -> DataFrame:
        t = with_total(by_year)
        wide = frame.join(F.broadcast(t), frame["y"].eqNullSafe(t["ano"]), "left")
        values = [F.coalesce(t[m], F.lit(0)).cast("long").alias(m) for m in MEASURE_NAMES]
        return wide.select(frame["y"].alias("ano"), *values).unpivot(["ano"], list(MEASURE_NAMES), "medida", name)

    plano = long(flat_by_year, "plano").alias("p")
    armazem = long(dw_by_year, "armazem").alias("a")
    cond = F.col("p.ano").eqNullSafe(F.col("a.ano")) & (F.col("p.medida") == F.col("a.medida"))
    return plano.join(armazem, cond).select(
        F.col("p.ano").alias("ano"), F.col("p.medida").alias("medida"), "plano", "armazem",
        (F.col("plano") - F.col("armazem")).alias("diferenca"),
    )


DEFAULT_ANALYST_SQL = """
SELECT t.ano_mes,
       l.municipio,
       SUM(f.qtd_notificacao)  AS notificacoes,
       SUM(f.flag_confirmado)  AS confirmados,
       SUM(f.flag_obito_covid) AS obitos
FROM fato_notificacao_covid f
JOIN dim_tempo t      ON t.sk_tempo = f.sk_data_notificacao
JOIN dim_localidade l ON l.sk_local = f.sk_local
WHERE t.ano = :ano AND f.ano = :ano
GROUP BY t.ano_mes, l.municipio
"""


def warehouse_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str = DEFAULT_ANALYST_SQL,
                  args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL text over the warehouse tables, registered as temporary views under their names.

    Values are bound as typed named parameters (``:ano``), never pasted into
    the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))

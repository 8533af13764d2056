"""Epidemic curve, dashboard cube, expected deaths and the series as it stood over time.

Each question first adds the facts up to their keys, which leaves one row per
combination of keys however many facts there are, and then looks names up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.dates import date_key, parse_strict_dmy
from casemart.functions.text import clean_text
from casemart.operators.aggregates import grouped_totals
from casemart.plans.star import Tables, measures
from casemart.sources.raw import canonical
from casemart.vocabulary import DATE_COL, DIM_LOCATION, DIM_PROFILE, DIM_TIME, FACT, RECEIVED_COL

MEAN_DAYS = 7


def dw_daily_moving_average(tables: Tables) -> DataFrame:
    """Confirmed cases and deaths per municipality and day, with their means over seven days.

    Days run from the first to the last known date of any fact, none left out,
    and are the same for every municipality that has such facts.  The first
    six days take the mean over the days there are.
    """
    facts = tables[FACT].where(F.col("sk_data_notificacao") > 0)
    sums = facts.groupBy("sk_data_notificacao", "sk_local").agg(
        F.sum("flag_confirmado").alias("confirmados"), F.sum("flag_obito_covid").alias("obitos"))
    daily = sums.join(tables[DIM_TIME].select(F.col("sk_tempo").alias("sk_data_notificacao"), "data"),
                      "sk_data_notificacao").select("sk_local", "data", "confirmados", "obitos")
    span = facts.agg(F.min("sk_data_notificacao").alias("first"), F.max("sk_data_notificacao").alias("last")).select(
        F.sequence(*[F.to_date(F.col(c).cast("string"), "yyyyMMdd") for c in ("first", "last")]))
    days = daily.select("sk_local").distinct().withColumn("days", span.scalar()).select(
        "sk_local", F.explode("days").alias("data"))
    full = days.join(daily, ["sk_local", "data"], "left").fillna(0, ["confirmados", "obitos"])
    week = Window.partitionBy("sk_local").orderBy("data").rowsBetween(1 - MEAN_DAYS, 0)
    means = full.withColumns({"media_confirmados": F.avg("confirmados").over(week),
                              "media_obitos": F.avg("obitos").over(week)})
    return means.join(tables[DIM_LOCATION], "sk_local").select(
        "municipio", "data", "confirmados", "obitos", "media_confirmados", "media_obitos")


def dw_dashboard_cube(tables: Tables) -> DataFrame:
    """The headline totals for every choice of year, municipality, age band and sex; null means all values."""
    keys = ["ano", "sk_local", "sk_perfil"]
    cells = grouped_totals(tables[FACT], keys, None, measures())
    named = cells.join(tables[DIM_LOCATION], "sk_local").join(tables[DIM_PROFILE], "sk_perfil")
    return named.cube("ano", "municipio", "faixa_etaria", "sexo").agg(
        *[F.sum(name).alias(name) for name in measures()])


def dw_expected_deaths(tables: Tables) -> DataFrame:
    """Deaths among confirmed cases per municipality, beside those expected from the cases' age and sex.

    The risk of a profile is its share of deaths over all municipalities.
    ``razao`` is null where no death is expected.
    """
    cells = tables[FACT].where("flag_confirmado = 1").groupBy("sk_local", "sk_perfil").agg(
        F.count(F.lit(1)).alias("confirmados"), F.sum("flag_obito_covid").alias("obitos"))
    risks = cells.groupBy("sk_perfil").agg((F.sum("obitos") / F.sum("confirmados")).alias("risco"))
    places = cells.join(risks, "sk_perfil").groupBy("sk_local").agg(
        F.sum("confirmados").alias("confirmados"), F.sum("obitos").alias("obitos"),
        F.sum(F.col("confirmados") * F.col("risco")).alias("obitos_esperados"))
    ratio = F.when(F.col("obitos_esperados") > 0, F.col("obitos") / F.col("obitos_esperados"))
    return places.join(tables[DIM_LOCATION], "sk_local").select(
        "municipio", "confirmados", "obitos", "obitos_esperados", ratio.alias("razao"))


def arrivals(raw: DataFrame, delivery: str) -> DataFrame:
    """(ano_mes, entrega, novas): rows of each known month by the UTC time of arrival, formatted by ``delivery``.

    Rows are counted by their texts first, so that each text is parsed once for every arrival and not for every row.
    """
    texts = canonical(raw, (DATE_COL,)).groupBy(DATE_COL, RECEIVED_COL).agg(F.count(F.lit(1)).alias("linhas"))
    dated = texts.select(
        "linhas", parse_strict_dmy(clean_text(F.col(DATE_COL))).alias("dia"),
        F.date_format(F.to_utc_timestamp(RECEIVED_COL, F.current_timezone()), delivery).alias("entrega"))
    # Unknown dates go after the sum: Spark would move a filter on the date itself below the count of the texts.
    known = F.when(date_key(F.col("dia")) > 0, F.col("linhas"))
    return dated.groupBy(F.date_format("dia", "yyyy-MM").alias("ano_mes"), "entrega").agg(
        F.sum(known).alias("novas")).where("novas is not null")


def monthly_series_vintages(raw: DataFrame) -> DataFrame:
    """The monthly series as it stood after each month of deliveries (months of arrival in UTC).

    A month of notification appears from its first delivery on; ``novas`` are
    the notifications that the month of delivery itself added.
    """
    added = arrivals(raw, "yyyy-MM").withColumnRenamed("entrega", "mes_entrega")
    deliveries = added.agg(F.collect_set("mes_entrega"))
    grid = added.groupBy("ano_mes").agg(F.min("mes_entrega").alias("first")).withColumn(
        "all", deliveries.scalar()).select("ano_mes", "first", F.explode("all").alias("mes_entrega"))
    full = grid.where("mes_entrega >= first").join(added, ["ano_mes", "mes_entrega"], "left").fillna(0, ["novas"])
    so_far = Window.partitionBy("ano_mes").orderBy("mes_entrega").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("mes_entrega", "ano_mes", F.sum("novas").over(so_far).alias("notificacoes"), "novas")


def expected_monthly_totals(raw: DataFrame) -> DataFrame:
    """Notifications of each month so far, and how many there will be once late ones are in.

    A delivery is a day on which rows arrived.  The growth from a month's k-th
    delivery after its end to the next is taken from all months that have had
    both.  A month's total grows by all steps that the oldest month has had and
    it has not; a month without a delivery after its end has no estimate.
    """
    added = arrivals(raw, "yyyy-MM-dd").persist()
    # Days of delivery and steps of growth are few: one for each day at most.
    deliveries = added.select("entrega").distinct().withColumn("numero", F.row_number().over(Window.orderBy("entrega")))
    ends = added.groupBy("ano_mes").agg(F.sum("novas").alias("notificacoes"), F.date_format(
        F.last_day(F.to_date("ano_mes", "yyyy-MM")), "yyyy-MM-dd").alias("fim"))
    before = ends.join(deliveries, F.col("entrega") <= F.col("fim"), "left").groupBy("ano_mes", "notificacoes").agg(
        F.count("entrega").alias("antes"))
    months = before.withColumn("entregas", deliveries.agg(F.count(F.lit(1))).scalar() - F.col("antes"))
    steps = months.where("entregas > 0").select(
        "ano_mes", F.explode(F.sequence(F.lit(1).cast("long"), "entregas")).alias("k"))
    arrived = added.join(deliveries, "entrega").join(months, "ano_mes").groupBy(
        "ano_mes", F.greatest(F.col("numero") - F.col("antes"), F.lit(1)).alias("k")).agg(F.sum("novas").alias("novas"))
    in_order = Window.partitionBy("ano_mes").orderBy("k")
    so_far = steps.join(arrived, ["ano_mes", "k"], "left").withColumn(
        "n", F.sum(F.coalesce("novas", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    growth = so_far.withColumn("next", F.lead("n").over(in_order)).where("next is not null").groupBy("k").agg(
        F.when(F.sum("n") > 0, F.sum("next") / F.sum("n")).otherwise(1.0).alias("growth"))
    to_come = growth.select(F.col("k").alias("entregas"), F.product("growth").over(
        Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)).alias("factor"))
    expected = F.when(F.col("entregas") > 0, F.col("notificacoes") * F.coalesce("factor", F.lit(1.0)))
    return months.join(to_come, "entregas", "left").select(
        "ano_mes", "entregas", "notificacoes", expected.alias("esperadas"))

"""The warehouse path: dashboard questions answered from the star schema.

Every question starts from the fact joined to the calendar (and at most one
other dimension).  Dimensions are small and broadcast, so each question is a
single scan of the fact with map-side partial aggregation and one small
shuffle.  A year filter is applied to the fact's ``ano`` partition column as
well as to the calendar, so only that year's files are read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.aggregates import (
    complete_labels, count_matches, grouped_totals, mirrored, top_k, totals, unpivot_row,
)
from casemart.operators.lookups import BROADCAST_ROW_LIMIT, maybe_broadcast
from casemart.vocabulary import (
    AGE_BAND_LABELS,
    COMORBIDITY_DIM_COLS,
    COMORBIDITY_LABELS,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    DIM_TIME,
    FACT,
    FEMALE,
    MALE,
    YES,
)

Tables = Mapping[str, DataFrame]

_JOIN_KEYS = {
    DIM_TIME: ("sk_data_notificacao", "sk_tempo"),
    DIM_LOCATION: ("sk_local", "sk_local"),
    DIM_PROFILE: ("sk_perfil", "sk_perfil"),
    DIM_COMORBIDITY: ("sk_como", "sk_como"),
}


def star(tables: Tables, dims: tuple[str, ...] = (), year: int | None = None, known_dates: bool = False,
         deaths: bool = False, dim_rows: Mapping[str, int] | None = None,
         broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Facts inner-joined to the calendar and to ``dims``, filtered as asked.

    ``known_dates`` keeps facts with a real date key; ``year`` keeps one
    calendar year (None: all facts, the unknown date included); ``deaths``
    keeps COVID-19 deaths.  Dimensions are broadcast when their sizes are
    known to be within ``broadcast_limit``; otherwise Spark chooses the join.
    """
    sizes = dict(dim_rows or {})
    fact = tables[FACT]
    if known_dates:
        fact = fact.where(F.col("sk_data_notificacao") > 0)
    if year is not None:
        fact = fact.where(F.col("ano") == F.lit(int(year)))
    if deaths:
        fact = fact.where(F.col("flag_obito_covid") == 1)
    cal = tables[DIM_TIME].select("sk_tempo", F.col("ano").alias("cal_ano"), "ano_mes", "mes")
    if year is not None:
        cal = cal.where(F.col("cal_ano") == F.lit(int(year)))
    out = fact.drop("ano")
    for dim in (DIM_TIME,) + tuple(dims):
        left, right = _JOIN_KEYS[dim]
        side = cal if dim == DIM_TIME else tables[dim]
        rows = sizes.get(dim)
        side = maybe_broadcast(side, rows, broadcast_limit) if rows is not None else side
        if left == right:
            out = out.join(side, left, "inner")
        else:
            out = out.join(side, out[left] == side[right], "inner").drop(side[right])
    return out.withColumnRenamed("cal_ano", "ano")


def measures() -> dict[str, F.Column]:
    """The three additive measures under their dashboard names."""
    return {
        "notificacoes": F.col("qtd_notificacao"),
        "confirmados": F.col("flag_confirmado"),
        "obitos": F.col("flag_obito_covid"),
    }


def dw_years(tables: Tables) -> DataFrame:
    """Years of the calendar (not of the facts), without the unknown year 0, ascending."""
    return tables[DIM_TIME].where(F.col("ano") != 0).select("ano").distinct().orderBy("ano")


def dw_kpis(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """Sums of the three measures; with no year the unknown date counts too; zeros when empty."""
    return totals(star(tables, year=year, **kw), None, measures())


def dw_kpis_by_year(tables: Tables, **kw) -> DataFrame:
    """The headline sums per calendar year (0 for the unknown date) in one pass."""
    return grouped_totals(star(tables, **kw), ["ano"], None, measures()).orderBy("ano")


def dw_monthly(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """Notifications per calendar month with facts, known dates only, ascending."""
    facts = star(tables, year=year, known_dates=True, **kw)
    return facts.groupBy("ano_mes").agg(F.sum("qtd_notificacao").cast("long").alias("notificacoes")).orderBy(
        "ano_mes")


def dw_monthly_outcomes(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """Notifications, confirmed cases and deaths per calendar month, known dates only."""
    facts = star(tables, year=year, known_dates=True, **kw)
    return grouped_totals(facts, ["ano_mes"], None, measures()).orderBy("ano_mes")


def dw_monthly_by_municipality(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """Notifications per (municipality, month), known dates only; unknown location as ``DESCONHECIDO``."""
    facts = star(tables, (DIM_LOCATION,), year=year, known_dates=True, **kw)
    return facts.groupBy("municipio", "ano_mes").agg(
        F.sum("qtd_notificacao").cast("long").alias("notificacoes"))


def municipality_years(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """Notifications per (municipality, calendar year), known dates only."""
    facts = star(tables, (DIM_LOCATION,), year=year, known_dates=True, **kw)
    return facts.groupBy("municipio", "ano").agg(F.sum("qtd_notificacao").cast("long").alias("notificacoes"))


def dw_top_municipality_years(tables: Tables, year: int | None = None, k: int = 10, **kw) -> DataFrame:
    """The ``k`` (municipality, year) pairs with the most notifications; year as text."""
    pairs = municipality_years(tables, year, **kw).withColumn("ano", F.col("ano").cast("string"))
    return top_k(pairs.select("municipio", "ano", "notificacoes"), "notificacoes", k, ["municipio", "ano"])


def top_municipalities_per_year(tables: Tables, k: int = 10, **kw) -> DataFrame:
    """For every calendar year with facts, its ``k`` municipalities with most notifications.

    The ranking window runs over (year, municipality) totals, one row per
    pair, never over fact rows.
    """
    pairs = municipality_years(tables, None, **kw)
    rank = Window.partitionBy("ano").orderBy(F.col("notificacoes").desc(), F.col("municipio").asc())
    ranked = pairs.withColumn("posicao", F.row_number().over(rank)).where(F.col("posicao") <= k)
    return ranked.select("ano", F.col("posicao").cast("int"), "municipio", "notificacoes").orderBy("ano", "posicao")


def dw_deaths_by_profile(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """COVID-19 deaths per (age band, sex) of the profile dimension, unknown members included."""
    facts = star(tables, (DIM_PROFILE,), year=year, deaths=True, **kw)
    return facts.groupBy("faixa_etaria", "sexo").agg(F.count(F.lit(1)).alias("obitos"))


def dw_death_pyramid(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """Deaths by the nine age bands and sex ``M``/``F``; unknown band and other sexes dropped."""
    profile = dw_deaths_by_profile(tables, year, **kw)
    cells = profile.groupBy("faixa_etaria").agg(
        F.sum(F.when(F.col("sexo") == F.lit(MALE), F.col("obitos"))).alias("M"),
        F.sum(F.when(F.col("sexo") == F.lit(FEMALE), F.col("obitos"))).alias("F"),
    )
    return complete_labels(cells, "faixa_etaria", AGE_BAND_LABELS, ["M", "F"])


def dw_death_pyramid_mirrored(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """The pyramid with male counts negated for the left side, and their absolute value as a label."""
    return mirrored(dw_death_pyramid(tables, year, **kw))


def dw_comorbidity_totals(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """One row: deaths whose comorbidity flag is exactly ``Sim``, per comorbidity; zeros when none."""
    facts = star(tables, (DIM_COMORBIDITY,), year=year, deaths=True, **kw)
    counts = count_matches(facts, {lab: F.col(c) for lab, c in zip(COMORBIDITY_LABELS, COMORBIDITY_DIM_COLS)}, YES)
    return counts.select(*[F.col(lab).cast("long") for lab in COMORBIDITY_LABELS])


def dw_comorbidities(tables: Tables, year: int | None = None, **kw) -> DataFrame:
    """:func:`dw_comorbidity_totals` as six labelled rows, ascending by count, ties by label."""
    wide = dw_comorbidity_totals(tables, year, **kw)
    rows = unpivot_row(wide, list(COMORBIDITY_LABELS), "comorbidade", "obitos")
    return rows.orderBy("obitos", "comorbidade")


def unknown_key_counts(tables: Tables) -> DataFrame:
    """Fact rows per key column whose lookup fell back to -1 (for ``sk_como`` also all-``Não``)."""
    keys = ["sk_data_notificacao", "sk_local", "sk_perfil", "sk_como"]
    wide = tables[FACT].agg(*[F.count(F.when(F.col(k) == -1, True)).cast("long").alias(k) for k in keys])
    return unpivot_row(wide, keys, "chave", "linhas")


def table_sizes(tables: Tables, names: tuple[str, ...]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(n).alias("tabela"), "linhas")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Bounded-memory estimates over the flat rows: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.ages import flat_band_of
from casemart.operators.sketches import approx_distinct, approx_quantiles, approx_top_values
from casemart.vocabulary import AGE_COL, DATE_COL, FEMALE, MALE, RECEIVED_COL, SEX_COL, TOWN_COL


def approx_distinct_municipalities_by_year(flat: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct municipality texts per year (0 for unparsed dates)."""
    return flat.groupBy(F.col("Ano").alias("ano")).agg(
        approx_distinct(F.col(TOWN_COL), relative_error).cast("double").alias("municipios"))


def approx_death_age_quantiles(flat: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Quartiles of age at death per sex (``M``/``F``), ages 0 to 119, with exact counts."""
    deaths = flat.where(
        (F.col("flag_obito") == 1) & flat_band_of(F.col(AGE_COL)).isNotNull()
        & F.col(SEX_COL).isin(MALE, FEMALE)
    )
    q = approx_quantiles(F.col(AGE_COL), [0.25, 0.5, 0.75], rank_error)
    agg = deaths.groupBy(F.col(SEX_COL).alias("sexo")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("sexo", "n", *[F.col("_q")[i].cast("long").alias(f"q{p}") for i, p in enumerate((25, 50, 75))])


def approx_top_municipalities(flat: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent municipality texts from a frequent-items sketch, with estimated counts."""
    return approx_top_values(flat, TOWN_COL, k, tracked, "municipio", "notificacoes")


def reporting_delay_quantiles(flat: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Days from notification to arrival (UTC date of ``recebido_em``) per notification year.

    The arrival day is taken from epoch seconds, so the session time zone
    does not shift it.
    """
    arrival_day = F.floor(F.unix_seconds(F.col(RECEIVED_COL)) / F.lit(86400))
    notified_day = F.datediff(F.col(DATE_COL), F.lit("1970-01-01").cast("date"))
    rows = flat.where(F.col(DATE_COL).isNotNull()).select(
        F.col("Ano").alias("ano"), (arrival_day - notified_day).cast("long").alias("atraso"))
    q = approx_quantiles(F.col("atraso"), [0.5, 0.9, 0.99], rank_error)
    agg = rows.groupBy("ano").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("ano", "n", *[F.col("_q")[i].cast("long").alias(f"p{p}") for i, p in enumerate((50, 90, 99))])

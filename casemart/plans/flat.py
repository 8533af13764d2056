"""The flat path: dashboard questions answered straight from the raw rows.

Text is not cleaned here, unlike staging: a padded or differently cased
value is a different value.  Missing-value tokens are null, the date is
parsed day-first (or ISO), and unreadable ages count as 0.  These rules
differ on purpose from the warehouse path, and both are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.ages import flat_age, flat_band_of
from casemart.functions.dates import parse_flat_date, year_month
from casemart.functions.text import equals_flag, null_missing_tokens
from casemart.operators.aggregates import (
    complete_labels, count_matches, grouped_totals, mirrored, top_k, totals, unpivot_row,
)
from casemart.sources.raw import SchemaError, column_map
from casemart.vocabulary import (
    AGE_BAND_LABELS,
    AGE_COL,
    CLASS_COL,
    COMORBIDITY_COLS,
    COMORBIDITY_LABELS,
    CONFIRMED,
    COVID_DEATH,
    DATE_COL,
    FEMALE,
    FILE_COL,
    LINE_COL,
    MALE,
    OUTCOME_COL,
    SEX_COL,
    TOWN_COL,
    UNPARSED_MONTH,
    YES,
)

REQUIRED_COLS = (DATE_COL, TOWN_COL, AGE_COL, SEX_COL, CLASS_COL, OUTCOME_COL)
LABELS = dict(zip(COMORBIDITY_COLS, COMORBIDITY_LABELS))


def flat_prepare(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type and flag raw rows: one row per raw row, text as read.

    Columns are matched ignoring case.  The six comorbidity columns are kept
    when present and skipped when absent (an older export lacks one).
    ``keep`` names further raw columns to carry along unchanged.
    """
    mapping = column_map(raw, (LINE_COL, FILE_COL) + REQUIRED_COLS + COMORBIDITY_COLS)
    extra = column_map(raw, keep)
    missing = [c for c in REQUIRED_COLS if mapping[c] is None]
    if missing:
        raise SchemaError(f"raw input lacks column(s) {', '.join(missing)}")

    def text(name: str) -> F.Column:
        return null_missing_tokens(F.col(f"`{mapping[name]}`"))

    def passthrough(name: str, kind: str) -> F.Column:
        src = mapping[name]
        return (F.col(f"`{src}`") if src else F.lit(None)).cast(kind).alias(name)

    typed = raw.select(
        passthrough(LINE_COL, "long"),
        passthrough(FILE_COL, "string"),
        parse_flat_date(text(DATE_COL)).alias(DATE_COL),
        text(TOWN_COL).alias(TOWN_COL),
        flat_age(text(AGE_COL)).alias(AGE_COL),
        text(SEX_COL).alias(SEX_COL),
        text(CLASS_COL).alias(CLASS_COL),
        text(OUTCOME_COL).alias(OUTCOME_COL),
        *[text(c).alias(c) for c in COMORBIDITY_COLS if mapping[c] is not None],
        *[F.col(f"`{src}`").alias(name) for name, src in extra.items() if src is not None],
    )
    # The parsed date is its own column above, so the month and year below
    # reuse it instead of parsing the text again.
    return typed.withColumns({
        "AnoMes": year_month(F.col(DATE_COL)),
        "Ano": F.coalesce(F.year(DATE_COL), F.lit(0)).cast("int"),
        "flag_confirmado": equals_flag(F.col(CLASS_COL), CONFIRMED),
        "flag_obito": equals_flag(F.col(OUTCOME_COL), COVID_DEATH),
    })


def for_year(flat: DataFrame, year: int | None) -> DataFrame:
    """Rows of one year, or every row (unparsed dates included) when ``year`` is None."""
    return flat if year is None else flat.where(F.col("Ano") == F.lit(int(year)))


def flat_years(flat: DataFrame) -> DataFrame:
    """Years present in the data, without 0 (unparsed dates), ascending."""
    return flat.where(F.col("Ano") != 0).select(F.col("Ano").alias("ano")).distinct().orderBy("ano")


def flat_kpis(flat: DataFrame, year: int | None = None) -> DataFrame:
    """Row count, confirmed cases and COVID-19 deaths; zeros when nothing is selected."""
    return totals(for_year(flat, year), "notificacoes",
                  {"confirmados": F.col("flag_confirmado"), "obitos": F.col("flag_obito")})


def flat_kpis_by_year(flat: DataFrame) -> DataFrame:
    """The headline totals of every year (0 for unparsed dates) in one pass."""
    return grouped_totals(flat, [F.col("Ano").alias("ano")], "notificacoes",
                          {"confirmados": F.col("flag_confirmado"), "obitos": F.col("flag_obito")}
                          ).orderBy("ano")


def month_order(col: str = "ano_mes") -> list[F.Column]:
    """Ascending months with the unparsed bucket last."""
    return [F.when(F.col(col) == F.lit(UNPARSED_MONTH), 1).otherwise(0), F.col(col)]


def flat_monthly(flat: DataFrame, year: int | None = None) -> DataFrame:
    """Notifications per month, the unparsed-date bucket ``NaT`` included and sorted last."""
    counts = for_year(flat, year).groupBy(F.col("AnoMes").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("notificacoes"))
    return counts.orderBy(*month_order())


def municipality_value_counts(flat: DataFrame, year: int | None = None) -> DataFrame:
    """Row count of every non-null municipality text as written."""
    return (for_year(flat, year).where(F.col(TOWN_COL).isNotNull())
            .groupBy(F.col(TOWN_COL).alias("municipio")).agg(F.count(F.lit(1)).alias("notificacoes")))


def flat_top_municipalities(flat: DataFrame, year: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` municipality texts with the most rows, ties by name (code point)."""
    return top_k(municipality_value_counts(flat, year), "notificacoes", k, ["municipio"])


def flat_death_pyramid(flat: DataFrame, year: int | None = None) -> DataFrame:
    """COVID-19 deaths per bounded age band and sex (exactly ``M``/``F``), all nine bands."""
    deaths = for_year(flat, year).where(F.col("flag_obito") == 1)
    banded = deaths.select(flat_band_of(F.col(AGE_COL)).alias("faixa_etaria"), F.col(SEX_COL))
    counts = banded.where(F.col("faixa_etaria").isNotNull()).groupBy("faixa_etaria").agg(
        F.count(F.when(F.col(SEX_COL) == F.lit(MALE), True)).alias("M"),
        F.count(F.when(F.col(SEX_COL) == F.lit(FEMALE), True)).alias("F"),
    )
    return complete_labels(counts, "faixa_etaria", AGE_BAND_LABELS, ["M", "F"])


def flat_death_pyramid_mirrored(flat: DataFrame, year: int | None = None) -> DataFrame:
    """The flat pyramid drawn to both sides of a middle line."""
    return mirrored(flat_death_pyramid(flat, year))


def comorbidity_counts(flat: DataFrame, year: int | None = None) -> DataFrame:
    """One row with, per present comorbidity column, the deaths whose value is exactly ``Sim``."""
    deaths = for_year(flat, year).where(F.col("flag_obito") == 1)
    present = {LABELS[c]: F.col(c) for c in COMORBIDITY_COLS if c in flat.columns}
    return count_matches(deaths, present, YES)


def flat_comorbidities(flat: DataFrame, year: int | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent comorbidities among deaths; labels of absent columns are skipped."""
    wide = comorbidity_counts(flat, year)
    rows = unpivot_row(wide, wide.columns, "comorbidade", "obitos")
    return top_k(rows.select("comorbidade", F.col("obitos").cast("long")), "obitos", k, ["comorbidade"])


__all__: Sequence[str] = (
    "flat_prepare", "flat_years", "flat_kpis", "flat_kpis_by_year", "flat_monthly",
    "municipality_value_counts", "flat_top_municipalities", "flat_death_pyramid", "flat_death_pyramid_mirrored",
    "flat_comorbidities", "comorbidity_counts", "for_year", "month_order",
)

"""The notification fact: four surrogate keys and three additive measures per staged row.

The date key is computed from the text (the calendar holds every day of its
range under the key ``yyyyMMdd``), so only the three value dimensions are
joined.  Each of those is a left lookup that never multiplies rows; with
the dimensions broadcast, the whole fact is built in a single map stage
with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.ages import strict_band_of, strict_value
from casemart.functions.dates import date_key, parse_strict_dmy
from casemart.functions.text import equals_flag
from casemart.operators.lookups import BROADCAST_ROW_LIMIT, lookup_key
from casemart.vocabulary import (
    AGE_COL,
    CALENDAR_END,
    CALENDAR_START,
    CLASS_COL,
    COMORBIDITY_COLS,
    COMORBIDITY_DIM_COLS,
    CONFIRMED,
    COVID_DEATH,
    DATE_COL,
    OUTCOME_COL,
    SEX_COL,
    TOWN_COL,
)

FACT_COLUMNS = (
    "sk_data_notificacao", "sk_local", "sk_perfil", "sk_como",
    "qtd_notificacao", "flag_confirmado", "flag_obito_covid", "ano",
)


def year_of_key(key_col: str = "sk_data_notificacao") -> F.Column:
    """Calendar year of a ``yyyyMMdd`` key; 0 for the unknown day."""
    return F.when(F.col(key_col) > 0, (F.col(key_col) / 10000).cast("int")).otherwise(F.lit(0)).cast("int")


def with_lookup_columns(staged: DataFrame, start: _dt.date = CALENDAR_START,
                        end: _dt.date = CALENDAR_END) -> DataFrame:
    """Staged rows plus the date key, strict age band and the two flags.

    The parsed date and age are columns of their own first, so each is
    computed once per row even though the key and band refer to it often.
    """
    parsed = staged.withColumns({
        "_data": parse_strict_dmy(F.col(DATE_COL)),
        "_idade": strict_value(F.col(AGE_COL)),
    })
    return parsed.withColumns({
        "sk_data_notificacao": date_key(F.col("_data"), start, end),
        "_faixa_estrita": strict_band_of(F.col("_idade")),
        "flag_confirmado": equals_flag(F.col(CLASS_COL), CONFIRMED),
        "flag_obito_covid": equals_flag(F.col(OUTCOME_COL), COVID_DEATH),
    }).drop("_data", "_idade")


def confirmed_days(staged: DataFrame) -> DataFrame:
    """(municipio, data, casos): staged rows that are confirmed cases with a known date, by municipality and day.

    Rows are counted by their texts first, so that each date is parsed once for every municipality and not for every row.
    """
    texts = staged.where(F.col(CLASS_COL) == CONFIRMED).groupBy(TOWN_COL, DATE_COL).agg(F.count(F.lit(1)).alias("linhas"))
    dated = texts.select(F.col(TOWN_COL).alias("municipio"), parse_strict_dmy(F.col(DATE_COL)).alias("data"), "linhas")
    # Unknown dates go after the sum: Spark would move a filter on the date itself below the count of the texts.
    known = F.when(date_key(F.col("data")) > 0, F.col("linhas"))
    return dated.groupBy("municipio", "data").agg(F.sum(known).alias("casos")).where("casos is not null")


def build_fact(
    staged: DataFrame,
    location: DataFrame, location_rows: int,
    profile: DataFrame, profile_rows: int,
    comorbidity: DataFrame, comorbidity_rows: int,
    start: _dt.date = CALENDAR_START,
    end: _dt.date = CALENDAR_END,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One fact row per staged row, duplicates kept; any lookup miss gives -1.

    ``*_rows`` are the dimension sizes, used to decide whether to broadcast.
    ``keep`` names staged columns to carry along (for tracing).
    """
    df = with_lookup_columns(staged, start, end)
    df = lookup_key(df, location, [(F.col(TOWN_COL), "municipio")], "sk_local", "sk_local",
                    location_rows, broadcast_limit=broadcast_limit)
    df = lookup_key(df, profile, [(F.col("_faixa_estrita"), "faixa_etaria"), (F.col(SEX_COL), "sexo")],
                    "sk_perfil", "sk_perfil", profile_rows, broadcast_limit=broadcast_limit)
    df = lookup_key(df, comorbidity, [(F.col(s), d) for s, d in zip(COMORBIDITY_COLS, COMORBIDITY_DIM_COLS)],
                    "sk_como", "sk_como", comorbidity_rows, broadcast_limit=broadcast_limit)
    return df.select(
        *keep,
        F.col("sk_data_notificacao"),
        F.col("sk_local"),
        F.col("sk_perfil"),
        F.col("sk_como"),
        F.lit(1).alias("qtd_notificacao"),
        F.col("flag_confirmado").cast("int"),
        F.col("flag_obito_covid").cast("int"),
        year_of_key().alias("ano"),
    )

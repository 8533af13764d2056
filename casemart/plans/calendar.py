"""The calendar dimension: one row per day of a fixed range plus the unknown day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import date_key
from casemart.vocabulary import CALENDAR_END, CALENDAR_START

UNKNOWN_DAY = (-1, _dt.date(1900, 1, 1), 0, 0, "N/A")
CALENDAR_DDL = "sk_tempo int, data date, ano int, mes int, ano_mes string"


def build_calendar(spark: SparkSession, start: _dt.date = CALENDAR_START,
                   end: _dt.date = CALENDAR_END, with_unknown: bool = True) -> DataFrame:
    """Every day from ``start`` to ``end`` (both included), keyed ``yyyyMMdd``.

    The size depends only on the range, never on the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("data")
    )
    cal = days.select(
        date_key(F.col("data"), start, end).alias("sk_tempo"),
        F.col("data"),
        F.year("data").alias("ano"),
        F.month("data").alias("mes"),
        F.date_format("data", "yyyy-MM").alias("ano_mes"),
    )
    if with_unknown:
        cal = spark.createDataFrame([UNKNOWN_DAY], CALENDAR_DDL).unionByName(cal)
    return cal


def missing_days(existing: DataFrame, start: _dt.date = CALENDAR_START,
                 end: _dt.date = CALENDAR_END) -> DataFrame:
    """Calendar rows (unknown day included) whose key ``existing`` does not hold yet."""
    full = build_calendar(existing.sparkSession, start, end)
    return full.join(F.broadcast(existing.select("sk_tempo")), "sk_tempo", "left_anti")

"""Date parsing expressions.

Spark's ANSI mode makes ``to_date`` raise on bad text, so every parse goes
through ``try_to_date`` behind a shape check: the ``d/M/yyyy`` pattern alone
would also accept a three-digit day or trailing text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.vocabulary import CALENDAR_END, CALENDAR_START, UNPARSED_MONTH

DMY_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_strict_dmy(col: Column) -> Column:
    """Day/month/year text (one- or two-digit day and month, four-digit year) to a date.

    Anything else, including impossible days such as 31/02, is null.
    """
    return F.when(col.rlike(DMY_SHAPE), F.try_to_date(col, "d/M/yyyy"))


def parse_flat_date(col: Column) -> Column:
    """Flat-path date rule: trim spaces, then day-first ``D/M/YYYY`` or ISO ``YYYY-MM-DD``."""
    text = F.trim(col)
    return (
        F.when(text.rlike(DMY_SHAPE), F.try_to_date(text, "d/M/yyyy"))
        .when(text.rlike(ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
    )


def year_month(date: Column, missing: str = UNPARSED_MONTH) -> Column:
    """``yyyy-MM`` text of a date, or ``missing`` when the date is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(missing))


def date_key(
    date: Column,
    start: _dt.date = CALENDAR_START,
    end: _dt.date = CALENDAR_END,
    unknown: int = -1,
) -> Column:
    """Calendar surrogate key ``yyyyMMdd`` for a date inside [start, end], else ``unknown``."""
    key = F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)
    inside = date.between(F.lit(start), F.lit(end))
    return F.when(inside, key).otherwise(F.lit(unknown)).cast("int")

"""Age parsing and banding expressions.

Three rules coexist, as in the two dashboards and the warehouse load:

* flat: the raw text read as a number, truncated toward zero, 0 when it
  cannot be read; bands are closed at 120 and negatives have no band;
* lenient: a decimal number truncated toward zero; negatives fall in the
  first band, 80 and over in the last, other text is unknown;
* strict: only all-ASCII-digit text within the 64-bit range has a band.

Parsing (``*_value``) and labelling (``*_band_of``) are separate so that a
plan can compute the parsed value once, as its own column, and label it from
there; a label refers to its value once per band edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.vocabulary import AGE_BAND_EDGES, AGE_BAND_LABELS, FLAT_AGE_LIMIT, UNKNOWN

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent, optionally surrounded by white space.
NUMBER_SHAPE = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
INTEGER_SHAPE = r"\A\s*[+-]?[0-9]+\s*\z"
DIGITS_SHAPE = r"\A[0-9]+\z"

_INF = float("inf")


def band(
    value: Column,
    edges: Sequence[int] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> Column:
    """Label of the left-closed band holding ``value`` (null stays null).

    Values below the second edge fall in the first band and values at or
    above the last edge in the last band; callers bound the ends if needed.
    """
    expr = None
    for upper, label in zip(edges[1:], labels[:-1]):
        cond = value < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def decimal_value(col: Column) -> Column:
    """The text as a double when it has the shape of a decimal number, else null.

    Values too large for a double become infinite.
    """
    return F.when(col.rlike(NUMBER_SHAPE), F.trim(col).try_cast("double"))


def flat_age(col: Column) -> Column:
    """Flat-path age as a long: a decimal number truncated toward zero, else 0.

    Integers are converted exactly; other numbers go through a double.  Text
    that is not a number, null, or a value beyond the 64-bit range gives 0.
    """
    exact = F.trim(col).try_cast("long")
    approx = decimal_value(col).try_cast("long")
    return F.coalesce(F.when(col.rlike(INTEGER_SHAPE), exact).otherwise(approx), F.lit(0).cast("long"))


def flat_band_of(age: Column, limit: int = FLAT_AGE_LIMIT) -> Column:
    """Band of a flat (long) age in [0, limit), else null."""
    return F.when((age >= 0) & (age < limit), band(age))


def lenient_band_of(value: Column, unknown: str = UNKNOWN) -> Column:
    """Lenient band of a parsed decimal (:func:`decimal_value`): infinite or null is unknown."""
    return F.when(F.abs(value) == F.lit(_INF), F.lit(unknown)).otherwise(F.coalesce(band(value), F.lit(unknown)))


def strict_value(col: Column) -> Column:
    """All-ASCII-digit text as a long; null for other text or beyond the 64-bit range."""
    return F.when(col.rlike(DIGITS_SHAPE), col.try_cast("long"))


def strict_band_of(value: Column, unknown: str = UNKNOWN) -> Column:
    """Strict band of a parsed age (:func:`strict_value`); null is unknown."""
    return F.coalesce(band(value), F.lit(unknown))


def flat_age_band(age: Column, limit: int = FLAT_AGE_LIMIT) -> Column:
    return flat_band_of(age, limit)


def lenient_age_band(col: Column, unknown: str = UNKNOWN) -> Column:
    """Lenient band straight from age text (parses inline; prefer a value column in wide plans)."""
    return lenient_band_of(decimal_value(col), unknown)


def strict_age_band(col: Column, unknown: str = UNKNOWN) -> Column:
    """Strict band straight from age text (parses inline; prefer a value column in wide plans)."""
    return strict_band_of(strict_value(col), unknown)

"""Column expressions: text cleaning, date parsing and age banding.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
built-in Spark functions, so they stay inside whole-stage code generation and
can be used in ``select``, ``where`` and streaming plans alike.
"""

from casemart.functions.ages import (
    band,
    decimal_value,
    flat_age,
    flat_age_band,
    flat_band_of,
    lenient_age_band,
    lenient_band_of,
    strict_age_band,
    strict_band_of,
    strict_value,
)
from casemart.functions.dates import (
    date_key,
    parse_flat_date,
    parse_strict_dmy,
    year_month,
)
from casemart.functions.text import clean_text, equals_flag, null_missing_tokens, strip_space

__all__ = [
    "band",
    "decimal_value",
    "flat_band_of",
    "lenient_band_of",
    "strict_band_of",
    "strict_value",
    "clean_text",
    "date_key",
    "equals_flag",
    "flat_age",
    "flat_age_band",
    "lenient_age_band",
    "null_missing_tokens",
    "parse_flat_date",
    "parse_strict_dmy",
    "strict_age_band",
    "strip_space",
    "year_month",
]

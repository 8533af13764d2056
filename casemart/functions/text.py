"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.vocabulary import MISSING_TOKENS, UNKNOWN

# Unicode white space plus the information separators U+001C to U+001F, which
# Python's str.strip also removes.
WHITE_SPACE = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def null_missing_tokens(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    return F.when(~col.isin(list(tokens)), col)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space; inner text is untouched.

    Most values begin and end with a visible ASCII character.  Two comparisons
    at each end find those, and only the others are trimmed.
    """
    last = F.substring(col, -1, 1)
    plain = (col >= "!") & (col < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(plain, col).otherwise(F.btrim(col, F.lit("".join(WHITE_SPACE))))


def clean_text(col: Column, fill: str = UNKNOWN, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Staging rule: missing tokens become null, null becomes ``fill``, then strip.

    The order matters: a blank-only value is not a token, so it is stripped to
    the empty string rather than filled.
    """
    return strip_space(F.coalesce(null_missing_tokens(col, tokens), F.lit(fill)))


def equals_flag(col: Column, value: str) -> Column:
    """1 when ``col`` equals ``value`` exactly (case, spaces and accents count), else 0."""
    return F.when(col == F.lit(value), F.lit(1)).otherwise(F.lit(0))

"""Staging: the twelve used columns of every raw row, cleaned as text.

Cleaning keeps case, accents, inner spaces and Unicode forms; it only turns
missing-value tokens into ``DESCONHECIDO`` and strips outer white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import clean_text
from casemart.sources.raw import column_map, require_columns
from casemart.vocabulary import LINE_COL, USED_COLS


def stage_notifications(raw: DataFrame) -> DataFrame:
    """One staged row per raw row (repeats kept), with a unique ``id_registro`` and ``linha``.

    Columns are found by name ignoring case; a missing one raises
    :class:`~casemart.sources.raw.SchemaError`.
    """
    require_columns(raw, USED_COLS)
    mapping = column_map(raw, (LINE_COL,) + USED_COLS)
    line = F.col(f"`{mapping[LINE_COL]}`").cast("long") if mapping[LINE_COL] else F.lit(None).cast("long")
    return raw.select(
        F.monotonically_increasing_id().alias("id_registro"),
        line.alias(LINE_COL),
        *[clean_text(F.col(f"`{mapping[c]}`")).alias(c) for c in USED_COLS],
    )

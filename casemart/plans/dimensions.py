"""The three value dimensions: candidates from staging and insert-only merges.

* location: one member per staged municipality text other than the unknown
  marker, with no folding of case, accents or spaces;
* comorbidity: one member per observed combination of the six flags; the
  all-``Não`` combination is the unknown member -1;
* profile: one member per (lenient age band, sex) pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.ages import decimal_value, lenient_band_of
from casemart.operators.dimensions import members_to_append
from casemart.sources.warehouse import KEYS
from casemart.vocabulary import (
    AGE_COL,
    COMORBIDITY_COLS,
    COMORBIDITY_DIM_COLS,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    NO,
    SEX_COL,
    TOWN_COL,
    UNKNOWN,
)

UNKNOWN_MEMBERS: dict[str, dict[str, str]] = {
    DIM_LOCATION: {"municipio": UNKNOWN},
    DIM_PROFILE: {"faixa_etaria": UNKNOWN, "sexo": UNKNOWN},
    DIM_COMORBIDITY: {c: NO for c in COMORBIDITY_DIM_COLS},
}


def with_profile_band(staged: DataFrame) -> DataFrame:
    """Staged rows with ``faixa_etaria``, the lenient band, parsed once per row."""
    return staged.withColumn("_idade", decimal_value(F.col(AGE_COL))).withColumn(
        "faixa_etaria", lenient_band_of(F.col("_idade"))
    )


def location_candidates(staged: DataFrame) -> DataFrame:
    return staged.where(F.col(TOWN_COL) != F.lit(UNKNOWN)).select(F.col(TOWN_COL).alias("municipio"))


def comorbidity_candidates(staged: DataFrame) -> DataFrame:
    return staged.select(*[F.col(s).alias(d) for s, d in zip(COMORBIDITY_COLS, COMORBIDITY_DIM_COLS)])


def profile_candidates(staged: DataFrame) -> DataFrame:
    # Ages are parsed once per text and sex, not once per row.
    return with_profile_band(staged.select(AGE_COL, SEX_COL).distinct()).select(
        "faixa_etaria", F.col(SEX_COL).alias("sexo"))


CANDIDATES = {
    DIM_LOCATION: location_candidates,
    DIM_COMORBIDITY: comorbidity_candidates,
    DIM_PROFILE: profile_candidates,
}
# Members are few next to the staged rows, so few tasks hold them.
MEMBER_TASKS = 12


def dimension_candidates(staged: DataFrame) -> DataFrame:
    """Distinct natural keys of all three dimensions, to be kept and read once per dimension.

    Each dimension groups its own columns only, and merges duplicates on the
    map side, so hot values never reach the shuffle more than once per task.
    Select one dimension's rows with :func:`candidates_of`.
    """
    cols = [c for table in CANDIDATES for c in KEYS[table][1]]
    parts = []
    for table, candidates in CANDIDATES.items():
        natural = KEYS[table][1]
        parts.append(candidates(staged).distinct().select(
            F.lit(table).alias("_table"),
            *[F.col(c) if c in natural else F.lit(None).cast("string").alias(c) for c in cols]))
    return reduce(DataFrame.unionByName, parts).coalesce(MEMBER_TASKS)


def candidates_of(table: str, candidates: DataFrame) -> DataFrame:
    """The natural keys of ``table`` among :func:`dimension_candidates`."""
    if table not in CANDIDATES:
        raise ValueError(f"{table} is not a value dimension")
    return candidates.where(F.col("_table") == table).select(*KEYS[table][1])


@dataclass(frozen=True)
class Merge:
    """Rows to append to one dimension, how many, and the dimension's size after the merge."""

    table: str
    rows: DataFrame
    count: int
    size: int


def merge_dimension(table: str, existing: DataFrame, *, staged: DataFrame | None = None,
                    candidates: DataFrame | None = None) -> Merge:
    """Members of ``table`` that the staged rows add to ``existing`` (insert-only).

    Pass either the staged rows or the output of :func:`dimension_candidates`.
    """
    key, natural = KEYS[table]
    cands = candidates_of(table, candidates) if candidates is not None else CANDIDATES[table](staged)
    return Merge(table, *members_to_append(cands, existing, key, natural, UNKNOWN_MEMBERS[table]))

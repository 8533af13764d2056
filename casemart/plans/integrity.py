"""Integrity of a loaded warehouse: the declared key, unique, not-null, reference and length rules.

The session catalog cannot enforce these constraints on Parquet tables, so
they are checked as a job.  The result has one row per (tabela, regra) with
the number of violating rows; every check is an aggregate, and the fact is
scanned once for both its null and its orphan rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.lookups import BROADCAST_ROW_LIMIT, maybe_broadcast
from casemart.sources.warehouse import KEYS
from casemart.vocabulary import (
    COMORBIDITY_DIM_COLS,
    DEFAULT_TEXT_LENGTH,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    DIM_TIME,
    FACT,
    STAGING,
    STAGING_LENGTHS,
    TOWN_LENGTH,
    USED_COLS,
)

# Rules whose violations mean a broken load, as opposed to values that only
# break a declared length and are loaded whole.
STRUCTURAL_RULES = ("chave", "natural", "nulo", "orfa")

FACT_REFERENCES = {
    "sk_data_notificacao": DIM_TIME,
    "sk_local": DIM_LOCATION,
    "sk_perfil": DIM_PROFILE,
    "sk_como": DIM_COMORBIDITY,
}


def _rule(df: DataFrame, table: str, rule: str, violations: Column) -> DataFrame:
    return df.agg(violations.cast("long").alias("violacoes")).select(
        F.lit(table).alias("tabela"), F.lit(rule).alias("regra"), "violacoes"
    )


def _repeated(df: DataFrame, cols: list[str], table: str, rule: str) -> DataFrame:
    """Rows whose ``cols`` value occurs more than once."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return _rule(groups, table, rule, F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)))


def repeated_members(dim: DataFrame, table: str) -> int:
    """Members of the dimension ``table`` whose natural key occurs more than once."""
    return int(_repeated(dim, list(KEYS[table][1]), table, "natural").first()["violacoes"])


def _too_long(cols: Mapping[str, int]) -> Column:
    """Rows with a text of more characters than its limit; only texts of more bytes are counted out."""
    cond = None
    for c, limit in cols.items():
        x = (F.octet_length(F.col(c)) > limit) & (F.length(F.col(c)) > limit)
        cond = x if cond is None else cond | x
    return F.count(F.when(cond, True))


def check_integrity(tables: Mapping[str, DataFrame], dim_rows: Mapping[str, int] | None = None,
                    broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The 13 rule counts of a warehouse given as ``{table name: DataFrame}``.

    ``dim_rows`` (known dimension sizes) lets the orphan check broadcast the
    key sets; without it the dimensions are joined by shuffle.
    """
    sizes = dict(dim_rows or {})
    parts = []
    staging_limits = {c: STAGING_LENGTHS.get(c, DEFAULT_TEXT_LENGTH) for c in USED_COLS}
    parts.append(_rule(tables[STAGING], STAGING, "comprimento", _too_long(staging_limits)))
    for dim in (DIM_TIME, DIM_LOCATION, DIM_PROFILE, DIM_COMORBIDITY):
        key, natural = KEYS[dim]
        df = tables[dim]
        parts.append(_repeated(df, [key], dim, "chave"))
        if dim == DIM_TIME:
            continue
        parts.append(_repeated(df, list(natural), dim, "natural"))
        limits = ({"municipio": TOWN_LENGTH} if dim == DIM_LOCATION
                  else {c: DEFAULT_TEXT_LENGTH for c in natural})
        parts.append(_rule(df, dim, "comprimento", _too_long(limits)))
    fact = tables[FACT]
    for col, dim in FACT_REFERENCES.items():
        key = KEYS[dim][0]
        keys = tables[dim].select(F.col(key).alias(f"_ref_{col}")).distinct()
        keys = keys.withColumn(f"_has_{col}", F.lit(True))
        keys = maybe_broadcast(keys, sizes.get(dim, broadcast_limit + 1), broadcast_limit)
        fact = fact.join(keys, fact[col] == keys[f"_ref_{col}"], "left")
    null_cond = None
    for c in list(FACT_REFERENCES) + ["flag_confirmado", "flag_obito_covid"]:
        x = F.col(c).isNull()
        null_cond = x if null_cond is None else null_cond | x
    orphan_cond = None
    for c in FACT_REFERENCES:
        x = F.col(c).isNotNull() & F.col(f"_has_{c}").isNull()
        orphan_cond = x if orphan_cond is None else orphan_cond | x
    fact_counts = fact.agg(
        F.count(F.when(null_cond, True)).alias("nulo"), F.count(F.when(orphan_cond, True)).alias("orfa")
    )
    # Both fact rules come from the same single scan of the fact.
    parts.append(
        fact_counts.select(F.col("nulo").cast("long"), F.col("orfa").cast("long"))
        .unpivot([], ["nulo", "orfa"], "regra", "violacoes")
        .select(F.lit(FACT).alias("tabela"), "regra", "violacoes")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Surrogate-key lookups of fact rows in dimensions.

A lookup is a left equi-join to a table made unique on the join key, so it
never multiplies rows; a miss gives the unknown key.  The dimension side is
broadcast only when its row count, known by the caller, is under a bound;
beyond it Spark plans a shuffled join and adaptive execution splits skewed
partitions of the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 500_000


def maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``rows`` is within ``limit``, else ``df`` unchanged."""
    return F.broadcast(df) if rows <= limit else df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column, str]],
    key: str,
    out: str,
    dim_rows: int,
    default: int = -1,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add column ``out`` = ``dim.key`` of the member matching every ``(expr, dim column)`` pair.

    Matching is exact equality; a null or unmatched value gives ``default``.
    Of several members with equal values, the smallest key holds.
    """
    tag = f"_{out}"
    renamed = dim.groupBy(*[F.col(c).alias(f"{tag}_{i}") for i, (_, c) in enumerate(on)]).agg(
        F.min(key).alias(f"{tag}_key"))
    side = maybe_broadcast(renamed, dim_rows, broadcast_limit)
    cond = None
    for i, (expr, _) in enumerate(on):
        c = expr == F.col(f"{tag}_{i}")
        cond = c if cond is None else cond & c
    joined = df.join(side, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col(f"{tag}_key"), F.lit(default)).cast("int")).drop(
        f"{tag}_key", *[f"{tag}_{i}" for i in range(len(on))]
    )

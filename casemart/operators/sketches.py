"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

These use Spark's built-in sketch aggregates (HyperLogLog++, Greenwald-Khanna
quantile summaries and a frequent-items sketch).  Each task keeps a sketch of
fixed size and sketches are merged, so memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-null values."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: Column, fractions: Sequence[float], rank_error: float = 0.001) -> Column:
    """Array of values whose ranks are within ``rank_error`` * n of each fraction * n."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(col, list(fractions), accuracy)


def approx_top_values(df: DataFrame, col: str, k: int, tracked: int = 10_000,
                      value_name: str = "item", count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` with estimated counts.

    A frequent-items sketch tracking ``tracked`` values per task bounds the
    count error to a small multiple of n / tracked.
    """
    top = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("_top")
    )
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(value_name), F.col("_t.count").cast("long").alias(count_name)
    )

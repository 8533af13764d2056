"""Aggregation and reshaping building blocks used by the dashboard questions.

All of them are single ``agg``/``groupBy`` plans, so Spark combines partial
aggregates on the map side before any shuffle; a hot key (one municipality
holding a large share of the rows) costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals(df: DataFrame, count_name: str | None, sums: Mapping[str, Column]) -> DataFrame:
    """One row: the row count (when ``count_name`` is given) and each sum; 0 on empty input."""
    exprs = []
    if count_name:
        exprs.append(F.count(F.lit(1)).alias(count_name))
    exprs += [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in sums.items()]
    return df.agg(*exprs)


def grouped_totals(df: DataFrame, keys: Sequence[Column | str], count_name: str | None,
                   sums: Mapping[str, Column]) -> DataFrame:
    """Per group of ``keys``: the row count and each sum."""
    exprs = []
    if count_name:
        exprs.append(F.count(F.lit(1)).alias(count_name))
    exprs += [F.sum(c).cast("long").alias(n) for n, c in sums.items()]
    return df.groupBy(*keys).agg(*exprs)


def count_matches(df: DataFrame, columns: Mapping[str, Column], value: str) -> DataFrame:
    """One row with, per label, the number of rows whose column equals ``value``; 0 on empty input."""
    return df.agg(*[F.count(F.when(c == F.lit(value), True)).alias(label) for label, c in columns.items()])


def unpivot_row(df: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Turn the columns of a wide row into (name, value) rows."""
    return df.unpivot([], list(columns), name, value)


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``ties`` ascending.

    An ordered limit plans as a top-k in every task followed by one merge, so
    at most ``k`` rows per task cross the network.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in ties]).limit(k)


def labelled_positions(spark, labels: Sequence[str], label_col: str, position_col: str = "posicao") -> DataFrame:
    """A fixed list of labels with their positions 0, 1, ... (a tiny local table)."""
    return spark.createDataFrame(
        [(i, lab) for i, lab in enumerate(labels)], f"{position_col} int, {label_col} string"
    )


def complete_labels(df: DataFrame, label_col: str, labels: Sequence[str], fill_cols: Sequence[str],
                    position_col: str = "posicao") -> DataFrame:
    """Force ``df`` onto a fixed label list: missing labels get zeros, others are dropped.

    ``df`` has at most one row per label (it is already aggregated), so the
    join is between two tiny tables.
    """
    spark = df.sparkSession
    frame = labelled_positions(spark, labels, label_col, position_col)
    joined = frame.join(F.broadcast(df), label_col, "left")
    return joined.select(
        F.col(position_col), F.col(label_col),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in fill_cols],
    ).orderBy(position_col)


def mirrored(pyramid: DataFrame) -> DataFrame:
    """A pyramid with male counts negated for the left side, and their absolute value as a label."""
    return pyramid.select(
        "posicao", "faixa_etaria", (-F.col("M")).cast("long").alias("M"), "F",
        F.abs(F.col("M")).cast("long").alias("rotulo_M"),
    ).orderBy("posicao")

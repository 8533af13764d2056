"""Insert-only dimension maintenance: unknown members, new members and surrogate keys.

A dimension here is a small table with an integer surrogate key and a natural
key of one or more text columns.  Members are never changed or removed: a
merge adds the natural keys that are not present yet, numbered after the
current maximum key in code-point order of the natural key, so that a rerun
adds nothing and earlier keys never move.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class DimensionState:
    """What a merge needs to know about the current members."""

    max_key: int
    has_unknown: bool
    rows: int


def dimension_state(dim: DataFrame, key: str, unknown_key: int = -1) -> DimensionState:
    """Maximum key, presence of the unknown member and row count, in one aggregate."""
    row = dim.agg(
        F.max(key).alias("max_key"),
        F.count(F.when(F.col(key) == unknown_key, True)).alias("unknown"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return DimensionState(int(row["max_key"] or 0), bool(row["unknown"]), int(row["rows"]))


def number_rows(df: DataFrame, key: str, order_by: Sequence[str], start_after: int,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... in ascending order of ``order_by`` (code point).

    The rows are range-partitioned and sorted once, and that result is written
    to the checkpoint folder.  The sizes of the ranges and the place of every
    row in its range both come from it, so no key repeats or is left out.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc() for c in order_by]
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The id holds the partition above bit 33 and the row's place in it below.
    placed = ranges.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumns({"_range": F.shiftright("_id", 33), "_place": F.col("_id") % (1 << 33)})
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(key, (F.lit(start_after + 1) + F.col("_before") + F.col("_place")).cast("int"))
        .drop("_id", "_range", "_place", "_before")
    )


def new_members(candidates: DataFrame, existing: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Distinct candidate natural keys that no existing member equals exactly."""
    natural = list(natural_key)
    return candidates.select(*natural).distinct().join(existing.select(*natural), natural, "left_anti")


def unknown_row(dim: DataFrame, key: str, values: dict[str, str], unknown_key: int = -1) -> DataFrame:
    """The unknown member as a one-row frame with the schema of ``dim``."""
    spark = dim.sparkSession
    row = {key: unknown_key, **values}
    cols = [f.name for f in dim.schema.fields]
    return spark.createDataFrame([tuple(row[c] for c in cols)], dim.schema)


def members_to_append(
    candidates: DataFrame,
    existing: DataFrame,
    key: str,
    natural_key: Sequence[str],
    unknown_values: dict[str, str],
) -> tuple[DataFrame, int, int]:
    """Rows an insert-only merge appends to ``existing``, how many, and the size after the merge.

    The unknown member comes first when absent (so a candidate equal to its
    natural key is not added again); new members get keys after the current
    maximum, at least 1, in code-point order of the natural key.
    """
    state = dimension_state(existing, key)
    unknown = unknown_row(existing, key, unknown_values)
    seeded = existing if state.has_unknown else existing.unionByName(unknown)
    numbered = number_rows(new_members(candidates, seeded, natural_key), key, natural_key, max(state.max_key, 0))
    added = int(numbered.count())
    out = numbered.select(*[f.name for f in existing.schema.fields])
    if not state.has_unknown:
        out = unknown.unionByName(out)
        added += 1
    return out, added, state.rows + added

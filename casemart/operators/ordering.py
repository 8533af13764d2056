"""The first ``n`` rows in delivery order, without sorting the whole input.

Delivery order is ascending (recebido_em, arquivo, linha).  Rather than a
global sort, the prefix is found from per-file row counts: files wholly
inside the first ``n`` rows are kept as they are (a broadcast filter), and
only the one file that straddles the cut is cut by an ordered limit.  At
most ``n`` rows are ever numbered, so the numbering is bounded by ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.lookups import maybe_broadcast
from casemart.session import ensure_checkpoint_dir
from casemart.vocabulary import FILE_COL, LINE_COL, RECEIVED_COL

DELIVERY_ORDER = (RECEIVED_COL, FILE_COL, LINE_COL)
FILE_ORDER = ("_path", "_block", "_line")


def _in_order(df: DataFrame) -> tuple[DataFrame, tuple[str, str, str]]:
    """``df`` and the columns that order it: two that name a part of it, one within the part.

    Rows without delivery columns, as read from delimited files, follow the
    files' own order: path, then block of the file, then line of the block.
    """
    if set(DELIVERY_ORDER) <= set(df.columns):
        return df, DELIVERY_ORDER
    return df.select("*", F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_line")), FILE_ORDER


def first_rows(df: DataFrame, n: int, with_position: bool = False) -> DataFrame:
    """The first ``n`` rows of ``df`` in delivery order, or in that of its files (all rows when fewer).

    Repeated lines are separate rows and both count.  With ``with_position``
    a ``posicao`` column numbers the rows 1, 2, ... in that order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    df, (major, minor, line) = _in_order(df)
    part = [major, minor]
    counts = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    # Parts that start before the cut: at most n of them, one row each.
    offsets = offsets.where(F.col("_before") < n).checkpoint(eager=True)
    whole = offsets.where(F.col("_before") + F.col("_rows") <= n).select(*part, "_before")
    cut = offsets.where(F.col("_before") + F.col("_rows") > n).first()
    out = df.join(maybe_broadcast(whole, int(whole.count())), part, "inner")
    if cut is not None:
        rows = df.where((F.col(major) == F.lit(cut[major])) & (F.col(minor) == F.lit(cut[minor])))
        head = rows.orderBy(F.col(line).asc()).limit(n - int(cut["_before"]))
        out = out.unionByName(head.withColumn("_before", F.lit(int(cut["_before"])).cast("long")))
    if with_position:
        within = Window.partitionBy(*part).orderBy(F.col(line).asc())
        out = out.withColumn("posicao", (F.col("_before") + F.row_number().over(within)).cast("long"))
        columns = [*columns, "posicao"]
    return out.select(*columns)

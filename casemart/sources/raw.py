"""Reading raw notification rows.

Raw rows come either as Parquet tables (one row per delivered line, with the
delivery bookkeeping columns ``linha``, ``arquivo`` and ``recebido_em``) or as
the original ``;``-separated Latin-1 files.  Column names are matched without
regard to case, because older exports spell them all in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.sources import fs
from casemart.vocabulary import FILE_COL, LINE_COL, RECEIVED_COL, USED_COLS


class SchemaError(ValueError):
    """Raised when a raw table lacks columns a job needs."""


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source_dir``; raise when it is missing."""
    path = table_path(source_dir, name)
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"input table {path} does not exist")
    return spark.read.parquet(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited text file with a header, every column as text.

    Quotes are doubled inside quoted fields.  ``multiline`` allows line breaks
    inside quotes but makes each file a single split, so it is off by default.
    """
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"input file {path} does not exist")
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def column_map(df: DataFrame, names: Iterable[str]) -> dict[str, str | None]:
    """Map each canonical name to the actual column of ``df`` with that name, ignoring case."""
    actual = {c.lower(): c for c in df.columns}
    return {n: actual.get(n.lower()) for n in names}


def missing_columns(df: DataFrame, names: Sequence[str] = USED_COLS) -> list[str]:
    """Canonical names among ``names`` that ``df`` lacks, ignoring case."""
    return [n for n, c in column_map(df, names).items() if c is None]


def require_columns(df: DataFrame, names: Sequence[str] = USED_COLS) -> None:
    missing = missing_columns(df, names)
    if missing:
        raise SchemaError(f"raw input lacks column(s) {', '.join(missing)}")


def canonical(df: DataFrame, names: Sequence[str] = USED_COLS, *, strict: bool = True,
              keep: Sequence[str] = (LINE_COL, FILE_COL, RECEIVED_COL)) -> DataFrame:
    """Select ``keep`` (when present) and ``names`` under their canonical spelling.

    With ``strict`` a missing name raises :class:`SchemaError`; otherwise it
    is left out, so callers can tolerate an absent optional column.
    """
    if strict:
        require_columns(df, names)
    mapping = column_map(df, list(keep) + list(names))
    return df.select(*[F.col(f"`{c}`").alias(n) for n, c in mapping.items() if c is not None])


_KEEP_TYPES = {LINE_COL: "bigint", FILE_COL: "string", RECEIVED_COL: "timestamp"}


def align_union(frames: Sequence[DataFrame], names: Sequence[str] = USED_COLS,
                keep: Sequence[str] = (LINE_COL, FILE_COL, RECEIVED_COL)) -> DataFrame:
    """Union raw tables by canonical column name; a column a table lacks is null there.

    No row is removed as a duplicate across the tables.
    """
    cols = list(keep) + list(names)
    aligned = []
    for df in frames:
        mapping = column_map(df, cols)
        aligned.append(df.select(*[
            (F.col(f"`{c}`") if c is not None else F.lit(None).cast(_KEEP_TYPES.get(n, "string"))).alias(n)
            for n, c in mapping.items()
        ]))
    out = aligned[0]
    for other in aligned[1:]:
        out = out.unionByName(other)
    return out

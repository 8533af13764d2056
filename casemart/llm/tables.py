"""Reading document tables and keeping working tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.session import scratch_path

FREQUENT_KEYS = 1000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``values``, which holds each ``key`` once; null where it has none.

    A key that holds over a thousandth of the rows would fill one task of a
    shuffled join.  There are fewer than a thousand such keys, so their values
    are broadcast.  Null keys go with them, as they find nothing.
    """
    total = rows.count()
    often = saved(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") * FREQUENT_KEYS > total).select(key, F.lit(True).alias("is_frequent")), "frequent-keys")
    marked = rows.join(F.broadcast(often), key, "left")
    apart = F.coalesce("is_frequent", F.col(key).isNull())
    few = values.join(F.broadcast(often), key, "left_semi")
    return marked.where(apart).drop("is_frequent").join(F.broadcast(few), key, "left").unionByName(
        marked.where(~apart).drop("is_frequent").join(values, key, "left"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves ``fold`` modulo ``folds``; false for a null id."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(digest % folds == fold, F.lit(False))


def groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of equal ``keys`` in batches that are sorted by them, whole even across batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), dtype=bool)
        for key in keys:
            values = batch[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        if rest:
            last = rest[-1].iloc[-1]
            changed[0] = any(last[k] != batch[k].iloc[0] for k in keys)
        starts = np.flatnonzero(changed)
        if not len(starts):
            rest.append(batch)
            continue
        if starts[0] > 0:
            rest.append(batch.iloc[: starts[0]])
        if rest:
            yield pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0]
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.iloc[a:b]
        rest = [batch.iloc[starts[-1]:]]
    if rest:
        yield pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0]

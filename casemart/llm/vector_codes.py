"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on integers, so every machine finds the same codes.  Parts
and entries are padded with zeros to a power of two and go through a
Walsh-Hadamard transform.  It multiplies every squared distance by the padded
length and gathers most of a smooth part's weight in its first coefficients,
ordered by their number of sign changes.  Squared differences are summed in
that order, and an entry is out as soon as its sum exceeds the distance to
another entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.tables import saved

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


class Codes(NamedTuple):
    """The rows with their codes, and the codebooks: part, entry, place in the part."""

    rows: DataFrame
    codebooks: np.ndarray


def padded_length(length: int) -> int:
    return 1 << max(0, length - 1).bit_length()


def walsh(parts: np.ndarray) -> np.ndarray:
    """The transform along the last axis, zero-padded to a power of two, fewest sign changes first."""
    size = padded_length(parts.shape[-1])
    out = np.zeros((*parts.shape[:-1], size), dtype=np.int64)
    out[..., : parts.shape[-1]] = parts
    span = 1
    while span < size:
        pairs = out.reshape(*parts.shape[:-1], size // (2 * span), 2, span)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        out = out.reshape(*parts.shape[:-1], size)
        span *= 2
    # Row r of the transform has a minus wherever r and the column share an odd number of bits.
    at = np.arange(size)
    changes = np.count_nonzero(np.diff(np.bitwise_count(at[:, None] & at) & 1, axis=1), axis=1)
    return out[..., np.argsort(changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance times the padded length) for transformed parts; ties go to the lower entry."""
    rows = np.arange(len(parts))
    sums = (parts[:, None, 0] - entries[None, :, 0]) ** 2
    likely = sums.argmin(axis=1)
    most = ((parts - entries[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= most[:, None])
    left = sums[row, entry]
    for k in range(1, parts.shape[1]):
        left = left + (parts[row, k] - entries[entry, k]) ** 2
        stays = left <= most[row]
        row, entry, left = row[stays], entry[stays], left[stays]
    # Entries still in have their whole distance; the order puts the nearest and lowest first.
    order = np.lexsort((entry, left, row))
    first = order[np.searchsorted(row[order], rows)]
    return entry[first], left[first]


def whole_numbers(vector: Column, largest: int) -> Column:
    """floor(4096 x) of every component; null unless all are finite and none exceeds ``largest``."""
    numbers = F.transform(vector, lambda x: x.cast("double") * SCALE)
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= largest))
    return F.when(vector.isNotNull() & ~odd, F.transform(numbers, lambda x: F.floor(x).cast("int")))


def in_parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """Row, part, place in the part; the last part is filled up with zeros."""
    stacked = np.stack(vectors.to_numpy()).astype(np.int64)
    length = -(-stacked.shape[1] // parts)
    filled = np.zeros((len(stacked), parts * length), dtype=np.int64)
    filled[:, : stacked.shape[1]] = stacked
    return filled.reshape(len(stacked), parts, length)


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the floor of the mean of its parts."""
    n_parts, n_entries, length = codebooks.shape

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transformed = walsh(codebooks)
        sums = np.zeros_like(codebooks)
        counts = np.zeros((n_parts, n_entries), dtype=np.int64)
        for batch in batches:
            if len(batch):
                parts = in_parts(batch["vector"], n_parts)
                for p in range(n_parts):
                    entry, _ = nearest(walsh(parts[:, p]), transformed[p])
                    np.add.at(sums[p], entry, parts[:, p])
                    counts[p] += np.bincount(entry, minlength=n_entries)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({
                "part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    # One row for every entry and task goes out; one for every entry comes back.
    found = vectors.select("vector").mapInPandas(run, "part int, entry int, n long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(length)]).alias("sums"))
    out = codebooks.copy()
    for row in totals.collect():
        out[row["part"], row["entry"]] = np.array(row["sums"], dtype=np.int64) // row["n"]
    return out


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
           id_col: str = "vec_id", vector_col: str = "embedding") -> Codes:
    """Codes of every row of ``vectors``, under codebooks learnt from all of them.

    The result has the columns of ``vectors`` in a struct ``row``, and ``code``,
    the number of the nearest entry of each part, and ``error``, the squared
    distances to them.  Each codebook starts from that part of the ``entries``
    vectors with the smallest ids, and learns for ``rounds`` rounds; entries
    that no part chooses stay as they are.

    Code and error are null for a vector that is null, empty or holds null or
    non-finite components, whose length differs from that of the usable vector
    with the smallest id, or whose components are too large for 64-bit
    distances (beyond 32,768 for parts of eight).  Rows without an id are
    coded, but start no codebook while others can.  Parts of uneven vectors
    are filled up with zeros.
    """
    with_size = vectors.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(vector_col).alias("raw"))
    longest = with_size.agg(F.max(F.size("raw"))).first()[0] or 0
    # Differences of transformed parts are squared and summed below 2^63.
    largest = (1 << 30) // padded_length(max(1, -(-longest // parts)))
    numbers = with_size.select("row", "id", whole_numbers(F.col("raw"), largest).alias("vector"))
    numbers = saved(numbers, "whole-vectors")
    usable = numbers.where("size(vector) > 0")
    smallest = F.col("id").asc_nulls_last(), F.col("vector")
    first = usable.select("id", "vector").orderBy(*smallest).first()
    if first is None:
        return Codes(numbers.select("row", F.lit(None).cast("array<int>").alias("code"),
                                    F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, 0), dtype=np.int64))
    fits = F.coalesce(F.size("vector") == len(first["vector"]), F.lit(False))
    start = usable.where(fits).select("id", "vector").orderBy(*smallest).limit(entries).collect()
    codebooks = in_parts(pd.Series([np.array(r["vector"]) for r in start]), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = improved(usable.where(fits), codebooks)

    def run(batch: pd.Series) -> pd.DataFrame:
        cut = in_parts(batch, parts)
        found = [nearest(walsh(cut[:, p]), walsh(codebooks[p])) for p in range(parts)]
        error = sum(distance for _, distance in found) // padded_length(cut.shape[2])
        return pd.DataFrame({"code": list(np.stack([entry for entry, _ in found], axis=1).astype(np.int32)),
                             "error": error})

    coded = usable.where(fits).select("row", F.pandas_udf(run, "code array<int>, error long")("vector").alias("c"))
    others = numbers.where(~fits).select("row", F.lit(None).cast("array<int>").alias("code"),
                                         F.lit(None).cast("long").alias("error"))
    return Codes(coded.select("row", "c.code", "c.error").unionByName(others), codebooks)

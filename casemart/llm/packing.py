"""Packing documents into training sequences of a fixed length with little padding.

A document's tokens are cut at multiples of the sequence length, so only its
last piece is shorter than a sequence.  Each full piece is a sequence of its
own.  The short pieces are dealt at random into groups of bounded size, and each
group is packed by first-fit decreasing:
longest piece first, each into the first sequence that still has room.  A
tournament tree over the free room of the sequences finds that sequence in
logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import bpe
from casemart.llm.tables import groups, saved, text_or_empty

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Most short pieces that one group holds.  Groups are dealt to three quarters of
# it, which leaves chance eighteen standard deviations of room.
GROUP_PIECES = 4096


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every piece; no piece may be longer than ``capacity``.

    Each node of the tree holds the most room of any bin below it.  From the
    root, the left child is taken whenever it has room enough.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = 1
        while at < leaves:
            at *= 2
            if room[at] < length:
                at += 1
        bins[piece] = at - leaves
        offsets[piece] = capacity - room[at]
        room[at] -= length
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins, offsets


def cut(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its token count and the checksum of each piece's ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(texts: pd.Series) -> pd.DataFrame:
        known = bpe.load(shared.value)
        end = END_TOKEN.to_bytes(4, "little")
        rows = []
        for text in texts:
            ids = known.encode(text) + end
            rows.append((len(ids) // 4, [crc32(ids[a: a + 4 * capacity]) for a in range(0, len(ids), 4 * capacity)]))
        return pd.DataFrame(rows, columns=["doc_tokens", "checksums"])

    tokens = F.pandas_udf(run, "doc_tokens long, checksums array<long>")(text_or_empty(text_col))
    return docs.select(F.col(id_col).alias("id"), tokens.alias("t")).select("id", "t.*")


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place in sequences of ``capacity`` tokens.

    Columns: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    Each document ends with one end token, so a null or empty text is one
    piece of one token.  Rows that repeat an id are packed each on its own.
    Offsets within a sequence have no gaps.  Sequence ids are unique but not
    consecutive; those of full pieces are negative.
    """
    pieces = saved(cut(docs, tokenizer, capacity, id_col, text_col), "tokens").withColumn(
        "row", F.monotonically_increasing_id()).select(
        "id", "row", "doc_tokens", F.posexplode("checksums").alias("n", "ids_crc32"))
    pieces = pieces.withColumn("start", F.col("n").cast("long") * capacity).withColumn(
        "length", F.least(F.lit(capacity).cast("long"), F.col("doc_tokens") - F.col("start")))
    pieces = saved(pieces.drop("n"), "pieces")
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    short = pieces.where(F.col("length") < capacity)
    placed = short.join(places(short, capacity), ["row", "start"])
    return full.unionByName(placed).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def in_groups(short: DataFrame) -> DataFrame:
    """(group, row, start, length) of short pieces, at most ``GROUP_PIECES`` in a group."""
    n_groups = 4 * short.count() // (3 * GROUP_PIECES) + 1
    return short.select(F.pmod(F.xxhash64("row", "start"), F.lit(n_groups)).alias("group"), "row", "start", "length")


def places(short: DataFrame, capacity: int) -> DataFrame:
    """(row, start, sequence_id, offset) of short pieces, packed group by group."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches, ["group"]):
            bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
            yield pd.DataFrame({
                "row": group["row"], "start": group["start"],
                "sequence_id": (group["group"].to_numpy() << 32) + bins, "offset": offsets})

    # Only numbers go through Python; ids of any type stay with their rows.
    return in_groups(short).repartition("group").sortWithinPartitions("group", "row", "start").mapInPandas(
        run, "row long, start long, sequence_id long, offset long")

"""SimHash fingerprints of texts, and all pairs of fingerprints within a Hamming radius.

The terms of a text are its words and its pairs of neighbouring words.  Each
votes on every bit of the fingerprint, for one or for zero by the bits of its
own hash, with a weight that grows with the logarithm of its count.  Texts that
share most of their terms agree in most bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlib import sha256

from casemart.llm.hashing import mix, word_hashes
from casemart.llm.tables import saved, text_or_empty

BITS = 256
PAIR_WEIGHT = 2.0
TERMS_AT_ONCE = 4096


def fingerprint(text: str) -> str:
    """Fingerprint of a text in hexadecimal; texts without words have all bits clear."""
    words = word_hashes(text)
    votes = np.zeros(BITS)
    pairs = mix(words[:-1] + words[1:] * np.uint64(0xD6E8FEB86659FD93))
    for terms, scale in ((words, 1.0), (pairs, PAIR_WEIGHT)):
        distinct, counts = np.unique(terms, return_counts=True)
        weights = (scale * np.log1p(counts)).astype(np.float32)
        for at in range(0, len(distinct), TERMS_AT_ONCE):
            some = distinct[at: at + TERMS_AT_ONCE]
            hashes = np.stack([mix(some + np.uint64(k)) for k in range(1, BITS // 64 + 1)], axis=1)
            bits = np.unpackbits(hashes.view(np.uint8), axis=1)
            votes += 2.0 * (weights[at: at + TERMS_AT_ONCE] @ bits.astype(np.float32)) - weights[at: at + TERMS_AT_ONCE].sum()
    return np.packbits(votes > 0).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of bits in which two fingerprints agree."""
    return 1 - (int(a, 16) ^ int(b, 16)).bit_count() / BITS


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has the last third of its characters replaced by as many
    first ones of the next document in descending order of ids; the first
    document follows the last.  Null texts count as empty, null ids come last,
    and rows that repeat an id follow each other in order of their texts' hash.

    Columns: id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    order = [F.col("id").desc_nulls_last(), F.col("digest")]
    text = text_or_empty(text_col)
    ranged = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text")) \
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def compared(text: str, mark: str, after: str, after_mark: str) -> tuple:
        n = len(text) // 3
        edited = text[: len(text) - n] + after[:n]
        edited_mark = fingerprint(edited)
        return (len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), mark, edited_mark,
                likeness(mark, edited_mark), likeness(mark, after_mark), None, None)

    # Each range compares its own neighbours.  Its last text waits for the
    # first one of the next range, so both ends are passed on whole.
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for key, part, text in zip(batch["key"], batch["part"], batch["text"]):
                mark = fingerprint(text)
                if last is None:
                    rows.append((None, part, len(text), None, mark, None, None, None, "first", text))
                else:
                    rows.append((last[0], part, *compared(last[1], last[2], text, mark)))
                last = (key, text, mark, part)
            yield pd.DataFrame(rows, columns=columns)
        if last is not None:
            yield pd.DataFrame([(last[0], last[3], len(last[1]), None, last[2], None, None, None, "last", last[1])],
                               columns=columns)

    names = {"key": "string", "part": "int", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
             "edited_fingerprint": "string", "near_edited": "double", "near_next": "double", "end": "string",
             "text": "string"}
    columns = list(names)
    schema = ", ".join(f"{n} {t}" for n, t in names.items())
    # Ids travel as text, which keeps large integers exact beside nulls.
    done = saved(ranged.select(F.col("id").cast("string").alias("key"), "part", "text").mapInPandas(run, schema),
                 "fingerprints")

    ends = done.where("end is not null")
    parts = sorted(r[0] for r in ends.where("end = 'first'").select("part").collect())
    following = done.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    first = ends.where("end = 'first'").select(
        F.col("part").alias("next_part"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_mark"))
    last = ends.where("end = 'last'").join(following, "part").join(first, "next_part")

    def join_ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(key, part, *compared(text, mark, after, after_mark)) for key, part, text, mark, after, after_mark
                    in zip(b["key"], b["part"], b["text"], b["fingerprint"], b["next_text"], b["next_mark"])]
            yield pd.DataFrame(rows, columns=columns)

    closed = last.select("key", "part", "text", "fingerprint", "next_text", "next_mark").mapInPandas(join_ends, schema)
    return done.where("end is null").unionByName(closed).select(
        F.col("key").cast(kind).alias(id_col), *columns[2:8])


def near_pairs(fingerprints: DataFrame, radius: int = 15, column: str = "fingerprint") -> DataFrame:
    """(a, b, distance) for all distinct fingerprints a < b that differ in at most ``radius`` bits.

    The bits are cut into ``radius + 1`` blocks.  Two fingerprints within the
    radius agree on one block at least, so one table for each block, with that
    block moved to the front as the key, holds every such pair.  Equal
    fingerprints count once; null ones are left out.
    """
    marks = fingerprints.select(F.col(column).alias("mark")).where("mark is not null").distinct()
    digits = BITS // 4
    width = -(-digits // (radius + 1))
    blocks = [F.struct(F.lit(k).alias("block"), F.substring("mark", k + 1, width).alias("key"))
              for k in range(0, digits, width)]
    if len(blocks) <= radius:
        raise ValueError(f"a radius of {radius} needs more blocks than {BITS} bits give")
    keyed = marks.select("mark", F.explode(F.array(*blocks)).alias("at")).select("mark", "at.*")
    words = range(0, digits, 16)
    distance = sum((F.bit_count(F.conv(F.substring("a", k + 1, 16), 16, -10).cast("long").bitwiseXOR(
        F.conv(F.substring("b", k + 1, 16), 16, -10).cast("long"))) for k in words), F.lit(0))
    left, right = keyed.withColumnRenamed("mark", "a"), keyed.withColumnRenamed("mark", "b")
    return left.join(right, ["block", "key"]).where("a < b").withColumn("distance", distance).where(
        F.col("distance") <= radius).select("a", "b", "distance").distinct()

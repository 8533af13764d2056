"""Near-duplicate documents by banded MinHash, odd sketches and a check of whole shingle sets.

Every text becomes the set of its distinct five-word shingles.  The work is
done on *distinct sets*: exact copies share a digest and are one node.

1.  MinHash samples of a set are cut into bands; sets that agree on a band are
    candidates.  The smallest set of each band bucket gathers the others.
2.  The samples are also folded into a parity bitmap (odd sketch).  The number
    of differing bits of two sketches estimates a high similarity precisely,
    so most candidates that share little are dropped before any text moves.
3.  What remains falls into small families.  The texts of a family meet once
    and pairs are confirmed on their full sets.

Large families are cut into blocks.  Every member first meets those of one
block, which connects nearly all members of a group of near copies.  Only
members that stay outside the largest part then meet all others, so that no
pair of unconnected members is left out.

With the default bands a pair at the threshold escapes with probability below
1 in 10,000, a pair at 0.8 below 1 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.components import connected
from casemart.llm.hashing import mix, shingles, word_hashes
from casemart.llm.tables import groups, look_up, saved, text_or_empty
from casemart.operators.lookups import maybe_broadcast

SHINGLE_WORDS = 5
BANDS = 48
BAND_ROWS = 6
SKETCH_BITS = 1024
# Estimated similarity from which two sets are compared in full.  It lies six
# standard deviations of the estimate below the threshold.
SKETCH_SIMILARITY = 0.58
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADDENDS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def shingle_set(text: str) -> np.ndarray:
    return shingles(word_hashes(text), SHINGLE_WORDS)


def digest(shingle_hashes: np.ndarray) -> bytes:
    return blake2b(shingle_hashes.tobytes(), digest_size=16).digest()


def minhashes(shingle_hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    x = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(x), 512):
        values = _FACTORS[:, None] * x[None, at: at + 512] + _ADDENDS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def bands(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of samples; the band's number is part of it."""
    rows = samples.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap: every (function, sample) pair flips one bit."""
    place = mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    flips = np.bincount((place % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def differing_bits(similarity: float) -> float:
    """Bits in which the odd sketches of two sets of this similarity differ on average."""
    flips = 2 * len(_FACTORS) * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)


def _signature(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        s = shingle_set(text)
        if len(s):
            samples = minhashes(s)
            rows.append((len(s), digest(s), bands(samples), odd_sketch(samples)))
        else:
            rows.append((0, None, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "node", "bands", "sketch"])


def sign(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, n_shingles, node, bands, sketch) of every row; node is null without words."""
    signature = F.pandas_udf(_signature, "n_shingles long, node binary, bands array<long>, sketch binary")
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("digest"),
                       signature(text_or_empty(text_col)).alias("s")).select("id", "digest", "s.*")


def _links(of: list[np.ndarray], close: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Label of every set: sets linked through pairs at the threshold share one.

    ``close[i]`` marks the sets that set i is compared with.  Pairs already
    known to be connected, by the labels given or found, are skipped.
    """
    n = len(of)
    label = label.copy()
    sizes = np.array([len(s) for s in of])
    ends = np.cumsum(sizes)
    values, place = np.unique(np.concatenate(of), return_inverse=True)
    flags = np.zeros(len(values), dtype=bool)
    for i in range(n - 1):
        others = np.flatnonzero(close[i] & (label != label[i]))
        others = others[others > i]
        if not len(others):
            continue
        mine = place[ends[i] - sizes[i]: ends[i]]
        flags[mine] = True
        for j in others:
            if label[j] != label[i]:
                common = int(np.count_nonzero(flags[place[ends[j] - sizes[j]: ends[j]]]))
                if 100 * common >= 75 * (sizes[i] + sizes[j] - common):
                    label[label == label[j]] = label[i]
        flags[mine] = False
    return label


def _stars(nodes: np.ndarray, label: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """An edge from every node to the first node of its label."""
    first: dict[int, bytes] = {}
    for node, at in zip(nodes, label.tolist()):
        if at in first:
            yield node, first[at]
        else:
            first[at] = node


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """(family, n, ``name``): members of each family, and how many blocks of bounded size they fill."""
    filled = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    return saved(members.groupBy("family").agg(F.count(F.lit(1)).alias("n"), filled.alias(name)), "blocks")


def _linked(members: DataFrame, attach: Callable, find: Callable) -> DataFrame:
    """(node, component) of the members that ``find`` links to others of their family.

    ``members`` has (family, node, n_shingles) without repeats.  They meet in
    cells of at most two blocks; ``attach`` adds what ``find`` compares.
    """
    blocks = _blocks(members, "blocks").where("n > 1").drop("n")
    dealt = saved(look_up(members, blocks, "family").where("blocks is not null").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")), "dealt")
    # The first block meets each of the others; a family of one block meets itself.
    zero = F.lit(0).cast("long")
    meets = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(zero, F.col("blocks") - 1))
    cells = dealt.withColumn("other", F.explode(meets)).select(
        F.xxhash64("family", "other").alias("cell"), "node", (F.col("block") > 0).alias("side"),
        F.col("node").alias("label"))
    links = saved(connected(_per_cell(attach(cells), find)), "links")
    if blocks.where("blocks > 1").isEmpty():
        return links

    # In families of several blocks, members outside the largest part meet all others.
    known = look_up(dealt.where("blocks > 1"), links, "node").withColumn("label", F.coalesce("component", "node"))
    known = saved(known.drop("component"), "known")
    parts = known.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"))
    left = saved(look_up(known, parts, "family").where("block > 0 and label <> largest").drop("largest"), "left")
    if left.isEmpty():
        return links
    left_blocks = _blocks(left, "left_blocks").drop("n")
    left = look_up(left, left_blocks, "family").withColumn(
        "left_block", F.pmod(F.xxhash64("node", F.lit(1)), "left_blocks"))
    every = look_up(known, left_blocks, "family").where("left_blocks is not null")
    cell = F.xxhash64("family", "left_block", "block").alias("cell")
    cells = left.withColumn("block", F.explode(F.sequence(zero, F.col("blocks") - 1))).select(
        cell, "node", F.lit(True).alias("side"), "label").unionByName(
        every.withColumn("left_block", F.explode(F.sequence(zero, F.col("left_blocks") - 1))).select(
            cell, "node", F.lit(False).alias("side"), "label"))
    again = _per_cell(attach(cells), find)
    return connected(again.unionByName(links.select(F.col("node").alias("u"), F.col("component").alias("v"))))


def _per_cell(rows: DataFrame, find: Callable) -> DataFrame:
    """Edges (u, v) that ``find`` yields for the rows of each cell."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges: list[tuple[bytes, bytes]] = []
        for cell in groups(batches, ["cell"]):
            if len(cell) > 1:
                edges.extend(find(cell))
            if len(edges) > 10_000:
                yield pd.DataFrame(edges, columns=["u", "v"])
                edges = []
        yield pd.DataFrame(edges, columns=["u", "v"])

    return rows.repartition("cell").sortWithinPartitions("cell", "node").mapInPandas(run, "u binary, v binary")


def _close(cell: pd.DataFrame, sketches: list[bytes]) -> np.ndarray:
    """Which pairs of a cell have sketches that differ no more than those of similar sets do.

    Where a cell has two sides, only pairs across them count.
    """
    bits = np.frombuffer(b"".join(sketches), dtype=np.uint64).reshape(len(sketches), -1)
    side = cell["side"].to_numpy(dtype=bool)
    most = differing_bits(SKETCH_SIMILARITY)
    out = np.empty((len(bits), len(bits)), dtype=bool)
    for i, row in enumerate(bits):
        out[i] = np.bitwise_count(bits ^ row).sum(axis=1, dtype=np.int64) <= most
        if side.any() and not side.all():
            out[i] &= side != side[i]
    return out


def _similar_sketches(cell: pd.DataFrame) -> Iterator[tuple[bytes, bytes]]:
    nodes = cell["node"].to_numpy()
    close = _close(cell, cell["sketch"].tolist())
    label = np.full(len(nodes), -1)
    for start in range(len(nodes)):
        if label[start] < 0:
            label[start] = start
            reached = [start]
            while reached:
                new = np.flatnonzero(close[reached.pop()] & (label < 0))
                label[new] = start
                reached.extend(new.tolist())
    return _stars(nodes, label)


def _confirmed(cell: pd.DataFrame) -> Iterator[tuple[bytes, bytes]]:
    of = [shingle_set(t) for t in cell["text"]]
    # Rows that repeat an id may hold another text than the one asked for.
    right = [digest(s) == node for s, node in zip(of, cell["node"])]
    of, cell = [s for s, r in zip(of, right) if r], cell[right]
    if not of:
        return iter(())
    close = _close(cell, [odd_sketch(minhashes(s)) for s in of])
    known = pd.factorize(cell["label"])[0]
    return _stars(cell["node"].to_numpy(), _links(of, close, known))


def _linked_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, n_shingles, component, component_id) of every row; component is null without words."""
    signed = saved(sign(docs, id_col, text_col), "signatures")
    some = signed.where("node is not null")

    # Sets that share a band, gathered around the smallest set of the band.
    keyed = some.select(F.explode("bands").alias("band"), "node", "n_shingles")
    buckets = keyed.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    gathered = keyed.join(buckets.where("hub <> last").select("band", "hub"), "band")
    candidates = saved(gathered.select(F.col("hub").alias("family"), "node", "n_shingles").distinct(), "candidates")

    sketches = some.groupBy("node").agg(F.first("sketch").alias("sketch"))
    families = _linked(candidates, lambda cells: cells.join(sketches, "node"), _similar_sketches)
    families = saved(families.withColumnRenamed("component", "family"), "families")

    # One text of every set that has a similar one.
    wanted = saved(families.join(some.groupBy("node").agg(
        F.min("id").alias("at"), F.first("n_shingles").alias("n_shingles")), "node"), "wanted")

    def with_texts(cells: DataFrame) -> DataFrame:
        needed = saved(cells.join(wanted.select("node", "at"), "node"), "needed")
        texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        return texts.join(maybe_broadcast(needed, needed.count()), F.col("id").eqNullSafe(F.col("at"))).drop("id", "at")

    links = _linked(wanted.select("family", "node", "n_shingles"), with_texts, _confirmed)

    labelled = look_up(signed.select("id", "digest", "n_shingles", "node"), links, "node").withColumn(
        "component", F.coalesce("component", "node"))
    labelled = saved(labelled, "labelled")
    least = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return look_up(labelled, least, "component").select(
        "id", "digest", "n_shingles", "component",
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Documents whose sets have a Jaccard similarity of 0.75 or more are linked;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the document that bears it.  Null and empty texts have no shingles and stay
    alone.  Fewer than five words make one shingle.  Rows that repeat an id
    are all returned.  A row without an id is kept only where no row of its
    component has one.
    """
    return _linked_rows(docs, id_col, text_col).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    Texts without words are no copies of each other and all stay.
    """
    rows = saved(_linked_rows(docs, id_col, text_col).where("component is not null"), "linked")
    first = rows.groupBy("component").agg(F.min(F.struct(F.coalesce(
        F.col("id").isNull(), F.lit(True)), "id", "digest")).alias("first"))
    marked = look_up(rows, first, "component").withColumn(
        "stays", F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest")))
    by_row = marked.groupBy(F.col("id").alias("at"), F.col("digest").alias("of")).agg(
        F.first("stays").alias("stays"), F.count(F.lit(1)).alias("repeats"))
    # Only rows that go, and rows that stay but occur more than once, need a look-up.
    special = saved(by_row.where("not stays or repeats > 1").drop("repeats"), "dropped")
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        F.xxhash64(text_or_empty(text_col)).alias("digest"))
    met = whole.join(maybe_broadcast(special, special.count()),
                     F.col("id").eqNullSafe(F.col("at")) & (F.col("digest") == F.col("of")), "left")
    single = met.where("of is null").select("row.*")
    return single.unionByName(met.where("stays").dropDuplicates(["at", "of"]).select("row.*"))

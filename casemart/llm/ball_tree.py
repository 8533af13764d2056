"""Exact search for the highest inner products, by branch and bound over ball trees.

The vectors are dealt at random into shards of bounded size, and every shard
gets a ball tree.  No vector inside a ball scores above the query's product
with the centre plus the query's length times the radius.  Balls wait in a heap
by that bound, and the search of a shard ends when the best bound left cannot
beat the current k-th score.  Each query is first searched in its own shard;
the k-th score found there starts its search of all others.  The trees go to
their tasks once, several to each, and the queries follow.  Within a task the
k-th score passes on from tree to tree as it improves.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm.tables import groups, saved

SHARD_VECTORS = 8192
LEAF_VECTORS = 64
# Trees that one task holds together, and queries that travel in one row.
TASK_TREES = 4
ROW_QUERIES = 16
SCALE = 256


def whole_numbers(vector: Column) -> Column:
    """floor(256 x) of every component; null if one is null or not finite, or the vector is."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(numbers, lambda x: F.floor(x * SCALE).cast("long")))


class BallTree:
    """Vectors in leaf order, and the centre, radius, extent and least id of every ball."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        balls: list[tuple[int, int, int]] = []
        centres, radii = [], []
        waiting = [(0, len(ids), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            inside = vectors[order[start:end]].astype(np.float64)
            centre = inside.mean(axis=0) if len(inside) else np.zeros(vectors.shape[1])
            away = inside - centre
            far = np.einsum("ij,ij->i", away, away)
            balls.append((start, end, parent))
            centres.append(centre)
            radii.append(float(np.sqrt(far.max(initial=0.0))))
            if end - start > LEAF_VECTORS and radii[-1] > 0:
                # Split along the line from the farthest point to the point farthest from it.
                one = inside[far.argmax()]
                gap = inside - one
                other = inside[np.einsum("ij,ij->i", gap, gap).argmax()]
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(inside @ (other - one), middle)]
                waiting += [(start, start + middle, len(balls) - 1), (start + middle, end, len(balls) - 1)]
        self.rows, self.ids, self.vectors = rows[order], ids[order], vectors[order]
        self.balls = balls
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.least = np.array([self.ids[a:b].min(initial=np.iinfo(np.int64).max) for a, b, _ in balls])
        self.children: list[list[int]] = [[] for _ in balls]
        for i, (_, _, parent) in enumerate(balls):
            if parent >= 0:
                self.children[parent].append(i)

    def search(self, row: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """(score, id) of the best ``k`` vectors other than ``row``, none below ``floor``."""
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        # The slack covers rounding, so that no bound falls below a true score.
        slack = 1e-9 * length * (np.abs(self.centres).max(initial=0) + self.radii[0]) * len(query) + 1e-6
        bounds = np.floor(self.centres @ query + length * self.radii + slack)
        best: list[tuple[int, int]] = []
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, ball = heapq.heappop(waiting)
            least = best[0] if len(best) == k else None
            if (floor is not None and -bound < floor) or (least and -bound < least[0]):
                break
            if least and -bound == least[0] and self.least[ball] > -least[1]:
                continue
            if self.children[ball]:
                for child in self.children[ball]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, end, _ = self.balls[ball]
            scores = self.vectors[start:end] @ query
            good = self.rows[start:end] != row
            if len(best) == k:
                good &= scores >= best[0][0]
            elif floor is not None:
                good &= scores >= floor
            for i in np.flatnonzero(good):
                # Ids are kept negative, so the heap's first entry is the worst by both rules.
                entry = (int(scores[i]), -int(self.ids[start + i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(score, -vec_id) for score, vec_id in best]


def top_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products for each query row.

    ``queries`` is the condition that a row is a query.  Every other row is a
    candidate, also one that repeats the query's id.  Equal scores rank by the
    smaller id.  Rows without an id, and vectors that are null or hold null or
    non-finite components, take no part; vectors of different lengths never meet.
    """
    numbers = saved(vectors.select(
        F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks")).where("id is not null and vector is not null"),
        "vectors").withColumn("row", F.monotonically_increasing_id())
    shards = numbers.count() // SHARD_VECTORS + 1
    dealt = saved(numbers.withColumn("size", F.size("vector")).withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(shards))), "shards")

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in groups(batches, ["size", "shard"]):
            stacked = np.array(shard["vector"].tolist(), dtype=np.int64).reshape(len(shard), -1)
            tree = BallTree(shard["row"].to_numpy(), shard["id"].to_numpy(), stacked)
            asks = np.flatnonzero(shard["asks"].to_numpy(dtype=bool))
            rows, ids = shard["row"].to_numpy(), shard["id"].to_numpy()
            floors = [min(found)[0] if len(found := tree.search(rows[i], stacked[i], k, None)) == k else None
                      for i in asks.tolist()]
            blocks = [pickle.dumps((rows[some], ids[some], stacked[some], floors[at: at + ROW_QUERIES]))
                      for at in range(0, len(asks), ROW_QUERIES) for some in [asks[at: at + ROW_QUERIES]]]
            yield pd.DataFrame({"size": shard["size"].iloc[0], "shard": shard["shard"].iloc[0],
                                "is_tree": [True, *[False] * len(blocks)], "data": [pickle.dumps(tree), *blocks]})

    built = saved(dealt.select("size", "shard", "row", "id", "vector", "asks").repartition("size", "shard")
                  .sortWithinPartitions("size", "shard", "row")
                  .mapInPandas(build, "size int, shard long, is_tree boolean, data binary"), "trees")

    # Every row of queries visits every group of trees once, and each tree is sent once.
    to = F.explode(F.when(F.col("is_tree"), F.array(F.floor(F.col("shard") / TASK_TREES))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.lit((shards - 1) // TASK_TREES).cast("long"))))
    visits = built.select("size", to.alias("to"), "is_tree", "data").repartition("size", "to").sortWithinPartitions(
        "size", "to", F.desc("is_tree"))

    def visit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, trees = None, []
        for batch in batches:
            out = []
            for size, to, is_tree, data in zip(batch["size"], batch["to"], batch["is_tree"], batch["data"]):
                if (size, to) != here:
                    here, trees = (size, to), []
                if is_tree:
                    trees.append(pickle.loads(data))
                    continue
                for row, query_id, query, floor in zip(*pickle.loads(data)):
                    best: list[tuple[int, int]] = []
                    for tree in trees:
                        best = sorted(best + tree.search(row, query, k, floor), key=lambda f: (-f[0], f[1]))[:k]
                        if len(best) == k:
                            floor = best[-1][0]
                    out += [(row, query_id, vec_id, score) for score, vec_id in best]
            yield pd.DataFrame(out, columns=["row", "query_id", "vec_id", "score"])

    found = visits.mapInPandas(visit, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

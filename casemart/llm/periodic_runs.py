"""Stretches of text that repeat the same words over and over, with the period of each.

A run of period q and length L is a stretch whose words q apart are identical
and that no neighbouring word extends.  Its first L - q words then occur twice,
q apart, with different words before the two places and different ones after
them: a maximal pair.  Maximal pairs are read from the tree of LCP intervals,
the groups of suffixes that share a prefix, from the longest prefix to the
shortest.  Each interval lists its places in text order, and the word on the
left of a place is its class.  Places of one interval are a pair if their
classes differ, and a run if they are close enough for the prefix.

Two places that are close for their prefix lie whole periods apart.  The
smallest period is therefore always found between neighbours of the list.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.tables import text_or_empty

SHORTEST_RUN = 24
FEWEST_PERIODS = 3


def suffix_order(words: np.ndarray, least: int) -> np.ndarray | None:
    """Starts of the suffixes in order, or None if no two of them share ``least`` words.

    Suffixes are ranked by their first word, then by 2, 4, 8 words and so on,
    from the ranks before.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    known = 1
    while rank.max() < n:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - known)] = rank[known:]
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64) + 1
        known *= 2
    if known <= least:
        return None
    order = np.empty(n, dtype=np.int64)
    order[rank - 1] = np.arange(n)
    return order


def shared_prefixes(words: list[int], order: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``order``; 0 for the first."""
    n = len(words)
    place = [0] * n
    for k, start in enumerate(order):
        place[start] = k
    out = [0] * n
    shared = 0
    for start in range(n):
        k = place[start]
        if not k:
            shared = 0
            continue
        other = order[k - 1]
        end = n - max(start, other)
        while shared < end and words[start + shared] == words[other + shared]:
            shared += 1
        out[k] = shared
        shared = max(0, shared - 1)
    return out


def intervals(order: list[int], shared: list[int], least: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """(prefix length, places, new places) of every LCP interval from ``least`` words, inner ones first.

    Places are in text order.  New ones are those that do not come from the
    interval's largest part.  The list is reused by the enclosing interval.
    """
    open_: list[tuple[int, list[list[int]]]] = []
    for k in range(1, len(order) + 1):
        depth = shared[k] if k < len(order) else 0
        part = [order[k - 1]]
        while open_ and open_[-1][0] > depth:
            length, parts = open_.pop()
            parts.append(part)
            part = max(parts, key=len)
            new = [place for other in parts if other is not part for place in other]
            if 8 * len(new) < len(part):
                for place in new:
                    insort(part, place)
            else:
                part += new
                part.sort()
            yield length, part, new
        if depth >= least:
            if open_ and open_[-1][0] == depth:
                open_[-1][1].append(part)
            else:
                open_.append((depth, [part]))


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN,
              periods: int = FEWEST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, period, length) of all runs at least ``shortest`` words and ``periods`` periods long, sorted.

    ``words`` holds a number for each word; ``periods`` is at least 3.
    """
    # A run of q words a period shares all but q of its words.
    least = -(-shortest * (periods - 1) // periods)
    n = len(words)
    order = suffix_order(words, least) if n >= shortest else None
    if order is None:
        return []
    text, starts = words.tolist(), order.tolist()
    found = set()
    for length, places, new in intervals(starts, shared_prefixes(text, starts), least):
        for place in new:
            at = bisect_left(places, place)
            for a, b in ((at - 1, at), (at, at + 1)):
                if a < 0 or b == len(places):
                    continue
                i, j = places[a], places[b]
                period = j - i
                if (period * (periods - 1) <= length and period + length >= shortest
                        and (i == 0 or text[i - 1] != text[j - 1])
                        and (j + length == n or text[i + length] != text[j + length])):
                    found.add((i, period, period + length))
    return sorted(found)


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with the runs of every text and the text without their repeats.

    ``runs`` holds (start, length, period), counted in words from 0 and sorted
    by start, then period.  ``collapsed`` joins by one space the words that no
    run contains after its first period.  Null and empty texts, and those under
    24 words, have no runs.  Repeated rows are each returned.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.encode("utf-8").split()
            numbers: dict[bytes, int] = {}
            found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
            if found:
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                for start, period, length in found:
                    depth[start + period] += 1
                    depth[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            start, period, length = zip(*found) if found else ((), (), ())
            rows.append((start, length, period, b" ".join(words).decode("utf-8")))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    schema = "start array<long>, length array<long>, period array<long>, collapsed string"
    found = docs.select(F.struct("*").alias("row"), F.pandas_udf(run, schema)(text_or_empty(text_col)).alias("f"))
    runs = F.arrays_zip(*[F.col(f"f.{name}").alias(name) for name in ("start", "length", "period")])
    return found.select("row", runs.alias("runs"), "f.collapsed")

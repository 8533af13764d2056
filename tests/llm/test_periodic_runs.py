"""Runs of repeated words against a plain search of every start, length and period."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, collapsed string, row int"


def plain_runs(words, shortest=24, periods=3):
    """(start, period, length) of all runs, from the agreement of words q apart, smallest period first."""
    n, found = len(words), {}
    for q in range(1, n // periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(shortest, periods * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 12)), max_size=8))
def test_runs_equal_the_plain_search(parts):
    words = [w for block, times in parts for w in block * times]
    assert periodic_runs.find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)
    assert periodic_runs.find_runs(np.array(words, dtype=np.int64), shortest=6) == plain_runs(words, shortest=6)


@pytest.mark.parametrize("words", [[0] * 3000, [0, 1] * 2000, [*range(50)] * 40, [*range(5000)]])
def test_long_runs(words):
    assert periodic_runs.find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)[:1]


def test_odd_texts_and_clashing_columns(spark):
    # Made up for the test: no text, white space only, other white space inside a word, and a long repeat.
    texts = [None, "", " \n\t", "a\x1cb　c " * 30, "start " + "x y z " * 40_000 + "end", "one two", "one two"]
    docs = spark.createDataFrame([(i, t, "r", "c", 7) for i, t in enumerate(texts)], SCHEMA)
    got = {r["row"]["doc_id"]: r for r in periodic_runs.with_runs(docs).collect()}
    assert {r["row"]["runs"] for r in got.values()} == {"r"} and len(got) == len(texts)
    assert [len(got[i]["runs"]) for i in range(len(texts))] == [0, 0, 0, 1, 1, 0, 0]
    assert tuple(got[3]["runs"][0]) == (0, 30, 1) and got[3]["collapsed"] == "a\x1cb　c"
    assert tuple(got[4]["runs"][0]) == (1, 120_000, 3) and got[4]["collapsed"] == "start x y z end"
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0

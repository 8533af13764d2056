"""Exact vector search against brute force, and language-model scores on texts the tests make up."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.llm import ball_tree, language_model
from casemart.llm.recurrent import ClassFactoredGru


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_VECTORS", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1000, 8)).round(1)
    vectors[100:300] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (None, [1.0] * 8),
           (1200, [1.0, 2.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = ball_tree.top_products(df, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    want = {}
    for q in range(0, 1000, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == want
    assert ball_tree.top_products(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("frequent", [30, 200_000])
def test_base_scores_are_exact_and_the_model_learns(spark, monkeypatch, frequent):
    # With few frequent words the join for rare ones has work to do.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = np.random.default_rng(2)
    kinds = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    texts = [" ".join(rng.choice(kinds[i % 2], 60)) for i in range(300)] + [None, "", "Unseen WORDS here", "a1 A1"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 10 == 2).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 10 != 2 for w in t)
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    for i, t in enumerate(tokens):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / scale) for w in t))
        assert r["score"] < 0
    held = [got[i] for i in range(2, 300, 10)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_joined_counts_reach_the_score(spark, monkeypatch):
    # The network knows the 1,999 words that occur three times and the end; the counts of
    # the 1,000 that occur twice travel with the model or are joined.
    words = np.random.default_rng(4).permutation([*range(1_999)] * 3 + [*range(2_000, 3_000)] * 2)
    texts = [" ".join(f"w{n}" for n in part) for part in np.array_split(words, 100)]
    docs = spark.createDataFrame(list(enumerate([*texts, "never seen"])), "doc_id long, text string")
    scores = []
    for frequent in (200_000, 2_000):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
        found = language_model.score_documents(docs, F.lit(False)).collect()
        scores.append([r["score"] for r in sorted(found, key=lambda r: r["doc_id"])])
    assert scores[1] == pytest.approx(scores[0], abs=1e-3)


def test_the_network_learns_from_every_text(spark):
    # More than half a million words without an order to learn, and then, last in the alphabet, as many in a fixed order.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"a{n}" for n in rng.integers(0, 40, 800)) for _ in range(700)]
    texts += [" ".join(f"z{(i + n) % 40}" for n in range(800)) for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = language_model.score_documents(docs, F.col("doc_id") % 10 == 0).where("held_out and doc_id >= 700")
    score, base = got.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.6 * base


def test_network_gives_probabilities():
    net = ClassFactoredGru(5, np.ones(20), np.ones(3), hidden=4)
    states = np.random.default_rng(3).normal(size=(1, 4)).astype(np.float32)
    every = np.arange(23)
    assert np.exp(net.log_likelihood(np.repeat(states, 23, axis=0), every)).sum() == pytest.approx(1, abs=1e-4)


def test_state_is_carried_over_windows():
    net = ClassFactoredGru(5, np.ones(20), np.ones(3), hidden=4)
    texts = [np.random.default_rng(i).integers(0, 23, n) for i, n in enumerate((3, 50, 0, 17))]
    assert net.score_texts(texts, steps=7) == pytest.approx(net.score_texts(texts, together=1, steps=1000), abs=1e-3)


def test_each_tree_is_sent_once(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_VECTORS", 50)
    written = {}
    saved = ball_tree.saved
    monkeypatch.setattr(ball_tree, "saved", lambda df, name: written.setdefault(name, saved(df, name)))
    vectors = np.random.default_rng(3).normal(size=(1000, 4))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = ball_tree.top_products(df, F.col("vec_id") % 50 == 0)
    assert found.count() == 100
    assert written["trees"].where("is_tree").count() <= 21

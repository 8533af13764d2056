"""Large groups, very long texts, rare labels and clashing columns, on texts made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casemart.llm import labelled, language_model, near_duplicates, packing, token_counts, toxicity
from casemart.llm.tables import look_up


def shingles(text):
    words = text.split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))}


def plain_components(texts):
    """Smallest document that each one reaches over pairs of similarity 0.75 or more."""
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if first[i] != first[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if f == old else f for f in first]
    return first


@pytest.fixture(scope="module")
def near_copies():
    """Sixty copies of one text with some words changed, as many of another that shares two thirds of it, and others."""
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(120):
        words = base[:60] + ([f"v{k}" for k in range(30)] if i % 2 else base[60:])
        for at in rng.integers(0, 90, rng.integers(0, 4)):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    return texts + texts[:40] + [" ".join(f"o{i}-{k}" for k in range(30)) for i in range(20)]


def test_large_families_equal_brute_force(spark, near_copies, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 10)
    docs = spark.createDataFrame(list(enumerate(near_copies)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    want = plain_components(near_copies)
    assert len(set(want[:120])) > 2 and [got[i] for i in range(len(want))] == want


def test_cells_grow_in_proportion_to_the_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 10)
    sent = []
    for n in (200, 800):
        members = spark.range(n).select(F.lit(b"f").alias("family"), F.col("id").cast("string").cast("binary").alias("node"),
                                        F.lit(50).cast("long").alias("n_shingles"))

        def attach(cells):
            sent.append(cells.count())
            return cells

        def all_alike(cell):
            return ((node, cell["node"].iloc[0]) for node in cell["node"].iloc[1:])

        found = near_duplicates._linked(members, attach, all_alike)
        assert found.count() == n and found.select("component").distinct().count() == 1
    assert len(sent) == 2 and sent[1] < 5 * sent[0]


def test_look_ups_of_frequent_rare_and_null_keys(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, None).otherwise(
        F.when(F.col("id") % 3 == 1, -1).otherwise(F.col("id"))).alias("key"))
    values = spark.range(-1, 3000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    got = {r["id"]: r["twice"] for r in look_up(rows, values, "key").collect()}
    assert got == {i: None if i % 3 == 0 or (i % 3 == 2 and i >= 3000) else -2 if i % 3 == 1 else 2 * i
                   for i in range(6000)}


def test_long_documents_fill_no_packing_group(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.createDataFrame([(i, "word " * (20_000 if i < 20 else 3)) for i in range(420)], "doc_id long, text string")
    sizes = []
    in_groups = packing.in_groups

    def watched(short):
        dealt = in_groups(short)
        sizes.extend(r["count"] for r in dealt.groupBy("group").count().collect())
        return dealt

    monkeypatch.setattr(packing, "in_groups", watched)
    pieces = packing.pack(docs, token_counts.definition(), capacity=16).collect()
    assert max(sizes) <= 100 and sum(sizes) == 420
    assert sum(r["length"] for r in pieces) == 20 * 20_001 + 400 * 4
    filled = Counter()
    for r in pieces:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) == 16 and all(filled[r["sequence_id"]] == 16 for r in pieces if r["length"] == 16)


def test_token_counts_of_new_characters_equal_the_library(spark):
    library = token_counts.bpe.load(token_counts.definition())
    rng = np.random.default_rng(1)
    texts = ["ౝ subscript ₝", *("".join(map(chr, rng.integers(0xA0, 0xD7FF, 12))) for _ in range(3000))]
    for text in texts:
        ids = library.library.encode(text, add_special_tokens=False).ids
        assert library.encode(text) == np.array(ids, dtype="<u4").tobytes(), text
        assert library.count(text) == len(ids), text


def test_rare_toxic_labels_still_teach(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(2000):
        words = ["".join(rng.choice(list("aeioustrn"), 6)) for _ in range(40)]
        toxic = i < 1900 and i % 280 == 5
        if toxic or i >= 1990:
            words[5: 9] = ["you", "grobnik", "idiot", "grobnik"]
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = table.where("doc_id < 1900")
    assert known.where("toxic = 1").count() == 7
    train = labelled.training_rows(known, known, "toxic", F.lit(False), rows=500)
    assert train.groupBy("label").agg(F.count("id"), F.round(F.sum("weight"))).orderBy("label").collect() == [
        (0.0, 493, 1893.0), (1.0, 7, 7.0)]
    scores = {r["doc_id"]: r["score"] for r in toxicity.fit(train).score(table.where("doc_id >= 1900")).collect()}
    assert min(scores[i] for i in range(1990, 2000)) > max(scores[i] for i in range(1900, 1990))


def test_word_counts_do_not_depend_on_batches(spark, monkeypatch):
    docs = spark.createDataFrame([("a b c a " * 2000 + str(i % 50),) for i in range(200)] + [("",)], "text string")
    whole = sorted(map(tuple, language_model.count_words(docs.coalesce(1)).collect()))
    monkeypatch.setattr(language_model, "COUNTED_BYTES", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(map(tuple, language_model.count_words(docs.repartition(3)).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(n for spelled, _, _, n in whole if not spelled) == 200 * 8001 + 201


def test_stages_return_clashing_columns_unchanged(spark, scratch, near_copies):
    names = ["score", "stays", "_id", "_digest", "_source", "_copies", "row", "id", "at", "digest", "copies", "weight"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(near_copies)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("*", *[(F.col("doc_id") * 100 + k).alias(n) for k, n in enumerate(names)])
    folder = scratch("clash")
    docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 7 == 0).cast("int").alias(
        "toxic")).write.parquet(f"{folder}/labels.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert all(r == before[r["doc_id"]] for r in after.collect())

"""Corpus operators on small made-up texts, against plain versions and the tokenizer library."""

import hashlib
from array import array
from importlib.resources import files
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from casemart.llm import bpe, licences, mixing, near_duplicates, packing, quality, simhash, token_counts, toxicity

# Made up for the tests: no text, empty, white space only, one word, ties, marks of all kinds, a very long text.
ODD_TEXTS = [
    None, "", " \n\t", "one", "One", "a b c d", "Σ ΟΔΥΣΣΕΥΣ don't I'LL ²³½", "x<|endoftext|>y <|ENDOFTEXT|>",
    "日本語 テスト 한글", "a\x1cb\x85c　d", "word " * 30_000, "z" * 5_000, "one two three four five six",
    "one two three four five six",
]
SCHEMA = "doc_id long, text string, lang string, source string, score double, id string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, null ids, and extra columns whose names the operators use themselves."""
    rows = [(i, t, None, [None, "a", "b"][i % 3], 0.5, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here at all", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(token_counts.definition())


def test_token_counts_equal_the_library(odd, none, library):
    got = token_counts.count_tokens(odd, token_counts.definition()).where("doc_id is not null").collect()
    assert len(got) == len(ODD_TEXTS) + 1
    for r in got:
        text = ODD_TEXTS[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 2048), text[:40]
    assert token_counts.count_tokens(none, token_counts.definition()).count() == 0


def test_packed_pieces_hold_every_token_once(odd, none, library):
    got = packing.pack(odd.dropDuplicates(["doc_id"]), token_counts.definition()).where("doc_id is not null").collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == crc32(ids[r["start"]: at].tobytes())
        assert at == len(ids)
    assert all(sum(n for _, n in s) <= 2048 for s in sequences.values())
    assert packing.pack(none, token_counts.definition()).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room = []
    for piece in np.argsort(-lengths, kind="stable"):
        place = next((i for i, r in enumerate(room) if r >= lengths[piece]), len(room))
        if place == len(room):
            room.append(100)
        assert (bins[piece], offsets[piece]) == (place, 100 - room[place])
        room[place] -= lengths[piece]


def test_near_duplicates_equal_brute_force(spark, odd, none):
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(12):
        words = [f"w{x}" for x in rng.integers(0, 5000, 80)]
        for edits in (0, 0, 1, 2, 3, 4, 6):
            copy = list(words)
            for at in rng.integers(0, 80, edits):
                copy[at] = f"e{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.keep_one(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))

    rows = near_duplicates.near_duplicates(odd)
    alone = {r["doc_id"]: r["component_id"] for r in rows.where("doc_id is not null").collect()}
    assert rows.count() == odd.count()
    # "one" and "One" are the same word, the last two texts are equal, and nothing else is linked.
    assert {i: c for i, c in alone.items() if i != c} == {4: 3, 13: 12}
    assert near_duplicates.keep_one(odd).count() == odd.count() - 3
    assert near_duplicates.near_duplicates(none).count() == 0


def test_mix_comes_near_its_targets(spark, odd, none):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), "big" if i % 3 else f"s{i % 5}") for i, n in enumerate(rng.integers(0, 300, 3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in got if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in own) - target) <= 900
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    again = mixing.mix(docs).select("doc_id", "taken").collect()
    assert sorted(map(tuple, again)) == sorted((r["doc_id"], r["taken"]) for r in got)
    mixed = mixing.apply_mix(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in mixed} == {r["doc_id"]: r["copies"] for r in got if r["copies"]}
    # Storing the rows in another order and in other parts changes nothing, also with repeated rows.
    twice = docs.union(docs)
    one, other = (mixing.mix(d).groupBy("doc_id", "copies").count() for d in (twice, twice.repartition(7, "text")))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    assert mixing.mix(twice).count() == 2 * len(got)
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.mix(none).count() == 0


def test_edited_texts_and_their_fingerprints(spark, odd, none):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r for r in simhash.fingerprint_edits(docs).collect()}
    last = len(ODD_TEXTS) - 1
    for i, text in enumerate(ODD_TEXTS):
        text, after = text or "", ODD_TEXTS[i - 1 if i else last] or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + after[:n]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["edited_fingerprint"] == simhash.fingerprint(edited)
        assert got[i]["near_next"] == simhash.likeness(simhash.fingerprint(text), simhash.fingerprint(after))
    assert got[last]["fingerprint"] == got[last - 1]["fingerprint"]
    assert simhash.fingerprint_edits(none).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    marks = []
    for _ in range(30):
        base = int.from_bytes(rng.bytes(32), "big")
        marks.append(base)
        for flips in (3, 15, 16):
            marks.append(base ^ sum(1 << int(b) for b in rng.choice(256, flips, replace=False)))
    texts = [f"{m:064x}" for m in marks]
    want = {(min(a, b), max(a, b)) for i, a in enumerate(texts) for b in texts[:i]
            if (int(a, 16) ^ int(b, 16)).bit_count() <= 15}
    df = spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "fingerprint string")
    assert {(r["a"], r["b"]) for r in simhash.near_pairs(df).collect()} == want


def test_licences_match_whole_texts_only(spark, odd, none):
    mit = dict((t[:20], t) for _, t in licences.LICENCES)["Permission is hereby"]
    texts = [
        "Copyright (c) 2020 A. Person\n\n" + mit.replace("\n", "\n   ").upper(), mit + " And more.",
        "Some words.\nreleased under the MIT licence\nMore words.", "No notice at all.", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = licences.known_digests(spark)
    got = {r["doc_id"]: (r["licence"], r["line_licences"]) for r in licences.scan_licences(docs, known).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licences.scan_licences(odd, known).count() == odd.count()
    assert licences.scan_licences(none, known).count() == 0


def test_complete_licence_texts_are_known(spark):
    folder = files("casemart.llm.published_licences")
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0"]
    texts = [(name, (folder / f"{name}.txt").read_text(encoding="utf-8")) for name in names]
    ends = "END OF TERMS AND CONDITIONS"
    texts += [(name, text[: text.index(ends) + len(ends) * kept]) for name, text in texts if text.count(ends) == 1
              for kept in (False, True)]
    docs = spark.createDataFrame([*texts, (None, texts[0][1] + " And more.")], "doc_id string, text string")
    found = licences.scan_licences(docs, licences.known_digests(spark)).collect()
    assert len(found) == len(texts) + 1 > 15
    assert all(r["licence"] == r["doc_id"] for r in found)


def test_without_quality_labels_every_document_stays(spark, odd, scratch):
    folder = scratch("labels")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for name, table in (("none", labels.limit(0)), ("null", labels)):
        table.write.parquet(f"{folder}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good(spark, odd, f"{folder}/{name}").count() == odd.count()


def test_classifiers_tell_made_up_texts_apart(spark, odd, none):
    # The insults are made up for the test.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        words = [f"{''.join(rng.choice(list('aeioustrn'), 6))}" for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            words[5: 8] = ["you", "grobnik", "idiot"]
        if not good:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), float(toxic), float(good)))
    docs = spark.createDataFrame(rows, "id long, text string, toxic double, good double")
    train, test = docs.where("id < 300"), docs.where("id >= 300")
    model = toxicity.fit(train.select("id", "text", F.col("toxic").alias("label")))
    rules = quality.fit(train.select("id", "text", F.col("good").alias("label")))
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in model.score(test).collect())
    assert all((r["score"] >= 0.3) == bool(r["good"]) for r in quality.score(test, rules).collect())
    for scored in (model.score(odd), quality.score(odd, rules)):
        assert scored.where("score between 0 and 1").count() == odd.count()
    one_label = train.select("id", "text", F.lit(1.0).alias("label"))
    for empty in (one_label.limit(0), one_label):
        assert toxicity.fit(empty).score(odd).where("score between 0 and 1").count() == odd.count()
        assert quality.score(odd, quality.fit(empty)).where("score between 0 and 1").count() == odd.count()
    assert model.score(none).count() == quality.score(none, rules).count() == 0


def test_accented_words_are_split_without_the_library():
    known = bpe.WordBpe(token_counts.definition())
    known.splitter = None
    # Made-up text with composed letters, capitals, signs and a special string.
    for text in ("Élève ÉTÉ, straße l'œuvre!", "São João d'Água 12/03", "Łódź<|endoftext|>żółć's", "ŞĞŸ"):
        assert array("I", known.library.encode(text, add_special_tokens=False).ids).tobytes() == known.encode(text)

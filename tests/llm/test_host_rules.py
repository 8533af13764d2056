"""Measures of texts against a plain version, and verdicts on made-up hosts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casemart.llm import host_rules

SCHEMA = "doc_id long, text string, source string, kept string, host string, n_words string"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_measures_equal_the_plain_version(spark, data_dir):
    # Made up for the test: no text, white space only, other white space, one word repeated, a long text.
    texts = [None, "", " \n\t\n", "a\x1cb c　d\r\n\r\na\x1cb", "# *$%&|<> 😀", "x " * 40, "a b c d e f g h\n" * 3,
             "x " * 8, "x " * 9, " ".join(map(str, range(60_000))) + " 1 2 3 4 5 6 7 8 9"]
    docs = spark.createDataFrame([(i, t, None, "k", "h", "n") for i, t in enumerate(texts)], SCHEMA)
    real = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    for rows in (docs, real.withColumn("source", F.lit("a"))):
        text = {r["doc_id"]: r["text"] for r in rows.collect()}
        got = host_rules.judge(rows).collect()
        assert len(got) == len(text)
        for r in got:
            found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            assert found == plain_measures(text[r["doc_id"]]), (text[r["doc_id"]] or "")[:60]
            assert r["base_failed"] == (found[0] < 20 or 100 * found[4] > 30 * found[0])


@pytest.fixture(scope="module")
def hosts(spark):
    """Made-up hosts: 20 good ones, one of mostly empty pages, and a small one with one good and one bad text."""
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(f"good{h}", i > 0 or h % 3 > 0) for h in range(20) for i in range(40)]
    rows += [("bad", i % 10 == 0) for i in range(200)] + [("small", True), ("small", False)] + [(None, True)]
    return spark.createDataFrame([(i, good if fine else "too short", h, "k", "h", "n")
                                  for i, (h, fine) in enumerate(rows)], SCHEMA)


def test_bad_hosts_lose_their_good_texts_and_small_ones_do_not(hosts):
    got = {r["doc_id"]: r for r in host_rules.judge(hosts).collect()}
    source = {r["doc_id"]: r["source"] for r in hosts.collect()}
    assert len(got) == len(source)
    for i, r in got.items():
        assert r["host_rejected"] == (source[i] == "bad")
        assert r["kept"] == (not r["base_failed"] and source[i] != "bad")


def test_rates_are_drawn_towards_the_prior(hosts):
    measured = host_rules.measure(hosts)
    rates = {r["host"]: r for r in host_rules.host_rates(measured).collect()}
    assert rates["small"]["failure_rate"] < 0.5 < rates["bad"]["failure_rate"] <= 0.9
    alone = host_rules.host_rates(measured.where("host = 'bad'")).first()
    assert alone["failure_rate"] == pytest.approx(0.9)
    assert host_rules.judge(hosts.limit(0)).count() == 0

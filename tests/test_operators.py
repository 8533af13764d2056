"""Operators against brute-force versions on small rows the tests build."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from casemart.operators.dimensions import members_to_append, number_rows
from casemart.operators.ordering import first_rows
from casemart.operators.sketches import approx_top_values
from casemart.sources.raw import read_delimited


def _deliveries(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for f in range(6):
        received = dt.datetime(2021, 1, 1 + (f // 2), 5, 30)
        name = f"file_{f:02d}.csv"
        for line in range(rng.randint(0, 40)):
            rows.append((line, name, received))
            if rng.random() < 0.1:
                rows.append((line, name, received))  # a line delivered twice
    return spark.createDataFrame(rows, "linha long, arquivo string, recebido_em timestamp").repartition(5), rows


@pytest.mark.parametrize("n", [0, 1, 7, 40, 41, 95, 10_000])
def test_first_rows_matches_sorting(spark, n):
    df, rows = _deliveries(spark)
    expected = sorted(rows, key=lambda r: (r[2], r[1], r[0]))[:n]
    got = first_rows(df, n, with_position=True).orderBy("posicao").collect()
    assert [(r["linha"], r["arquivo"], r["recebido_em"]) for r in got] == expected
    assert [r["posicao"] for r in got] == list(range(1, len(expected) + 1))


def test_keys_have_no_gaps_or_repeats_over_many_ranges(spark):
    names = spark.range(400_000).select(F.concat(F.lit("m"), F.xxhash64("id").cast("string")).alias("municipio"))
    numbered = number_rows(names, "sk", ["municipio"], 0, partitions=12)
    row = numbered.agg(F.min("sk"), F.max("sk"), F.countDistinct("sk"), F.count("sk")).first()
    assert tuple(row) == (1, 400_000, 400_000, 400_000)
    ends = {r["sk"]: r["municipio"] for r in numbered.where("sk % 40000 = 1").collect()}
    assert [ends[k] for k in sorted(ends)] == sorted(ends.values())


def test_keys_follow_code_points(spark):
    names = ["b", "", "É", "Z", "a", "ab"]
    df = spark.createDataFrame([(n,) for n in names], "municipio string")
    got = {r["municipio"]: r["sk"] for r in number_rows(df, "sk", ["municipio"], 10).collect()}
    assert got == {n: 11 + i for i, n in enumerate(sorted(names))}


def test_first_lines_of_a_file_read_in_blocks(spark, tmp_path):
    lines = [f"{i};{'x' * (i % 50)}" for i in range(5000)]
    path = tmp_path / "lines.csv"
    path.write_text("\n".join(["n;t", *lines]) + "\n", encoding="latin-1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = read_delimited(spark, str(path))
        assert df.rdd.getNumPartitions() > 5
        got = [int(r["n"]) for r in first_rows(df, 1234, with_position=True).orderBy("posicao").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(range(1234))


def test_merge_adds_only_new_members_after_max_key(spark):
    existing = spark.createDataFrame([(-1, "DESCONHECIDO"), (3, "B"), (9, "D")], "sk_local int, municipio string")
    candidates = spark.createDataFrame([("A",), ("B",), ("C",), ("C",), ("DESCONHECIDO",)], "municipio string")
    rows, added, size = members_to_append(candidates, existing, "sk_local", ["municipio"],
                                                {"municipio": "DESCONHECIDO"})
    assert sorted(tuple(r) for r in rows.collect()) == [(10, "A"), (11, "C")]
    assert (added, size) == (2, 5)
    fresh = spark.createDataFrame([(5, "B")], "sk_local int, municipio string")
    rows, added, size = members_to_append(candidates, fresh, "sk_local", ["municipio"],
                                                {"municipio": "DESCONHECIDO"})
    assert sorted(tuple(r) for r in rows.collect()) == [(-1, "DESCONHECIDO"), (6, "A"), (7, "C")]


def test_approx_top_values_within_bounds(spark):
    rng = random.Random(11)
    values = ["hot"] * 3000 + [f"v{rng.randint(0, 400)}" for _ in range(9000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "m string").repartition(6)
    n = sum(v is not None for v in values)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r["item"]: r["count"] for r in approx_top_values(df, "m", 10).collect()}
    assert len(got) <= 10
    for v, c in got.items():
        assert abs(c - exact[v]) <= 0.001 * n
        assert exact[v] >= tenth - 0.002 * n
    for v, c in exact.items():
        if c > tenth + 0.002 * n:
            assert v in got

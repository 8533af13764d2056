"""Scalar rules on boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casemart.functions import (
    clean_text,
    date_key,
    flat_age,
    flat_age_band,
    lenient_age_band,
    null_missing_tokens,
    parse_flat_date,
    parse_strict_dmy,
    strict_age_band,
    strip_space,
    year_month,
)

AGES = [
    # text, flat band, lenient band, strict band
    ("0", "0-9", "0-9", "0-9"),
    ("9", "0-9", "0-9", "0-9"),
    ("10", "10-19", "10-19", "10-19"),
    ("79", "70-79", "70-79", "70-79"),
    ("80", "80+", "80+", "80+"),
    ("119", "80+", "80+", "80+"),
    ("120", None, "80+", "80+"),
    ("007", "0-9", "0-9", "0-9"),
    ("9.9", "0-9", "0-9", "DESCONHECIDO"),
    ("45.0", "40-49", "40-49", "DESCONHECIDO"),
    ("1e1", "10-19", "10-19", "DESCONHECIDO"),
    ("-3", None, "0-9", "DESCONHECIDO"),
    ("-0.5", "0-9", "0-9", "DESCONHECIDO"),
    ("15f", "0-9", "DESCONHECIDO", "DESCONHECIDO"),
    ("34 anos", "0-9", "DESCONHECIDO", "DESCONHECIDO"),
    ("99999999999", None, "80+", "80+"),
    (None, "0-9", "DESCONHECIDO", "DESCONHECIDO"),
    (" 34", "30-39", "30-39", "30-39"),
    ("1e400", "0-9", "DESCONHECIDO", "DESCONHECIDO"),
    ("99999999999999999999", "0-9", "80+", "DESCONHECIDO"),
    ("NA", "0-9", "DESCONHECIDO", "DESCONHECIDO"),
]


def test_age_rules(spark):
    df = spark.createDataFrame([(a,) for a, *_ in AGES], "a string")
    out = df.select(
        "a",
        flat_age_band(flat_age(null_missing_tokens(F.col("a")))).alias("flat"),
        lenient_age_band(clean_text(F.col("a"))).alias("lenient"),
        strict_age_band(clean_text(F.col("a"))).alias("strict"),
    ).collect()
    got = {r["a"]: (r["flat"], r["lenient"], r["strict"]) for r in out}
    for a, *expected in AGES:
        assert got[a] == tuple(expected), a


DATES = [
    ("05/03/2021", "2021-03", 20210305),
    ("5/3/2021", "2021-03", 20210305),
    ("29/02/2020", "2020-02", 20200229),
    ("29/02/2021", "NaT", -1),
    ("2021-03-05", "2021-03", -1),
    ("31/12/2019", "2019-12", -1),
    ("01/01/2027", "2027-01", -1),
    ("31/12/2026", "2026-12", 20261231),
    (" 05/03/2021 ", "2021-03", 20210305),
    ("005/03/2021", "NaT", -1),
    ("05/03/21", "NaT", -1),
    ("05/03/2021 00:00:00", "NaT", -1),
    ("DESCONHECIDO", "NaT", -1),
    (None, "NaT", -1),
]


def test_date_rules(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DATES], "d string")
    out = df.select(
        "d",
        year_month(parse_flat_date(null_missing_tokens(F.col("d")))).alias("month"),
        date_key(parse_strict_dmy(clean_text(F.col("d")))).alias("key"),
    ).collect()
    got = {r["d"]: (r["month"], r["key"]) for r in out}
    for d, *expected in DATES:
        assert got[d] == tuple(expected), d


# Padded and control-character values below are made up for the test.
@pytest.mark.parametrize(
    "raw, staged",
    [
        (" a ", "a"),
        ("\x1cb\x1f", "b"),
        (" c　", "c"),
        ("\tinner  space\n", "inner  space"),
        ("  ", ""),
        ("", "DESCONHECIDO"),
        ("NA", "DESCONHECIDO"),
        (" NA", "NA"),
        ("null", "DESCONHECIDO"),
        (None, "DESCONHECIDO"),
        ("Não", "Não"),
    ],
)
def test_clean_text(spark, raw, staged):
    row = spark.createDataFrame([(raw,)], "t string").select(clean_text(F.col("t")).alias("c")).first()
    assert row["c"] == staged
    if raw is not None and raw.strip() and raw not in ("NA", "null"):
        assert row["c"] == raw.strip()


def test_white_space_is_stripped_without_regular_expressions(spark):
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    texts = [f"{a}{w}{b}" for s in spaces for w in ("x", f"Ó{s}bitã", "\x7f", "\u200b", "!~") for a, b in
             (("", ""), (s, ""), ("", s), (s, s), (f" {s}", f"{s}{s}"))] + ["", *spaces, "".join(spaces), None]
    cleaned = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_space(F.col("t")).alias("s"))
    assert [r["s"] for r in cleaned.collect()] == [None if t is None else t.strip() for t in texts]
    assert "regexp" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_white_space_set_matches_python():
    from casemart.functions.text import WHITE_SPACE

    assert set(WHITE_SPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert dt.date(2020, 1, 1) < dt.date(2026, 12, 31)

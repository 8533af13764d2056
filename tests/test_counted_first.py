"""Jobs over every line count first and do their costly steps on the counts, on rows made up for these tests."""

import datetime as dt

from casemart.plans import fact, integrity, surveillance


def test_dates_are_parsed_after_equal_texts_are_counted(spark):
    day = dt.datetime(2021, 4, 2)
    rows = [("05/03/2021", day), ("05/03/2021", day), (" 6/3/2021", day), ("31/02/2021", day), ("01/01/2031", day), (None, day)]
    counted = surveillance.arrivals(spark.createDataFrame(rows, "DataNotificacao string, recebido_em timestamp"), "yyyy-MM")
    assert [tuple(r) for r in counted.collect()] == [("2021-03", "2021-04", 3)]
    below = counted._jdf.queryExecution().optimizedPlan().toString().rsplit("Aggregate", 1)[1]
    assert "RLIKE" not in below.split("\n", 1)[1]


def test_confirmed_cases_are_counted_before_their_dates_are_parsed(spark):
    rows = [("05/03/2021", "A", "Confirmados")] * 2 + [
        ("5/3/2021", "A", "Confirmados"), ("05/03/2021", "A", "Descartados"), ("31/02/2021", "B", "Confirmados")]
    cases = fact.confirmed_days(spark.createDataFrame(rows, "DataNotificacao string, Municipio string, Classificacao string"))
    assert [tuple(r) for r in cases.collect()] == [("A", dt.date(2021, 3, 5), 3)]
    below = cases._jdf.queryExecution().optimizedPlan().toString().rsplit("Aggregate", 1)[1]
    assert "RLIKE" not in below.split("\n", 1)[1]


def test_only_texts_of_many_bytes_have_their_characters_counted(spark):
    texts = spark.createDataFrame([("é" * 5,), ("é" * 6,), ("abcde",), ("abcdef",), (None,)], "t string")
    counted = texts.agg(integrity._too_long({"t": 5}).alias("n"))
    assert counted.first()["n"] == 2
    assert "octet_length" in counted._jdf.queryExecution().optimizedPlan().toString()

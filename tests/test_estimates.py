"""Estimates within their stated bounds, and the risk model on held-out rows."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from casemart import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_municipalities_within_five_percent(spark, folder):
    f = jobs.flat_rows(spark, folder)
    exact = {r[0]: r[1] for r in f.groupBy("Ano").agg(F.countDistinct("Municipio")).collect()}
    for r in jobs.approx_distinct_municipalities_by_year(spark, folder).collect():
        assert abs(r["municipios"] - exact[r["ano"]]) <= 0.05 * exact[r["ano"]]


def _rank_ok(values, q, target):
    n = len(values)
    lo = sum(v < q for v in values)
    hi = sum(v <= q for v in values)
    return lo - 0.01 * n <= target * n <= hi + 0.01 * n


def test_death_age_quartiles_rank_error(spark, folder):
    f = jobs.flat_rows(spark, folder)
    deaths = f.where((F.col("flag_obito") == 1) & F.col("IdadeNaDataNotificacao").between(0, 119)
                     & F.col("Sexo").isin("M", "F"))
    ages = {}
    for r in deaths.select("Sexo", "IdadeNaDataNotificacao").collect():
        ages.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_death_age_quantiles(spark, folder).collect():
        values = ages[r["sexo"]]
        assert r["n"] == len(values)
        for col, target in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, r[col], target)


def test_reporting_delay_rank_error(spark, folder):
    prepared = jobs.flat.flat_prepare(jobs.raw_rows(spark, folder), keep=("recebido_em",))
    delays = {}
    for r in prepared.where(F.col("DataNotificacao").isNotNull()).select(
            "Ano", F.datediff(F.to_date("recebido_em"), F.col("DataNotificacao")).alias("d")).collect():
        delays.setdefault(r[0], []).append(r[1])
    for r in jobs.reporting_delay_quantiles(spark, folder).collect():
        values = delays[r["ano"]]
        assert r["n"] == len(values)
        for col, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, r[col], target)


def test_death_risk_model_auc(spark, folder):
    scores = jobs.death_risk_model(spark, folder)
    labels = jobs.flat_rows(spark, folder).select("linha", F.col("flag_obito").cast("double").alias("y"),
                                                  "flag_confirmado", "IdadeNaDataNotificacao")
    held = labels.where((F.col("linha") % 5 == 0) & (F.col("flag_confirmado") == 1)
                        & F.col("IdadeNaDataNotificacao").between(0, 119))
    assert scores.count() == held.count()
    joined = scores.dropDuplicates(["linha"]).join(held.dropDuplicates(["linha"]), "linha")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade", labelCol="y").evaluate(joined)
    assert auc >= 0.80
    assert joined.where((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count() == 0

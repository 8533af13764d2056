"""Expected values of jobs that plain SQL does not cover, worked out from other jobs or in plain Python."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart import jobs
from casemart.plans import odds

FLAGS = ["cardio", "diabetes", "obesidade", "pulmao", "tabagismo", "renal"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name, key, natural", [
    ("perfil", "sk_perfil", ["faixa_etaria", "sexo"]), ("comorbidade", "sk_como", FLAGS)])
def test_merges_keep_old_keys_and_number_new_members_in_order(spark, folder, name, key, natural):
    build, merge = {"perfil": (jobs.build_profile_dimension, jobs.merge_profile_dimension),
                    "comorbidade": (jobs.build_comorbidity_dimension, jobs.merge_comorbidity_dimension)}[name]
    old = {tuple(r[c] for c in natural): r[key] for r in spark.read.parquet(f"{folder}/dw_{name}.parquet").collect()}
    new = sorted({tuple(r[c] for c in natural) for r in build(spark, folder).collect()} - set(old))
    want = old | {member: max(old.values()) + i for i, member in enumerate(new, 1)}
    assert {tuple(r[c] for c in natural): r[key] for r in merge(spark, folder).collect()} == want


def test_facts_over_old_dimensions_name_the_staged_values(spark, folder):
    fact = jobs.load_fact_existing_dims(spark, folder)
    places = jobs.merge_location_dimension(spark, folder)
    combinations = jobs.merge_comorbidity_dimension(spark, folder)
    staged = jobs.stage_notifications(spark, folder)
    assert rows(fact.join(places, "sk_local").groupBy("municipio").count()) == rows(staged.groupBy("Municipio").count())
    columns = [f"Comorbidade{c}" for c in ("Cardio", "Diabetes", "Obesidade", "Pulmao", "Tabagismo", "Renal")]
    assert rows(fact.join(combinations, "sk_como").groupBy(*FLAGS).count()) == rows(staged.groupBy(*columns).count())


def test_capped_load_takes_the_first_lines(spark, folder):
    raw = spark.read.parquet(f"{folder}/notificacoes.parquet").toPandas()
    first = raw.sort_values(["recebido_em", "arquivo", "linha"]).head(300)
    fact = jobs.load_warehouse_capped(spark, folder, 300)
    confirmed = int((first["Classificacao"].str.strip() == "Confirmados").sum())
    assert tuple(fact.agg(F.count("*"), F.sum("flag_confirmado")).first()) == (300, confirmed)


def test_drift_mirrored_pyramid_and_analyst_sql(spark, folder):
    assert rows(jobs.schema_drift_check(spark, folder)) == [("notificacoes_antigas", "ComorbidadeRenal")]
    plain = {r["faixa_etaria"]: (r["M"], r["F"]) for r in jobs.flat_death_pyramid(spark, folder).collect()}
    drawn = jobs.flat_death_pyramid_mirrored(spark, folder).collect()
    assert {r["faixa_etaria"]: (-r["M"], r["F"]) for r in drawn} == plain
    assert all(r["rotulo_M"] == -r["M"] for r in drawn) and sum(r["rotulo_M"] for r in drawn) > 0
    found = jobs.warehouse_sql_query(spark, folder, year=2021)
    by_place = {(r["ano_mes"], r["municipio"]): r["notificacoes"]
                for r in jobs.dw_monthly_by_municipality(spark, folder, 2021).collect()}
    assert {(r["ano_mes"], r["municipio"]): r["notificacoes"] for r in found.collect()} == by_place
    outcomes = jobs.dw_monthly_outcomes(spark, folder, 2021).select("ano_mes", "notificacoes", "confirmados", "obitos")
    assert rows(found.groupBy("ano_mes").agg(*[F.sum(c) for c in outcomes.columns[1:]])) == rows(outcomes)


def test_odds_equal_a_plain_fit(spark, folder):
    tables = jobs.star_tables(spark, folder)
    facts = tables["fato_notificacao_covid"].where("flag_confirmado = 1").join(
        tables["dim_comorbidade"], "sk_como").toPandas()
    has = (facts[FLAGS] == "Sim").to_numpy(float)
    dead = facts["flag_obito_covid"].to_numpy(float)
    share = facts.groupby("sk_perfil")["flag_obito_covid"].transform("mean")
    some = ((share > 0) & (share < 1)).to_numpy()
    profile = facts["sk_perfil"].to_numpy()[some]
    x = np.hstack([has[some], (profile[:, None] == np.unique(profile)).astype(float)])
    terms = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ terms))
        curve = (x * (p * (1 - p))[:, None]).T @ x
        terms += np.linalg.solve(curve, x.T @ (dead[some] - p))
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))
    got = odds.comorbidity_death_odds(tables).collect()
    assert [(r["casos"], r["obitos"]) for r in got] == [(int(h.sum()), int(h @ dead)) for h in has.T]
    assert [r["razao_chances"] for r in got] == pytest.approx(np.exp(terms[:6]).tolist(), rel=1e-6)
    assert [r["superior"] for r in got] == pytest.approx(np.exp(terms + 1.96 * errors)[:6].tolist(), rel=1e-6)


def test_odds_without_a_finite_value_are_null(spark):
    # Made up for the test: all with "cardio" die, "diabetes" and "obesidade" always come together, nobody smokes.
    cases = []
    for i in range(400):
        flags = [i % 10 == 0, i % 3 == 0, i % 3 == 0, i % 4 == 0, False, i % 7 == 0]
        cases.append((i % 2, *map(int, flags), 1, int(flags[0] or i % 5 == 1)))
    cells = spark.createDataFrame(cases, ["sk_perfil", *FLAGS, "n", "deaths"]).repartition("sk_perfil")
    terms, _ = odds.fit(cells)
    assert np.isnan(terms).tolist() == [True, True, True, False, True, False]

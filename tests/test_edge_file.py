"""A small Latin-1 delimited file through both paths, covering each case where they differ.

The rows are made up for the test; spaces inside fields matter.
"""

import pytest

from casemart.plans import flat, star
from casemart.plans.load import load_warehouse
from casemart.sources.raw import read_delimited

EDGE_ROWS = """DataNotificacao;Municipio;IdadeNaDataNotificacao;Sexo;Classificacao;Evolucao;ComorbidadeCardio;ComorbidadeDiabetes;ComorbidadeObesidade;ComorbidadePulmao;ComorbidadeTabagismo;ComorbidadeRenal
05/03/2020;VITORIA;34;F;Confirmados;Cura;Não;Não;Não;Não;Não;Não
05/03/2020;VITORIA;34;F;Confirmados;Cura;Não;Não;Não;Não;Não;Não
20/03/2020;SERRA;80;M;Confirmados;Óbito pelo COVID-19;Sim;Sim;Não;Não;Não;Não
1/2/2021;SERRA;79;F;Confirmados;Óbito pelo COVID-19;Sim;Não;Sim;Não;Não;Não
15/02/2021; SERRA ;9;M;Descartados;Óbito por outras causas;Sim;Sim;Não;Não;Não;Não
16/02/2021;;10;M;Confirmados;Óbito pelo COVID-19;Não;Sim;Não;Sim;Não;Não
17/02/2021;VITORIA;;F;Confirmados;Óbito pelo COVID-19;Sim;;Não;Não;Sim;Não
18/02/2021;VITORIA;45.0;M;Suspeito;Óbito pelo COVID-19;Sim;Não;Sim;Não;Não;Não
19/02/2021;SERRA;120;F;Confirmados;Óbito pelo COVID-19;Não;Não;Não;Não;Não;Não
20/02/2021;SERRA;50;I;Confirmados;Óbito pelo COVID-19;Não;Sim;Não;Não;Não;Sim
15/06/2019;CARIACICA;60;M;Confirmados;Óbito pelo COVID-19;Sim;Sim;Não;Não;Não;Não
;CARIACICA;-3;;Suspeito;;;;;;;
31/02/2021;NA;34 anos;F; Confirmados ;Cura;Não;Não;Não;Não;Não;Não
31/12/2026;  ;0;M;Descartados;Cura;Não;Não;Não;Não;Não;Não
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "microdados.csv"
    path.write_bytes(EDGE_ROWS.encode("latin-1"))
    return read_delimited(spark, str(path))


@pytest.fixture(scope="module")
def loaded(spark, edge):
    from casemart.session import scratch_path

    return load_warehouse(spark, edge, scratch_path(spark, "tests", "edge"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_flat_path(edge):
    f = flat.flat_prepare(edge)
    assert rows(flat.flat_years(f)) == [(2019,), (2020,), (2021,), (2026,)]
    assert rows(flat.flat_kpis(f)) == [(14, 9, 8)]
    assert rows(flat.flat_kpis(f, 2021)) == [(7, 5, 6)]
    assert rows(flat.flat_monthly(f)) == [("2019-06", 1), ("2020-03", 3), ("2021-02", 7), ("2026-12", 1), ("NaT", 2)]
    assert set(rows(flat.flat_top_municipalities(f))) == {
        ("SERRA", 4), ("VITORIA", 4), ("CARIACICA", 2), ("  ", 1), (" SERRA ", 1)}
    pyramid = [(r[2], r[3]) for r in rows(flat.flat_death_pyramid(f))]
    assert pyramid == [(0, 1), (1, 0), (0, 0), (0, 0), (1, 0), (0, 0), (1, 0), (0, 1), (1, 0)]
    como = dict(rows(flat.flat_comorbidities(f)))
    assert como == {"Cardiovascular": 5, "Diabetes": 4, "Obesidade": 2, "Pulmonar": 1, "Renal": 1}


def test_warehouse_path(loaded):
    t = loaded.warehouse.tables(loaded.snapshot)
    assert rows(star.dw_years(t)) == [(y,) for y in range(2020, 2027)]
    assert rows(star.dw_kpis(t)) == [(14, 10, 8)]
    assert rows(star.dw_kpis(t, 2021)) == [(7, 5, 6)]
    assert rows(star.dw_monthly(t)) == [("2020-03", 3), ("2021-02", 7), ("2026-12", 1)]
    assert set(rows(star.dw_top_municipality_years(t))) == {
        ("SERRA", "2021", 4), ("VITORIA", "2020", 2), ("VITORIA", "2021", 2), ("", "2026", 1),
        ("DESCONHECIDO", "2021", 1), ("SERRA", "2020", 1)}
    pyramid = [(r[2], r[3]) for r in rows(star.dw_death_pyramid(t))]
    assert pyramid == [(0, 0), (1, 0), (0, 0), (0, 0), (0, 0), (0, 0), (1, 0), (0, 1), (1, 1)]
    assert rows(star.dw_comorbidity_totals(t)) == [(5, 4, 2, 1, 1, 1)]
    sizes = dict(rows(star.table_sizes(t, ("dim_localidade", "dim_perfil_paciente", "dim_comorbidade"))))
    assert sizes == {"dim_localidade": 5, "dim_perfil_paciente": 12, "dim_comorbidade": 7}
    assert dict(rows(star.unknown_key_counts(t))) == {
        "sk_data_notificacao": 3, "sk_local": 2, "sk_perfil": 2, "sk_como": 5}


def test_empty_year_gives_zeros(edge, loaded):
    f = flat.flat_prepare(edge)
    t = loaded.warehouse.tables(loaded.snapshot)
    assert rows(flat.flat_kpis(f, 2023)) == [(0, 0, 0)]
    assert rows(star.dw_kpis(t, 2023)) == [(0, 0, 0)]
    assert rows(flat.flat_monthly(f, 2023)) == []
    assert rows(star.dw_monthly(t, 2023)) == []
    assert all(r[2] == 0 and r[3] == 0 for r in rows(star.dw_death_pyramid(t, 2023)))
    assert rows(star.dw_comorbidity_totals(t, 2023)) == [(0, 0, 0, 0, 0, 0)]
    assert len(rows(star.dw_comorbidities(t, 2023))) == 6


def test_cross_path_on_clean_rows(spark):
    # Made-up clean rows inside the calendar: both paths must agree.
    from casemart.session import scratch_path

    header = EDGE_ROWS.splitlines()[0]
    clean = [header] + [line for line in EDGE_ROWS.splitlines()[1:5]]
    df = spark.createDataFrame([tuple(x.split(";")) for x in clean[1:]], ", ".join(f"`{c}` string" for c in header.split(";")))
    res = load_warehouse(spark, df, scratch_path(spark, "tests", "clean"))
    t = res.warehouse.tables(res.snapshot)
    f = flat.flat_prepare(df)
    assert rows(flat.flat_kpis(f)) == rows(star.dw_kpis(t))
    assert rows(flat.flat_monthly(f)) == rows(star.dw_monthly(t))
    assert rows(flat.flat_death_pyramid(f)) == rows(star.dw_death_pyramid(t))

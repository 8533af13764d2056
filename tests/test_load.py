"""Warehouse load behaviour: reruns, stops, successive batches, integrity and schema drift."""

import os

import pytest
from pyspark.sql import functions as F

from casemart import jobs
from casemart.plans.dimensions import candidates_of, dimension_candidates, with_profile_band
from casemart.plans.integrity import check_integrity
from casemart.plans.load import STEPS, IntegrityError, load_warehouse
from casemart.plans.staging import stage_notifications
from casemart.sources.raw import SchemaError, read_table
from casemart.sources.warehouse import Warehouse
from casemart.vocabulary import DIM_COMORBIDITY, DIM_LOCATION, DIM_PROFILE, FACT, TABLES


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "notificacoes")


def state(wh: Warehouse):
    snap = wh.snapshot()
    return {t: sorted(tuple(r) for r in wh.read(t, snap).drop("id_registro").collect()) for t in TABLES}


def test_reload_changes_nothing(spark, raw, scratch):
    wh = Warehouse(spark, scratch("reload"))
    first = load_warehouse(spark, raw, wh)
    before = state(wh)
    second = load_warehouse(spark, raw, wh)
    assert sum(second.appended.values()) == 0
    assert state(wh) == before
    assert first.fact().count() == raw.count()


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", STEPS[:-1])
def test_stopped_load_reruns_to_the_same_state(spark, raw, scratch, step):
    clean = Warehouse(spark, scratch("clean"))
    load_warehouse(spark, raw, clean)

    def stop_at(name):
        if name == step:
            raise Stop(name)

    wh = Warehouse(spark, scratch("stopped"))
    with pytest.raises(Stop):
        load_warehouse(spark, raw, wh, on_step=stop_at)
    # Nothing of the stopped run is visible: no fact rows at all.
    snap = wh.snapshot()
    assert not snap.has(FACT) or wh.read(FACT, snap).count() == 0
    load_warehouse(spark, raw, wh)
    assert state(wh) == state(clean)


def test_second_batch_keeps_keys(spark, raw, scratch):
    files = sorted(r[0] for r in raw.select("arquivo").distinct().collect())
    first = raw.where(F.col("arquivo").isin(files[: len(files) // 2]))
    wh = Warehouse(spark, scratch("batches"))
    one = load_warehouse(spark, first, wh)
    keys_one = {r["municipio"]: r["sk_local"] for r in one.table(DIM_LOCATION).collect()}
    two = load_warehouse(spark, raw, wh)
    keys_two = {r["municipio"]: r["sk_local"] for r in two.table(DIM_LOCATION).collect()}
    assert all(keys_two[m] == k for m, k in keys_one.items())
    new = sorted(m for m in keys_two if m not in keys_one)
    assert [keys_two[m] for m in new] == list(range(max(keys_one.values()) + 1, max(keys_one.values()) + 1 + len(new)))
    assert two.fact().count() == raw.count()
    assert len(keys_two) == len(set(keys_two.values()))


def test_integrity_catches_planted_violations(spark, raw, scratch):
    res = load_warehouse(spark, raw, Warehouse(spark, scratch("integrity")))
    tables = res.warehouse.tables(res.snapshot)

    def counts(t):
        return {(r[0], r[1]): r[2] for r in check_integrity(t).collect()}

    clean = counts(tables)
    assert len(clean) == 13
    assert all(v == 0 for (t, rule), v in clean.items() if rule != "comprimento")

    loc = tables[DIM_LOCATION]
    dup_key = dict(tables, **{DIM_LOCATION: loc.unionByName(loc.limit(1).withColumn("municipio", F.lit("x")))})
    assert counts(dup_key)[(DIM_LOCATION, "chave")] == 2
    dup_nat = dict(tables, **{DIM_LOCATION: loc.unionByName(loc.limit(1).withColumn("sk_local", F.lit(99999)))})
    assert counts(dup_nat)[(DIM_LOCATION, "natural")] == 2
    long_name = dict(tables, **{DIM_LOCATION: loc.unionByName(
        loc.limit(1).select(F.lit(88888).alias("sk_local"), F.lit("A" * 151).alias("municipio")))})
    assert counts(long_name)[(DIM_LOCATION, "comprimento")] == clean[(DIM_LOCATION, "comprimento")] + 1
    fact = tables[FACT]
    null_flag = dict(tables, **{FACT: fact.limit(1).withColumn("flag_confirmado", F.lit(None).cast("int"))})
    assert counts(null_flag)[(FACT, "nulo")] == 1
    orphan = dict(tables, **{FACT: fact.limit(1).withColumn("sk_local", F.lit(123456))})
    assert counts(orphan)[(FACT, "orfa")] == 1


def test_missing_column_raises_before_writing(spark, raw, scratch):
    root = scratch("drift")
    with pytest.raises(SchemaError):
        load_warehouse(spark, raw.drop("ComorbidadeRenal"), root)
    assert Warehouse(spark, root).snapshot().version == 0


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "notificacoes")


def test_broken_load_is_not_published(spark, raw, scratch, monkeypatch):
    import casemart.plans.load as load_module

    original = load_module.build_fact

    def broken(*args, **kwargs):
        return original(*args, **kwargs).withColumn("sk_local", F.lit(777777))

    monkeypatch.setattr(load_module, "build_fact", broken)
    root = scratch("broken")
    with pytest.raises(IntegrityError):
        load_warehouse(spark, raw, root)
    snap = Warehouse(spark, root).snapshot()
    assert Warehouse(spark, root).read(FACT, snap).count() == 0


def test_fact_files_follow_the_data_not_the_tasks(spark, raw, scratch):
    wh = Warehouse(spark, scratch("files"))
    result = load_warehouse(spark, raw.repartition(40), wh)
    years = result.fact().select("ano").distinct().count()
    assert len(result.fact().inputFiles()) <= 2 * years


def test_dimension_jobs_write_again_and_rerun_after_a_stop(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first, second = (jobs.merge_location_dimension(spark, folder) for _ in range(2))
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.select("municipio").distinct().count() == first.count()
    # A run that stopped after seeding starts again in the same place.
    wh = Warehouse(spark, scratch("seeded"))
    jobs.seed_dimensions(spark, wh, folder)
    jobs.seed_dimensions(spark, wh, folder)
    merged = load_warehouse(spark, jobs.raw_rows(spark, folder), wh).table("dim_localidade")
    assert sorted(merged.collect()) == sorted(first.collect())


def test_dimension_candidates_never_copy_rows(spark, raw):
    staged = stage_notifications(raw)
    found = dimension_candidates(staged)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    rows = with_profile_band(staged).collect()
    expected = {
        DIM_LOCATION: {(r.Municipio,) for r in rows if r.Municipio != "DESCONHECIDO"},
        DIM_PROFILE: {(r.faixa_etaria, r.Sexo) for r in rows},
        DIM_COMORBIDITY: {(r.ComorbidadeCardio, r.ComorbidadeDiabetes, r.ComorbidadeObesidade, r.ComorbidadePulmao,
                           r.ComorbidadeTabagismo, r.ComorbidadeRenal) for r in rows},
    }
    for table, members in expected.items():
        assert sorted(map(tuple, candidates_of(table, found).collect())) == sorted(members)


def test_members_left_more_than_once_do_not_stop_a_load(spark, data_dir, raw, scratch):
    plain, twice = Warehouse(spark, scratch("once")), Warehouse(spark, scratch("twice"))
    for wh in (plain, twice):
        jobs.seed_dimensions(spark, wh, f"{data_dir}/sf0.001")
    base = twice.snapshot()
    # The same municipalities again under higher keys, made up for this test.
    again = twice.read(DIM_LOCATION, base).withColumn("sk_local", F.col("sk_local") + 1000)
    twice.publish(base.append(DIM_LOCATION, twice.write_segment(DIM_LOCATION, again)), base)
    expected, found = load_warehouse(spark, raw, plain), load_warehouse(spark, raw, twice)
    known = {r.sk_local for r in twice.read(DIM_LOCATION, base).collect()}

    def facts(result):
        keys = F.when(F.col("sk_local").isin(list(known)), F.col("sk_local"))
        return sorted(map(tuple, result.fact().withColumn("sk_local", F.coalesce(keys, F.lit(0))).collect()))

    assert found.fact().count() == raw.count()
    assert facts(found) == facts(expected)

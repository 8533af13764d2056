"""Streaming jobs: results after a restart from the checkpoint equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from casemart import jobs
from casemart.sources import fs
from casemart.sources.warehouse import SCHEMAS, Warehouse
from casemart.streaming import jobs as stream
from casemart.streaming import sinks


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    """The small table's rows as three groups of delivered files, in arrival order."""
    raw = jobs.raw_rows(spark, os.path.join(data_dir, "sf0.001"))
    files = [r[0] for r in raw.select("arquivo", "recebido_em").distinct().orderBy("recebido_em", "arquivo").collect()]
    thirds = [files[i::3] for i in range(3)]
    return raw, [raw.where(F.col("arquivo").isin(group)) for group in thirds]


def _land(part, landing, i):
    part.coalesce(1).write.parquet(f"{landing}/entrega={i}")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_counts_survive_restart(spark, data_dir, deliveries, scratch):
    raw, parts = deliveries
    landing, out, ckpt = scratch("landing"), scratch("out"), scratch("ckpt")
    for i, part in enumerate(parts[:2]):
        _land(part, landing, i)
    stream.run_to_end(stream.start_monthly_counts(stream.read_lines(spark, landing, raw.schema), out, ckpt))
    # Stop, a new delivery arrives, restart from the same checkpoint.
    _land(parts[2], landing, 2)
    stream.run_to_end(stream.start_monthly_counts(stream.read_lines(spark, landing, raw.schema), out, ckpt))
    expected = jobs.dw_monthly(spark, os.path.join(data_dir, "sf0.001"))
    assert rows(stream.monthly_counts(spark, out)) == rows(expected)


def test_dedupe_and_deliveries_survive_restart(spark, data_dir, deliveries, scratch):
    raw, parts = deliveries
    landing, out, ckpt = scratch("landing"), scratch("out"), scratch("ckpt")
    d_out, d_ckpt = scratch("d-out"), scratch("d-ckpt")
    _land(parts[0], landing, 0)
    stream.run_to_end(stream.start_dedupe_lines(stream.read_lines(spark, landing, raw.schema), out, ckpt),
                      *stream.start_delivery_counts(stream.read_lines(spark, landing, raw.schema), d_out, d_ckpt))
    for i in (1, 2):
        _land(parts[i], landing, i)
    # The first delivery arrives again, later: its lines must not pass twice.
    _land(parts[0], landing, 3)
    stream.run_to_end(stream.start_dedupe_lines(stream.read_lines(spark, landing, raw.schema), out, ckpt))
    deduped = stream.dedupe_lines(spark, out)
    assert deduped.count() == raw.dropDuplicates(["arquivo", "linha"]).count()
    assert deduped.select("arquivo", "linha").distinct().count() == deduped.count()


def test_stream_load_matches_batch_load(spark, data_dir, deliveries, scratch):
    raw, parts = deliveries
    landing, out, ckpt = scratch("landing"), scratch("out"), scratch("ckpt")
    wh = Warehouse(spark, scratch("warehouse"))
    _land(parts[0], landing, 0)
    stream.run_to_end(stream.start_load_fact(stream.read_lines(spark, landing, raw.schema), wh, out, ckpt))
    for i in (1, 2):
        _land(parts[i], landing, i)
    stream.run_to_end(stream.start_load_fact(stream.read_lines(spark, landing, raw.schema), wh, out, ckpt))
    loaded = stream.loaded_lines(spark, out)
    assert loaded.count() == raw.count()
    snap = wh.snapshot()
    fact = wh.read("fato_notificacao_covid", snap)
    assert fact.count() == raw.count()
    # Keys name members equal to the staged values: compare per-value counts.
    loc = wh.read("dim_localidade", snap)
    by_key = rows(fact.join(loc, "sk_local").groupBy("municipio").count())
    by_line = rows(loaded.groupBy("municipio").count())
    assert by_key == by_line
    batch = jobs.star_tables(spark, os.path.join(data_dir, "sf0.001"))
    assert {r[0] for r in loc.collect()} >= {-1}
    assert loc.count() == batch["dim_localidade"].count()


@pytest.mark.parametrize("cut_short, whole", [("a", "b"), ("b", "a")])
def test_unfinished_attempts_are_not_read(spark, scratch, cut_short, whole):
    out = scratch("attempts")
    schema = stream.MONTHLY_SCHEMA
    spark.createDataFrame([("2021-01", 3)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/lote=0/tentativa={cut_short}")
    full = [(f"2021-{m:02d}", m) for m in range(1, 11)]
    spark.createDataFrame(full, schema).write.parquet(f"{out}/lote=0/tentativa={whole}")
    assert rows(stream.monthly_counts(spark, out)) == full
    assert rows(sinks.newest(spark, out, schema)) == full


def test_rankings_first_arrivals_and_unknown_keys_survive_restart(spark, data_dir, deliveries, scratch):
    raw, parts = deliveries
    landing = scratch("landing")
    starts = {stream.start_municipality_counts: "towns", stream.start_first_seen_municipalities: "first",
              stream.start_unknown_keys: "keys", stream.start_delivery_counts: "files"}
    places = {name: (scratch(f"{name}-out"), scratch(f"{name}-ckpt")) for name in starts.values()}
    for i, part in enumerate(parts):
        _land(part, landing, i)
        if i > 0:
            for start, name in starts.items():
                query = start(stream.read_lines(spark, landing, raw.schema), *places[name])
                stream.run_to_end(*query if isinstance(query, tuple) else [query])
    folder = os.path.join(data_dir, "sf0.001")
    found = stream.top_municipalities(spark, places["towns"][0])
    assert found.collect() == jobs.flat_top_municipalities(spark, folder).collect()
    assert rows(stream.unknown_key_counts(spark, places["keys"][0])) == rows(jobs.unknown_key_counts(spark, folder))
    staged = jobs.star_tables(spark, folder)["stg_microdados"].where("Municipio <> 'DESCONHECIDO'")
    first = stream.first_seen_municipalities(spark, places["first"][0])
    assert rows(first.select("municipio", "linhas")) == rows(staged.groupBy("Municipio").count())
    earliest = raw.agg(F.min("recebido_em")).first()[0]
    assert first.agg(F.min("primeiro_recebido_em")).first()[0] == earliest
    manifest = spark.read.parquet(f"{folder}/entregas.parquet")
    checked = stream.delivery_check(spark, places["files"][0], manifest, manifest.count())
    assert rows(checked) == rows(jobs.delivery_line_check(spark, folder).where("linhas > 0"))


def test_a_profile_that_comes_later_counts_as_known(spark, deliveries, scratch):
    raw, _ = deliveries
    # Made up for the test: "7,5" has no strict band, "75.0" has a lenient band only, and "75" needs that member.
    line = raw.limit(1).drop("linha", "IdadeNaDataNotificacao", "Sexo").crossJoin(spark.createDataFrame(
        [(1, "75", "Q"), (2, "75.0", "Q"), (3, "+75", "R"), (4, "075", "R")],
        "linha long, IdadeNaDataNotificacao string, Sexo string")).select(*raw.columns)
    landing, out, ckpt = scratch("landing"), scratch("out"), scratch("ckpt")
    for i in range(1, 5):
        line.where(F.col("linha") == i).coalesce(1).write.parquet(f"{landing}/entrega={i}")
    stream.run_to_end(stream.start_unknown_keys(stream.read_lines(spark, landing, raw.schema), out, ckpt))
    got = dict(map(tuple, stream.unknown_key_counts(spark, out).collect()))
    wh = jobs.fresh_warehouse(spark, "late-profile")
    loaded = jobs._load(spark, line, wh)
    assert got == dict(map(tuple, jobs.star.unknown_key_counts(loaded.warehouse.tables(loaded.snapshot)).collect()))


def test_fact_of_many_segments_is_one_scan(spark, scratch):
    wh = Warehouse(spark, scratch("segments"))
    fact = "fato_notificacao_covid"
    rows_of = [spark.createDataFrame([(20210101, 1, 1, 1, 1, 0, 0, 2021), (-1, i, 1, 1, 1, 0, 0, 0)],
                                     SCHEMAS[fact]) for i in range(5)]
    read = wh.read_segments(fact, [wh.write_segment(fact, df) for df in rows_of])
    assert read.schema == SCHEMAS[fact]
    assert rows(read) == sorted(tuple(r) for df in rows_of for r in df.collect())
    assert read._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


STARTS = {
    "monthly": stream.start_monthly_counts,
    "years": stream.start_kpis_by_year,
    "municipalities": stream.start_municipality_counts,
    "first seen": stream.start_first_seen_municipalities,
    "unknown keys": stream.start_unknown_keys,
    "deliveries": stream.start_delivery_counts,
}


@pytest.mark.parametrize("name", STARTS)
def test_aggregates_with_few_keys_keep_few_state_partitions(spark, deliveries, scratch, name):
    raw, parts = deliveries
    landing, ckpt = scratch("landing"), scratch("ckpt")
    _land(parts[0], landing, 0)
    before = spark.conf.get(sinks.SHUFFLE_PARTITIONS)
    spark.conf.set(sinks.SHUFFLE_PARTITIONS, "20")
    try:
        started = STARTS[name](stream.read_lines(spark, landing, raw.schema), scratch("out"), ckpt)
        assert spark.conf.get(sinks.SHUFFLE_PARTITIONS) == "20"
        stream.run_to_end(*(started if isinstance(started, tuple) else (started,)))
    finally:
        spark.conf.set(sinks.SHUFFLE_PARTITIONS, before)
    state = f"{ckpt}/linhas/state/0" if name == "deliveries" else f"{ckpt}/state/0"
    kept = [f for f in fs.list_dir(spark, state) if f.path.rsplit("/", 1)[-1].isdigit()]
    assert len(kept) == sinks.FEW_KEYS_PARTITIONS

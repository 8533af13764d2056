"""The streaming jobs: each starts a query on a stream of raw lines and reads its current result.

``lines`` is a streaming DataFrame of raw notification rows (see
:func:`read_lines`).  ``out`` is the job's result folder and ``checkpoint``
its checkpoint folder; both belong to the job and must be reused across
restarts.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casemart.functions.dates import date_key, parse_strict_dmy
from casemart.functions.text import clean_text, equals_flag, null_missing_tokens
from casemart.operators.aggregates import top_k, unpivot_row
from casemart.operators.lookups import maybe_broadcast
from casemart.plans.calendar import missing_days
from casemart.plans.dimensions import dimension_candidates, merge_dimension, with_profile_band
from casemart.plans.fact import build_fact, with_lookup_columns, year_of_key
from casemart.plans.staging import stage_notifications
from casemart.sources.raw import canonical
from casemart.sources.warehouse import Warehouse, schema_of
from casemart.streaming import sinks
from casemart.vocabulary import (
    CLASS_COL,
    COMORBIDITY_COLS,
    COMORBIDITY_DIM_COLS,
    CONFIRMED,
    COVID_DEATH,
    DATE_COL,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    DIM_TIME,
    FACT,
    FILE_COL,
    LINE_COL,
    NO,
    OUTCOME_COL,
    RECEIVED_COL,
    SEX_COL,
    TOWN_COL,
    UNKNOWN,
    USED_COLS,
)


def read_lines(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder, ``files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def _date_key(lines: DataFrame) -> DataFrame:
    """Lines with the fact's date key of their cleaned notification date."""
    parsed = lines.withColumn("_data", parse_strict_dmy(clean_text(F.col(DATE_COL))))
    return parsed.withColumn("sk_data_notificacao", date_key(F.col("_data"))).drop("_data")


# -- monthly series -----------------------------------------------------------
MONTHLY_SCHEMA = schema_of("ano_mes string, notificacoes bigint")


def start_monthly_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Notifications per calendar month of lines with a known date; late lines count in their own month."""
    keyed = _date_key(lines)
    month = F.format_string("%04d-%02d", (F.col("sk_data_notificacao") / 10000).cast("int"),
                            ((F.col("sk_data_notificacao") / 100) % 100).cast("int"))
    # Lines without a known date go after the sum: a filter on the key would parse every date again and again.
    known = F.when(F.col("sk_data_notificacao") > 0, F.lit(1))
    agg = keyed.groupBy(month.alias("ano_mes")).agg(F.sum(known).alias("notificacoes")).where("notificacoes is not null")
    return sinks.start(agg, sinks.batch_writer(out), checkpoint, available_now=available_now,
                       most_partitions=sinks.FEW_KEYS_PARTITIONS)


def monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest(spark, out, MONTHLY_SCHEMA).orderBy("ano_mes")


# -- totals per year ----------------------------------------------------------
KPIS_SCHEMA = schema_of("ano int, notificacoes bigint, confirmados bigint, obitos bigint")


def start_kpis_by_year(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Notifications, confirmed cases and deaths per calendar year (0 for unknown dates)."""
    cleaned = _date_key(lines).select(
        year_of_key().alias("ano"),
        equals_flag(clean_text(F.col(CLASS_COL)), CONFIRMED).alias("c"),
        equals_flag(clean_text(F.col(OUTCOME_COL)), COVID_DEATH).alias("o"),
    )
    agg = cleaned.groupBy("ano").agg(
        F.count(F.lit(1)).alias("notificacoes"), F.sum("c").cast("long").alias("confirmados"),
        F.sum("o").cast("long").alias("obitos"))
    return sinks.start(agg, sinks.batch_writer(out), checkpoint, available_now=available_now,
                       most_partitions=sinks.FEW_KEYS_PARTITIONS)


def kpis_by_year(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest(spark, out, KPIS_SCHEMA).orderBy("ano")


# -- flat ranking of municipalities ------------------------------------------
TOWN_COUNTS_SCHEMA = schema_of("municipio string, notificacoes bigint")


def start_municipality_counts(lines: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Lines per raw municipality text (missing tokens excluded); every value is kept."""
    town = null_missing_tokens(F.col(TOWN_COL))
    agg = lines.where(town.isNotNull()).groupBy(town.alias("municipio")).agg(
        F.count(F.lit(1)).alias("notificacoes"))
    return sinks.start(agg, sinks.batch_writer(out), checkpoint, available_now=available_now,
                       most_partitions=sinks.FEW_KEYS_PARTITIONS)


def top_municipalities(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    return top_k(sinks.newest(spark, out, TOWN_COUNTS_SCHEMA), "notificacoes", k, ["municipio"])


# -- first arrival of location members ----------------------------------------
FIRST_SEEN_SCHEMA = schema_of("municipio string, primeiro_recebido_em timestamp, linhas bigint")


def start_first_seen_municipalities(lines: DataFrame, out: str, checkpoint: str,
                                    available_now: bool = True) -> StreamingQuery:
    """Per staged municipality (the unknown marker excluded): earliest arrival and line count."""
    staged = lines.select(clean_text(F.col(TOWN_COL)).alias("municipio"), F.col(RECEIVED_COL))
    agg = staged.where(F.col("municipio") != F.lit(UNKNOWN)).groupBy("municipio").agg(
        F.min(RECEIVED_COL).alias("primeiro_recebido_em"), F.count(F.lit(1)).alias("linhas"))
    return sinks.start(agg, sinks.batch_writer(out), checkpoint, available_now=available_now,
                       most_partitions=sinks.FEW_KEYS_PARTITIONS)


def first_seen_municipalities(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest(spark, out, FIRST_SEEN_SCHEMA)


# -- deliveries against the manifest ------------------------------------------
DELIVERY_SCHEMA = schema_of("arquivo string, linhas bigint")


def start_delivery_counts(lines: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries per file: all lines, and distinct lines after streaming deduplication."""
    total = lines.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("linhas"))
    distinct = lines.dropDuplicates([FILE_COL, LINE_COL]).groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("linhas"))
    # The distinct count remembers every line, the other one only files.
    return tuple(
        sinks.start(counts, sinks.batch_writer(f"{out}/{name}"), f"{checkpoint}/{name}", available_now=available_now,
                    most_partitions=most)
        for name, counts, most in (("linhas", total, sinks.FEW_KEYS_PARTITIONS), ("distintas", distinct, None)))


def delivery_check(spark: SparkSession, out: str, manifest: DataFrame, manifest_rows: int) -> DataFrame:
    """Files with lines so far, against the manifest (a static table with one row per file)."""
    total = sinks.newest(spark, f"{out}/linhas", DELIVERY_SCHEMA)
    distinct = sinks.newest(spark, f"{out}/distintas", DELIVERY_SCHEMA).withColumnRenamed("linhas", "linhas_distintas")
    counts = total.join(distinct, FILE_COL, "left")
    listed = maybe_broadcast(manifest.select(FILE_COL, RECEIVED_COL, F.col("linhas_declaradas").cast("long"),
                                             F.lit(True).alias("listado")), manifest_rows)
    joined = counts.join(listed, FILE_COL, "left")
    return joined.select(
        FILE_COL, RECEIVED_COL, "linhas_declaradas", "linhas",
        F.coalesce(F.col("linhas_distintas"), F.lit(0)).cast("long").alias("linhas_distintas"),
        F.coalesce(F.col("linhas_declaradas") == F.col("linhas_distintas"), F.lit(False)).alias("confere"),
        F.coalesce(F.col("listado"), F.lit(False)).alias("listado"),
    )


# -- lines without a dimension member ------------------------------------------
KEY_CASES_SCHEMA = schema_of(
    "sem_data boolean, sem_local boolean, sem_como boolean, faixa_estrita string, faixa_etaria string, sexo string, "
    "linhas bigint")


def start_unknown_keys(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Lines by what decides their dimension keys.

    Every municipality and comorbidity combination becomes a member with its
    first line, so only the unknown members themselves lack a key.  A profile
    is looked up by the strict age band but becomes a member by the lenient
    one, perhaps on a later line; both are kept, and judged when read.
    """
    cleaned = canonical(lines, USED_COLS).select(*[clean_text(F.col(c)).alias(c) for c in USED_COLS])
    profiled = with_profile_band(with_lookup_columns(cleaned))
    agg = profiled.groupBy(
        (F.col("sk_data_notificacao") == -1).alias("sem_data"), (F.col(TOWN_COL) == UNKNOWN).alias("sem_local"),
        reduce(and_, [F.col(c) == NO for c in COMORBIDITY_COLS]).alias("sem_como"),
        F.col("_faixa_estrita").alias("faixa_estrita"), "faixa_etaria", F.col(SEX_COL).alias("sexo"),
    ).agg(F.count(F.lit(1)).alias("linhas"))
    return sinks.start(agg, sinks.batch_writer(out), checkpoint, available_now=available_now,
                       most_partitions=sinks.FEW_KEYS_PARTITIONS)


def unknown_key_counts(spark: SparkSession, out: str) -> DataFrame:
    """Lines so far per key column that no member but the unknown one answers, with the members there now are."""
    cases = sinks.newest(spark, out, KEY_CASES_SCHEMA)
    members = cases.select(F.col("faixa_etaria").alias("faixa_estrita"), "sexo").distinct().withColumn(
        "membro", F.col("faixa_estrita").eqNullSafe(UNKNOWN) & F.col("sexo").eqNullSafe(UNKNOWN))
    judged = cases.join(members, ["faixa_estrita", "sexo"], "left").withColumn(
        "sem_perfil", F.coalesce("membro", F.lit(True)))
    keys = {"sk_data_notificacao": "sem_data", "sk_local": "sem_local", "sk_perfil": "sem_perfil",
            "sk_como": "sem_como"}
    wide = judged.agg(*[F.coalesce(F.sum(F.when(F.col(case), F.col("linhas"))), F.lit(0)).cast("long").alias(key)
                        for key, case in keys.items()])
    return unpivot_row(wide, list(keys), "chave", "linhas")


# -- re-delivered lines -------------------------------------------------------
def start_dedupe_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each (arquivo, linha) once, whenever its copies arrive; exactly-once Parquet output."""
    sinks.keep_state_on_disk(lines.sparkSession)
    first = canonical(lines, USED_COLS).dropDuplicates([FILE_COL, LINE_COL])
    w = (first.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def dedupe_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# -- star-schema load ---------------------------------------------------------
LOADED_LINES_SCHEMA = schema_of(
    "linha bigint, data date, municipio string, faixa_etaria string, sexo string, "
    + ", ".join(f"{c} string" for c in COMORBIDITY_DIM_COLS)
    + ", qtd_notificacao int, flag_confirmado int, flag_obito_covid int"
)


def prepare_stream_warehouse(wh: Warehouse) -> None:
    """Create the tables and the calendar before lines arrive."""
    base = wh.create_tables()
    days = missing_days(wh.read(DIM_TIME, base))
    if days.limit(1).count():
        wh.publish(base.append(DIM_TIME, wh.write_segment(DIM_TIME, days)), base)


def fact_loader(wh: Warehouse, out: str):
    """A ``foreachBatch`` function loading one micro-batch of lines into the star.

    Dimensions get their new members (insert-only, keys after the current
    maximum) and the batch's fact rows are appended as a new segment; both
    become visible in one snapshot.  A batch already published (replayed
    after a stop) is skipped, so no line is loaded twice.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        base = wh.snapshot()
        tag = f"seg=lote-{batch_id:012d}-"
        if any(seg.rsplit("/", 1)[-1].startswith(tag) for seg in base.tables.get(FACT, ())):
            return
        staged = stage_notifications(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            snap = base
            sizes = {}
            candidates = dimension_candidates(staged).persist(StorageLevel.MEMORY_AND_DISK)
            for dim in (DIM_LOCATION, DIM_COMORBIDITY, DIM_PROFILE):
                merge = merge_dimension(dim, wh.read(dim, base), candidates=candidates)
                if merge.count:
                    snap = snap.append(dim, wh.write_segment(dim, merge.rows))
                sizes[dim] = merge.size
            candidates.unpersist()
            lines = with_lookup_columns(staged).select(
                F.col(LINE_COL),
                F.when(F.col("sk_data_notificacao") > 0,
                       F.to_date(F.col("sk_data_notificacao").cast("string"), "yyyyMMdd")).alias("data"),
                F.col(TOWN_COL).alias("municipio"),
                F.col("_faixa_estrita").alias("faixa_etaria"),
                F.col(SEX_COL).alias("sexo"),
                *[F.col(s).alias(d) for s, d in zip(COMORBIDITY_COLS, COMORBIDITY_DIM_COLS)],
                F.lit(1).alias("qtd_notificacao"),
                F.col("flag_confirmado").cast("int"),
                F.col("flag_obito_covid").cast("int"),
            )
            lines.write.parquet(f"{out}/lote={batch_id}/tentativa={uuid.uuid4().hex}")
            fact = build_fact(staged, wh.read(DIM_LOCATION, snap), sizes[DIM_LOCATION],
                              wh.read(DIM_PROFILE, snap), sizes[DIM_PROFILE],
                              wh.read(DIM_COMORBIDITY, snap), sizes[DIM_COMORBIDITY])
            segment = f"{wh.root}/{FACT}/{tag}{uuid.uuid4().hex}"
            fact.hint("rebalance", "ano").write.mode("errorifexists").partitionBy("ano").parquet(segment)
            wh.publish(snap.append(FACT, segment), base)
        finally:
            staged.unpersist()

    return load


def start_load_fact(lines: DataFrame, wh: Warehouse, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Load arriving lines into the star schema of ``wh``, one snapshot per micro-batch."""
    prepare_stream_warehouse(wh)
    return sinks.start(lines, fact_loader(wh, out), checkpoint, available_now=available_now, output_mode="append")


def loaded_lines(spark: SparkSession, out: str) -> DataFrame:
    """One row per loaded line with its date, staged values, strict band and measures."""
    return sinks.read_batches(spark, out, LOADED_LINES_SCHEMA).drop("lote")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``available_now`` to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = [
    "read_lines", "start_monthly_counts", "monthly_counts", "start_kpis_by_year", "kpis_by_year",
    "start_municipality_counts", "top_municipalities", "start_first_seen_municipalities",
    "first_seen_municipalities", "start_delivery_counts", "delivery_check", "start_unknown_keys",
    "unknown_key_counts", "start_dedupe_lines",
    "dedupe_lines", "start_load_fact", "loaded_lines", "run_to_end", "DATE_COL", "RECEIVED_COL",
]

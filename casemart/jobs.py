"""Job entry points: each takes a Spark session and a folder of input tables.

The folder holds the raw notification tables as Parquet (``notificacoes``,
``notificacoes_antigas``), the delivery manifest (``entregas``) and, for
merges into an existing warehouse, the dimension contents an earlier load
left (``dw_localidade``, ``dw_perfil``, ``dw_comorbidade``).

Questions about the star schema run against a warehouse loaded from that
folder's raw rows.  It is loaded once per application and input version (a
fingerprint of the input files' paths, sizes and modification times) under the
shared folder ``spark.checkpoint.dir``, as a dashboard reuses its warehouse.  Jobs that load or write (``load_warehouse``, ``reload_warehouse``
...) always use a fresh warehouse of their own and return what they wrote,
read back.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.lookups import maybe_broadcast
from casemart.operators.ordering import first_rows
from casemart.plans import audits, estimates, fact, flat, model, odds, outbreaks, places, reports, star, surveillance
from casemart.plans.integrity import check_integrity as _check_integrity
from casemart.plans.dimensions import merge_dimension
from casemart.plans.load import load_warehouse as _load
from casemart.plans.staging import stage_notifications as _stage
from casemart.session import scratch_path
from casemart.sources import delivered_files, fs
from casemart.sources.raw import align_union, read_table, table_path
from casemart.sources.warehouse import SCHEMAS, Snapshot, Warehouse
from casemart.vocabulary import (
    DEFAULT_ROW_CAP,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    STAGING,
    TABLES,
)

RAW = "notificacoes"
LEGACY_RAW = "notificacoes_antigas"
MANIFEST = "entregas"
DELIVERED_FILES = "arquivos_csv"
EXISTING_DIMENSIONS = {DIM_LOCATION: "dw_localidade", DIM_PROFILE: "dw_perfil", DIM_COMORBIDITY: "dw_comorbidade"}


# -- inputs -------------------------------------------------------------------
def raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RAW)


def flat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat.flat_prepare(raw_rows(spark, source_dir))


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    h = hashlib.sha1()
    for p in paths:
        for f in fs.list_files(spark, p):
            h.update(f"{f.path}|{f.size}|{f.modified}\n".encode())
    return h.hexdigest()[:20]


_LOADED: dict[str, tuple[Warehouse, Snapshot]] = {}
_LOCK = threading.Lock()


def loaded_warehouse(spark: SparkSession, source_dir: str) -> tuple[Warehouse, Snapshot]:
    """The warehouse loaded from the raw rows of ``source_dir`` (loaded on first use)."""
    key = f"{spark.sparkContext.applicationId}/{_fingerprint(spark, [table_path(source_dir, RAW)])}"
    with _LOCK:
        if key not in _LOADED:
            wh = fresh_warehouse(spark, "questions")
            _LOADED[key] = (wh, _load(spark, raw_rows(spark, source_dir), wh).snapshot)
        return _LOADED[key]


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    wh, snap = loaded_warehouse(spark, source_dir)
    return wh.tables(snap)


def seed_dimensions(spark: SparkSession, wh: Warehouse, source_dir: str,
                    dimensions: tuple[str, ...] = tuple(EXISTING_DIMENSIONS)) -> Snapshot:
    """Publish the dimension contents an earlier load left as the warehouse's starting state.

    They replace what the warehouse holds, so that a second call changes nothing.
    """
    base = wh.create_tables()
    snap = base
    for dim in dimensions:
        cols = [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in SCHEMAS[dim].fields]
        df = read_table(spark, source_dir, EXISTING_DIMENSIONS[dim]).selectExpr(*cols)
        snap = snap.replace(dim, wh.write_segment(dim, df))
    return wh.publish(snap, base)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A new, empty warehouse location under the shared folder."""
    return Warehouse(spark, scratch_path(spark, "runs", name))


# -- load and maintenance -----------------------------------------------------
def stage_notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every raw row into the twelve-column staging table, written and read back."""
    wh = fresh_warehouse(spark, "staging")
    base = wh.create_tables()
    segment = wh.write_segment(STAGING, _stage(raw_rows(spark, source_dir)))
    snap = wh.publish(base.replace(STAGING, segment), base)
    return wh.read(STAGING, snap)


def _build_dimension(spark: SparkSession, source_dir: str, dim: str, seeded: bool) -> DataFrame:
    """Stage the raw rows and merge their members into one dimension, new or left by an earlier load."""
    wh = fresh_warehouse(spark, dim)
    base = seed_dimensions(spark, wh, source_dir, (dim,)) if seeded else wh.create_tables()
    segment = wh.write_segment(STAGING, _stage(raw_rows(spark, source_dir)))
    merge = merge_dimension(dim, wh.read(dim, base), staged=wh.read_segments(STAGING, [segment]))
    snap = base.replace(STAGING, segment)
    if merge.count:
        snap = snap.append(dim, wh.write_segment(dim, merge.rows))
    return wh.read(dim, wh.publish(snap, base))


def build_location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_dimension(spark, source_dir, DIM_LOCATION, seeded=False)


def build_comorbidity_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_dimension(spark, source_dir, DIM_COMORBIDITY, seeded=False)


def build_profile_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_dimension(spark, source_dir, DIM_PROFILE, seeded=False)


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, snap = loaded_warehouse(spark, source_dir)
    return wh.read(DIM_TIME, snap)


def load_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of a load of its own, with the dimensions it needs."""
    return _load(spark, raw_rows(spark, source_dir), fresh_warehouse(spark, "fact")).fact()


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load into a fresh warehouse; returns the written fact."""
    return _load(spark, raw_rows(spark, source_dir), fresh_warehouse(spark, "load")).fact()


def load_warehouse_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load of all delivered files; returns the written fact.

    Lines and files that cannot be read are written beside the warehouse, with
    their reason, as the Parquet table ``set_aside``.
    """
    lines = delivered_files.read_lines(read_table(spark, source_dir, DELIVERED_FILES))
    wh = fresh_warehouse(spark, "files")
    lines.where("motivo is not null").select("arquivo", "posicao", "texto", "motivo").write.parquet(
        f"{wh.root}/set_aside")
    return _load(spark, lines.where("motivo is null").drop("posicao", "texto", "motivo"), wh).fact()


def load_warehouse_capped(spark: SparkSession, source_dir: str, n: int = DEFAULT_ROW_CAP) -> DataFrame:
    """The load limited to the first ``n`` lines in delivery order; returns the written fact."""
    return _load(spark, raw_rows(spark, source_dir), fresh_warehouse(spark, "capped"), row_cap=n).fact()


def reload_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load twice on the same input; the row count of every table after the second run."""
    wh = fresh_warehouse(spark, "reload")
    _load(spark, raw_rows(spark, source_dir), wh)
    result = _load(spark, raw_rows(spark, source_dir), wh)
    return star.table_sizes(wh.tables(result.snapshot), TABLES)


def check_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check_integrity(star_tables(spark, source_dir))


def merge_location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_dimension(spark, source_dir, DIM_LOCATION, seeded=True)


def merge_profile_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_dimension(spark, source_dir, DIM_PROFILE, seeded=True)


def merge_comorbidity_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_dimension(spark, source_dir, DIM_COMORBIDITY, seeded=True)


def load_fact_existing_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new fact over the dimensions an earlier load left, merged with the raw rows' members first."""
    wh = fresh_warehouse(spark, "existing")
    seed_dimensions(spark, wh, source_dir)
    return _load(spark, raw_rows(spark, source_dir), wh).fact()


def two_batch_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first half of the delivered files, then everything; the location dimension after both."""
    raw = raw_rows(spark, source_dir)
    batches = audits.line_batches(read_table(spark, source_dir, MANIFEST))
    early = batches.where(F.col("lote") == 1).select("arquivo")
    first = raw.join(maybe_broadcast(early, early.count()), "arquivo", "left_semi")
    wh = fresh_warehouse(spark, "two-batch")
    _load(spark, first, wh)
    result = _load(spark, raw, wh)
    return result.table(DIM_LOCATION)


def delivery_line_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.delivery_line_check(raw_rows(spark, source_dir), read_table(spark, source_dir, MANIFEST))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts from raw input through staging to the fact, and the fact's notification sum."""
    tables = star_tables(spark, source_dir)
    names = ("linhas_brutas", "linhas_staging", "linhas_fato", "notificacoes_fato")

    def row(df: DataFrame, **values) -> DataFrame:
        return df.agg(*[(values[n] if n in values else F.lit(None).cast("long")).alias(n) for n in names])

    parts = [
        row(raw_rows(spark, source_dir), linhas_brutas=F.count(F.lit(1))),
        row(tables[STAGING], linhas_staging=F.count(F.lit(1))),
        row(tables[FACT], linhas_fato=F.count(F.lit(1)),
            notificacoes_fato=F.coalesce(F.sum("qtd_notificacao"), F.lit(0)).cast("long")),
    ]
    # Three one-row aggregates folded into one row.
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.agg(*[F.max(n).cast("long").alias(n) for n in names])


def dimension_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.table_sizes(star_tables(spark, source_dir), DIMENSIONS)


def unknown_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.unknown_key_counts(star_tables(spark, source_dir))


def new_location_members(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = star_tables(spark, source_dir)[STAGING]
    return audits.new_location_members(staged, read_table(spark, source_dir, EXISTING_DIMENSIONS[DIM_LOCATION]))


def staged_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.staged_value_counts(star_tables(spark, source_dir)[STAGING])


# -- flat path ----------------------------------------------------------------
def flat_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat_rows(spark, source_dir)


def flat_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat.flat_years(flat_rows(spark, source_dir))


def flat_kpis(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return flat.flat_kpis(flat_rows(spark, source_dir), year)


def flat_monthly(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return flat.flat_monthly(flat_rows(spark, source_dir), year)


def flat_top_municipalities(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return flat.flat_top_municipalities(flat_rows(spark, source_dir), year)


def flat_death_pyramid(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return flat.flat_death_pyramid(flat_rows(spark, source_dir), year)


def flat_death_pyramid_mirrored(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return flat.flat_death_pyramid_mirrored(flat_rows(spark, source_dir), year)


def flat_comorbidities(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return flat.flat_comorbidities(flat_rows(spark, source_dir), year)


def flat_kpis_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat.flat_kpis_by_year(flat_rows(spark, source_dir))


def municipality_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat.municipality_value_counts(flat_rows(spark, source_dir))


def take_first_rows(spark: SparkSession, source_dir: str, n: int = DEFAULT_ROW_CAP) -> DataFrame:
    """The first ``n`` lines in delivery order, numbered from 1."""
    prefix = first_rows(raw_rows(spark, source_dir), n, with_position=True)
    return prefix.select("posicao", "linha", "arquivo")


def flat_legacy_comorbidities(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat.flat_comorbidities(flat.flat_prepare(read_table(spark, source_dir, LEGACY_RAW)))


def combined_flat_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    both = align_union([raw_rows(spark, source_dir), read_table(spark, source_dir, LEGACY_RAW)])
    return flat.flat_monthly(flat.flat_prepare(both))


# -- star path ----------------------------------------------------------------
def dw_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dw_years(star_tables(spark, source_dir))


def dw_kpis(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_kpis(star_tables(spark, source_dir), year)


def dw_monthly(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_monthly(star_tables(spark, source_dir), year)


def dw_top_municipality_years(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_top_municipality_years(star_tables(spark, source_dir), year)


def dw_deaths_by_profile(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_deaths_by_profile(star_tables(spark, source_dir), year)


def dw_death_pyramid(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_death_pyramid(star_tables(spark, source_dir), year)


def dw_death_pyramid_mirrored(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_death_pyramid_mirrored(star_tables(spark, source_dir), year)


def dw_comorbidity_totals(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_comorbidity_totals(star_tables(spark, source_dir), year)


def dw_comorbidities(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_comorbidities(star_tables(spark, source_dir), year)


def dw_kpis_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dw_kpis_by_year(star_tables(spark, source_dir))


def dw_monthly_outcomes(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_monthly_outcomes(star_tables(spark, source_dir), year)


def dw_monthly_by_municipality(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return star.dw_monthly_by_municipality(star_tables(spark, source_dir), year)


def top_municipalities_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.top_municipalities_per_year(star_tables(spark, source_dir))


def dw_daily_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveillance.dw_daily_moving_average(star_tables(spark, source_dir))


def dw_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveillance.dw_dashboard_cube(star_tables(spark, source_dir))


def dw_expected_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveillance.dw_expected_deaths(star_tables(spark, source_dir))


def warehouse_sql_query(spark: SparkSession, source_dir: str, sql: str = reports.DEFAULT_ANALYST_SQL,
                        year: int = 2021) -> DataFrame:
    """An analyst's SQL text over the warehouse tables with a typed ``:ano`` parameter."""
    return reports.warehouse_sql(spark, star_tables(spark, source_dir), sql, {"ano": int(year)})


# -- reports, audits, estimates, model ----------------------------------------
def path_disagreement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.path_disagreement_report(flat_rows(spark, source_dir), star_tables(spark, source_dir))


def monthly_series_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveillance.monthly_series_vintages(raw_rows(spark, source_dir))


def expected_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveillance.expected_monthly_totals(raw_rows(spark, source_dir))


def outbreak_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = star_tables(spark, source_dir)[STAGING]
    return outbreaks.outbreak_periods(fact.confirmed_days(staged), places.conform_municipality_names(staged))


def comorbidity_death_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.comorbidity_death_odds(star_tables(spark, source_dir))


def conform_municipality_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.conform_municipality_names(_stage(raw_rows(spark, source_dir)))


def age_band_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.age_band_audit(raw_rows(spark, source_dir))


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.date_parse_audit(raw_rows(spark, source_dir))


def dedupe_redelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dedupe_redelivered_lines(raw_rows(spark, source_dir))


def duplicate_notification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_notification_report(raw_rows(spark, source_dir))


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: read_table(spark, source_dir, name) for name in (RAW, LEGACY_RAW)}
    return audits.schema_drift_check(spark, tables)


def approx_distinct_municipalities_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_municipalities_by_year(flat_rows(spark, source_dir))


def approx_death_age_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_death_age_quantiles(flat_rows(spark, source_dir))


def approx_top_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_municipalities(flat_rows(spark, source_dir))


def reporting_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = flat.flat_prepare(raw_rows(spark, source_dir), keep=("recebido_em",))
    return estimates.reporting_delay_quantiles(prepared)


def death_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out risk scores; the fitted model is kept under the shared folder."""
    return model.death_risk_model(flat_rows(spark, source_dir), scratch_path(spark, "models", "death-risk"))

"""The warehouse store: star-schema tables as Parquet segments under one root.

Every table is a list of segments (Parquet directories).  Dimensions grow by
appending a segment of new members; staging and the fact are replaced by a
single new segment.  Which segments make up each table is recorded in a
manifest, and a load becomes visible only when it publishes a new manifest in
one atomic file write.  A load that stops at any step therefore leaves the
previous snapshot in place, and rerunning it starts from the same state and
ends the same way.

Layout::

    <root>/_manifests/000000000001.json   one file per published snapshot
    <root>/<table>/seg=<run id>/           Parquet segment (the fact is
                                           partitioned by ``ano`` inside it)
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from casemart.sources import fs
from casemart.vocabulary import (
    COMORBIDITY_DIM_COLS,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    DIM_TIME,
    FACT,
    STAGING,
    TABLES,
    USED_COLS,
)

_TYPES = {"boolean": BooleanType(), "int": IntegerType(), "bigint": LongType(), "string": StringType(),
          "date": DateType(), "timestamp": TimestampType()}


def schema_of(spec: str) -> StructType:
    """A flat schema from ``"name type, name type"`` (types: boolean, int, bigint, string, date, timestamp)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    DIM_TIME: schema_of("sk_tempo int, data date, ano int, mes int, ano_mes string"),
    DIM_LOCATION: schema_of("sk_local int, municipio string"),
    DIM_PROFILE: schema_of("sk_perfil int, faixa_etaria string, sexo string"),
    DIM_COMORBIDITY: schema_of("sk_como int, " + ", ".join(f"{c} string" for c in COMORBIDITY_DIM_COLS)),
    STAGING: schema_of("id_registro bigint, linha bigint, " + ", ".join(f"{c} string" for c in USED_COLS)),
    FACT: schema_of(
        "sk_data_notificacao int, sk_local int, sk_perfil int, sk_como int, "
        "qtd_notificacao int, flag_confirmado int, flag_obito_covid int, ano int"
    ),
}

# Surrogate key and natural key of each dimension.
KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    DIM_TIME: ("sk_tempo", ("data",)),
    DIM_LOCATION: ("sk_local", ("municipio",)),
    DIM_PROFILE: ("sk_perfil", ("faixa_etaria", "sexo")),
    DIM_COMORBIDITY: ("sk_como", COMORBIDITY_DIM_COLS),
}

PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {FACT: ("ano",)}


@dataclass(frozen=True)
class Snapshot:
    """One published state of the warehouse: the segments of every table."""

    version: int
    tables: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def has(self, table: str) -> bool:
        return table in self.tables

    def replace(self, table: str, segment: str) -> "Snapshot":
        tables = dict(self.tables)
        tables[table] = (segment,)
        return Snapshot(self.version, tables)

    def append(self, table: str, segment: str) -> "Snapshot":
        tables = dict(self.tables)
        tables[table] = tuple(tables.get(table, ())) + (segment,)
        return Snapshot(self.version, tables)

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "tables": {k: list(v) for k, v in self.tables.items()}},
                          sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Snapshot":
        data = json.loads(text)
        return Snapshot(int(data["version"]), {k: tuple(v) for k, v in data["tables"].items()})


class Warehouse:
    """Star-schema tables under ``root``, read and published through manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = fs.qualify(spark, root).rstrip("/")

    # -- snapshots ---------------------------------------------------------
    @property
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def snapshot(self) -> Snapshot:
        """The latest published snapshot; version 0 with no tables when none exists."""
        names = [
            f.path for f in fs.list_dir(self.spark, self._manifest_dir)
            if not f.is_dir and f.path.rsplit("/", 1)[-1].endswith(".json")
        ]
        if not names:
            return Snapshot(0, {})
        return Snapshot.from_json(fs.read_text(self.spark, max(names)))

    def publish(self, snapshot: Snapshot, base: Snapshot) -> Snapshot:
        """Make ``snapshot`` the current state, provided nobody published after ``base``."""
        current = self.snapshot()
        if current.version != base.version:
            raise RuntimeError(
                f"warehouse {self.root} moved from version {base.version} to {current.version} during the load"
            )
        new = Snapshot(base.version + 1, dict(snapshot.tables))
        fs.mkdirs(self.spark, self._manifest_dir)
        fs.write_text_atomic(self.spark, f"{self._manifest_dir}/{new.version:012d}.json", new.to_json())
        return new

    def create_tables(self) -> Snapshot:
        """Publish empty tables for any of the six that do not exist yet."""
        base = self.snapshot()
        missing = [t for t in TABLES if not base.has(t)]
        if not missing:
            return base
        tables = dict(base.tables)
        for t in missing:
            tables[t] = ()
        return self.publish(Snapshot(base.version, tables), base)

    # -- segments ----------------------------------------------------------
    def new_segment(self, table: str) -> str:
        return f"{self.root}/{table}/seg={uuid.uuid4().hex}"

    def write_segment(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new segment of ``table`` (not yet visible) and return its path."""
        path = self.new_segment(table)
        cols = [f.name for f in SCHEMAS[table].fields]
        out = df.select(*cols)
        parts = PARTITION_COLUMNS.get(table, ())
        if parts:
            # Large partitions are split over tasks and small ones joined, so
            # the number of files follows the data.
            out = out.hint("rebalance", *parts)
        writer = out.write.mode("errorifexists").partitionBy(*parts)
        writer.parquet(path)
        return path

    def read_segments(self, table: str, segments: tuple[str, ...] | list[str]) -> DataFrame:
        schema = SCHEMAS[table]
        if not segments:
            return self.spark.createDataFrame([], schema)
        # The segments are partitions of one base path, so a single scan reads any number of them.
        full = StructType(list(schema.fields)).add("seg", "string")
        scan = self.spark.read.schema(full).option("basePath", f"{self.root}/{table}").parquet(*segments)
        return scan.select(*schema.names)

    def read(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Current rows of ``table`` in ``snapshot`` (default: the latest)."""
        snap = snapshot if snapshot is not None else self.snapshot()
        if not snap.has(table):
            raise LookupError(f"table {table} does not exist in warehouse {self.root}")
        return self.read_segments(table, snap.tables[table])

    def tables(self, snapshot: Snapshot | None = None) -> dict[str, DataFrame]:
        snap = snapshot if snapshot is not None else self.snapshot()
        return {t: self.read(t, snap) for t in TABLES if snap.has(t)}


def count_rows(df: DataFrame) -> int:
    """Row count of a (small) table; a single aggregate that Spark answers from file metadata."""
    return int(df.select(F.count(F.lit(1))).first()[0])

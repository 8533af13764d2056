"""Sinks for streaming results that must survive restarts.

Each micro-batch's rows go to ``<out>/lote=<batch id>/tentativa=<attempt id>``.
A batch that is replayed after a failure writes a second attempt with the same
rows (the source replays the same files for the same batch id), and readers use
one finished attempt per batch; nothing is ever overwritten.  Aggregates are
written whole by every batch, so that readers need the newest one only.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casemart.sources import fs

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Every micro-batch commits every state partition to the checkpoint folder, however few keys it holds.
FEW_KEYS_PARTITIONS = 12


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of streams in RocksDB rather than executor memory, unless the session names a store."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)


@contextmanager
def shuffle_partitions(spark: SparkSession, most: int | None):
    """At most this many shuffle partitions for queries started inside; a stream keeps its number for good."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    if most is not None:
        spark.conf.set(SHUFFLE_PARTITIONS, str(min(most, int(before))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def batch_writer(out: str):
    """A ``foreachBatch`` function writing each micro-batch under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/lote={batch_id}/tentativa={uuid.uuid4().hex}")

    return write


def start(stream: DataFrame, writer, checkpoint: str, name: str | None = None,
          available_now: bool = True, output_mode: str = "complete",
          most_partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` writer with its checkpoint.

    With ``available_now`` the query processes what has arrived (in as many
    micro-batches as the source's rate limit makes) and then stops.
    ``most_partitions`` bounds the state partitions of an aggregate with few
    keys; None leaves the session's number, for state that grows with the lines.
    """
    keep_state_on_disk(stream.sparkSession)
    w = stream.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    with shuffle_partitions(stream.sparkSession, most_partitions):
        return w.start()


def finished(spark: SparkSession, out: str) -> dict[int, str]:
    """Folder of one finished attempt for each batch; all finished attempts of a batch hold the same rows.

    A write that was cut short has no success marker and is never read.
    """
    found: dict[int, str] = {}
    for path in fs.matching(spark, f"{out}/lote=*/tentativa=*/_SUCCESS"):
        attempt = path.rsplit("/", 1)[0]
        batch = int(attempt.rsplit("/", 2)[1].removeprefix("lote="))
        found[batch] = min(attempt, found.get(batch, attempt))
    return found


def _read(spark: SparkSession, out: str, schema: StructType, attempts: list[str]) -> DataFrame:
    full = StructType(list(schema.fields)).add("lote", "long").add("tentativa", "string")
    if not attempts:
        return spark.createDataFrame([], full).drop("tentativa")
    return spark.read.schema(full).option("basePath", out).parquet(*attempts).drop("tentativa")


def read_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`batch_writer`, one attempt per batch, with ``lote``."""
    return _read(spark, out, schema, list(finished(spark, out).values()))


def newest(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The rows of the last batch, for results that every batch writes whole."""
    attempts = finished(spark, out)
    return _read(spark, out, schema, [attempts[max(attempts)]] if attempts else []).drop("lote")

"""Stateful stream maintenance: de-duplicating readings and upserting the
table of open incidents."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rackwatch.config import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA
from rackwatch.functions.formats import parse_utc_text
from rackwatch.operators.incidents import CLOSED

_DEDUP_STATE = T.StructType([T.StructField("seen", T.StringType())])


def _dedup_fn(delay_ms: int):
    columns = list(TELEMETRY_COLUMNS)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = set(json.loads(state.get[0])) if state.exists else set()
        watermark_us = state.getCurrentWatermarkMs() * 1000
        if state.hasTimedOut:
            seen = {t for t in seen if t >= watermark_us}
            out = pd.DataFrame(columns=columns)
        else:
            parts = [b for b in batches if len(b)]
            if parts:
                pdf = pd.concat(parts, ignore_index=True)
                pdf = pdf[pdf["ts_us"] >= watermark_us]
                pdf = pdf.sort_values(["arrival_us", "partition", "offset"], kind="mergesort")
                pdf = pdf.drop_duplicates("ts_us", keep="first")
                pdf = pdf[~pdf["ts_us"].isin(seen)]
                seen.update(int(t) for t in pdf["ts_us"])
                out = pdf[columns]
            else:
                out = pd.DataFrame(columns=columns)
        seen = {t for t in seen if t >= watermark_us}
        if seen:
            state.update((json.dumps(sorted(seen)),))
            due_ms = max(seen) // 1000 + delay_ms
            if due_ms > state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(due_ms)
        elif state.exists:
            state.remove()
        if len(out):
            yield out

    return run


def dedup_readings(valid_messages: DataFrame, delay: str = "10 minutes", delay_ms: int = 600_000) -> DataFrame:
    """Keep the first copy, in arrival order, of each (server_id, timestamp).

    Keyed by server, so each Python call handles a batch of a server's
    readings; state holds the reading times seen within the watermark
    delay and is pruned as the watermark moves.  Readings behind the
    watermark are dropped as late.
    """
    prepared = valid_messages.select(
        *TELEMETRY_COLUMNS,
        "partition",
        "offset",
        F.unix_micros("timestamp").alias("ts_us"),
        F.unix_micros("arrival_time").alias("arrival_us"),
    ).withWatermark("timestamp", delay)
    return prepared.groupBy("server_id").applyInPandasWithState(
        _dedup_fn(delay_ms), TELEMETRY_SCHEMA, _DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


OPEN_INCIDENT_COLUMNS = (
    "incident_id", "server_id", "incident_type", "rack_id", "severity", "status",
    "first_seen", "last_seen", "current_value", "threshold",
)

_OPEN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in ("current_value", "threshold") else T.StringType())
        for c in OPEN_INCIDENT_COLUMNS
    ]
)


def upsert_open_incidents(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of incident events to the open-incidents table.

    Version ``batch_id`` is built from the latest earlier version: IDs seen
    in the batch are replaced by their last event, and dropped if it is a
    close.  Replaying a batch rebuilds the same version, so the upsert is
    idempotent.  Events of one batch are ordered by their reading time.
    """
    previous = _latest_version(spark, table_path, before=batch_id)
    order = F.struct(parse_utc_text(F.col("timestamp")), F.when(F.col("event_type") == CLOSED, 1).otherwise(0))
    last = batch.groupBy("incident_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in OPEN_INCIDENT_COLUMNS[1:]], F.col("event_type")), order).alias("_e")
    )
    updated = last.select("incident_id", "_e.*")
    kept = previous.join(updated.select("incident_id"), "incident_id", "left_anti") if previous is not None else None
    fresh = updated.filter(F.col("event_type") != CLOSED).select(*OPEN_INCIDENT_COLUMNS)
    table = fresh if kept is None else kept.select(*OPEN_INCIDENT_COLUMNS).unionByName(fresh)
    table.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")


def _latest_version(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version="):
            v = int(name.split("=", 1)[1])
            if before is None or v < before:
                versions.append(v)
    if not versions:
        return None
    return spark.read.schema(_OPEN_SCHEMA).parquet(f"{table_path}/version={max(versions)}")


def read_open_incidents(spark: SparkSession, table_path: str) -> DataFrame:
    latest = _latest_version(spark, table_path)
    if latest is None:
        return spark.createDataFrame([], _OPEN_SCHEMA)
    return latest


def open_incidents_query(
    events_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the open-incidents table from a stream of incident events."""
    spark = events_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_open_incidents(spark, table_path, batch, batch_id)

    w = events_stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(write).start()

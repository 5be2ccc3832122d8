"""Structured Streaming jobs: landing, validation, analytics and incidents.

Every job is one streaming query with its own checkpoint folder, so a
restart resumes offsets and state where it stopped.  Sinks that must stay
exactly-once under replays write each micro-batch to its own
``batch_id=N`` folder, which appears whole and is never written again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.operators import incident_reports, quality, windows
from rackwatch.operators.incident_reports import NOTIFICATION_SCHEMA
from rackwatch.operators.incidents import EVENT_SCHEMA
from rackwatch.session import exists, write_whole
from rackwatch.sources.sinks import notification_messages
from rackwatch.sources.tables import stream_folder
from rackwatch.sources.topic import parse_telemetry
from rackwatch.streaming.continued_detection import continue_detection, timer_state
from rackwatch.streaming.incident_stream import detect_stream

AVAILABLE_NOW = {"availableNow": True}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger:
        w = w.trigger(**trigger)
    return w


def _shown(writer: DataStreamWriter, sink: str, name: str) -> StreamingQuery:
    """Start a query that prints its rows or keeps them in a table in memory."""
    if sink not in ("console", "memory"):
        raise ValueError(f"unknown sink {sink!r}; choose table, console or memory")
    return writer.format(sink).queryName(name).option("truncate", "false").start()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def land_feed(
    feed_stream: DataFrame, landed_path: str, checkpoint: str, trigger: dict | None = AVAILABLE_NOW
) -> StreamingQuery:
    """Parse every message with the fixed schema and append it to a table.

    Bad payloads become rows of NULLs and never stop the query; offsets are
    checkpointed, and the file sink's log makes the append exactly-once.
    """
    parsed = parse_telemetry(feed_stream)
    return _writer(parsed, checkpoint, trigger).format("parquet").start(landed_path)


def split_valid(
    telemetry_stream: DataFrame,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write valid rows to one table and failing rows, with their failed
    checks, to a quarantine table; both from one pass per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = quality.with_validation(batch).persist()
        try:
            valid = checked.filter("is_valid").drop("is_valid", "failed_checks")
            write_whole(valid, _batch_folder(valid_path, batch_id))
            write_whole(checked.filter(~F.col("is_valid")), _batch_folder(quarantine_path, batch_id))
        finally:
            checked.unpersist()

    return _writer(telemetry_stream, checkpoint, trigger).foreachBatch(write).start()


def split_late(
    valid_stream: DataFrame,
    kept_path: str,
    late_path: str,
    newest_path: str,
    checkpoint: str,
    delay_minutes: int = 10,
    trigger: dict | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write readings that come in time to one table, late ones to another.

    A reading is late when its own time is before the watermark: the latest
    reading time of earlier batches minus ``delay_minutes``.  Spark's own
    watermark drops a window by its end, which keeps part of a late reading's
    windows.  ``newest_path`` holds the latest reading time after each batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, time = batch.sparkSession, F.unix_micros("timestamp")
        before = _batch_folder(newest_path, batch_id - 1)
        newest = spark.read.schema("newest long").parquet(before).first()["newest"] if batch_id else None
        late = F.coalesce(time < F.lit(newest).cast("long") - delay_minutes * 60_000_000, F.lit(False))
        batch = batch.persist()
        try:
            write_whole(batch.where(~late), _batch_folder(kept_path, batch_id))
            write_whole(batch.where(late), _batch_folder(late_path, batch_id))
            latest = batch.agg(F.greatest(F.max(time), F.lit(newest).cast("long")).alias("newest"))
            write_whole(latest, _batch_folder(newest_path, batch_id))
        finally:
            batch.unpersist()

    return _writer(valid_stream, checkpoint, trigger).foreachBatch(write).start()


def analytics_query(
    valid_stream: DataFrame,
    name: str,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    length: str = windows.WINDOW_LENGTH,
    slide: str = windows.WINDOW_SLIDE,
    watermark: str = windows.WATERMARK_DELAY,
    trigger: dict | None = AVAILABLE_NOW,
    sink: str = "table",
) -> StreamingQuery:
    """One window analytic as a checkpointed stream with a watermark.

    The ``table`` sink writes files under ``path``.  In update and complete mode
    each batch's rows have their batch id, so the latest value of a window is
    the one of the highest batch; append mode writes final windows once.
    ``console`` prints the rows, and ``memory`` keeps them on the driver in a
    table named like the analytic, which suits small fleets.
    """
    fn = windows.ANALYTICS[name][0]
    result = windows.to_long(name, fn(valid_stream.withWatermark("timestamp", watermark), length, slide))
    if sink != "table":
        return _shown(_writer(result, checkpoint, trigger, output_mode), sink, name)
    if output_mode == "append":
        return _writer(result, checkpoint, trigger, "append").format("parquet").start(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_whole(batch.withColumn("batch", F.lit(batch_id)), _batch_folder(path, batch_id))

    return _writer(result, checkpoint, trigger, output_mode).foreachBatch(write).start()


def latest_analytics(spark: SparkSession, paths: dict[str, str], output_mode: str = "update") -> DataFrame:
    """The last emitted value of every (analytic, window, entity, measure)."""
    key = ["analytic", "window_start", "window_end", "server_id", "rack_id", "measure"]
    parts = []
    for path in paths.values():
        df = spark.read.parquet(path)
        if output_mode != "append":
            df = df.groupBy(*key).agg(F.max_by("value", "batch").alias("value"))
        parts.append(df.select(*key, "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incident_query(
    valid_stream: DataFrame,
    events_path: str,
    notifications_path: str,
    checkpoint: str,
    cfg: IncidentConfig = DEFAULT_INCIDENTS,
    watermark: str = "10 minutes",
    trigger: dict | None = AVAILABLE_NOW,
    event_time_order: bool = False,
    known: DataFrame | None = None,
) -> StreamingQuery:
    """Incident events appended per micro-batch, and the notification feed.

    With ``known``, the machines that table detection leaves, the stream goes on
    from there instead of starting blank.
    """
    if known is None:
        events = detect_stream(valid_stream, cfg, watermark, event_time_order)
    else:
        events = continue_detection(valid_stream, known, cfg, watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_whole(batch, _batch_folder(events_path, batch_id))
            write_whole(incident_reports.notification_feed(batch), _batch_folder(notifications_path, batch_id))
        finally:
            batch.unpersist()

    writer = _writer(events, checkpoint, trigger).foreachBatch(write)
    if known is None:
        return writer.start()
    with timer_state(valid_stream.sparkSession):
        return writer.start()


def show_events(
    spark: SparkSession, paths: MonitoringPaths, sink: str, trigger: dict | None = AVAILABLE_NOW
) -> StreamingQuery:
    """Print new incident events, or keep them in the in-memory table ``incident_events``."""
    events = stream_folder(spark, paths.events, EVENT_SCHEMA)
    return _shown(_writer(events, paths.checkpoint(f"{sink}-events"), trigger), sink, "incident_events")


def publish_notifications(
    spark: SparkSession, paths: MonitoringPaths, trigger: dict | None = AVAILABLE_NOW, topic: dict[str, str] | None = None
) -> StreamingQuery:
    """Publish each notification as a message keyed by its server.

    Without a ``topic`` messages go to the folder ``paths.messages``, each batch
    committed under its own id, so that a replayed batch publishes nothing
    twice.  ``topic`` holds the options of Spark's Kafka sink
    (``kafka.bootstrap.servers``, ``topic``); there a replayed batch may repeat
    messages, which the paging service tells by their ``incident_id``.
    """
    notifications = stream_folder(spark, paths.notifications, NOTIFICATION_SCHEMA)
    messages = notification_messages(notifications)
    writer = _writer(messages, paths.checkpoint("publish"), trigger)
    if topic:
        return writer.format("kafka").options(**topic).start()
    return writer.foreachBatch(lambda batch, batch_id: write_whole(batch, _batch_folder(paths.messages, batch_id))).start()


def read_notifications(spark: SparkSession, paths: MonitoringPaths) -> DataFrame:
    """The published notifications, decoded."""
    messages = read_batches(spark, paths.messages, T.StructType().add("value", "binary"))
    return messages.select(F.from_json(F.col("value").cast("string"), NOTIFICATION_SCHEMA).alias("_n")).select("_n.*")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A folder written batch by batch, without the batch id column.

    With a ``schema``, a folder that no batch has made yet is an empty table.
    """
    if schema is None:
        return spark.read.parquet(path).drop("batch_id", "batch")
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id", "batch")


@dataclass
class MonitoringPaths:
    """Folders of the monitoring chain, under one base folder."""

    base: str
    landed: str = field(init=False)
    valid: str = field(init=False)
    quarantine: str = field(init=False)
    analytics: dict = field(init=False)
    events: str = field(init=False)
    notifications: str = field(init=False)
    messages: str = field(init=False)

    def __post_init__(self) -> None:
        self.landed = f"{self.base}/landed"
        self.valid = f"{self.base}/valid"
        self.quarantine = f"{self.base}/quarantine"
        self.analytics = {name: f"{self.base}/analytics/{name}" for name in windows.ANALYTICS}
        self.events = f"{self.base}/incident_events"
        self.notifications = f"{self.base}/notifications"
        self.messages = f"{self.base}/messages"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"

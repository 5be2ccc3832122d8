"""Streams over files and folders, replayed batches, and single clauses of the
parsing and correlation rules."""

import datetime as dt
import json
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rackwatch.config import METRICS, TELEMETRY_SCHEMA
from rackwatch.operators import windows
from rackwatch.operators.incident_reports import notification_feed
from rackwatch.session import new_work_dir, write_whole
from rackwatch.sources import tables
from rackwatch.sources.topic import parse_strict, parse_telemetry
from rackwatch.streaming import jobs

HEALTHY = {m: 30.0 for m in METRICS} | {"temperature": 24.0, "power_consumption": 350.0, "fan_speed": 3000.0}


def test_replayed_batch_is_kept_once(spark):
    folder = new_work_dir(spark, "replay")
    for _ in range(2):
        write_whole(spark.range(6), f"{folder}/batch_id=0")
        files = {r[0] for r in spark.read.parquet(folder).select(F.input_file_name()).distinct().collect()}
        assert spark.read.parquet(folder).count() == 6
    assert files == {r[0] for r in spark.read.parquet(folder).select(F.input_file_name()).distinct().collect()}


def test_constant_metric_has_no_correlation(spark):
    start = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(4):
        for server, cpu in (("SRV001", 40.0), ("SRV002", 40.0 + i)):
            own = HEALTHY | {"cpu_utilization": cpu, "power_consumption": 300.0 + i, "temperature": 20.0 + i, "fan_speed": 3000.0 - i}
            rows.append((start + dt.timedelta(seconds=i), server, "RACK01", *[own[m] for m in METRICS]))
    found = {r["server_id"]: r for r in windows.metric_correlation(spark.createDataFrame(rows, TELEMETRY_SCHEMA)).collect()}
    assert found["SRV001"]["corr_cpu_power"] is None
    assert round(found["SRV001"]["corr_temperature_fan"], 6) == -1.0
    assert round(found["SRV002"]["corr_cpu_power"], 6) == 1.0


def _message(**fields):
    made = {"timestamp": "2026-05-04T00:00:00Z", "server_id": "SRV001", "rack_id": "RACK01"} | HEALTHY | fields
    return bytearray(json.dumps(made).encode())


def test_parsing_clauses(spark):
    values = [
        _message(cpu_utilization="NaN"),  # a string: NULL
        _message(cpu_utilization=float("nan")),  # a bare NaN stays
        _message(cpu_utilization="Infinity"),
        _message(cpu_utilization='1"2'),
        _message(server_id="123", disk_read=float("nan")),
    ]
    feed = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    rows = parse_telemetry(feed, keep=("offset",)).orderBy("offset").collect()
    assert [r["cpu_utilization"] is None for r in rows] == [True, False, True, True, False]
    accepted, rejected = parse_strict(feed)
    assert "123" in {r["server_id"] for r in accepted.collect()}
    assert 3 in {r["offset"] for r in rejected.collect()}


def test_bare_infinity_leaves_other_fields_alone(spark):
    message = _message(server_id="123", disk_read=float("inf"), disk_write=float("-inf"))
    _, rejected = parse_strict(spark.createDataFrame([(0, 0, message)], "partition int, offset long, value binary"))
    assert rejected.first()["reason"] == "not a number disk_read, not a number disk_write"


def test_unknown_sink_is_refused(spark, data_dir):
    landed = tables.stream_table(spark, f"{data_dir}/sf0.001", tables.TELEMETRY_LANDED)
    with pytest.raises(ValueError, match="unknown sink"):
        jobs.analytics_query(landed, "server_cpu", "", new_work_dir(spark, "sink"), sink="kitchen")


class _State:
    """The part of Spark's group state that the detector uses."""

    exists, hasTimedOut, due, saved = False, False, None, None

    def __init__(self, watermark_ms):
        self.watermark_ms = watermark_ms

    get = property(lambda self: self.saved)

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.saved, self.exists = value, True

    def setTimeoutTimestamp(self, ms):
        self.due = ms

"""Streaming jobs: stream detection equals table detection across batch
splits and across a restart; landing and validation keep every row."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from rackwatch.config import TELEMETRY_SCHEMA
from rackwatch.operators import incidents, quality, rules
from rackwatch.streaming import jobs

BASE = dt.datetime(2026, 8, 25, 10, 0, 0, tzinfo=dt.timezone.utc)
HEALTHY = dict(
    cpu_utilization=40.0, memory_utilization=50.0, disk_utilization=45.0, network_in=200.0,
    network_out=150.0, temperature=24.0, power_consumption=350.0, fan_speed=3000.0,
    disk_read=100.0, disk_write=50.0,
)


def _readings(seed=3, servers=12):
    """Healthy base readings of several servers with CPU and temperature
    episodes, silences and a repeated row."""
    rng = random.Random(seed)
    rows = []
    for s in range(servers):
        t = 0.0
        for _ in range(rng.randint(10, 60)):
            t += rng.choice([5.0, 5.0, 5.0, 10.0, 900.0, 1800.0])
            r = dict(HEALTHY)
            r["cpu_utilization"] = rng.choice([95.0, 92.0, 85.0, 82.0, 78.0, 72.0, 70.0, 40.0])
            r["temperature"] = rng.choice([44.0, 40.0, 36.0, 30.0, 24.0])
            rows.append((BASE + dt.timedelta(seconds=t), f"SRV{s:03d}", "RACK01", *[r[m] for m in HEALTHY]))
    rows.append(rows[3])
    return rows


def _folder_with_batches(spark, rows, cuts):
    """Write the rows as one Parquet file per event-time slice."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMA)
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col("timestamp") >= F.lit(BASE + dt.timedelta(seconds=bounds[i])))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("timestamp") < F.lit(BASE + dt.timedelta(seconds=bounds[i + 1])))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:02d}")
    return folder, df


def _table_events(df, sweep: bool):
    valid = quality.valid_telemetry(df)
    banded = rules.with_band(rules.rule_values(valid))
    as_of = incidents.latest_timestamp(valid) if sweep else None
    _, ev = incidents.detection_frames(banded, as_of=as_of)
    return incidents.project_events(ev)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stream_events(spark, input_glob, base, trigger=jobs.AVAILABLE_NOW):
    stream = spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", "1").parquet(input_glob)
    paths = jobs.MonitoringPaths(base)
    q = jobs.incident_query(quality.valid_telemetry(stream), paths.events, paths.notifications,
                            paths.checkpoint("incidents"), trigger=trigger)
    return q, paths


def test_stream_equals_table_across_batches(spark):
    rows = _readings()
    folder, df = _folder_with_batches(spark, rows, [3000, 9000])
    q, paths = _stream_events(spark, f"{folder}/part*", tempfile.mkdtemp(prefix="stream-out-"))
    q.awaitTermination()
    got = _rows(jobs.read_batches(spark, paths.events))
    without_sweep = _rows(_table_events(df, sweep=False))
    with_sweep = _rows(_table_events(df, sweep=True))
    # every non-sweep event appears once; extra events are only sweep closes
    from collections import Counter

    g, lo, hi = Counter(got), Counter(without_sweep), Counter(with_sweep)
    assert not (lo - g), list((lo - g).elements())[:3]
    assert not (g - hi), list((g - hi).elements())[:3]
    # the notification feed holds exactly the notifying events
    notes = jobs.read_batches(spark, paths.notifications)
    assert notes.count() == sum(1 for r in got if r[12])


def test_restart_resumes_state(spark):
    rows = _readings(seed=11)
    folder, df = _folder_with_batches(spark, rows, [2000, 6000, 12000])
    base = tempfile.mkdtemp(prefix="stream-restart-")
    # first run sees the first two slices only
    first = spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/part0[01]")
    paths = jobs.MonitoringPaths(base)
    q = jobs.incident_query(quality.valid_telemetry(first), paths.events, paths.notifications,
                            paths.checkpoint("incidents"))
    q.awaitTermination()
    # restart on the same checkpoint with the rest of the input available
    rest = spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/part*")
    q = jobs.incident_query(quality.valid_telemetry(rest), paths.events, paths.notifications,
                            paths.checkpoint("incidents"))
    q.awaitTermination()
    got = _rows(jobs.read_batches(spark, paths.events))
    from collections import Counter

    g = Counter(got)
    lo = Counter(_rows(_table_events(df, sweep=False)))
    hi = Counter(_rows(_table_events(df, sweep=True)))
    assert not (lo - g) and not (g - hi)

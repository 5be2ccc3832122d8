"""A stream that goes on from table state gives the events of one detection over all readings."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rackwatch.config import TELEMETRY_COLUMNS
from rackwatch.operators import incidents, rules
from rackwatch.plans import tables
from rackwatch.session import new_work_dir
from rackwatch.streaming import continued_detection, jobs


def _frames(readings):
    return incidents.detection_frames(rules.with_band(rules.rule_values(readings)), as_of=incidents.latest_timestamp(readings))


def _without_end_closes(events):
    return Counter(tuple(r) for r in incidents.project_events(events.where("NOT is_sweep")).collect())


def _end_closes(events):
    return Counter(tuple(r) for r in incidents.project_events(events.where("is_sweep")).collect())


def _check(got, past, live):
    """``got`` against detection over past and live readings, less what the past alone gives."""
    ends = past.groupBy("server_id").agg(F.max("timestamp").alias("end"))
    fresh = live.join(ends, "server_id", "left").where("end IS NULL OR timestamp > end").select(*TELEMETRY_COLUMNS)
    _, before = _frames(past)
    _, both = _frames(past.unionByName(fresh))
    expected = _without_end_closes(both) - _without_end_closes(before)
    found = Counter(tuple(r) for r in got.collect())
    assert not expected - found
    assert not found - expected - _end_closes(both)
    return expected


def test_changeover_inside_open_incidents(spark, data_dir):
    """Half a day from the table and the other half in three batches, with a restart after the first."""
    day = tables.valid(spark, f"{data_dir}/sf0.01").select(*TELEMETRY_COLUMNS)
    cuts = [int(t) for t in day.select(F.percentile(F.unix_micros("timestamp"), [0.5, 0.6, 0.8])).first()[0]]
    parts = F.unix_micros("timestamp")
    past, live = day.where(parts < cuts[0]), day.where(parts >= cuts[0])
    folder = new_work_dir(spark, "afternoon")
    paths = jobs.MonitoringPaths(new_work_dir(spark, "continued"))
    phased, events = incidents.detection_frames(rules.with_band(rules.rule_values(past)))
    known = continued_detection.machines(phased, events).cache()
    assert known.where("phase <> 'NORMAL'").count() > 0
    for batch in ([live.where(parts < cuts[1])], [live.where(parts.between(cuts[1], cuts[2] - 1)), live.where(parts >= cuts[2])]):
        for readings in batch:
            readings.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(day.schema).option("maxFilesPerTrigger", "1").parquet(folder)
        jobs.incident_query(stream, paths.events, paths.notifications, paths.checkpoint("i"), known=known).awaitTermination()
    assert _check(jobs.read_batches(spark, paths.events), past, live)

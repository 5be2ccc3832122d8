"""Repairs of quarantined messages; the messages are made up or broken for the test."""

import datetime as dt
import json

import pytest

from rackwatch.config import METRICS, TELEMETRY_SCHEMA
from rackwatch.operators import quality, recovery
from rackwatch.plans import tables
from rackwatch.sources.tables import FEED_SCHEMA

NOON = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)
GOOD = dict(zip(METRICS, [40.0, 50.0, 45.0, 200.0, 150.0, 24.0, 350.0, 3000.0, 100.0, 50.0]))


def test_each_repair(spark):
    def reading(minute, cpu, rack="R1"):
        return (NOON + dt.timedelta(minutes=minute), "S1", rack, *{**GOOD, "cpu_utilization": cpu}.values())

    history = spark.createDataFrame([reading(-70, 99.0), reading(-10, 20.0), reading(30, 60.0, "R2"), reading(31, 70.0)], TELEMETRY_SCHEMA)
    # minute, changes to a good message, repaired columns and their values; or the failed checks, if it stays in quarantine
    cases = [
        (0, {"cpu_utilization": None}, {"cpu_utilization": 20.0}),  # the reading after is exactly half an hour away
        (10, {"cpu_utilization": None}, {"cpu_utilization": 40.0}),
        (30, {"cpu_utilization": None, "rack_id": ""}, {"rack_id": "R2", "cpu_utilization": 60.0}),
        (19, {"cpu_utilization": "NaN", "rack_id": None}, {"rack_id": "R1", "cpu_utilization": 49.0}),
        (20, {"cpu_utilization": None}, {"cpu_utilization": 60.0}),  # the reading before is exactly half an hour away
        (45, {"cpu_utilization": None, "fan_speed": "2500"}, {"cpu_utilization": 70.0, "fan_speed": 2500.0}),
        (300, {"temperature": 51.5, "disk_read": " 900 "}, {"temperature": 50.0, "disk_read": 800.0}),
        (300, {"temperature": None, "disk_read": "5"}, ["temperature", "disk_read"]),
        (0, {"server_id": ""}, ["server_id"]),
        (0, {"timestamp": "soon"}, ["timestamp"]),
        (0, {"server_id": "s1", "rack_id": None}, ["rack_id"]),
    ]
    messages = []
    for offset, (minute, changes, _) in enumerate(cases):
        taken = (NOON + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
        value = {"timestamp": taken, "server_id": "S1", "rack_id": "R9", **GOOD, **changes}
        messages.append((b"S1", json.dumps(value).encode(), "t", 0, offset, NOON, 0, None))
    found = {r.offset: r for r in recovery.recover(spark.createDataFrame(messages, FEED_SCHEMA), history).collect()}
    assert len(found) == len(cases)
    for offset, (_, _, repaired) in enumerate(cases):
        row = found[offset]
        assert row.recovered == isinstance(repaired, dict)
        assert row.failed_checks == list(repaired)
        if row.recovered:
            expected = {"rack_id": "R9", **GOOD, **repaired}
            assert {c: row[c] for c in expected} == {c: v if c == "rack_id" else pytest.approx(v) for c, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_messages_are_valid(spark, data_dir, folder):
    found = tables.recovered_messages_table(spark, f"{data_dir}/{folder}")
    assert found.count() == quality.valid_telemetry(found).count() > 0

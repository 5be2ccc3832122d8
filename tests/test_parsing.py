"""Lenient and strict message parsing, JSON encoding and the contract audit.

The payloads below are made up for the test, including the broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rackwatch.config import METRICS
from rackwatch.operators import quality
from rackwatch.sources.tables import FEED_SCHEMA
from rackwatch.sources.topic import parse_strict, parse_telemetry

GOOD = {
    "timestamp": "2026-08-25T10:00:00Z", "server_id": "SRV001", "rack_id": "RACK01",
    "cpu_utilization": 40.0, "memory_utilization": 50.0, "disk_utilization": 45.0,
    "network_in": 200.0, "network_out": 150.0, "temperature": 24.0,
    "power_consumption": 350.0, "fan_speed": 3000, "disk_read": 100.0, "disk_write": 50.0,
}


def _with(**over):
    d = dict(GOOD)
    for k, v in over.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

CASES = [
    # (name, payload text, accepted by strict parsing)
    ("good", _with(), True),
    ("numeric string metric", _with(cpu_utilization="12.5"), True),
    ("padded numeric string", _with(cpu_utilization=" 12.5 "), True),
    ("nan token", _with().replace('"cpu_utilization": 40.0', '"cpu_utilization": NaN'), True),
    ("boolean metric", _with(cpu_utilization=True), False),
    ("word metric", _with(cpu_utilization="high"), False),
    ("null metric", _with(cpu_utilization=None), False),
    ("absent metric", _with(cpu_utilization=_DROP), False),
    ("numeric server id", _with(server_id=42), False),
    ("empty server id", _with(server_id=""), True),
    ("minutes only", _with(timestamp="2026-08-25T10:00"), True),
    ("offset", _with(timestamp="2026-08-25T12:00:00+02:00"), True),
    ("bad timestamp", _with(timestamp="yesterday"), False),
    ("impossible date", _with(timestamp="2026-02-30T10:00:00Z"), False),
    ("epoch number timestamp", _with(timestamp=1777896000), False),
    ("extra fields", _with(agent_version="1.2", severity="CRITICAL"), True),
    ("truncated", _with()[:40], False),
    ("empty", "", False),
    ("array", "[1, 2]", False),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        (b"SRV001", None if text is None else text.encode(), "server_telemetry", 0, i,
         dt.datetime(2026, 8, 25, 10, 0, 1), 0, [("producer", b"tp-00-0")])
        for i, (_, text, _) in enumerate(CASES)
    ]
    rows.append((None, None, "server_telemetry", 0, len(CASES), dt.datetime(2026, 8, 25, 10, 0, 1), 0, None))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_strict_split(feed):
    accepted, rejected = parse_strict(feed)
    assert accepted.count() + rejected.count() == feed.count()
    rejected_offsets = {r.offset for r in rejected.collect()}
    for i, (name, _, ok) in enumerate(CASES):
        assert (i not in rejected_offsets) == ok, name
    assert len(CASES) in rejected_offsets  # NULL value
    by_reason = {r.offset: r.reason for r in rejected.collect()}
    assert "cpu_utilization" in by_reason[[c[0] for c in CASES].index("boolean metric")]


def test_strict_values(feed):
    accepted, _ = parse_strict(feed)
    rows = accepted.collect()
    cpus = sorted(r.cpu_utilization for r in rows if r.cpu_utilization == r.cpu_utilization)
    assert 12.5 in cpus
    assert any(r.cpu_utilization != r.cpu_utilization for r in rows)  # NaN kept
    stamps = {r.timestamp for r in rows}
    assert dt.datetime(2026, 8, 25, 10, 0) in stamps


def test_lenient_parse(feed):
    rows = {r.offset: r for r in parse_telemetry(feed, keep=("offset",)).collect()}
    names = [c[0] for c in CASES]
    assert rows[names.index("numeric string metric")].cpu_utilization is None
    assert rows[names.index("numeric string metric")].memory_utilization == 50.0
    assert rows[names.index("minutes only")].timestamp == dt.datetime(2026, 8, 25, 10, 0)
    assert rows[names.index("offset")].timestamp == dt.datetime(2026, 8, 25, 10, 0)
    assert rows[names.index("bad timestamp")].timestamp is None
    for name in ("truncated", "empty", "array"):
        r = rows[names.index(name)]
        assert all(r[c] is None for c in ("timestamp", "server_id", *METRICS)), name
    assert all(rows[len(CASES)][c] is None for c in ("timestamp", "server_id"))


def test_contract_audit(feed):
    audit = {r.offset: r for r in quality.contract_audit(feed).collect()}
    names = [c[0] for c in CASES]
    extra = audit[names.index("extra fields")]
    assert extra.extra_fields == ["agent_version", "severity"]
    assert extra.decision_fields == ["severity"]
    assert audit[names.index("absent metric")].missing_fields == ["cpu_utilization"]
    assert audit[names.index("null metric")].missing_fields == []
    assert audit[names.index("numeric server id")].bad_server_id
    trunc = audit[names.index("truncated")]
    assert trunc.parse_error and trunc.bad_server_id and trunc.missing_fields == []
    assert not audit[names.index("nan token")].parse_error

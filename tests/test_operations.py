"""Late readings, rack outages, alert tuning and disk forecasts against plain
Python versions."""

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rackwatch.config import METRICS, TELEMETRY_SCHEMA
from rackwatch.operators import incident_reports, series
from rackwatch.operators.incidents import EVENT_COLUMNS
from rackwatch.plans import tables as plans
from rackwatch.session import make_folder, new_work_dir
from rackwatch.sources import tables
from rackwatch.streaming import jobs
from tests.incident_model import STANDARD, run_key

HEALTHY = {m: 30.0 for m in METRICS} | {"temperature": 24.0, "power_consumption": 350.0, "fan_speed": 3000.0}
NOON = dt.datetime(2026, 5, 4, 12)


def _readings(spark, minutes):
    rows = [
        {"timestamp": NOON + dt.timedelta(minutes=m), "server_id": "SRV001", "rack_id": "RACK01", **HEALTHY}
        for m in minutes
    ]
    made = spark.createDataFrame([tuple(r[c] for c in TELEMETRY_SCHEMA.fieldNames()) for r in rows], TELEMETRY_SCHEMA)
    return made.coalesce(1)


def test_readings_before_the_watermark_are_set_apart(spark):
    base = new_work_dir(spark, "late")
    make_folder(spark, f"{base}/in")
    for minutes in ([0, 30], [19, 20, 31], [5, 21, 60]):  # watermarks: none, 20, 21
        _readings(spark, minutes).write.mode("append").parquet(f"{base}/in")
        stream = tables.stream_folder(spark, f"{base}/in", TELEMETRY_SCHEMA)
        jobs.split_late(stream, f"{base}/kept", f"{base}/late", f"{base}/newest", f"{base}/log").awaitTermination()

    def minutes_of(part):
        times = jobs.read_batches(spark, f"{base}/{part}", TELEMETRY_SCHEMA).select(F.unix_seconds("timestamp")).collect()
        return sorted(t[0] // 60 % 1440 - 720 for t in times)

    assert minutes_of("late") == [5, 19]
    assert minutes_of("kept") == [0, 20, 21, 30, 31, 60]


def _events(spark, incidents):
    """Opening and closing events of (server, rack, opened, closed or None, severity)."""
    rows = []
    for i, (server, rack, opened, closed, severity) in enumerate(incidents):
        first = (NOON + dt.timedelta(minutes=opened)).isoformat() + "+00:00"
        for kind, minute in (("INCIDENT_OPENED", opened), ("INCIDENT_CLOSED", closed)):
            if minute is not None:
                at = (NOON + dt.timedelta(minutes=minute)).isoformat() + "+00:00"
                rows.append((f"I{i}", at, server, rack, "CPU_OVERLOAD", severity, kind, first))
    names = ["incident_id", "timestamp", "server_id", "rack_id", "incident_type", "severity", "event_type", "first_seen"]
    assert set(names) <= set(EVENT_COLUMNS)
    return spark.createDataFrame(rows, names)


def test_outages_join_incidents_that_touch(spark):
    rng = np.random.default_rng(5)
    incidents = []
    for server in range(12):
        start = 0
        for _ in range(8):
            start += int(rng.integers(60, 1500))
            end = start + int(rng.integers(0, 400))
            incidents.append((f"S{server}", f"R{server % 3}", start, end, ["WARNING", "CRITICAL"][start % 2]))
            start = end
        incidents.append((f"S{server}", f"R{server % 3}", start + 5, None, "WARNING"))
    latest = 20_000
    expected = set()
    for rack in ("R0", "R1", "R2"):
        groups = []
        own = sorted((s, e if e is not None else latest, n, sev) for n, r, s, e, sev in incidents if r == rack)
        for start, end, server, severity in own:
            if not groups or start > groups[-1]["end"]:
                groups.append({"start": start, "end": end, "servers": set(), "n": 0, "critical": 0})
            last = groups[-1]
            last["end"] = max(last["end"], end)
            last["servers"].add(server)
            last["n"] += 1
            last["critical"] += severity == "CRITICAL"
        expected |= {
            (rack, g["start"], g["end"], len(g["servers"]), g["n"], g["critical"]) for g in groups if len(g["servers"]) > 1
        }
    end = F.lit((NOON + dt.timedelta(minutes=latest)).isoformat() + "+00:00").cast("timestamp")
    noon = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp())
    found = incident_reports.rack_outages(_events(spark, incidents), end).select(
        "rack_id",
        *[((F.unix_seconds(c) - noon) / 60).cast("int") for c in ("started", "ended")],
        "servers", "incidents", "critical_incidents",
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) > 3 and set(rows) == expected


def test_alert_tuning_counts_what_the_model_raises(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    valid = plans.valid(spark, root).withColumn("seconds", F.unix_micros("timestamp") / 1e6).toPandas()
    valid["network_max"] = valid[["network_in", "network_out"]].max(axis=1)
    fields = dict(zip(STANDARD, ["cpu_utilization", "memory_utilization", "disk_utilization", "temperature", "network_max"]))
    expected = {}
    for kind, field in fields.items():
        for n in range(1, 6):
            seen, servers = Counter(), set()
            for server, own in valid.groupby("server_id"):
                readings = sorted(zip(own["seconds"], own[field]))
                events, _ = run_key(readings, *STANDARD[kind][:3], n, n, n, as_of=valid["seconds"].max())
                for e in events:
                    seen[e["event_type"]] += 1
                    seen["timeout"] += e["timeout"]
                    seen["notify"] += e["notify"]
                    if e["event_type"] == "INCIDENT_OPENED":
                        servers.add(server)
            names = ["INCIDENT_OPENED", "INCIDENT_ESCALATED", "INCIDENT_CLOSED", "timeout", "notify"]
            expected[kind, n] = (*[seen[x] for x in names], len(servers))
    found = {(r[0], r[1]): tuple(r[2:]) for r in plans.alert_tuning_report(spark, root).collect()}
    assert len(found) == 25 and found == expected


def test_disk_forecast_is_the_least_squares_line(spark):
    def server(name, points):
        return [(name, NOON + dt.timedelta(hours=h), float(d)) for h, d in points]

    rows = [
        *server("rising", [(0, 50), (6, 53), (12, 55), (24, 61)]),
        *server("falling", [(0, 60), (12, 50)]),
        *server("flat", [(0, 40), (12, 40)]),
        *server("full", [(0, 94), (24, 97)]),
        *server("once", [(0, 40), (0, 41)]),
    ]
    made = spark.createDataFrame(rows, "server_id string, timestamp timestamp, disk_utilization double")
    found = {r["server_id"]: r for r in series.disk_forecast(made).collect()}
    assert found.keys() == {"rising", "falling", "flat", "full"}
    slope, start = np.polyfit([0, 0.25, 0.5, 1], [50, 53, 55, 61], 1)
    rising = found["rising"]
    assert np.allclose([rising["slope_per_day"], rising["level"]], [slope, slope + start])
    assert np.isclose(rising["days_to_critical"], (95 - slope - start) / slope)
    assert found["falling"]["days_to_critical"] is None and found["flat"]["days_to_critical"] is None
    assert found["flat"]["slope_per_day"] == 0 and found["full"]["days_to_critical"] == 0

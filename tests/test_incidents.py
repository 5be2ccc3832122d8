"""Incident detection on tables: golden sequences and a randomized check
against the row-by-row model."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.operators import incidents, rules
from rackwatch.plans import tables
from tests.incident_model import run_key

BASE = dt.datetime(2026, 8, 25, 10, 0, 0, tzinfo=dt.timezone.utc)
CPU = ("CPU_OVERLOAD", 80.0, 90.0, 75.0, "%", "CPU")


def _rule_rows(seqs, rule=CPU, step=5.0):
    rows = []
    itype, w, c, r, unit, code = rule
    for server, seq in seqs.items():
        for i, item in enumerate(seq):
            t, v = item if isinstance(item, tuple) else (i * step, item)
            rows.append((server, "RACK01", BASE + dt.timedelta(seconds=t), itype, float(v), w, c, r, unit, code, 0))
    return rows


def _detect(spark, seqs, config=DEFAULT_INCIDENTS, as_of=None, rule=CPU, step=5.0, chunk_seconds=3600):
    df = spark.createDataFrame(
        _rule_rows(seqs, rule, step),
        "server_id string, rack_id string, timestamp timestamp, incident_type string, value double, "
        "warning_threshold double, critical_threshold double, recovery_threshold double, unit string, "
        "code string, rule_order int",
    )
    as_of_col = None if as_of is None else F.lit(BASE + dt.timedelta(seconds=as_of))
    phased, events = incidents.detection_frames(rules.with_band(df), config, as_of_col, chunk_seconds)
    return phased, events


def _dense(phased):
    """Map each key's order positions to 1, 2, ... as the model numbers readings."""
    order = {}
    for r in phased.select("server_id", "pos").collect():
        order.setdefault(r.server_id, []).append(r.pos)
    return {s: {p: i + 1 for i, p in enumerate(sorted(ps))} for s, ps in order.items()}


def _events(spark, seqs, **kw):
    """Events of the sequences, ordered by server and position."""
    phased, events = _detect(spark, seqs, **kw)
    dense = _dense(phased)
    rows = events.select(
        "server_id", "pos", "sub", "event_type", "severity", "notification_required", "is_timeout",
        "incident_id", "seq", "threshold", "message",
    ).orderBy("server_id", "pos", "sub").collect()
    return [r.asDict() | {"pos": dense[r.server_id][r.pos]} for r in rows]


def _short(rows):
    out = []
    for r in rows:
        kind = {
            "INCIDENT_OPENED": "opened",
            "INCIDENT_ESCALATED": "escalated",
            "INCIDENT_RECOVERY_STARTED": "recovery",
            "INCIDENT_CLOSED": "timeout" if r["is_timeout"] else "closed",
        }[r["event_type"]]
        sev = {"WARNING": "W", "CRITICAL": "C"}.get(r["severity"], "")
        out.append((r["pos"], kind, sev if kind in ("opened", "escalated") else "", bool(r["notification_required"])))
    return out


GOLDEN = [
    ("healthy", [40, 40], []),
    ("warning", [82, 85], [(2, "opened", "W", False)]),
    ("escalation", [82, 85, 92, 95], [(2, "opened", "W", False), (4, "escalated", "C", True)]),
    ("dedup", [92, 94, 96, 95, 93], [(2, "opened", "C", True)]),
    ("hysteresis", [82, 85, 78, 72, 70], [(2, "opened", "W", False), (4, "recovery", "", False), (5, "closed", "", False)]),
    (
        "cpu_lifecycle",
        [70, 78, 82, 85, 92, 95, 94, 91, 88, 72, 70],
        [(4, "opened", "W", False), (6, "escalated", "C", True), (10, "recovery", "", False), (11, "closed", "", False)],
    ),
    ("exact_thresholds", [80, 80, 75, 74.99, 74.99], [(2, "opened", "W", False), (4, "recovery", "", False), (5, "closed", "", False)]),
    ("exact_critical", [90, 90], [(2, "opened", "C", True)]),
    ("neutral_breaks_warning", [82, 78, 82], []),
    ("critical_then_warning", [92, 85], [(2, "opened", "W", False)]),
    ("warning_then_critical", [85, 92], []),
    ("no_deescalation", [92, 94, 85, 85], [(2, "opened", "C", True)]),
    ("neutral_keeps_recovery", [82, 85, 72, 78, 70], [(2, "opened", "W", False), (3, "recovery", "", False), (5, "closed", "", False)]),
    ("spike_delays_close", [82, 85, 72, 82, 72, 70], [(2, "opened", "W", False), (3, "recovery", "", False), (6, "closed", "", False)]),
    ("spike_after_close", [82, 85, 72, 70, 82, 70], [(2, "opened", "W", False), (3, "recovery", "", False), (4, "closed", "", False)]),
    ("critical_relapse", [92, 94, 72, 92, 94], [(2, "opened", "C", True), (3, "recovery", "", False), (5, "escalated", "C", False)]),
    (
        "warning_relapse",
        [92, 94, 72, 82, 85, 92, 94],
        [(2, "opened", "C", True), (3, "recovery", "", False), (5, "opened", "W", False), (7, "escalated", "C", False)],
    ),
    (
        "close_rearms",
        [92, 94, 70, 70, 92, 94],
        [(2, "opened", "C", True), (3, "recovery", "", False), (4, "closed", "", False), (6, "opened", "C", True)],
    ),
]


@pytest.mark.parametrize("name,values,expected", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_sequences(spark, name, values, expected):
    assert _short(_events(spark, {"SRV001": values})) == expected
    # the same with every reading in a chunk of its own
    assert _short(_events(spark, {"SRV001": values}, chunk_seconds=5)) == expected


def test_thermal_lifecycle(spark):
    temp = ("OVERHEATING", 38.0, 42.0, 35.0, "°C", "TEMP")
    rows = _events(spark, {"SRV002": [30, 37, 39, 40, 43, 44, 43, 38, 34, 33]}, rule=temp)
    assert _short(rows) == [
        (4, "opened", "W", False), (6, "escalated", "C", True), (9, "recovery", "", False), (10, "closed", "", False)
    ]


def test_counters_survive_timeout(spark):
    # 85, 85, thirty minutes of silence, 85
    seq = [(0, 85), (5, 85), (5 + 1800, 85)]
    rows = _events(spark, {"SRV001": seq})
    assert _short(rows) == [(2, "opened", "W", False), (2, "timeout", "", False), (3, "opened", "W", False)]
    assert rows[0]["incident_id"] != rows[2]["incident_id"]
    assert rows[1]["incident_id"] == rows[0]["incident_id"]
    assert rows[1]["message"] == (
        "INCIDENT CLOSED (State Timeout): No telemetry received for server SRV001 "
        "on incident CPU_OVERLOAD for over 30 minutes."
    )


def test_sweep_timeout(spark):
    rows = _events(spark, {"SRV001": [85, 85]}, as_of=35 * 60 + 10)
    assert _short(rows) == [(2, "opened", "W", False), (2, "timeout", "", False)]
    # a sweep less than the timeout after the last reading closes nothing
    rows = _events(spark, {"SRV001": [85, 85]}, as_of=60)
    assert _short(rows) == [(2, "opened", "W", False)]


def test_ids_are_per_key_and_unique(spark):
    rows = _events(spark, {"SRV001": [85, 85], "SRV002": [85, 85]})
    ids = [r["incident_id"] for r in rows]
    assert ids == ["INC-20260825-SRV001-CPU-0001", "INC-20260825-SRV002-CPU-0001"]


def test_messages(spark):
    rows = _events(spark, {"SRV001": [82, 85, 92, 95, 72, 70]})
    opened, escalated, recovery, closed = [r["message"] for r in rows]
    assert opened == "WARNING CPU OVERLOAD\nServer: SRV001\nRack: RACK01\nCurrent: 85.0%\nThreshold: 80.0%\nStatus: OPEN"
    assert escalated.startswith("CRITICAL CPU OVERLOAD\n") and "Threshold: 90.0%" in escalated
    assert recovery == (
        "RECOVERY STARTED: CPU_OVERLOAD on server SRV001 (RACK01). Current value 72.0% "
        "fell below recovery threshold (75.0%)."
    )
    assert closed == (
        "RECOVERY RESOLVED: CPU OVERLOAD on server SRV001 (RACK01). Current value 70.0% "
        "is back within normal operational limits."
    )
    # recovery and close events repeat the incident's threshold
    assert [r["threshold"] for r in rows] == [80.0, 90.0, 90.0, 90.0]


def _model_events(seq, config, as_of):
    evs, phases = run_key(
        seq, 80.0, 90.0, 75.0,
        kc=config.critical_confirmations, kw=config.warning_confirmations, kr=config.recovery_confirmations,
        timeout_seconds=None if config.timeout_minutes is None else config.timeout_minutes * 60,
        as_of=as_of,
    )
    out = [(e["pos"], e["event_type"], e["timeout"], e["severity"], e["notify"], e["seq"]) for e in evs]
    return out, phases


@pytest.mark.parametrize("chunk_seconds", [None, 45, 3600], ids=["one_chunk", "tiny_chunks", "hour_chunks"])
@pytest.mark.parametrize(
    "config",
    [
        DEFAULT_INCIDENTS,
        IncidentConfig(critical_confirmations=1, warning_confirmations=3, recovery_confirmations=1),
        IncidentConfig(critical_confirmations=3, warning_confirmations=1, recovery_confirmations=3, timeout_minutes=None),
    ],
    ids=["defaults", "k131", "k313_no_timeout"],
)
def test_random_sequences_match_model(spark, config, chunk_seconds):
    rng = random.Random(7)
    seqs = {}
    choices = [95.0, 91.0, 90.0, 85.0, 80.0, 79.0, 75.0, 74.99, 60.0]
    for k in range(60):
        t = 0.0
        seq = []
        for _ in range(rng.randint(1, 40)):
            t += rng.choice([5.0, 5.0, 5.0, 10.0, 600.0, 1800.0, 2400.0])
            seq.append((t, rng.choice(choices)))
        seqs[f"SRV{k:03d}"] = seq
    as_of = 200_000.0
    phased, events = _detect(spark, seqs, config=config, as_of=as_of, chunk_seconds=chunk_seconds)
    dense = _dense(phased)
    got_events = {}
    for r in events.select("server_id", "pos", "event_type", "is_timeout", "severity", "notification_required", "seq").collect():
        got_events.setdefault(r.server_id, []).append(
            (dense[r.server_id][r.pos], r.event_type, r.is_timeout, r.severity, r.notification_required, r.seq)
        )
    got_phases = {}
    for r in phased.select("server_id", "pos", "phase", "timed_out", "crit_count", "warn_count", "rec_count").collect():
        got_phases.setdefault(r.server_id, {})[dense[r.server_id][r.pos]] = (
            r.phase, r.timed_out, r.crit_count, r.warn_count, r.rec_count
        )
    ids = {}
    for r in events.select("server_id", "pos", "sub", "event_type", "incident_id", "first_seen", "seq").collect():
        ids.setdefault(r.server_id, []).append((dense[r.server_id][r.pos], r.sub, r))
    for server, seq in seqs.items():
        want_events, want_phases = _model_events(seq, config, as_of)
        got = sorted(got_events.get(server, []), key=lambda e: (e[0], e[2]))
        assert got == want_events, server
        # every event carries the ID and opening time of the key's latest opening
        opened_at = {}
        for pos, _, r in sorted(ids.get(server, []), key=lambda x: (x[0], x[1])):
            if r.event_type == "INCIDENT_OPENED":
                opened_at[r.seq] = BASE + dt.timedelta(seconds=seq[pos - 1][0])
            when = opened_at[r.seq]
            assert r.incident_id == f"INC-{when:%Y%m%d}-{server}-CPU-{r.seq:04d}", (server, pos)
            assert r.first_seen == when.strftime("%Y-%m-%dT%H:%M:%SZ"), (server, pos)
        assert [got_phases[server][i + 1] for i in range(len(seq))] == list(want_phases), server


def test_more_rule_values_make_more_tasks(spark, data_dir):
    """Each key and hour stays in one task, and no later step deals the rows anew."""
    values = rules.with_band(rules.rule_values(tables.valid(spark, f"{data_dir}/sf0.01")))
    dealt = incidents.spread(values, task_rows=500)
    assert incidents.confirmation_counts(dealt).rdd.getNumPartitions() == values.count() // 500 > 8
    assert incidents.confirmation_counts(dealt).exceptAll(incidents.confirmation_counts(values)).count() == 0


@pytest.mark.parametrize("chunk_seconds", [300, 3600])
def test_decisive_readings_make_all_events(spark, chunk_seconds):
    rng = random.Random(11)
    seqs = {}
    for k in range(40):
        t, seq = 0.0, []
        while len(seq) < 150:
            value = rng.choice([95.0, 85.0, 78.0, 60.0, 60.0])
            for _ in range(rng.choice([1, 2, 3, 4, 40])):
                t += rng.choice([5.0] * 30 + [1800.0])
                seq.append((t, value if rng.random() < 0.95 else 78.0))
        seqs[f"SRV{k:03d}"] = seq
    columns = "server_id string, rack_id string, timestamp timestamp, incident_type string, value double, warning_threshold double, "
    columns += "critical_threshold double, recovery_threshold double, unit string, code string, rule_order int"
    banded = rules.with_band(spark.createDataFrame(_rule_rows(seqs), columns))
    counted = incidents.confirmation_counts(banded, chunk_seconds).localCheckpoint()
    decisive = incidents.decisive_rows(counted, 3).localCheckpoint()
    assert decisive.count() < 0.6 * counted.count()
    as_of = F.lit(BASE + dt.timedelta(days=2))
    for n in (1, 2, 3):
        config = IncidentConfig(critical_confirmations=n, warning_confirmations=n, recovery_confirmations=n)
        found, expected = (incidents.frames_from_counts(rows, config, as_of)[1] for rows in (decisive, counted))
        assert found.columns == expected.columns and expected.count() > 100
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))

"""Planning reports against second-by-second versions, on readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackwatch.config import METRICS, STANDARD_RULES, TELEMETRY_SCHEMA
from rackwatch.operators import capacity, history, incident_reports
from rackwatch.operators.incidents import EVENT_SCHEMA, OPENED
from rackwatch.session import new_work_dir
from rackwatch.sources.tables import INVENTORY_SCHEMA

START = dt.datetime(2026, 3, 1, 22, 30, tzinfo=dt.timezone.utc)
MIDNIGHT = 5400  # seconds from START


def _at(second: int) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def readings():
    """(server, second, rack, watts, critical): silences of just under and exactly half an hour, racks that change."""
    rng, rows = random.Random(5), []
    for server in "ABCD":
        second = rng.randrange(600)
        while second < 12000:
            rows.append((server, second, rng.choice("XXXY"), rng.randrange(25000, 85000) / 100, rng.random() < 0.3))
            second += rng.choice([1, 5, 60, 700, 1799, 1800, 2500])
    return rows


def _table(spark, readings):
    rows = [(_at(s), server, rack, *[watts if m == "power_consumption" else 50.0 for m in METRICS]) for server, s, rack, watts, _ in readings]
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def _seconds(readings):
    """Each second with the reading that holds in it, per server."""
    by_server = defaultdict(list)
    for row in sorted(readings):
        by_server[row[0]].append(row)
    for rows in by_server.values():
        for row, after in zip(rows, rows[1:]):
            if after[1] - row[1] < 1800:
                yield from ((second, row) for second in range(row[1], after[1]))


@pytest.mark.parametrize("slice_seconds", [60, 600, 3600])
def test_power_second_by_second(spark, readings, slice_seconds):
    draw, servers = defaultdict(lambda: defaultdict(float)), defaultdict(set)
    for second, (server, _, rack, watts, _) in _seconds(readings):
        key = rack, _at(second).replace(minute=0, second=0)
        draw[key][_at(second)] += watts
        servers[key].add(server)
    found = {(r.rack_id, r.hour.astimezone(dt.timezone.utc)): r for r in capacity.rack_power(_table(spark, readings), slice_seconds).collect()}
    assert found.keys() == draw.keys()
    for key, row in found.items():
        assert row.energy_kwh == pytest.approx(sum(draw[key].values()) / 3.6e6)
        assert row.peak_watts == pytest.approx(max(draw[key].values()))
        assert draw[key][row.peak_at.astimezone(dt.timezone.utc)] == pytest.approx(row.peak_watts)
        assert row.servers == len(servers[key])


def test_availability_second_by_second(spark, readings):
    service = [("A", None, None), ("B", 900, 4000), ("B", 3000, 7000), ("B", 3000, 7000), ("C", 6000, None), ("E", None, 100), ("D", 500, 500)]
    inventory = spark.createDataFrame(
        [(s, "X", None, "p", None if a is None else _at(a), None if b is None else _at(b)) for s, a, b in service], INVENTORY_SCHEMA
    )
    states = spark.createDataFrame([(s, _at(t), c) for s, t, _, _, c in readings], "server_id string, timestamp timestamp, critical boolean")
    expected = defaultdict(lambda: [0, 0, 0])
    holds = {(row[0], second): row[4] for second, row in _seconds(readings)}
    for server in {s for s, _, _ in service}:
        for second in range(MIDNIGHT - 86400, MIDNIGHT + 86400):
            if any(s == server and (a is None or a <= second) and (b is None or second < b) for s, a, b in service):
                total = expected[server, _at(second).date()]
                total[0] += 1
                total[1] += (server, second) in holds
                total[2] += holds.get((server, second), False)
    found = {(r.server_id, r.date): r for r in capacity.availability(states, inventory).collect()}
    assert found.keys() == expected.keys()
    for key, (whole, reported, critical) in expected.items():
        assert tuple(found[key])[2:] == pytest.approx((whole, reported, critical, (reported - critical) / whole))


def test_more_readings_make_more_tasks(spark, readings, capsys):
    """No step of the availability report holds more of a larger table in one task, and its rows stay the same."""
    states = spark.createDataFrame([(s, _at(t), c) for s, t, _, _, c in readings], "server_id string, timestamp timestamp, critical boolean")
    inventory = spark.createDataFrame([(s, "X", None, "p", None, None) for s in "ABCDE"], INVENTORY_SCHEMA)
    spread = capacity.availability(states, inventory, task_rows=3)
    spread.explain()
    assert capsys.readouterr().out.count(f", {len(readings) // 3}), REPARTITION_BY_NUM") == 2  # once by hour of the reading, once by slice
    assert set(spread.collect()) == set(capacity.availability(states, inventory).collect())


def test_percentiles_come_from_summaries_that_late_readings_renew(spark):
    rng = np.random.default_rng(3)
    rows = [(_at(int(i)), f"S{i % 3}", f"R{i % 2}", *[float(v) for v in rng.normal(50, 9, len(METRICS)).round(2)]) for i in range(9000)]
    late = [row for row in rows if row[0].hour == 23 and row[0].minute < 20]
    base = new_work_dir(spark, "capacity-test")
    written = []
    for part in ([row for row in rows if row not in late], late, []):
        part = spark.createDataFrame(part, TELEMETRY_SCHEMA)
        history.merge_readings(part, f"{base}/readings")
        capacity.renew_summaries(history.read_history(spark, f"{base}/readings"), part, f"{base}/summaries")
        files = spark.read.schema(capacity.SUMMARY).parquet(f"{base}/summaries").select("hour", F.input_file_name().alias("f")).distinct()
        written.append({(r.hour, r.f) for r in files.collect()})
    assert {hour for hour, _ in written[1] - written[0]} == {int(_at(1800).timestamp()) // 3600}
    assert written[2] == written[1]

    groups = defaultdict(list)
    for row in rows:
        for key in (("server", row[1]), ("rack", row[2]), ("fleet", "*")):
            for metric, value in zip(METRICS, row[3:]):
                groups[*key, row[0].date(), metric].append(value)
    found = capacity.capacity_report(spark.read.schema(capacity.SUMMARY).parquet(f"{base}/summaries")).collect()
    assert {tuple(r)[:4] for r in found} == groups.keys() and len(found) == len(groups)
    for row in found:
        values = np.array(groups[tuple(row)[:4]])
        assert (row.readings, row.maximum) == (len(values), values.max())
        assert row.average == pytest.approx(values.mean())
        assert row.p50 <= row.p95 <= row.p99 <= row.maximum
        for name, share in capacity.SHARES.items():
            assert (values < row[name]).mean() - 0.01 <= share <= (values <= row[name]).mean() + 0.01


def test_cascades_against_every_pair(spark, readings, capsys):
    rng, kinds = random.Random(8), [rule.incident_type for rule in STANDARD_RULES][:4]
    openings = sorted({(s, rng.choice(kinds), t + rng.choice([0, 0, 1])) for s, t, *_ in readings if rng.random() < 0.6})
    blank = dict.fromkeys(EVENT_SCHEMA.fieldNames())
    events = spark.createDataFrame(
        [tuple({**blank, "server_id": s, "incident_type": k, "timestamp": _at(t).strftime("%Y-%m-%dT%H:%M:%SZ"), "event_type": OPENED}.values()) for s, k, t in openings],
        EVENT_SCHEMA,
    )

    def delays(points, kind):
        """Seconds from each (server, second) to the first opening of the kind within ten minutes."""
        later = [[t - at for s, k, t in openings if s == server and k == kind and 0 < t - at <= 600] for server, at in points]
        return [min(found) for found in later if found]

    found = incident_reports.incident_cascades(events, _table(spark, readings)).collect()
    spread = incident_reports.incident_cascades(events, _table(spark, readings), task_rows=3)
    spread.explain()
    assert f", {len(readings) // 3}), REPARTITION_BY_NUM" in capsys.readouterr().out  # more readings make more tasks
    assert set(spread.collect()) == set(found)
    assert len({(r.first_type, r.next_type) for r in found}) == len(found) == 20
    for row in found:
        first = [(s, t) for s, k, t in openings if k == row.first_type]
        after = delays(first, row.next_type)
        usual = len(delays([(r[0], r[1]) for r in readings], row.next_type)) / len(readings)
        assert (row.incidents, row.followed) == (len(first), len(after))
        assert row.usual_share == pytest.approx(usual)
        assert row.median_delay_seconds == (np.median(after) if after else None)
        assert row.followed_share == (pytest.approx(len(after) / len(first)) if first else None)
        assert row.lift == (pytest.approx(len(after) / len(first) / usual) if first and usual else None)
    assert any(row.followed for row in found)

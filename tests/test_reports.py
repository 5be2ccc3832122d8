"""Reports checked against brute-force Python over the same small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rackwatch.functions.formats import parse_utc_text
from rackwatch.operators import audits, incident_reports, windows
from rackwatch.plans import tables as t
from rackwatch.sources import tables as src
from rackwatch.streaming import maintenance

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$")


def _py_parse(value: bytes | None):
    """Reading time and server of a message, as the lenient parser reads them."""
    if not value:
        return None, None, None
    try:
        obj = json.loads(value.decode())
    except (ValueError, UnicodeDecodeError):
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None
    ts = obj.get("timestamp")
    when = None
    if isinstance(ts, str) and ISO.match(ts):
        text = ts if re.search(r"(Z|[+-]\d{2}:?\d{2})$", ts) else ts + "Z"
        text = re.sub(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})($|[Z+-])", r"\1:00\2", text).replace("Z", "+00:00")
        try:
            when = dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            when = None
    sid = obj.get("server_id")
    return when, sid if isinstance(sid, str) else None, obj


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def feed_rows(spark, root):
    return src.read_feed(spark, root).collect()


def test_census_estimates_within_five_percent(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        valid = t.valid(spark, os.path.join(data_dir, scale))
        exact = valid.groupBy(windows.utc_hour(F.col("timestamp")).alias("hour")).agg(
            F.count_distinct("server_id").alias("s"), F.count_distinct("rack_id").alias("r")
        )
        approx = windows.fleet_census_approx(valid)
        rows = approx.join(exact, "hour").collect()
        assert len(rows) == approx.count() == exact.count()
        for r in rows:
            assert abs(r.servers_approx - r.s) <= 0.05 * r.s
            assert abs(r.racks_approx - r.r) <= 0.05 * r.r


def test_feed_lag(spark, root, feed_rows):
    got = {r.partition: r for r in audits.feed_lag(src.read_feed(spark, root)).collect()}
    want = defaultdict(lambda: {"n": 0, "lags": [], "producers": set()})
    for m in feed_rows:
        w = want[m.partition]
        w["n"] += 1
        when, _, _ = _py_parse(m.value)
        if when is not None:
            w["lags"].append((m.timestamp - when).total_seconds())
        for h in m.headers or []:
            if h.key == "producer":
                w["producers"].add(bytes(h.value).decode())
    assert set(got) == set(want)
    for p, w in want.items():
        g = got[p]
        assert g.messages == w["n"] and g.timed == len(w["lags"])
        assert g.max_lag_seconds == pytest.approx(max(w["lags"]))
        assert g.avg_lag_seconds == pytest.approx(sum(w["lags"]) / len(w["lags"]))
        assert g.late_messages == sum(1 for x in w["lags"] if x > 600)
        assert g.producers == len(w["producers"])


def test_coverage_audit(spark, root, feed_rows):
    got = {(r.server_id, r.issue): r.feeds for r in t.coverage_audit_report(spark, root).collect()}
    feeds = defaultdict(set)
    reported = set()
    for m in feed_rows:
        _, sid, _ = _py_parse(m.value)
        if sid:
            reported.add(sid)
            for h in m.headers or []:
                if h.key == "producer":
                    feeds[sid].add(bytes(h.value).decode())
    want = {(s, "multiple_feeds"): sorted(f) for s, f in feeds.items() if len(f) >= 2}
    for r in src.read_inventory(spark, root).collect():
        if r.decommissioned_at is None and r.server_id not in reported:
            want[(r.server_id, "not_reported")] = []
    assert got == want


def test_watermark_late_data(spark, root, feed_rows):
    got = {(r.partition, r.offset): r.lateness_seconds for r in t.watermark_late_data_report(spark, root).collect()}
    valid = {(r.partition, r.offset) for r in audits.valid_messages(src.read_feed(spark, root)).collect()}
    msgs = []
    for m in feed_rows:
        if (m.partition, m.offset) in valid:
            when, _, _ = _py_parse(m.value)
            msgs.append((m.timestamp, m.partition, m.offset, when))
    msgs.sort(key=lambda x: (x[0], x[1], x[2]))
    seen = None
    want = {}
    for arrival, part, off, when in msgs:
        if seen is not None and when < seen - dt.timedelta(minutes=10):
            want[(part, off)] = (seen - when).total_seconds()
        seen = when if seen is None else max(seen, when)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)
    # one range, and many small ranges whose maxima carry into later ones
    for parts in (1, 61):
        split = audits.watermark_late_data(src.read_feed(spark, root), ranges=parts)
        assert {(r.partition, r.offset): r.lateness_seconds for r in split.collect()} == got


def test_incident_rollups_agree_with_events(spark, root):
    events = t.incident_events(spark, root).collect()
    durations = {r.incident_id: r for r in incident_reports.incident_durations(spark.createDataFrame(events)).collect()}
    by_id = defaultdict(list)
    for e in events:
        by_id[e.incident_id].append(e)
    assert set(durations) == set(by_id)
    for iid, evs in by_id.items():
        d = durations[iid]
        closes = [e for e in evs if e.event_type == "INCIDENT_CLOSED"]
        assert d.peak_severity == ("CRITICAL" if any(e.severity == "CRITICAL" for e in evs) else "WARNING")
        assert (d.closed_by is None) == (not closes)
        if closes:
            assert d.closed_by == ("timeout" if closes[0].rack_id == "UNKNOWN" else "recovery")
            assert d.duration_seconds >= 0
    rollup = incident_reports.rack_incident_rollup(spark.createDataFrame(events)).collect()
    assert sum(r.opened for r in rollup) == sum(1 for e in events if e.event_type == "INCIDENT_OPENED")
    assert sum(r.notifications for r in rollup) == sum(1 for e in events if e.notification_required)
    # one notification per episode
    episodes = t.dedup_notifications_report(spark, root).collect()
    assert sum(1 for e in episodes if e.notified_at is not None) == sum(1 for e in events if e.notification_required)


def test_open_incidents_upserts_are_idempotent(spark, root, tmp_path):
    events = t.incident_events(spark, root).filter(~F.col("message").startswith("INCIDENT CLOSED (State"))
    ordered = events.withColumn("_t", parse_utc_text(F.col("timestamp")))
    cut = ordered.agg(F.percentile_approx(F.unix_seconds("_t"), 0.5)).first()[0]
    first = ordered.filter(F.unix_seconds("_t") < cut).drop("_t")
    second = ordered.filter(F.unix_seconds("_t") >= cut).drop("_t")
    table = str(tmp_path / "open")
    maintenance.upsert_open_incidents(spark, table, first, 0)
    maintenance.upsert_open_incidents(spark, table, second, 1)
    once = sorted(tuple(r) for r in maintenance.read_open_incidents(spark, table).collect())
    maintenance.upsert_open_incidents(spark, table, second, 1)  # replay of batch 1
    again = sorted(tuple(r) for r in maintenance.read_open_incidents(spark, table).collect())
    assert once == again
    # the same as replaying all events in order
    last = {}
    for e in sorted(events.collect(), key=lambda e: (e.timestamp.replace("Z", ""), e.event_type == "INCIDENT_CLOSED")):
        last[e.incident_id] = e
    want = sorted(
        (i, e.server_id, e.incident_type, e.rack_id, e.severity, e.status, e.first_seen, e.last_seen,
         e.current_value, e.threshold)
        for i, e in last.items() if e.event_type != "INCIDENT_CLOSED"
    )
    assert once == want


def test_shard_ranges(spark):
    inventory = spark.createDataFrame(
        [(f"SRV{n:03d}", "RACK01", None, None, None, None) for n in range(1, 21)] + [("srv999", "RACK01", None, None, None, None)],
        src.INVENTORY_SCHEMA,
    )
    got = audits.shard_ranges(inventory, 3).collect()
    sizes = Counter(r.shard for r in got)
    assert [sizes[k] for k in range(3)] == [7, 7, 6]
    assert {(r.shard, r.shard_first, r.shard_last) for r in got} == {(0, 1, 7), (1, 8, 14), (2, 15, 20)}
    # tiny buckets of server numbers give the same shards
    small = audits.shard_ranges(inventory, 3, bucket_size=3).collect()
    assert {(r.server_id, r.shard) for r in small} == {(r.server_id, r.shard) for r in got}
    four = audits.shard_ranges(inventory, 4).collect()
    assert {(r.shard, r.shard_first, r.shard_last) for r in four} == {(0, 1, 5), (1, 6, 10), (2, 11, 15), (3, 16, 20)}
    with pytest.raises(ValueError):
        audits.shard_ranges(inventory, 0)
    assert not any(math.isnan(r.number) for r in got)


def test_strict_split_tables(spark, data_dir, tmp_path):
    """The written split equals the in-memory one, and together the two
    sides hold every message of the topic."""
    from rackwatch.sources.topic import parse_strict

    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, scale)
        target = str(tmp_path / scale / "messages")
        rejected = t.rejected_messages_report(spark, folder, output_path=target)
        accepted = t._read_part(spark, f"{target}/accepted=true", t.TELEMETRY_SCHEMA)
        messages = src.read_feed(spark, folder)
        assert accepted.count() + rejected.count() == messages.count()
        want_ok, want_bad = parse_strict(messages)
        got = Counter((r.partition, r.offset, r.reason) for r in rejected.collect())
        assert got == Counter((r.partition, r.offset, r.reason) for r in want_bad.collect())
        assert all(reason for _, _, reason in got)
        assert accepted.count() == want_ok.count()

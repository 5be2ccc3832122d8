"""Per-server series operators against brute-force versions, with chunks
small enough that every carry between chunks is exercised."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from rackwatch.config import TELEMETRY_SCHEMA
from rackwatch.operators import series

BASE = dt.datetime(2026, 5, 3, 1, 0, 0)


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(5)
    rows = []
    for s in range(6):
        t = 0.0
        for _ in range(rng.randint(1, 80)):
            t += rng.choice([1.0, 5.0, 5.0, 30.0, 400.0, 1800.0, 2500.0])
            cpu = round(rng.uniform(0, 100), 2)
            temp = round(rng.uniform(18, 50), 2)
            rows.append((BASE + dt.timedelta(seconds=t), f"SRV{s:03d}", "RACK01", cpu, 50.0, 45.0, 200.0,
                         150.0, temp, 350.0, 3000.0, 100.0, 50.0))
    # a repeated reading and a differing reading at the same time
    rows.append(rows[5])
    rows.append((rows[9][0], rows[9][1], "RACK01", 1.0, 50.0, 45.0, 200.0, 150.0, 30.0, 350.0, 3000.0, 100.0, 50.0))
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMA)
    pdf = pd.DataFrame(rows, columns=TELEMETRY_SCHEMA.fieldNames())
    return df, pdf


@pytest.mark.parametrize("chunk", [60, 3600])
def test_event_time_order(readings, chunk):
    df, pdf = readings
    got = series.event_time_order(df, chunk_seconds=chunk).toPandas()
    for server, g in got.groupby("server_id"):
        g = g.sort_values("seq")
        assert list(g["seq"]) == list(range(1, len(g) + 1))
        assert g["timestamp"].is_monotonic_increasing
        assert len(g) == (pdf["server_id"] == server).sum()


def _pairs(pdf):
    out = []
    for server, g in pdf.sort_values(["server_id", "timestamp"], kind="mergesort").groupby("server_id"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            out.append((server, g.timestamp[i - 1], g.timestamp[i]))
    return out


@pytest.mark.parametrize("chunk", [60, 3600])
def test_step_jumps(readings, chunk):
    df, pdf = readings
    # drop the differing same-time reading, whose pairs are left open
    ties = pdf.duplicated(["server_id", "timestamp"], keep=False) & ~pdf.duplicated(keep=False)
    clean = pdf[~ties]
    got = series.step_jumps(df.join(df.sparkSession.createDataFrame(clean), TELEMETRY_SCHEMA.fieldNames(), "left_semi"),
                            chunk_seconds=chunk).toPandas()
    want = []
    for server, g in clean.sort_values(["server_id", "timestamp"], kind="mergesort").groupby("server_id"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            dc = g.cpu_utilization[i] - g.cpu_utilization[i - 1]
            dtp = g.temperature[i] - g.temperature[i - 1]
            if abs(dc) >= 15 or abs(dtp) >= 5:
                want.append((server, g.timestamp[i - 1], g.timestamp[i], round(dc, 6), round(dtp, 6)))
    have = [(r.server_id, r.prev_timestamp, r.timestamp, round(r.cpu_delta, 6), round(r.temperature_delta, 6))
            for r in got.itertuples()]
    assert sorted(have) == sorted(want)


@pytest.mark.parametrize("chunk", [60, 3600])
def test_sample_gaps(readings, chunk):
    df, pdf = readings
    got = series.sample_gaps(df, chunk_seconds=chunk).toPandas()
    want = []
    for server, g in pdf.drop_duplicates(["server_id", "timestamp"]).sort_values("timestamp").groupby("server_id"):
        ts = list(g.timestamp)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() >= 1800:
                want.append((server, a, b, (b - a).total_seconds()))
    have = [(r.server_id, r.gap_start, r.gap_end, r.gap_seconds) for r in got.itertuples()]
    assert sorted(have) == sorted(want)


@pytest.mark.parametrize("chunk", [60, 3600])
def test_smooth_metric(readings, chunk):
    df, pdf = readings
    ties = pdf.duplicated(["server_id", "timestamp"], keep=False) & ~pdf.duplicated(keep=False)
    clean = pdf[~ties]
    got = series.smooth_metric(
        df.join(df.sparkSession.createDataFrame(clean), TELEMETRY_SCHEMA.fieldNames(), "left_semi"),
        chunk_seconds=chunk,
    ).toPandas()
    for server, g in clean.sort_values(["server_id", "timestamp"], kind="mergesort").groupby("server_id"):
        s = None
        want = []
        for x in g.cpu_utilization:
            s = x if s is None else 0.85 * s + 0.15 * x
            want.append(s)
        have = got[got.server_id == server].sort_values(["timestamp", "value"], kind="mergesort")["smoothed"]
        assert list(have) == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_duplicate_samples(readings):
    df, pdf = readings
    got = {(r.server_id, r.timestamp): (r.copies, r.identical) for r in series.duplicate_samples(df).collect()}
    assert len(got) == 2
    assert sorted(v for v in got.values()) == [(2, False), (2, True)]

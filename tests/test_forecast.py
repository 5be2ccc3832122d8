"""The risk forecast: what counts as followed, what it may look at, what it learns."""

import datetime as dt
import re

from pyspark.sql import functions as F

from rackwatch.config import METRICS, TELEMETRY_SCHEMA
from rackwatch.operators import forecast

START = dt.datetime(2026, 5, 3, 10, 50, tzinfo=dt.timezone.utc)  # so that the readings cross a full hour
HEALTHY = {m: 30.0 for m in METRICS} | {"temperature": 20.0, "power_consumption": 300.0, "fan_speed": 3000.0}


def _readings(spark, cpu, server="SRV001"):
    """One reading a minute with these CPU values."""
    rows = [
        (START + dt.timedelta(minutes=i), server, "RACK01", *[(HEALTHY | {"cpu_utilization": value})[m] for m in METRICS])
        for i, value in enumerate(cpu)
    ]
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def _by_minute(found):
    minute = (F.unix_seconds("timestamp") - int(START.timestamp())) / 60
    return {int(r["minute"]): r for r in found.withColumn("minute", minute).collect()}


def test_readings_before_a_notification_and_inside_incidents(spark):
    # the second reading of 95 confirms the incident at minute 15; it closes at minute 19
    found = _by_minute(forecast.labelled_readings(_readings(spark, [50.0] * 14 + [95.0, 95.0, 95.0, 95.0, 60.0, 60.0, 60.0])))
    assert sorted(found) == [*range(15), 20]
    assert [m for m, r in found.items() if r["followed"]] == list(range(5, 15))


def test_features_do_not_look_ahead(spark):
    cpu = [40.0 + i for i in range(25)]
    whole = _by_minute(forecast.labelled_readings(_readings(spark, cpu)))
    part = _by_minute(forecast.labelled_readings(_readings(spark, cpu[:15])))
    for minute, row in part.items():
        assert [row[c] for c in forecast.FEATURES] == [whole[minute][c] for c in forecast.FEATURES]
    last_ten = [value / 90 for value in cpu[4:15]]
    assert abs(part[14]["average"] - sum(last_ten) / 11) < 1e-9
    assert abs(part[14]["rise"] - 10 / 90) < 1e-9


def test_work_grows_with_the_readings(spark):
    """Running values start at a window's first row; Spark works out those of other frames anew for each row."""
    plan = forecast.labelled_readings(_readings(spark, [50.0]))._jdf.queryExecution().toString()
    frames = re.findall(r"specifiedwindowframe\(\w+, (\S+)\(\)", plan)
    assert set(frames) == {"unboundedpreceding$"}


def test_learns_what_comes_before_notifications(spark):
    rows = [(float(i % 2), 0.5, 0.5, 0.0, i % 2 == 0) for i in range(2000)]  # low values are followed here
    readings = spark.createDataFrame(rows, "now double, average double, highest double, rise double, followed boolean")
    readings = readings.withColumn("server_id", F.lit("SRV001")).withColumn("timestamp", F.lit(START))
    risks = {r["followed"]: r["risk"] for r in forecast.forecast(readings, forecast.learn_risk(readings, ridge=1.0)).distinct().collect()}
    assert risks[True] > 0.7 > 0.3 > risks[False]


def test_nothing_to_learn_from(spark):
    empty = forecast.labelled_readings(_readings(spark, []))
    assert empty.count() == 0
    assert forecast.learn_risk(empty) == list(forecast.PRIOR)

"""The history table and the hardware-fault report against plain Python."""

import numpy as np
from pyspark.sql import functions as F

from rackwatch.config import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA
from rackwatch.operators import audits, faults, history
from rackwatch.plans import tables as plans
from rackwatch.session import new_work_dir


def _inputs(spark, root):
    landed = plans.valid(spark, root).select(*TELEMETRY_COLUMNS)
    return landed, audits.valid_messages(plans.feed(spark, root)).select(*TELEMETRY_COLUMNS)


def test_history_holds_each_reading_once_in_any_order(spark, data_dir):
    landed, feed = _inputs(spark, f"{data_dir}/sf0.001")
    moved = feed.where("minute(timestamp) = 0").withColumn("rack_id", F.lit("RACK"))  # copies that differ: a lesser rack
    expected = {}
    for row in [tuple(r) for part in (landed, feed, moved) for r in part.collect()]:
        key = (row[1], row[0])
        expected[key] = min(expected.get(key, row), row, key=lambda r: r[2:])

    for order in ([landed, feed, moved, feed], [moved, feed, landed]):
        path = f"{new_work_dir(spark, 'history')}/readings"
        for part in order:
            history.merge_readings(part, path)
        rows = history.read_history(spark, path).collect()
        assert len(rows) == len(expected) > 0
        assert {(r.server_id, r.timestamp): tuple(r)[:-1] for r in rows} == expected
        assert all(r.date == r.timestamp.date() for r in rows)


def test_faults_lie_far_from_the_learned_line(spark, data_dir):
    landed, feed = _inputs(spark, f"{data_dir}/sf0.001")
    known = landed.toPandas()
    found = faults.hardware_faults(feed, faults.learn_load_lines(landed)).toPandas()
    assert len(found) == 3 * feed.count() > 0
    today = feed.toPandas()
    for metric, load in faults.DRIVERS.items():
        slope, base = np.polyfit(known[load], known[metric], 1)
        spread = np.median(np.abs(known[metric] - base - slope * known[load]))
        rows = found[found["metric"] == metric]
        assert np.allclose(np.sort(rows["expected"]), np.sort(base + slope * today[load]))
        assert np.allclose(rows["spread"], spread, rtol=0.01)
        assert (rows["fault"] == (np.abs(rows["value"] - rows["expected"]) > 6 * rows["spread"])).all()


def test_nothing_learned_gives_no_verdict(spark, data_dir):
    landed, _ = _inputs(spark, f"{data_dir}/sf0.001")
    nothing = faults.learn_load_lines(spark.createDataFrame([], TELEMETRY_SCHEMA))
    found = faults.hardware_faults(landed, nothing)
    assert found.where("expected IS NULL AND spread IS NULL AND fault IS NULL").count() == 3 * landed.count() > 0

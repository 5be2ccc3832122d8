"""Physical plans: table jobs stay JVM-side and never funnel data through
one partition."""

from __future__ import annotations

import os

import pytest

from rackwatch.operators import audits
from rackwatch.plans import tables as t

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [t.incident_events, t.incident_state_report, t.server_cpu_report, t.rack_thermal_report, t.step_jumps_report],
)
def test_no_python_and_no_single_partition(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # the only single-partition exchange allowed is the one-row sweep time
    assert plan.count("SinglePartition") <= 1, plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    # feed_lag needs the value, partition, time and headers, never the key or offset
    plan = _plan(t.feed_lag_report(spark, os.path.join(data_dir, "sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("key:binary" not in line and "offset:bigint" not in line for line in read)


def test_topic_is_parsed_once(spark, data_dir):
    valid = audits.valid_messages(t.feed(spark, os.path.join(data_dir, "sf0.001")))
    assert _plan(valid).count("from_json") == 1

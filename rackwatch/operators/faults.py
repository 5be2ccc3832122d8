"""Hardware faults: readings in which power, temperature or fan speed no longer
follow the load as they did before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# metric: what drives it
DRIVERS = {"power_consumption": "cpu_utilization", "temperature": "cpu_utilization", "fan_speed": "temperature"}
ACCURACY = 100_000  # of the median: its rank is right to one part in this many


def _with_load(readings: DataFrame) -> DataFrame:
    """Three rows per reading: a metric's value and the load that drives it."""
    rows = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(x).alias("load")) for m, x in DRIVERS.items()]
    return readings.select("server_id", "timestamp", F.inline(F.array(*rows)))


def learn_load_lines(readings: DataFrame) -> DataFrame:
    """Per metric its least-squares line over the load, and the ``spread``:
    the median distance of a reading from the line.

    Three rows at most; none without readings.  A load that never changes
    gives a flat line.
    """
    long = _with_load(readings)
    slope = F.coalesce(F.regr_slope("value", "load"), F.lit(0.0))
    lines = long.groupBy("metric").agg(slope.alias("slope"), (F.avg("value") - slope * F.avg("load")).alias("base"))
    distance = F.abs(F.col("value") - F.col("base") - F.col("slope") * F.col("load"))
    return (
        long.join(F.broadcast(lines), "metric")
        .groupBy("metric", "slope", "base")
        .agg(F.percentile_approx(distance, 0.5, ACCURACY).alias("spread"))
    )


def hardware_faults(readings: DataFrame, lines: DataFrame, tolerance: float = 6.0) -> DataFrame:
    """Each reading's power, temperature and fan speed against what its load
    leads to expect.

    ``fault`` marks values more than ``tolerance`` spreads away.  Without
    learned lines, expectation and fault are NULL.
    """
    return (
        _with_load(readings)
        .join(F.broadcast(lines), "metric", "left")
        .withColumn("expected", F.col("base") + F.col("slope") * F.col("load"))
        .select(
            "server_id",
            "timestamp",
            "metric",
            "value",
            "expected",
            "spread",
            (F.abs(F.col("value") - F.col("expected")) > tolerance * F.col("spread")).alias("fault"),
        )
    )

"""Early warning: the risk that a server is about to send a notification.

Each reading is described by how near its worst value comes to a critical
threshold, now and over the minutes before.  A logistic model learns from past
readings which of these were soon followed by a notification.  Its training
passes are plain sums over the readings, so any number of them will do.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.operators import incidents, rules
from rackwatch.session import written

AHEAD = 10 * 60 * 1_000_000  # microseconds: how far the forecast and its look back reach
FEATURES = ("now", "average", "highest", "rise")
PRIOR = (-4.0, 4.0, 0.0, 0.0, 0.0)  # weights to start from: the risk rises with the worst value
START, READING, END = 0, 1, 2  # order of what happens at the same time


def _chunks(first: Column, last: Column) -> Column:
    """One row per ten minutes from ``first`` to ``last``."""
    return F.explode(F.sequence(F.floor(first / AHEAD), F.floor(last / AHEAD))).alias("chunk")


def labelled_readings(valid: DataFrame, config: IncidentConfig = DEFAULT_INCIDENTS) -> DataFrame:
    """Readings with their features and ``followed``: a notification comes within ten minutes.

    Readings from a notification to the close of its incident are left out, as
    there is nothing to warn of.  Features use only the server's readings up to
    that time.  Each ten minutes of a server are handled apart, with the
    incidents and notifications that reach into them.  They also get the readings
    of the ten minutes before, ten minutes later than they were: a reading looks
    back on its own ten minutes up to itself, and on those earlier readings from
    its own time on.  Both are running values, so the work grows with the readings.
    """
    ratios = [rules.metric_value(r.metric_field) / r.critical for r in config.rules]
    now = F.greatest(*ratios) if len(ratios) > 1 else ratios[0]
    readings = written(valid.select("server_id", F.unix_micros("timestamp").alias("time"), now.alias("now")), "forecast-readings")
    values = rules.with_band(rules.rule_values(valid, config.rules))
    _, events = incidents.detection_frames(values, config, incidents.latest_timestamp(valid))
    key = Window.partitionBy("server_id", "incident_type").orderBy(F.desc("pos"), F.desc("sub"))
    time = F.unix_micros("timestamp")
    closed = F.when(F.col("event_type") == incidents.CLOSED, time)
    close = F.last(closed, ignorenulls=True).over(key.rowsBetween(Window.unboundedPreceding, -1))
    alerts = events.select("server_id", "notification_required", time.alias("time"), close.alias("close")).where("notification_required")
    alerts = written(alerts.drop("notification_required"), "forecast-alerts")
    last = readings.select(F.max("time")).scalar()

    time, none = F.col("time"), F.lit(None)
    rows = readings.select("server_id", "now", F.posexplode(F.array(time, time + AHEAD)).alias("earlier", "time")).select(
        "server_id", F.floor(time / AHEAD).alias("chunk"), "time", F.lit(READING).alias("kind"), "now", F.lit(0).alias("open"),
        none.cast("long").alias("alert"), (F.col("earlier") == 0).alias("own"),
    )
    spans = alerts.select("server_id", "time", F.coalesce("close", last, "time").alias("close"))
    spans = spans.select("*", _chunks(time, F.greatest("time", "close")))
    begin = F.greatest(time, F.col("chunk") * AHEAD)

    def mark(df: DataFrame, at: Column, kind: int, change: int, alert: Column) -> DataFrame:
        return df.select(
            "server_id", "chunk", at.alias("time"), F.lit(kind).alias("kind"), none.cast("double").alias("now"),
            F.lit(change).alias("open"), alert.cast("long").alias("alert"), F.lit(False).alias("own"),
        )

    coming = alerts.select("server_id", "time", _chunks(time - AHEAD, time))
    rows = (
        rows.unionByName(mark(spans, begin, START, 1, none))
        .unionByName(mark(spans, F.col("close"), END, -1, none))
        .unionByName(mark(coming, time, START, 0, time))
    )
    # both include the rows of the same time and kind
    chunk = Window.partitionBy("server_id", "chunk")
    until, since = chunk.orderBy("time", "kind"), chunk.orderBy(F.desc("time"), F.desc("kind"))
    measures = {"total": F.sum, "readings": F.count, "highest": F.max, "lowest": F.min}
    own, earlier = F.when(F.col("own"), F.col("now")), F.when(~F.col("own"), F.col("now"))
    looked_back = rows.select(
        "*", F.min("alert").over(since).alias("next"), *[of(earlier).over(since).alias(f"earlier_{name}") for name, of in measures.items()]
    )
    described = looked_back.select(
        "*", F.sum("open").over(until).alias("opened"), *[of(own).over(until).alias(name) for name, of in measures.items()]
    ).withColumns(
        {
            "average": (F.col("total") + F.coalesce("earlier_total", F.lit(0.0))) / (F.col("readings") + F.col("earlier_readings")),
            "highest": F.greatest("highest", "earlier_highest"),
            "lowest": F.least("lowest", "earlier_lowest"),
        }
    )
    return described.where("own AND opened = 0").select(
        "server_id",
        F.timestamp_micros("time").alias("timestamp"),
        "now",
        "average",
        "highest",
        (F.col("now") - F.col("lowest")).alias("rise"),
        F.coalesce(F.col("next") - time <= AHEAD, F.lit(False)).alias("followed"),
    )


def _score(weights: Sequence[float]) -> Column:
    terms = [F.lit(float(w)) * F.col(c) for w, c in zip(weights[1:], FEATURES, strict=True)]
    return sum(terms, F.lit(float(weights[0])))


def learn_risk(readings: DataFrame, passes: int = 12, ridge: float = 60.0) -> list[float]:
    """Weights of a logistic model of ``followed``, the constant first.

    Newton's method: each pass sums up gradient and curvature over all readings
    in one aggregate, and only these 20 sums reach the driver.  ``ridge`` holds the
    weights to ``PRIOR`` as long as there are few readings to learn from; without
    any, they are these.
    """
    columns = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    size = len(columns)
    risk = 1 / (1 + F.exp(-F.col("score")))
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    weights = np.array(PRIOR)
    for _ in range(passes):
        scored = readings.withColumn("score", _score(weights)).withColumn("risk", risk)
        spread = F.col("risk") * (1 - F.col("risk"))
        sums = scored.agg(
            *[F.sum((F.col("followed").cast("double") - F.col("risk")) * c).alias(f"g{i}") for i, c in enumerate(columns)],
            *[F.sum(spread * columns[i] * columns[j]).alias(f"h{i}_{j}") for i, j in upper],
        ).first()
        if sums["g0"] is None:
            break
        curve = np.zeros((size, size))
        for i, j in upper:
            curve[i, j] = curve[j, i] = sums[f"h{i}_{j}"]
        pull = np.array([sums[f"g{i}"] for i in range(size)]) - ridge * (weights - PRIOR)
        step = np.linalg.solve(curve + ridge * np.eye(size), pull)
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))  # a long first step could overshoot
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights.tolist()


def forecast(readings: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``risk`` (0 to 1) of a notification within ten minutes, and whether one ``followed``."""
    return readings.select("server_id", "timestamp", (1 / (1 + F.exp(-_score(weights)))).alias("risk"), "followed")

"""Sliding event-time window analytics and fleet-wide aggregates.

Windows are epoch-aligned ``[start, start + length)`` for every start on a
multiple of ``slide``; a reading lies in ``length / slide`` of them.  The
aggregates are built-in declarative functions, so Spark combines them
map-side before the one shuffle on (window, key), and a server that sends
a third of all readings spreads over many windows rather than one task.
Averages are exact decimal means rounded to 2 places, so results do not
depend on partitioning or summation order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.config import METRICS, OPERATING_RANGES
from rackwatch.functions.formats import EXACT, exact_avg_2dp, round_2dp

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"


def _window(length: str, slide: str) -> Column:
    return F.window("timestamp", length, slide)


def _flat(grouped: DataFrame, *cols: str) -> DataFrame:
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *cols,
    )


def sliding_window(valid: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per reading and window containing it (``length/slide`` each)."""
    return valid.select(
        "server_id", "rack_id", "timestamp", _window(length, slide).alias("window")
    ).select(
        "server_id",
        "rack_id",
        "timestamp",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def _by_window(valid: DataFrame, keys: list[str], means: dict[str, str], peaks: dict[str, str], length: str, slide: str) -> DataFrame:
    """Means and maxima, named ``{result: metric}``, per window and ``keys``.

    On tables, readings are first added up per slide; a window is then put together from
    the sums of its slides, so readings themselves are not repeated for each window.
    """
    whole_slides = pd.Timedelta(length) % pd.Timedelta(slide) == pd.Timedelta(0)
    if valid.isStreaming or not whole_slides:
        grouped = valid.groupBy(_window(length, slide).alias("window"), *keys).agg(
            *[exact_avg_2dp(F.col(m)).alias(name) for name, m in means.items()],
            *[round_2dp(F.max(m)).alias(name) for name, m in peaks.items()],
        )
        return _flat(grouped, *keys, *means, *peaks)
    slides = valid.groupBy(F.window("timestamp", slide).alias("slide"), *keys).agg(
        *[F.sum(F.col(m).cast(EXACT)).alias(name) for name, m in means.items()],
        *[F.max(m).alias(name) for name, m in peaks.items()],
        F.count("*").alias("readings"),
    )
    readings = F.sum("readings").cast("decimal(10,0)")
    grouped = slides.groupBy(F.window("slide.start", length, slide).alias("window"), *keys).agg(
        *[F.round(F.sum(name).cast("decimal(24,10)") / readings, 2).cast("double").alias(name) for name in means],
        *[round_2dp(F.max(name)).alias(name) for name in peaks],
    )
    return _flat(grouped, *keys, *means, *peaks)


def server_cpu(valid: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Average and peak CPU per (window, server_id, rack_id)."""
    means, peaks = {"avg_cpu_utilization": "cpu_utilization"}, {"max_cpu_utilization": "cpu_utilization"}
    return _by_window(valid, ["server_id", "rack_id"], means, peaks, length, slide)


def server_memory_power(
    valid: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Average memory use and power draw per (window, server_id); rack ignored."""
    means = {"avg_memory_utilization": "memory_utilization", "avg_power_consumption": "power_consumption"}
    return _by_window(valid, ["server_id"], means, {}, length, slide)


def rack_thermal(valid: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Average (over readings, not servers) and peak temperature per (window, rack)."""
    means, peaks = {"avg_rack_temperature": "temperature"}, {"max_rack_temperature": "temperature"}
    return _by_window(valid, ["rack_id"], means, peaks, length, slide)


ANALYTICS = {
    "server_cpu": (server_cpu, ("avg_cpu_utilization", "max_cpu_utilization")),
    "server_memory_power": (
        server_memory_power,
        ("avg_memory_utilization", "avg_power_consumption"),
    ),
    "rack_thermal": (rack_thermal, ("avg_rack_temperature", "max_rack_temperature")),
}


def all_analytics(
    valid: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> dict[str, DataFrame]:
    """The three window analytics by name."""
    return {name: fn(valid, length, slide) for name, (fn, _) in ANALYTICS.items()}


def to_long(name: str, wide: DataFrame) -> DataFrame:
    """One analytic's wide rows as (analytic, window, ids, measure, value)."""
    measures = ANALYTICS[name][1]
    server = F.col("server_id") if "server_id" in wide.columns else F.lit(None).cast("string")
    rack = F.col("rack_id") if "rack_id" in wide.columns else F.lit(None).cast("string")
    return wide.select(
        F.lit(name).alias("analytic"),
        "window_start",
        "window_end",
        server.alias("server_id"),
        rack.alias("rack_id"),
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]
            )
        ).alias("_m"),
    ).select(
        "analytic", "window_start", "window_end", "server_id", "rack_id",
        F.col("_m.measure").alias("measure"), F.col("_m.value").alias("value"),
    )


def analytics_long(valid: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The three analytics as one long table."""
    parts = [to_long(name, df) for name, df in all_analytics(valid, length, slide).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fleet_census(valid: DataFrame) -> DataFrame:
    """Samples, distinct servers and racks, first and last reading."""
    return valid.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("server_id").alias("servers"),
        F.count_distinct("rack_id").alias("racks"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def fleet_census_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Hourly exact samples and HyperLogLog++ estimates of servers and racks.

    Sketches merge map-side, so no hour's IDs are gathered in one place.
    ``rsd`` 0.01 keeps estimates well inside 5% of the exact count.
    """
    return (
        valid.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.approx_count_distinct("server_id", rsd).cast("double").alias("servers_approx"),
            F.approx_count_distinct("rack_id", rsd).cast("double").alias("racks_approx"),
        )
    )


def peak_breach(valid: DataFrame) -> DataFrame:
    """Peak of each metric per server, its earliest time and whether critical."""
    earliest = (-F.unix_micros("timestamp")).alias("t")
    best = valid.groupBy("server_id").agg(*[F.max(F.struct(F.col(m).alias("v"), earliest)).alias(m) for m in METRICS])
    critical_from = {m: limit for m, (_, _, limit) in OPERATING_RANGES.items()}
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}.v").alias("peak"),
            F.timestamp_micros(-F.col(f"{m}.t")).alias("peak_at"),
            (F.col(f"{m}.v") > F.lit(critical_from.get(m)).cast("double")).alias("critical"),
        )
        for m in METRICS
    ]
    return best.select("server_id", F.inline(F.array(*rows)))


def _bounded_corr(x: str, y: str) -> Column:
    # a constant metric has no deviation to divide by
    c = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(c.isNotNull() & ~F.isnan(c), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def metric_correlation(valid: DataFrame) -> DataFrame:
    """Per server with two or more readings, three Pearson correlations.

    NULL where a variable has zero variance.
    """
    return (
        valid.groupBy("server_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            _bounded_corr("cpu_utilization", "power_consumption").alias("corr_cpu_power"),
            _bounded_corr("cpu_utilization", "temperature").alias("corr_cpu_temperature"),
            _bounded_corr("temperature", "fan_speed").alias("corr_temperature_fan"),
        )
        .filter(F.col("samples") >= 2)
    )

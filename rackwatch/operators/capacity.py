"""Reports for planning and billing: power by rack, availability, and load percentiles from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.config import METRICS
from rackwatch.operators.series import cut_into_slices, reading_spans
from rackwatch.session import TASK_ROWS, dealt, exists, written

HOUR = 3600
SKETCH_SIZE = 800  # rank error about 0.35 %, with 99 % confidence
SHARES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SUMMARY = "server_id string, rack_id string, metric string, readings long, total double, maximum double, sketch binary, hour long"


def rack_power(history: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Energy and highest simultaneous draw per rack and UTC hour.

    ``history`` holds each server's readings once.  Draws are cut at slices of the
    clock, so each slice of a rack adds up its own changes, and no task has to order
    a rack's whole hour.  Sums are decimals: what a server adds, it takes away again.
    """
    draws = reading_spans(
        history.select("server_id", "rack_id", "timestamp", F.col("power_consumption").cast("decimal(16,6)").alias("watts")),
        slice_seconds=slice_seconds,
    )
    hour = F.floor(F.col("slice") * slice_seconds / HOUR).alias("hour")
    energy = (
        draws.groupBy("rack_id", hour, "server_id")
        .agg(F.sum(F.col("watts") * (F.col("to_us") - F.col("from_us")).cast("decimal(12,0)")).alias("work"))
        .groupBy("rack_id", "hour")
        .agg((F.sum("work").cast("double") / 3.6e12).alias("energy_kwh"), F.count("*").alias("servers"))
    )
    begins = F.struct(F.col("from_us").alias("at"), F.col("watts").alias("watts"))
    ends = F.struct(F.col("to_us").alias("at"), (-F.col("watts")).alias("watts"))
    changes = draws.select("rack_id", "slice", F.inline(F.array(begins, ends)))
    totals = changes.groupBy("rack_id", "slice", "at").agg(F.sum("watts").alias("change"))
    drawn = F.sum("change").over(Window.partitionBy("rack_id", "slice").orderBy("at"))
    peaks = (
        totals.select("rack_id", hour, "at", drawn.alias("watts"))
        .groupBy("rack_id", "hour")
        .agg(F.max(F.struct("watts", (-F.col("at")).alias("at"))).alias("peak"))
    )
    return energy.join(peaks, ["rack_id", "hour"]).select(
        "rack_id",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"),
        "energy_kwh",
        F.col("peak.watts").cast("double").alias("peak_watts"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"),
        "servers",
    )


def availability(states: DataFrame, inventory: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Seconds in service, reporting and in a critical incident, per server and UTC date.

    ``states`` has one row per server and reading time, with ``critical``.  Both sides
    are cut by the hour, so a server with very many readings meets its times of
    service in many tasks.  Dates are those on which any server has a reading.
    """
    day = 86_400_000_000
    dates = states.select(F.collect_set(F.floor(F.unix_micros("timestamp") / day))).scalar()
    service = (
        inventory.select("server_id", "commissioned_at", "decommissioned_at", F.explode(dates).alias("date"))
        .withColumns(
            {
                "from_us": F.greatest(F.unix_micros("commissioned_at"), F.col("date") * day),
                "to_us": F.least(F.unix_micros("decommissioned_at"), (F.col("date") + 1) * day),
            }
        )
        .where("from_us < to_us")
    )
    earlier = Window.partitionBy("server_id", "date").orderBy("from_us", "to_us").rowsBetween(Window.unboundedPreceding, -1)
    service = (
        service.withColumn("from_us", F.greatest("from_us", F.max("to_us").over(earlier)))
        .where("from_us < to_us")  # what overlaps an earlier inventory row counts once
        .select("server_id", "date", "from_us", "to_us")
    )
    spans = reading_spans(states, task_rows=task_rows).select(
        "server_id", "slice", "critical", F.col("from_us").alias("start"), F.col("to_us").alias("end")
    )
    spans = dealt(spans, ["server_id", "slice"], states.count(), task_rows)
    shared = F.greatest(F.least("to_us", "end") - F.greatest("from_us", "start"), F.lit(0))
    reported = (
        cut_into_slices(service, HOUR)
        .join(spans, ["server_id", "slice"])
        .groupBy("server_id", "date")
        .agg(F.sum(shared).alias("reported"), F.sum(F.when(F.col("critical"), shared)).alias("critical"))
    )
    whole = service.groupBy("server_id", "date").agg((F.sum(F.col("to_us") - F.col("from_us")) / 1e6).alias("in_service_seconds"))
    seconds = {f"{name}_seconds": F.coalesce(F.col(name) / 1e6, F.lit(0.0)) for name in ("reported", "critical")}
    return whole.join(reported, ["server_id", "date"], "left").withColumns(seconds).select(
        "server_id",
        F.date_from_unix_date(F.col("date").cast("int")).alias("date"),
        "in_service_seconds",
        "reported_seconds",
        "critical_seconds",
        ((F.col("reported_seconds") - F.col("critical_seconds")) / F.col("in_service_seconds")).alias("availability"),
    )


def renew_summaries(history: DataFrame, new: DataFrame, path: str) -> None:
    """Write the hourly summaries of the hours that ``new`` readings fall in.

    A summary has the number, total and maximum of a metric's readings per server,
    rack and hour, and a KLL sketch of their distribution.  Late readings renew the
    summaries of their own hour from ``history``; the other hours stay as they are.
    """
    hour = F.floor(F.unix_seconds("timestamp") / HOUR).alias("hour")
    hours = written(new.select(hour, F.to_date("timestamp").alias("date")).distinct(), "hours")
    if exists(history.sparkSession, path) and hours.isEmpty():
        return
    touched = history.select("server_id", "rack_id", *METRICS, "date", hour).join(hours, ["date", "hour"], "left_semi")
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    (
        touched.select("server_id", "rack_id", "hour", values)
        .groupBy("server_id", "rack_id", "metric", "hour")
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("maximum"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
        )
        .hint("rebalance", F.col("hour"))
        .write.partitionBy("hour")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


def capacity_report(summaries: DataFrame) -> DataFrame:
    """Average, maximum and percentiles of each metric by date, for servers, racks and the fleet.

    Summaries merge before they are shuffled, so not even the fleet's row gathers them in one task.
    """
    ids = {"server": F.col("server_id"), "rack": F.col("rack_id"), "fleet": F.lit("*")}
    levels = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), key.alias("id")) for level, key in ids.items()]))
    date = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("date")
    merged = (
        summaries.select("*", levels)
        .groupBy("level", "id", date, "metric")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.max("maximum").alias("maximum"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    return merged.select(
        "level",
        "id",
        "date",
        "metric",
        "readings",
        (F.col("total") / F.col("readings")).alias("average"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()],
        "maximum",
    )

"""Repairs quarantined topic messages from their own values and the server's neighbouring readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.config import HARD_BOUNDS, METRICS, TELEMETRY_COLUMNS
from rackwatch.functions import checks
from rackwatch.operators.series import chunk_of
from rackwatch.sources.topic import parse_telemetry, strict_metric, value_text

PLACE = ("topic", "partition", "offset")


def invalid_messages(feed: DataFrame) -> DataFrame:
    """Messages that fail a check, as parsed, with ``failed_checks`` and the metrics ``sent`` as text."""
    parsed = parse_telemetry(feed, keep=(*PLACE, "value")).select(F.inline(F.array(F.struct("*"))))  # parses once
    texts = F.from_json(value_text(), "map<string,string>")
    return (
        parsed.where(~checks.is_valid())
        .select(*PLACE, *TELEMETRY_COLUMNS, checks.failed_checks().alias("failed_checks"), texts.alias("texts"))
        .withColumn("sent", F.struct(*[strict_metric(F.try_element_at("texts", F.lit(m))).alias(m) for m in METRICS]))
        .drop("texts")
    )


def with_neighbours(messages: DataFrame, history: DataFrame, silence_minutes: float = 30.0) -> DataFrame:
    """Each message with its server's readings ``before`` and ``after`` it, NULL if too far away.

    A reading of the same time is both.  A server's readings are ordered by the hour; each hour
    gets the last reading before it and the first one after it from one summary row.
    """
    at = F.unix_micros("timestamp")
    readings = history.select("server_id", "timestamp", F.struct(at.alias("at"), "rack_id", *METRICS).alias("reading"))
    asked = messages.select("server_id", "timestamp", F.struct("*").alias("message"))
    both = readings.unionByName(asked, allowMissingColumns=True).withColumn("chunk", chunk_of(F.col("timestamp")))

    hours = both.groupBy("server_id", "chunk").agg(F.min("reading").alias("first"), F.max("reading").alias("last"))
    others = Window.partitionBy("server_id").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "server_id",
        "chunk",
        F.last("last", ignorenulls=True).over(others.orderBy("chunk")).alias("earlier"),
        F.last("first", ignorenulls=True).over(others.orderBy(F.desc("chunk"))).alias("later"),
    )
    hour, latest = Window.partitionBy("server_id", "chunk"), F.last("reading", ignorenulls=True)
    found = both.select(
        "*", latest.over(hour.orderBy("timestamp")).alias("before"), latest.over(hour.orderBy(F.desc("timestamp"))).alias("after")
    )

    def near(reading: Column) -> Column:
        return F.when(F.abs(reading["at"] - at) < silence_minutes * 60_000_000, reading)

    return (
        found.where("message IS NOT NULL")
        .join(hours, ["server_id", "chunk"])
        .select("message.*", near(F.coalesce("before", "earlier")).alias("before"), near(F.coalesce("after", "later")).alias("after"))
    )


def recover(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Every message that fails a check, repaired where possible.

    Numbers sent as text are read, values beyond their bounds are cut back to them, and missing
    ones are taken from the straight line between the neighbouring readings, as is the rack.
    ``recovered`` tells whether the message is now valid.  If so, ``failed_checks`` names the
    repaired columns; if not, the message stays as it was parsed.
    """
    broken = invalid_messages(feed)
    placed = checks.key_ok("timestamp") & checks.key_ok("server_id")
    before, after = F.col("before"), F.col("after")
    share = F.coalesce(F.try_divide(F.unix_micros("timestamp") - before["at"], after["at"] - before["at"]), F.lit(0.0))

    def repaired(metric: str) -> Column:
        low, high = HARD_BOUNDS[metric]
        own = F.coalesce(metric, F.col("sent")[metric])
        between = before[metric] + (after[metric] - before[metric]) * share
        other = F.coalesce(between, before[metric], after[metric])
        mended = F.when(own.isNull() | F.isnan(own), other).otherwise(F.greatest(F.lit(low), F.least(F.lit(high), own)))
        return F.when(checks.metric_ok(metric), F.col(metric)).otherwise(mended)

    rack = F.when(checks.key_ok("rack_id"), F.col("rack_id")).otherwise(F.coalesce(before["rack_id"], after["rack_id"]))
    mended = with_neighbours(broken.where(placed), history).withColumn(
        "mended", F.struct("timestamp", "server_id", rack.alias("rack_id"), *[repaired(m).alias(m) for m in METRICS])
    )
    complete = ~F.exists(F.array(*[F.col("mended")[c].isNull() for c in TELEMETRY_COLUMNS]), lambda missing: missing)
    row = F.when(complete, F.col("mended")).otherwise(F.struct(*TELEMETRY_COLUMNS))
    columns = [*PLACE, *TELEMETRY_COLUMNS, "failed_checks", "recovered"]
    tried = mended.select(*PLACE, "failed_checks", complete.alias("recovered"), row.alias("row")).select("*", "row.*")
    return tried.select(*columns).unionByName(broken.where(~placed).withColumn("recovered", F.lit(False)).select(*columns))

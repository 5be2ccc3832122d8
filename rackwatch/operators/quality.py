"""Data-quality operators: key and bounds checks, the valid/quarantine split,
repair by clamping, operating-range labels and payload contract audits.

All are narrow transformations (no shuffle) except the summaries, which
aggregate partially before their one shuffle.  They accept tables and
streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.config import (
    DECISION_FIELDS,
    HARD_BOUNDS,
    METRICS,
    OPERATING_RANGES,
    RACK_ID_PATTERN,
    SERVER_ID_PATTERN,
    TELEMETRY_COLUMNS,
)
from rackwatch.functions import checks
from rackwatch.sources.topic import payload_keys, telemetry_struct


def check_keys(telemetry: DataFrame) -> DataFrame:
    """timestamp, server_id, rack_id as given, and ``keys_ok`` (never NULL)."""
    return telemetry.select("timestamp", "server_id", "rack_id", checks.keys_ok().alias("keys_ok"))


def check_bounds(telemetry: DataFrame) -> DataFrame:
    """timestamp, server_id, ``bounds_ok`` and the failing metrics in schema order."""
    failed = checks.failed_metrics()
    return telemetry.select(
        "timestamp",
        "server_id",
        (F.size(failed) == 0).alias("bounds_ok"),
        failed.alias("failed_metrics"),
    )


def with_validation(telemetry: DataFrame) -> DataFrame:
    """The 13 columns plus ``is_valid`` and ``failed_checks`` (schema order)."""
    failed = checks.failed_checks()
    return telemetry.select(
        *TELEMETRY_COLUMNS,
        (F.size(failed) == 0).alias("is_valid"),
        failed.alias("failed_checks"),
    )


def valid_telemetry(telemetry: DataFrame) -> DataFrame:
    """Rows passing the key and bounds checks, 13 columns unchanged.

    Repeated rows stay repeated; nothing is normalised.  This is the input
    of analytics and incident detection.
    """
    return telemetry.filter(checks.is_valid()).select(*TELEMETRY_COLUMNS)


def quarantine(telemetry: DataFrame) -> DataFrame:
    """Rows failing any check, with ``is_valid = false`` and ``failed_checks``.

    A row whose only fault is a NULL or NaN metric is quarantined, so
    valid plus quarantined always equals the input.
    """
    return with_validation(telemetry).filter(~F.col("is_valid"))


def validate_split(telemetry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): one pass of the same predicate, two outputs."""
    return valid_telemetry(telemetry), quarantine(telemetry)


def clamp_metrics(telemetry: DataFrame) -> DataFrame:
    """Clip each metric into its hard bounds; NULL and NaN stay as they are."""

    def clamp(m: str) -> Column:
        lo, hi = HARD_BOUNDS[m]
        c = F.col(m)
        return (
            F.when(c.isNull() | F.isnan(c), c)
            .when(c < F.lit(lo), F.lit(lo))
            .when(c > F.lit(hi), F.lit(hi))
            .otherwise(c)
            .alias(m)
        )

    return telemetry.select("timestamp", "server_id", "rack_id", *[clamp(m) for m in METRICS])


def operating_level(metric: Column, value: Column) -> Column:
    """'low', 'normal', 'warning' or 'critical' of a (metric, value) pair."""
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    w = F.lit(None).cast("double")
    for m, (a, b, c) in OPERATING_RANGES.items():
        lo = F.when(metric == m, F.lit(a)).otherwise(lo)
        hi = F.when(metric == m, F.lit(b)).otherwise(hi)
        w = F.when(metric == m, F.lit(c)).otherwise(w)
    return (
        F.when(value < lo, "low")
        .when(value <= hi, "normal")
        .when(value <= w, "warning")
        .when(value.isNotNull(), "critical")
    )


def operating_range(valid: DataFrame) -> DataFrame:
    """Ten rows per valid reading: each metric labelled against its ranges."""
    long = valid.select("server_id", "timestamp", *METRICS).unpivot(
        ["server_id", "timestamp"], list(METRICS), "metric", "value"
    )
    return long.select(
        "server_id", "timestamp", "metric", "value",
        operating_level(F.col("metric"), F.col("value")).alias("level"),
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per UTC hour and failed check, with distinct servers."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600)
    return (
        quarantined.select(
            hour.alias("hour"),
            "server_id",
            F.explode("failed_checks").alias("check"),
        )
        .groupBy("hour", "check")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("server_id").alias("servers"))
    )


def contract_audit(feed: DataFrame) -> DataFrame:
    """Audit every message payload against the wire contract.

    Missing, extra and decision fields come from the object's top-level
    field names; server and rack IDs must match their whole-string forms.
    A NULL, empty or non-object value is a parse error.
    """
    keys = payload_keys()
    schema_fields = F.array(*[F.lit(c) for c in TELEMETRY_COLUMNS])
    decision = F.array(*[F.lit(c) for c in DECISION_FIELDS])
    parsed = feed.select("partition", "offset", keys.alias("_keys"), telemetry_struct().alias("_m"))
    error = F.col("_keys").isNull()
    empty = F.array().cast("array<string>")

    def id_bad(field: str, pattern: str) -> Column:
        return ~F.coalesce(F.col(f"_m.{field}").rlike(pattern), F.lit(False))

    return parsed.select(
        "partition",
        "offset",
        error.alias("parse_error"),
        F.when(error, empty)
        .otherwise(F.array_sort(F.array_except(schema_fields, F.col("_keys"))))
        .alias("missing_fields"),
        F.when(error, empty)
        .otherwise(F.array_sort(F.array_except(F.col("_keys"), schema_fields)))
        .alias("extra_fields"),
        F.when(error, empty)
        .otherwise(F.array_sort(F.array_intersect(F.col("_keys"), decision)))
        .alias("decision_fields"),
        (error | id_bad("server_id", SERVER_ID_PATTERN)).alias("bad_server_id"),
        (error | id_bad("rack_id", RACK_ID_PATTERN)).alias("bad_rack_id"),
    )

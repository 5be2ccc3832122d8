"""Number rounding, UTC ISO text and incident message text, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Metrics are decimal on the wire; averaging them as decimals makes the
# mean exact, so the two-place rounding does not depend on summation order.
EXACT = T.DecimalType(28, 10)


def exact_avg_2dp(c: Column) -> Column:
    """Aggregate: the exact mean rounded to 2 places, halves away from zero."""
    return F.round(F.avg(c.cast(EXACT)), 2).cast(T.DoubleType())


def round_2dp(c: Column) -> Column:
    """Round a double to 2 places, halves away from zero, on its decimal text.

    NaN, infinities and values too large for the decimal keep Spark's
    double rounding.
    """
    return F.coalesce(F.round(c.try_cast(EXACT), 2).cast(T.DoubleType()), F.round(c, 2))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC, with six fraction digits if not whole."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z")),
    )


def utc_date_compact(ts: Column) -> Column:
    """The UTC date as ``yyyyMMdd``."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyyMMdd")


def parse_utc_text(text: Column) -> Column:
    """Inverse of :func:`utc_text`."""
    return text.try_cast(T.TimestampType())


def one_decimal(x: Column) -> Column:
    """The double's exact value with one decimal, ties to even, no grouping."""
    return F.call_function("format_number", x, F.lit("0.0"))


def title(incident_type: Column) -> Column:
    return F.regexp_replace(incident_type, "_", " ")


def breach_message(
    severity: Column,
    incident_type: Column,
    server_id: Column,
    rack_id: Column,
    value: Column,
    threshold: Column,
    unit: Column,
) -> Column:
    """Text of an opened or escalated incident."""
    return F.concat(
        severity, F.lit(" "), title(incident_type),
        F.lit("\nServer: "), server_id,
        F.lit("\nRack: "), rack_id,
        F.lit("\nCurrent: "), one_decimal(value), unit,
        F.lit("\nThreshold: "), one_decimal(threshold), unit,
        F.lit("\nStatus: OPEN"),
    )


def recovery_started_message(
    incident_type: Column,
    server_id: Column,
    rack_id: Column,
    value: Column,
    recovery: Column,
    unit: Column,
) -> Column:
    return F.concat(
        F.lit("RECOVERY STARTED: "), incident_type,
        F.lit(" on server "), server_id, F.lit(" ("), rack_id,
        F.lit("). Current value "), one_decimal(value), unit,
        F.lit(" fell below recovery threshold ("), one_decimal(recovery), unit, F.lit(")."),
    )


def resolved_message(
    incident_type: Column, server_id: Column, rack_id: Column, value: Column, unit: Column
) -> Column:
    return F.concat(
        F.lit("RECOVERY RESOLVED: "), title(incident_type),
        F.lit(" on server "), server_id, F.lit(" ("), rack_id,
        F.lit("). Current value "), one_decimal(value), unit,
        F.lit(" is back within normal operational limits."),
    )


def timeout_message(server_id: Column, incident_type: Column, minutes: Column) -> Column:
    return F.concat(
        F.lit("INCIDENT CLOSED (State Timeout): No telemetry received for server "),
        server_id, F.lit(" on incident "), incident_type,
        F.lit(" for over "), minutes, F.lit(" minutes."),
    )


def minutes_text(timeout_minutes: float) -> str:
    """The timeout as written in messages: whole minutes without a fraction."""
    if float(timeout_minutes).is_integer():
        return str(int(timeout_minutes))
    return repr(float(timeout_minutes))

"""Fixed telemetry contract: schema, physical bounds, operating ranges and rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The ten metrics of a reading, in wire order.
METRICS: tuple[str, ...] = (
    "cpu_utilization",
    "memory_utilization",
    "disk_utilization",
    "network_in",
    "network_out",
    "temperature",
    "power_consumption",
    "fan_speed",
    "disk_read",
    "disk_write",
)

KEY_COLUMNS: tuple[str, ...] = ("timestamp", "server_id", "rack_id")

# All 13 telemetry columns, in wire order.
TELEMETRY_COLUMNS: tuple[str, ...] = KEY_COLUMNS + METRICS

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("server_id", T.StringType(), True),
        T.StructField("rack_id", T.StringType(), True),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in METRICS]
)

# The JSON payload as sent on the wire: timestamp is ISO text.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("server_id", T.StringType(), True),
        T.StructField("rack_id", T.StringType(), True),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in METRICS]
)

# Inclusive physical bounds of each metric (lower, upper).
HARD_BOUNDS: dict[str, tuple[float, float]] = {
    "cpu_utilization": (0.0, 100.0),
    "memory_utilization": (0.0, 100.0),
    "disk_utilization": (0.0, 100.0),
    "network_in": (0.0, 1000.0),
    "network_out": (0.0, 1000.0),
    "temperature": (18.0, 50.0),
    "power_consumption": (250.0, 850.0),
    "fan_speed": (2000.0, 7000.0),
    "disk_read": (0.0, 800.0),
    "disk_write": (0.0, 600.0),
}

# Operating ranges (normal low, normal high, warning high); above the
# warning high is critical.  They differ from the alert thresholds.
OPERATING_RANGES: dict[str, tuple[float, float, float]] = {
    "cpu_utilization": (20.0, 75.0, 90.0),
    "memory_utilization": (30.0, 75.0, 90.0),
    "disk_utilization": (30.0, 80.0, 90.0),
    "network_in": (50.0, 700.0, 900.0),
    "network_out": (50.0, 700.0, 900.0),
    "temperature": (20.0, 35.0, 40.0),
    "power_consumption": (300.0, 600.0, 750.0),
    "fan_speed": (2500.0, 5000.0, 6500.0),
    "disk_read": (20.0, 500.0, 700.0),
    "disk_write": (10.0, 300.0, 500.0),
}

# Payload fields that carry a decision and must never appear in raw telemetry.
DECISION_FIELDS: tuple[str, ...] = (
    "health_status",
    "alert",
    "severity",
    "sms_sent",
    "notification_required",
)

SERVER_ID_PATTERN = r"^SRV[0-9]{3,}\z"
RACK_ID_PATTERN = r"^RACK[0-9]{2,}\z"

TELEMETRY_TOPIC = "server_telemetry"

# Name of the pseudo-metric that watches the larger of network in and out.
NETWORK_MAX = "network_max"


@dataclass(frozen=True)
class Rule:
    """One incident rule: the watched metric and its three thresholds.

    A value at or above ``warning`` (``critical``) is in the warning
    (critical) band; below ``recovery`` it is in the recovery band.
    """

    incident_type: str
    metric_field: str
    warning: float
    critical: float
    recovery: float
    unit: str
    code: str


# The five standard rules in evaluation order, with their incident-ID codes.
STANDARD_RULES: tuple[Rule, ...] = (
    Rule("CPU_OVERLOAD", "cpu_utilization", 80.0, 90.0, 75.0, "%", "CPU"),
    Rule("MEMORY_PRESSURE", "memory_utilization", 80.0, 90.0, 75.0, "%", "MEM"),
    Rule("DISK_SATURATION", "disk_utilization", 85.0, 95.0, 80.0, "%", "DISK"),
    Rule("OVERHEATING", "temperature", 38.0, 42.0, 35.0, "°C", "TEMP"),
    Rule("NETWORK_CONGESTION", NETWORK_MAX, 750.0, 900.0, 700.0, "Mbps", "NET"),
)


@dataclass(frozen=True)
class IncidentConfig:
    """Parameters of the incident state machine."""

    rules: tuple[Rule, ...] = field(default=STANDARD_RULES)
    critical_confirmations: int = 2
    warning_confirmations: int = 2
    recovery_confirmations: int = 2
    timeout_minutes: float | None = 30.0

    def __post_init__(self) -> None:
        for n in (
            self.critical_confirmations,
            self.warning_confirmations,
            self.recovery_confirmations,
        ):
            if n < 1:
                raise ValueError("confirmation counts must be at least 1")
        if self.timeout_minutes is not None and self.timeout_minutes <= 0:
            raise ValueError("timeout_minutes must be positive or None")

    @property
    def timeout_micros(self) -> int | None:
        if self.timeout_minutes is None:
            return None
        return int(round(self.timeout_minutes * 60_000_000))


DEFAULT_INCIDENTS = IncidentConfig()

"""Rule fan-out: the value each incident rule watches, and its alert band.

Standard rules are compiled to literals and fanned out with ``inline`` (a
narrow, codegen'd generator, no join).  Rules held in a table are matched
to an unpivoted reading with an equi-join on the metric name; the rule
table is broadcast only when its size is checked to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rackwatch.config import METRICS, NETWORK_MAX, STANDARD_RULES, Rule

BANDS = ("critical", "warning", "neutral", "recovery")

# Parts into which the readings of one metric are dealt for the rule join.
RULE_JOIN_PARTS = 64

RULE_VALUE_COLUMNS = (
    "server_id", "rack_id", "timestamp", "incident_type", "value",
    "warning_threshold", "critical_threshold", "recovery_threshold",
    "unit", "code", "rule_order",
)


def network_max() -> Column:
    """The larger of network_in and network_out (NULL if either is NULL)."""
    i, o = F.col("network_in"), F.col("network_out")
    return F.when(i.isNotNull() & o.isNotNull(), F.greatest(i, o))


def metric_value(metric_field: str) -> Column:
    if metric_field == NETWORK_MAX:
        return network_max()
    return F.col(metric_field)


def band(value: Column, warning: Column, critical: Column, recovery: Column) -> Column:
    """'critical', 'warning', 'neutral' or 'recovery'; a value on a threshold
    takes the higher band.  NULL for a NULL value."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value >= critical, "critical")
        .when(value >= warning, "warning")
        .when(value >= recovery, "neutral")
        .otherwise("recovery")
    )


def with_band(rule_values: DataFrame) -> DataFrame:
    return rule_values.withColumn(
        "band",
        band(
            F.col("value"),
            F.col("warning_threshold"),
            F.col("critical_threshold"),
            F.col("recovery_threshold"),
        ),
    )


def rule_values(valid: DataFrame, rules: tuple[Rule, ...] = STANDARD_RULES) -> DataFrame:
    """One row per reading and rule whose watched value is neither NULL nor NaN.

    Carries the rule's thresholds, unit, ID code and evaluation order.
    """
    entries = [
        F.struct(
            F.lit(r.incident_type).alias("incident_type"),
            metric_value(r.metric_field).alias("value"),
            F.lit(r.warning).alias("warning_threshold"),
            F.lit(r.critical).alias("critical_threshold"),
            F.lit(r.recovery).alias("recovery_threshold"),
            F.lit(r.unit).alias("unit"),
            F.lit(r.code).alias("code"),
            F.lit(i).alias("rule_order"),
        )
        for i, r in enumerate(rules)
    ]
    fanned = valid.select(
        "server_id", "rack_id", "timestamp", F.inline(F.array(*entries))
    )
    return fanned.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def rule_metric(valid: DataFrame, rules: tuple[Rule, ...] = STANDARD_RULES) -> DataFrame:
    """(server_id, rack_id, timestamp, incident_type, value) per reading and rule."""
    return rule_values(valid, rules).select("server_id", "rack_id", "timestamp", "incident_type", "value")


def alert_band(valid: DataFrame, rules: tuple[Rule, ...] = STANDARD_RULES) -> DataFrame:
    """rule_metric rows with their band."""
    return with_band(rule_values(valid, rules)).select(
        "server_id", "rack_id", "timestamp", "incident_type", "value", "band"
    )


def rule_code(incident_type: Column) -> Column:
    """ID code of a rule: the standard short code, else the type itself."""
    code = incident_type
    for r in STANDARD_RULES:
        code = F.when(incident_type == r.incident_type, F.lit(r.code)).otherwise(code)
    return code


def _rule_table(rules: DataFrame) -> DataFrame:
    known = F.col("metric_field").isin(*METRICS, NETWORK_MAX)
    ordered = rules.select(
        "incident_type", "metric_field", "warning_threshold", "critical_threshold",
        "recovery_threshold", "unit",
        # metric fields that name no column join the reading's NULL sentinel
        F.when(known, F.col("metric_field")).otherwise(F.lit("")).alias("_metric_key"),
        rule_code(F.col("incident_type")).alias("code"),
        # the rule table is small and bounded, so one ordered partition is fine
        F.dense_rank().over(Window.orderBy("incident_type")).alias("rule_order"),
    )
    return ordered


def apply_rules(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Every reading paired with every rule of a rule table, value and band.

    The reading is unpivoted into (metric, value) pairs plus an empty-name
    NULL sentinel, then equi-joined to the rules on the metric name.  A rule
    naming no column therefore still gets one row per reading, with NULL.

    There are only a dozen metric names, so the join key also holds a part
    number: rules are repeated for each part.  Spark broadcasts a rule table
    whose size allows it, and a larger one still spreads over many tasks.
    """
    part = F.pmod(F.xxhash64("server_id", "timestamp"), F.lit(RULE_JOIN_PARTS)).cast("int")
    long = valid.select(
        "server_id", "rack_id", "timestamp", part.alias("_part"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("_metric_key"), F.col(m).alias("value"))
                    for m in METRICS
                ],
                F.struct(F.lit(NETWORK_MAX).alias("_metric_key"), network_max().alias("value")),
                F.struct(F.lit("").alias("_metric_key"), F.lit(None).cast("double").alias("value")),
            )
        ),
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(RULE_JOIN_PARTS - 1))).alias("_part")
    joined = long.join(_rule_table(rules).select("*", parts), ["_metric_key", "_part"])
    return with_band(joined).select(
        "server_id", "rack_id", "timestamp", "incident_type", "metric_field", "value",
        "warning_threshold", "critical_threshold", "recovery_threshold", "unit", "band",
        "code", "rule_order",
    )


def rule_values_from_table(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule values for a rule table, NULL and NaN values skipped, as
    :func:`rule_values` gives them for compiled rules."""
    applied = apply_rules(valid, rules)
    return applied.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(*RULE_VALUE_COLUMNS)

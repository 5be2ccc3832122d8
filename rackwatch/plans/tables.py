"""Batch jobs over the telemetry tables, one function per report.

Each takes a session and the folder holding the tables, and returns a lazy
DataFrame; nothing is collected.  Jobs read only the columns they need, so
Parquet pruning and pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.operators import audits, capacity, faults, forecast, history, incident_reports, incidents, quality, recovery, rules, series, windows
from rackwatch.session import dealt, exists, new_work_dir, use_utc, written
from rackwatch.sources import sinks, tables
from rackwatch.config import METRICS, TELEMETRY_SCHEMA
from rackwatch.sources.topic import parse_telemetry, strict_parse_columns


def landed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_landed(spark, root)


def valid(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings of the landed table."""
    return quality.valid_telemetry(landed(spark, root))


def feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_feed(spark, root)


# -- validation -------------------------------------------------------------

def check_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_keys(landed(spark, root))


def check_bounds_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_bounds(landed(spark, root))


def valid_telemetry_table(spark: SparkSession, root: str) -> DataFrame:
    return valid(spark, root)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine(landed(spark, root))


def clamped_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return quality.clamp_metrics(landed(spark, root))


def operating_range_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.operating_range(valid(spark, root))


def quarantine_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_summary(quality.quarantine(landed(spark, root)))


def contract_audit_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.contract_audit(feed(spark, root))


# -- parsing ----------------------------------------------------------------

def parsed_feed(spark: SparkSession, root: str) -> DataFrame:
    return parse_telemetry(feed(spark, root))


def strictly_parsed_feed(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Accepted rows of strict parsing.

    One parse writes both outputs, partitioned by ``accepted``: the
    ``accepted=false`` folder is the reject table (partition, offset, raw
    value, reason); the accepted rows are read back from ``accepted=true``.
    """
    target = output_path or f"{new_work_dir(spark, 'strict-parse')}/messages"
    write_strict_split(feed(spark, root), target)
    return _read_part(spark, f"{target}/accepted=true", TELEMETRY_SCHEMA)


def rejected_messages_report(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Reject table of strict parsing: partition, offset, raw value and the
    reason, for every message that strict parsing refuses.

    The same single write as :func:`strictly_parsed_feed`, read back from the
    ``accepted=false`` side.
    """
    target = output_path or f"{new_work_dir(spark, 'strict-parse')}/messages"
    write_strict_split(feed(spark, root), target)
    return rejected_messages(spark, target)


def write_strict_split(messages: DataFrame, path: str) -> None:
    """Write strictly parsed messages once, split into accepted and rejected."""
    parsed = strict_parse_columns(messages)
    accepted = F.col("reject_reason").isNull()
    parsed.select(
        F.col("_ts").alias("timestamp"),
        F.col("_server_id").alias("server_id"),
        F.col("_rack_id").alias("rack_id"),
        *[F.col(f"_{m}").alias(m) for m in METRICS],
        "partition",
        "offset",
        F.when(~accepted, F.col("value")).alias("value"),
        F.col("reject_reason").alias("reason"),
        accepted.alias("accepted"),
    ).write.mode("overwrite").partitionBy("accepted").parquet(path)


def rejected_messages(spark: SparkSession, path: str) -> DataFrame:
    """The reject table written by :func:`write_strict_split`."""
    return _read_part(spark, f"{path}/accepted=false", REJECT_SCHEMA)


REJECT_SCHEMA = "partition int, offset bigint, value binary, reason string"


def _read_part(spark: SparkSession, path: str, schema) -> DataFrame:
    """One side of the split; a side with no rows has no folder."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


# -- window analytics and aggregates ----------------------------------------

def server_cpu_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.server_cpu(valid(spark, root))


def server_memory_power_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.server_memory_power(valid(spark, root))


def rack_thermal_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.rack_thermal(valid(spark, root))


def sliding_window_assignment(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_window(valid(spark, root))


def fleet_census_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.fleet_census(valid(spark, root))


def fleet_census_approx_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.fleet_census_approx(valid(spark, root))


def peak_breach_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.peak_breach(valid(spark, root))


def metric_correlation_report(spark: SparkSession, root: str) -> DataFrame:
    return windows.metric_correlation(valid(spark, root))


# -- per-server series -------------------------------------------------------

def event_time_order_report(spark: SparkSession, root: str) -> DataFrame:
    return series.event_time_order(valid(spark, root))


def step_jumps_report(spark: SparkSession, root: str) -> DataFrame:
    return series.step_jumps(valid(spark, root))


def smooth_metric_report(spark: SparkSession, root: str) -> DataFrame:
    return series.smooth_metric(valid(spark, root))


def disk_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Disk trends over the landed readings and the topic's together."""
    columns = TELEMETRY_SCHEMA.fieldNames()
    both = valid(spark, root).select(*columns).unionByName(audits.valid_messages(feed(spark, root)).select(*columns))
    return series.disk_forecast(both)


def hardware_faults_report(spark: SparkSession, root: str) -> DataFrame:
    """The topic's readings against load lines learned from the landed ones."""
    return faults.hardware_faults(audits.valid_messages(feed(spark, root)), faults.learn_load_lines(valid(spark, root)))


def telemetry_history_table(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Landed readings and the topic's, merged into one history table by day."""
    path = output_path or f"{new_work_dir(spark, 'telemetry-history')}/readings"
    for readings in (valid(spark, root), audits.valid_messages(feed(spark, root))):
        history.merge_readings(readings, path)
    return history.read_history(spark, path)


def recovered_messages_table(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Quarantined messages of the topic that could be repaired.

    One write makes both tables: the repaired readings in ``recovered=true``, and in
    ``recovered=false`` the messages that stay in quarantine, with their failed checks.
    """
    path = output_path or f"{new_work_dir(spark, 'recovery')}/messages"
    found = recovery.recover(feed(spark, root), telemetry_history_table(spark, root))
    found.write.mode("overwrite").partitionBy("recovered").parquet(path)
    repaired = _read_part(spark, f"{path}/recovered=true", found.drop("recovered").schema)
    return repaired.withColumnRenamed("failed_checks", "repaired")


def rack_power_report(spark: SparkSession, root: str) -> DataFrame:
    """Energy use and highest simultaneous draw per rack and hour."""
    return capacity.rack_power(telemetry_history_table(spark, root))


def availability_report(spark: SparkSession, root: str) -> DataFrame:
    """How long each listed server was in service, reporting and free of critical incidents, by date."""
    readings = telemetry_history_table(spark, root)
    phased, _ = incidents.detection_frames(rules.with_band(rules.rule_values(readings)))
    phases = phased.select("server_id", "timestamp", (F.col("phase") == incidents.CRITICAL).alias("critical"))
    phases = dealt(phases, ["server_id", "timestamp"], readings.count())
    states = phases.groupBy("server_id", "timestamp").agg(F.bool_or("critical").alias("critical"))
    return capacity.availability(written(states, "states"), tables.read_inventory(spark, root))


def capacity_report(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Load percentiles by date, from hourly summaries that each merge into the history renews."""
    base = output_path or new_work_dir(spark, "capacity")
    for readings in (valid(spark, root), audits.valid_messages(feed(spark, root))):
        history.merge_readings(readings, f"{base}/readings")
        capacity.renew_summaries(history.read_history(spark, f"{base}/readings"), readings, f"{base}/summaries")
    return capacity.capacity_report(spark.read.schema(capacity.SUMMARY).parquet(f"{base}/summaries"))


def incident_cascades_report(spark: SparkSession, root: str) -> DataFrame:
    """Which incident types tend to follow which on a server."""
    readings = telemetry_history_table(spark, root)
    _, events = incidents.detection_frames(rules.with_band(rules.rule_values(readings)))
    return incident_reports.incident_cascades(incidents.project_events(events), readings)


def sample_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    return series.sample_gaps(valid(spark, root))


def duplicate_samples_report(spark: SparkSession, root: str) -> DataFrame:
    return series.duplicate_samples(valid(spark, root))


# -- audits -----------------------------------------------------------------

def topology_audit_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.topology_audit(valid(spark, root), tables.read_inventory(spark, root))


def coverage_audit_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.coverage_audit(feed(spark, root), tables.read_inventory(spark, root))


def shard_ranges_report(spark: SparkSession, root: str, shards: int = 4) -> DataFrame:
    use_utc(spark)
    return audits.shard_ranges(tables.read_inventory(spark, root), shards)


def feed_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.feed_lag(feed(spark, root))


def watermark_late_data_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.watermark_late_data(feed(spark, root))


# -- rules and incidents -------------------------------------------------------

def rule_metric_report(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_metric(valid(spark, root))


def alert_band_report(spark: SparkSession, root: str) -> DataFrame:
    return rules.alert_band(valid(spark, root))


def apply_rules_report(spark: SparkSession, root: str) -> DataFrame:
    applied = rules.apply_rules(valid(spark, root), tables.read_rules(spark, root))
    return applied.drop("code", "rule_order")


def _standard_detection(spark: SparkSession, root: str, config: IncidentConfig = DEFAULT_INCIDENTS):
    v = valid(spark, root)
    banded = rules.with_band(rules.rule_values(v, config.rules))
    phased, events = incidents.detection_frames(banded, config, incidents.latest_timestamp(v))
    return v, phased, events


def confirmation_counts_report(spark: SparkSession, root: str) -> DataFrame:
    counted = incidents.confirmation_counts(rules.with_band(rules.rule_values(valid(spark, root))))
    return counted.select(
        "server_id", "incident_type", "timestamp", "band", "crit_count", "warn_count", "rec_count"
    )


def incident_phases_report(spark: SparkSession, root: str) -> DataFrame:
    _, phased, _ = _standard_detection(spark, root)
    return phased.select("server_id", "incident_type", "timestamp", "band", "timed_out", "phase")


def incident_events(spark: SparkSession, root: str) -> DataFrame:
    """Incident events of the five standard rules, timeouts and sweep included."""
    _, _, events = _standard_detection(spark, root)
    return incidents.project_events(events)


def incident_ids_report(spark: SparkSession, root: str) -> DataFrame:
    return incident_events(spark, root).select(
        "server_id", "incident_type", "timestamp", "event_type", "incident_id", "first_seen"
    )


def timeout_incidents_report(spark: SparkSession, root: str) -> DataFrame:
    _, _, events = _standard_detection(spark, root)
    return incidents.project_events(events.filter(F.col("is_timeout")))


def open_warning_report(spark: SparkSession, root: str) -> DataFrame:
    ev = incident_events(spark, root)
    return ev.filter((F.col("event_type") == incidents.OPENED) & (F.col("severity") == incidents.WARNING))


def escalate_critical_report(spark: SparkSession, root: str) -> DataFrame:
    ev = incident_events(spark, root)
    return ev.filter(
        F.col("event_type").isin(incidents.OPENED, incidents.ESCALATED) & (F.col("severity") == incidents.CRITICAL)
    )


def start_recovery_report(spark: SparkSession, root: str) -> DataFrame:
    return incident_events(spark, root).filter(F.col("event_type") == incidents.RECOVERY_STARTED)


def close_incident_report(spark: SparkSession, root: str) -> DataFrame:
    _, _, events = _standard_detection(spark, root)
    closes = events.filter((F.col("event_type") == incidents.CLOSED) & ~F.col("is_timeout"))
    return incidents.project_events(closes)


def dedup_notifications_report(spark: SparkSession, root: str) -> DataFrame:
    _, _, events = _standard_detection(spark, root)
    return incident_reports.episodes(events)


def notification_feed_report(spark: SparkSession, root: str) -> DataFrame:
    return incident_reports.notification_feed(incident_events(spark, root))


def alert_messages_report(spark: SparkSession, root: str) -> DataFrame:
    return incident_events(spark, root).select("server_id", "incident_type", "timestamp", "event_type", "message")


def incident_state_report(spark: SparkSession, root: str) -> DataFrame:
    _, phased, events = _standard_detection(spark, root)
    return incident_reports.incident_state(phased, events)


def fleet_status_report(spark: SparkSession, root: str) -> DataFrame:
    v, phased, events = _standard_detection(spark, root)
    return incident_reports.fleet_status(v, incident_reports.incident_state(phased, events))


def incident_durations_report(spark: SparkSession, root: str) -> DataFrame:
    return incident_reports.incident_durations(incident_events(spark, root))


def rack_outages_report(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of several servers that overlap in time on one rack."""
    v, _, events = _standard_detection(spark, root)
    return incident_reports.rack_outages(incidents.project_events(events), incidents.latest_timestamp(v))


def incident_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Risk of a notification within ten minutes, for each reading of the topic outside of incidents."""
    past = written(forecast.labelled_readings(valid(spark, root)), "past-readings")
    current = forecast.labelled_readings(audits.valid_messages(feed(spark, root)))
    return forecast.forecast(current, forecast.learn_risk(past))


def alert_tuning_report(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and notifications under one to five confirmations."""
    v = valid(spark, root)
    counted = incidents.confirmation_counts(incidents.spread(rules.with_band(rules.rule_values(v))))
    return incident_reports.alert_tuning(counted, incidents.latest_timestamp(v))


def rack_incident_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    return incident_reports.rack_incident_rollup(incident_events(spark, root))


def custom_rule_events(spark: SparkSession, root: str) -> DataFrame:
    """Incident events for every rule of the rule table."""
    v = valid(spark, root)
    values = rules.rule_values_from_table(v, tables.read_rules(spark, root))
    return incidents.detect(values, DEFAULT_INCIDENTS, incidents.latest_timestamp(v))


# -- encoding and publishing -------------------------------------------------

def encoded_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return sinks.encode_telemetry(landed(spark, root))


def publish_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every landed row as a keyed JSON message to a folder sink and
    return what the folder holds."""
    target = f"{new_work_dir(spark, 'publish-telemetry')}/messages"
    sinks.write_keyed_folder(sinks.telemetry_messages(landed(spark, root)), target)
    return sinks.read_messages(spark, target)


def publish_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish incident events as keyed JSON messages to a folder sink."""
    target = f"{new_work_dir(spark, 'publish-incidents')}/messages"
    sinks.write_keyed_folder(sinks.event_messages(incident_events(spark, root)), target)
    return sinks.read_messages(spark, target)

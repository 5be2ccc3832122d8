"""Reports derived from incident events and phases.

They group the (much smaller) event table by incident, episode, rack or
key; each is one aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.functions.formats import parse_utc_text
from rackwatch.operators.incidents import (
    CLOSED,
    CRITICAL,
    ESCALATED,
    EVENT_SCHEMA,
    KEY,
    NORMAL,
    OPENED,
    RECOVERY_STARTED,
    TIMEOUT_RACK,
    decisive_rows,
    frames_from_counts,
    spread,
)
from rackwatch.session import TASK_ROWS, dealt, written


def incident_state(phased: DataFrame, annotated_events: DataFrame) -> DataFrame:
    """Phase, open incident, counters and last reading per key, no final sweep.

    The key's last reading gives phase, counters and value; the latest
    non-sweep event gives the incident in progress (NULL when NORMAL).
    """
    last_row = phased.groupBy(*KEY).agg(
        F.max_by(
            F.struct("phase", "crit_count", "warn_count", "rec_count", "value", "timestamp"),
            F.col("pos"),
        ).alias("_last")
    )
    last_event = (
        annotated_events.filter(~F.col("is_sweep"))
        .groupBy(*KEY)
        .agg(
            F.max_by(
                F.struct("incident_id", "severity"), F.struct(F.col("pos"), F.col("sub"))
            ).alias("_ev")
        )
    )
    in_progress = F.col("_last.phase") != NORMAL
    return last_row.join(last_event, list(KEY), "left").select(
        *KEY,
        F.col("_last.phase").alias("phase"),
        F.when(in_progress, F.col("_ev.incident_id")).alias("incident_id"),
        F.when(in_progress, F.col("_ev.severity")).alias("severity"),
        F.col("_last.crit_count").alias("crit_count"),
        F.col("_last.warn_count").alias("warn_count"),
        F.col("_last.rec_count").alias("rec_count"),
        F.col("_last.value").alias("last_value"),
        F.col("_last.timestamp").alias("last_timestamp"),
    )


def episodes(annotated_events: DataFrame) -> DataFrame:
    """One row per episode: start, number of events, distinct IDs, notification."""
    return (
        annotated_events.groupBy(*KEY, "episode")
        .agg(
            F.min_by("_ts_text", F.struct("pos", "sub")).alias("started"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("incident_id").alias("ids"),
            F.min_by(
                F.when(F.col("notification_required"), F.col("_ts_text")),
                F.when(F.col("notification_required"), F.struct("pos", "sub")),
            ).alias("notified_at"),
        )
        .select(*KEY, F.col("episode").cast("long").alias("episode"), "started", "events", "ids", "notified_at")
    )


def incident_durations(events: DataFrame) -> DataFrame:
    """One row per incident ID: opening, peak severity, recovery, close, duration."""
    ts = parse_utc_text(F.col("timestamp"))
    closed = F.col("event_type") == CLOSED
    agg = events.groupBy("incident_id").agg(
        F.first("server_id").alias("server_id"),
        F.first("incident_type").alias("incident_type"),
        F.min(parse_utc_text(F.col("first_seen"))).alias("opened_at"),
        F.max((F.col("severity") == CRITICAL).cast("int")).alias("_crit"),
        F.max((F.col("event_type") == ESCALATED).cast("int")).alias("_esc"),
        F.min(F.when(F.col("event_type") == RECOVERY_STARTED, ts)).alias("recovery_started_at"),
        F.max(F.when(closed, ts)).alias("closed_at"),
        F.max(F.when(closed, F.when(F.col("rack_id") == TIMEOUT_RACK, "timeout").otherwise("recovery"))).alias(
            "closed_by"
        ),
    )
    return agg.select(
        "incident_id",
        "server_id",
        "incident_type",
        "opened_at",
        F.when(F.col("_crit") == 1, "CRITICAL").otherwise("WARNING").alias("peak_severity"),
        (F.col("_esc") == 1).alias("escalated"),
        "recovery_started_at",
        "closed_at",
        "closed_by",
        ((F.unix_micros(F.col("closed_at")) - F.unix_micros(F.col("opened_at"))) / 1e6).alias("duration_seconds"),
    )


def rack_outages(events: DataFrame, latest: Column) -> DataFrame:
    """Incidents of one rack that overlap in time, as one outage each.

    Only groups with two or more servers count.  An incident that never closed
    lasts to the next one of its server and type, or to ``latest``.  A rack's
    incidents are handled day by day; each day takes over how far the earlier
    ones reach, so no task orders a rack's whole history.
    """
    racks = events.where(F.col("event_type") == OPENED).groupBy("incident_id").agg(F.min("rack_id").alias("rack_id"))
    following = F.lead("opened_at").over(Window.partitionBy("server_id", "incident_type").orderBy("opened_at"))
    spans = written(
        incident_durations(events)
        .join(racks, "incident_id")
        .withColumn("following", following)
        .select(
            "rack_id",
            "server_id",
            "incident_type",
            "peak_severity",
            F.col("opened_at").alias("started"),
            F.coalesce("closed_at", "following", latest).alias("ended"),
            F.floor(F.unix_seconds("opened_at") / 86400).alias("day"),
        ),
        "incident-spans",
    )
    day = ["rack_id", "day"]
    earlier_days = Window.partitionBy("rack_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, column: str) -> DataFrame:
        """The column's maximum over the rack's earlier days, as ``earlier``."""
        totals = rows.groupBy(*day).agg(F.max(column).alias("top"))
        return totals.select(*day, F.max("top").over(earlier_days).alias("earlier"))

    before = Window.partitionBy(*day).orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("earlier", F.max("ended").over(before))
    marked = (
        spans.join(carried(spans, "ended"), day)
        .withColumn("reached", reached)
        .withColumn("opens", F.when(F.col("reached").isNull() | (F.col("started") > F.col("reached")), F.col("started")))
        .drop("earlier")
    )
    until = Window.partitionBy(*day).orderBy("started")  # rows of the same start included
    grouped = marked.join(carried(marked, "opens"), day).withColumn(
        "outage", F.greatest("earlier", F.max("opens").over(until))
    )
    return (
        grouped.groupBy("rack_id", F.col("outage").alias("started"))
        .agg(
            F.max("ended").alias("ended"),
            F.count_distinct("server_id").alias("servers"),
            F.count("*").alias("incidents"),
            F.count_if(F.col("peak_severity") == CRITICAL).alias("critical_incidents"),
            F.sort_array(F.collect_set("incident_type")).alias("incident_types"),
        )
        .where("servers >= 2")
    )


def alert_tuning(
    counted: DataFrame, latest: Column, settings: Iterable[int] = range(1, 6), config: IncidentConfig = DEFAULT_INCIDENTS
) -> DataFrame:
    """What each number of confirmations would have raised, per incident type.

    ``counted`` holds rule values with their confirmation counters, which all
    settings share, as they share the readings that can make an event.  Types and
    settings without any event have zeros.
    """
    settings = list(settings)
    decisive = written(decisive_rows(counted, max(settings), config), "decisive-readings")

    def raised(n: int) -> DataFrame:
        own = replace(config, critical_confirmations=n, warning_confirmations=n, recovery_confirmations=n)
        _, events = frames_from_counts(spread(decisive), own, latest)
        event, closed = F.col("event_type"), F.col("event_type") == CLOSED
        return events.groupBy("incident_type", F.lit(n).alias("confirmations")).agg(
            F.count_if(event == OPENED).alias("opened"),
            F.count_if(event == ESCALATED).alias("escalated"),
            F.count_if(closed).alias("closed"),
            F.count_if(closed & F.col("is_timeout")).alias("timed_out"),
            F.count_if("notification_required").alias("notifications"),
            F.count_distinct(F.when(event == OPENED, F.col("server_id"))).alias("servers"),
        )

    every = counted.sparkSession.createDataFrame(
        [(rule.incident_type, n) for rule in config.rules for n in settings], "incident_type string, confirmations int"
    )
    found = reduce(DataFrame.unionByName, map(raised, settings))
    return every.join(found, ["incident_type", "confirmations"], "left").na.fill(0)


def rack_incident_rollup(events: DataFrame) -> DataFrame:
    """Daily counts per rack (as on the event) and incident type."""
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(parse_utc_text(F.col("timestamp"))) / 86400).cast("int")
    )
    et = F.col("event_type")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return events.groupBy("rack_id", "incident_type", day.alias("date")).agg(
        n(et == OPENED)("opened"),
        n(et == ESCALATED)("escalated"),
        n(et == RECOVERY_STARTED)("recovery_started"),
        n(et == CLOSED)("closed"),
        n(F.col("notification_required"))("notifications"),
        F.count_distinct("server_id").alias("servers"),
    )


NOTIFICATION_COLUMNS = (
    "incident_id", "server_id", "rack_id", "incident_type", "severity", "timestamp", "current_value", "threshold", "message",
)
NOTIFICATION_SCHEMA = T.StructType([EVENT_SCHEMA[c] for c in NOTIFICATION_COLUMNS])


def notification_feed(events: DataFrame) -> DataFrame:
    """Events that need a notification, with their message text."""
    return events.filter(F.col("notification_required")).select(*NOTIFICATION_COLUMNS)


def fleet_status(valid: DataFrame, state: DataFrame) -> DataFrame:
    """Latest reading per server with its open incidents and worst severity."""
    latest = valid.groupBy("server_id").agg(
        F.max_by(
            F.struct("rack_id", "timestamp", "cpu_utilization", "memory_utilization", "temperature"),
            F.struct("timestamp", "cpu_utilization", "memory_utilization", "temperature", "rack_id"),
        ).alias("_r")
    )
    open_state = state.groupBy("server_id").agg(
        F.count(F.when(F.col("phase") != NORMAL, F.lit(1))).alias("open_incidents"),
        F.max(
            F.when(F.col("phase") != NORMAL, F.when(F.col("severity") == CRITICAL, 2).otherwise(1))
        ).alias("_worst"),
    )
    return latest.join(open_state, "server_id", "left").select(
        "server_id",
        F.col("_r.rack_id").alias("rack_id"),
        F.col("_r.timestamp").alias("last_seen"),
        F.col("_r.cpu_utilization").alias("cpu_utilization"),
        F.col("_r.memory_utilization").alias("memory_utilization"),
        F.col("_r.temperature").alias("temperature"),
        F.coalesce(F.col("open_incidents"), F.lit(0)).cast("long").alias("open_incidents"),
        F.when(F.col("_worst") == 2, "CRITICAL").when(F.col("_worst") == 1, "WARNING").alias("worst_severity"),
    )


def incident_cascades(
    events: DataFrame,
    history: DataFrame,
    within_minutes: int = 10,
    config: IncidentConfig = DEFAULT_INCIDENTS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """How often an incident of one type follows one of another on the same server, and how soon.

    Each opening has the stretch of time for which it is the next of its type, at most
    ``within_minutes`` long.  Stretches of one server and type don't overlap, so a reading or
    another opening meets each type at most once.  They are matched by server and span of time.
    ``lift`` compares with how often such an opening follows any reading.
    """
    span = within_minutes * 60_000_000
    openings = written(
        events.where(F.col("event_type") == OPENED).select(
            "server_id", "incident_type", F.unix_micros(parse_utc_text(F.col("timestamp"))).alias("at")
        ),
        "openings",
    )
    previous = F.lag("at").over(Window.partitionBy("server_id", "incident_type").orderBy("at"))
    stretches = openings.select(
        "server_id",
        F.col("incident_type").alias("next_type"),
        F.greatest(F.col("at") - span, previous).alias("from"),
        F.col("at").alias("next_at"),
    ).withColumn("part", F.explode(F.sequence(F.floor(F.col("from") / span), F.floor((F.col("next_at") - 1) / span))))

    def followed(points: DataFrame) -> DataFrame:
        """Each point with the openings that come next within the time."""
        inside = (F.col("at") >= F.col("from")) & (F.col("at") < F.col("next_at"))
        parts = points.withColumn("part", F.floor(F.col("at") / span))
        return dealt(parts, ["server_id", "part"], points.count(), task_rows).join(stretches, ["server_id", "part"]).where(inside)

    kinds = events.sparkSession.createDataFrame([(rule.incident_type,) for rule in config.rules], "first_type string")
    pairs = kinds.join(kinds.toDF("next_type"), F.col("first_type") != F.col("next_type"))
    opened = openings.groupBy(F.col("incident_type").alias("first_type")).agg(F.count("*").alias("incidents"))
    after = (
        followed(openings.withColumnRenamed("incident_type", "first_type"))
        .groupBy("first_type", "next_type")
        .agg(F.count("*").alias("followed"), F.median((F.col("next_at") - F.col("at")) / 1e6).alias("median_delay_seconds"))
    )
    readings = history.select("server_id", F.unix_micros("timestamp").alias("at"))
    usual = followed(readings).groupBy("next_type").agg(F.count("*").alias("usual"))
    shares = (
        pairs.join(opened, "first_type", "left")
        .join(after, ["first_type", "next_type"], "left")
        .join(usual, "next_type", "left")
        .na.fill(0, ["incidents", "followed", "usual"])
        .withColumn("followed_share", F.try_divide("followed", "incidents"))
        .withColumn("usual_share", F.try_divide(F.col("usual"), history.select(F.count("*")).scalar()))
    )
    return shares.select(
        "first_type", "next_type", "incidents", "followed", "followed_share", "usual_share",
        F.try_divide("followed_share", "usual_share").alias("lift"), "median_delay_seconds",
    )

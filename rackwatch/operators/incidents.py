"""Incident detection over tables, with window functions only.

Per key ``(server_id, incident_type)`` and in event-time order, every reading
updates three confirmation counters and then moves a phase machine:

* ``crit >= Kc``                          -> CRITICAL
* warning band and ``warn >= Kw``         -> WARNING from NORMAL or RECOVERY
* recovery band                           -> RECOVERY from WARNING or CRITICAL;
                                             NORMAL from RECOVERY when ``rec >= Kr``
* a silence of the timeout or more        -> NORMAL before the next reading

The machine looks sequential, but a confirmed breach always leaves it
"hot" and a recovery reading always leaves it "cool", so it reduces to
gaps and islands: number the maximal runs of hot and cool trigger rows
within each silence-free segment, and the phase after any row follows from
a few running maxima over row positions.  Everything is a running
aggregate over one hash partitioning by key, so the plan has one shuffle
and no Python.  Events are the rows where the phase changes, plus timeout
closes; IDs, severity, first_seen and the notification flag are carried
forward over the events with more running aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.functions.formats import (
    breach_message,
    minutes_text,
    recovery_started_message,
    resolved_message,
    round_2dp,
    timeout_message,
    utc_date_compact,
    utc_text,
)
from rackwatch.operators.rules import with_band
from rackwatch.session import TASK_ROWS, dealt, shared_dir

KEY = ("server_id", "incident_type")
# Time span of one chunk of a key's readings; the chunks of a key run in parallel.
CHUNK_SECONDS = 3600
# Event-time order within a key; value and rack only make ties deterministic.
ORDER = ("timestamp", "value", "rack_id")

NORMAL, WARNING, CRITICAL, RECOVERY = "NORMAL", "WARNING", "CRITICAL", "RECOVERY"
OPENED = "INCIDENT_OPENED"
ESCALATED = "INCIDENT_ESCALATED"
RECOVERY_STARTED = "INCIDENT_RECOVERY_STARTED"
CLOSED = "INCIDENT_CLOSED"
TIMEOUT_RACK = "UNKNOWN"

EVENT_COLUMNS = (
    "incident_id", "timestamp", "server_id", "rack_id", "incident_type", "severity",
    "status", "event_type", "first_seen", "last_seen", "current_value", "threshold",
    "notification_required", "message",
)
_NOT_TEXT = {"current_value": T.DoubleType(), "threshold": T.DoubleType(), "notification_required": T.BooleanType()}
EVENT_SCHEMA = T.StructType([T.StructField(c, _NOT_TEXT.get(c, T.StringType())) for c in EVENT_COLUMNS])


CHUNK = "_chunk"
PHASES = (NORMAL, WARNING, CRITICAL, RECOVERY)


def _chunk_of(ts: Column, chunk_seconds: int | None) -> Column:
    if chunk_seconds is None:
        return F.lit(0).cast("long")
    return F.floor(F.unix_seconds(ts) / F.lit(chunk_seconds)).cast("long")


def _local() -> Window:
    return Window.partitionBy(*KEY, CHUNK).orderBy("_lp")


def _local_run() -> Window:
    return _local().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _local_before() -> Window:
    return _local().rowsBetween(Window.unboundedPreceding, -1)


def _chunks() -> Window:
    return Window.partitionBy(*KEY).orderBy(CHUNK)


def _last_marker_sum(value_col: str, total_col: str, tail_col: str) -> Column:
    """Closed form of ``x(c) = tail(c) if tail(c) is not NULL else x(c-1) + total(c)``
    over a key's chunks: the latest chunk with a tail, plus the totals since."""
    run = _chunks().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = F.sum(total_col).over(run)
    marker = F.last(
        F.when(F.col(tail_col).isNotNull(), F.struct(F.col(tail_col).alias("t"), acc.alias("a"))),
        ignorenulls=True,
    ).over(run)
    return (F.coalesce(marker["t"] - marker["a"], F.lit(0)) + acc).alias(value_col)


def confirmation_counts(banded: DataFrame, chunk_seconds: int | None = CHUNK_SECONDS) -> DataFrame:
    """Adds ``pos`` and the running counters ``crit_count``, ``warn_count``,
    ``rec_count`` per key, in event-time order.

    crit: consecutive critical readings; warn: consecutive warning-or-worse
    readings; rec: recovery readings since the last warning-or-worse one
    (neutral readings leave it unchanged).  Silences reset nothing.

    A key's readings are split into time chunks that run in parallel.  A
    counter either resets inside a chunk or grows by a chunk-level total, so
    the counters entering each chunk follow from one summary row per chunk.
    ``pos`` orders a key's readings (chunk, then place in chunk); it is not
    dense.  The chunk's first and last readings also carry the previous and
    next reading times of their key.
    """
    b = F.col("band")
    breach = b.isin("critical", "warning")
    lp = F.col("_lp")
    # rows already dealt by chunk keep that column, and with it their partitioning
    df = banded if CHUNK in banded.columns else banded.withColumn(CHUNK, _chunk_of(F.col("timestamp"), chunk_seconds))
    df = df.withColumn("_lp", F.row_number().over(Window.partitionBy(*KEY, CHUNK).orderBy(*ORDER)))
    run = _local_run()
    df = df.select(
        "*",
        F.max(F.when(b != "critical", lp)).over(run).alias("_crit_reset"),
        F.max(F.when(~breach, lp)).over(run).alias("_warn_reset"),
        F.sum(F.when(b == "recovery", 1).otherwise(0)).over(run).alias("_rec_total"),
    )
    df = df.withColumn("_rec_at_breach", F.max(F.when(breach, F.col("_rec_total"))).over(run))
    micros = F.unix_micros(F.col("timestamp"))
    summary = df.groupBy(*KEY, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.count(F.lit(1)) - F.max("_crit_reset")).alias("_crit_tail"),
        (F.count(F.lit(1)) - F.max("_warn_reset")).alias("_warn_tail"),
        F.max("_rec_total").alias("_rec_sum"),
        # both running values only grow, so their maxima are the chunk's last row
        F.when(F.max(breach.cast("int")) == 1, F.max("_rec_total") - F.max("_rec_at_breach")).alias("_rec_tail"),
        F.min(micros).alias("_first_us"),
        F.max(micros).alias("_last_us"),
    )
    entry = summary.select(
        *KEY, CHUNK, "_first_us", "_last_us",
        _last_marker_sum("_crit_exit", "_n", "_crit_tail"),
        _last_marker_sum("_warn_exit", "_n", "_warn_tail"),
        _last_marker_sum("_rec_exit", "_rec_sum", "_rec_tail"),
    ).select(
        *KEY, CHUNK,
        F.coalesce(F.lag("_crit_exit").over(_chunks()), F.lit(0)).alias("_crit_in"),
        F.coalesce(F.lag("_warn_exit").over(_chunks()), F.lit(0)).alias("_warn_in"),
        F.coalesce(F.lag("_rec_exit").over(_chunks()), F.lit(0)).alias("_rec_in"),
        F.lag("_last_us").over(_chunks()).alias("_prev_chunk_last_us"),
        F.lead("_first_us").over(_chunks()).alias("_next_chunk_first_us"),
    )
    df = df.join(entry, [*KEY, CHUNK])
    crit = F.when(F.col("_crit_reset").isNull(), F.col("_crit_in") + lp).otherwise(lp - F.col("_crit_reset"))
    warn = F.when(F.col("_warn_reset").isNull(), F.col("_warn_in") + lp).otherwise(lp - F.col("_warn_reset"))
    rec = F.when(F.col("_rec_at_breach").isNull(), F.col("_rec_in") + F.col("_rec_total")).otherwise(
        F.col("_rec_total") - F.col("_rec_at_breach")
    )
    return df.select(
        *[c for c in banded.columns if c != CHUNK],
        CHUNK,
        "_lp",
        ((F.col(CHUNK) * F.lit(1 << 32)) + lp).alias("pos"),
        crit.cast("long").alias("crit_count"),
        warn.cast("long").alias("warn_count"),
        rec.cast("long").alias("rec_count"),
        "_prev_chunk_last_us",
        "_next_chunk_first_us",
    )


def with_neighbour_times(counted: DataFrame) -> DataFrame:
    """Adds the times of the key's previous and next reading, in microseconds."""
    micros = F.unix_micros(F.col("timestamp"))
    return counted.select(
        "*",
        F.coalesce(F.lag(micros).over(_local()), F.col("_prev_chunk_last_us")).alias("_prev_micros"),
        F.coalesce(F.lead(micros).over(_local()), F.col("_next_chunk_first_us")).alias("_next_micros"),
    )


def decisive_rows(counted: DataFrame, confirmations: int, config: IncidentConfig = DEFAULT_INCIDENTS) -> DataFrame:
    """The readings that can make an event with up to so many ``confirmations``.

    A reading acts on the phase by its band and counters, and counters above
    ``confirmations`` act alike.  Neutral readings do nothing, and neither does
    one that acts like the two before it.  Readings beside a silence of the
    timeout, the key's last one and the first of each chunk always stay.
    """
    df = with_neighbour_times(counted)
    micros = F.unix_micros(F.col("timestamp"))
    edge = F.col("_next_micros").isNull() | (F.col("_lp") == 1)
    if config.timeout_micros is not None:
        silence = F.greatest(micros - F.col("_prev_micros"), F.col("_next_micros") - micros)
        edge = edge | F.coalesce(silence >= F.lit(config.timeout_micros), F.lit(False))
    acts = F.struct("band", *[F.least(F.col(c), F.lit(confirmations)).alias(c) for c in ("crit_count", "warn_count", "rec_count")])
    df = df.select("*", edge.alias("_edge"), acts.alias("_acts")).where(F.col("_edge") | (F.col("band") != "neutral"))
    alike = (F.lag("_acts", 1).over(_local()) == F.col("_acts")) & (F.lag("_acts", 2).over(_local()) == F.col("_acts"))
    df = df.select("*", F.coalesce(alike, F.lit(False)).alias("_alike"))
    return df.where(F.col("_edge") | ~F.col("_alike")).drop("_edge", "_acts", "_alike")


def incident_phases(counted: DataFrame, config: IncidentConfig = DEFAULT_INCIDENTS) -> DataFrame:
    """Adds ``gap``, ``phase``, ``prev_phase`` and ``timed_out``.

    ``gap``: the reading follows a silence of the timeout or more on its key;
    ``prev_phase``: the phase in force just before the reading (NORMAL after
    a timeout); ``timed_out``: a non-NORMAL phase was closed by that silence.

    Inside a chunk, runs of hot and cool trigger rows are numbered within
    silence-free segments, and the phase follows from running maxima over
    positions.  Only the chunk's rows up to the end of its first run, and
    before its first silence, depend on the phase entering the chunk; they
    are computed for each of the four entry phases.  Each chunk then maps an
    entry phase to an exit phase, and folding those maps over a key's chunks
    in order (a short list per key) gives every chunk's entry phase.
    """
    lp = F.col("_lp")
    local, run, before = _local(), _local_run(), _local_before()
    micros = F.unix_micros(F.col("timestamp"))
    if "_next_micros" not in counted.columns:
        counted = with_neighbour_times(counted)
    if config.timeout_micros is None:
        gap = F.lit(False)
    else:
        gap = F.coalesce(micros - F.col("_prev_micros") >= F.lit(config.timeout_micros), F.lit(False))
    hot_crit = F.col("crit_count") >= config.critical_confirmations
    hot_warn = (F.col("band") == "warning") & (F.col("warn_count") >= config.warning_confirmations)
    kind = F.when(hot_crit | hot_warn, F.lit("H")).when(F.col("band") == "recovery", F.lit("C"))
    df = counted.select("*", gap.alias("gap"), kind.alias("_kind"), hot_crit.alias("_hot_crit")).drop("_prev_micros")

    # chunk start counts as a segment start; the entry segment is the part
    # of the chunk before its first silence
    df = df.select(
        "*",
        F.max(F.when(F.col("gap") | (lp == 1), lp)).over(run).alias("_seg_start"),
        F.max(F.when(F.col("gap"), lp)).over(run).alias("_last_gap"),
        F.max(F.when(F.col("_kind").isNotNull(), lp)).over(before).alias("_last_trig_before"),
        F.last("_kind", ignorenulls=True).over(before).alias("_last_kind_before"),
        F.max(F.when(F.col("_hot_crit"), lp)).over(run).alias("_last_crit_pos"),
        F.max(
            F.when((F.col("_kind") == "C") & (F.col("rec_count") >= config.recovery_confirmations), lp)
        ).over(run).alias("_last_rec_ok"),
    )
    prev_kind = F.when(F.col("_last_trig_before") >= F.col("_seg_start"), F.col("_last_kind_before"))
    run_start = F.col("_kind").isNotNull() & (prev_kind.isNull() | (prev_kind != F.col("_kind")))
    first_run_start = run_start & prev_kind.isNull()
    df = df.select(
        "*",
        F.max(F.when(run_start, lp)).over(run).alias("_run_start_raw"),
        F.max(F.when(first_run_start, lp)).over(run).alias("_first_run_raw"),
        F.max(F.when(F.col("_kind").isNotNull(), lp)).over(run).alias("_last_trig"),
        F.last("_kind", ignorenulls=True).over(run).alias("_run_kind_raw"),
    )
    in_run = F.coalesce(F.col("_last_trig") >= F.col("_seg_start"), F.lit(False))
    df = df.select(
        "*",
        F.when(in_run, F.col("_run_start_raw")).alias("_run_start_pos"),
        F.when(in_run, F.col("_run_kind_raw")).alias("_run_kind"),
        (in_run & (F.col("_first_run_raw") == F.col("_run_start_raw"))).alias("_first_run"),
    )
    close_candidate = (
        (F.col("_kind") == "C")
        & (lp > F.col("_run_start_pos"))
        & (F.col("rec_count") >= config.recovery_confirmations)
    )
    df = df.withColumn("_last_close_pos", F.max(F.when(close_candidate, lp)).over(run))

    crit_seen = F.coalesce(F.col("_last_crit_pos") >= F.col("_run_start_pos"), F.lit(False))
    closed = F.coalesce(F.col("_last_close_pos") >= F.col("_run_start_pos"), F.lit(False))
    standard = (
        F.when(F.col("_run_kind").isNull(), F.lit(NORMAL))
        .when(F.col("_run_kind") == "H", F.when(crit_seen, CRITICAL).otherwise(WARNING))
        .when(F.col("_first_run"), NORMAL)
        .when(closed, NORMAL)
        .otherwise(RECOVERY)
    )
    entry_segment = F.col("_last_gap").isNull()

    def track(p_in: str) -> Column:
        if p_in == CRITICAL:
            hot = F.lit(CRITICAL)
        else:
            hot = F.when(crit_seen, CRITICAL).otherwise(WARNING)
        if p_in in (WARNING, CRITICAL):
            cool = F.when(closed, NORMAL).otherwise(RECOVERY)
        elif p_in == RECOVERY:
            rec_closed = F.coalesce(F.col("_last_rec_ok") >= F.col("_run_start_pos"), F.lit(False))
            cool = F.when(rec_closed, NORMAL).otherwise(RECOVERY)
        else:
            cool = F.lit(NORMAL)
        first_run = F.when(F.col("_run_kind") == "H", hot).otherwise(cool)
        return (
            F.when(~entry_segment, standard)
            .when(F.col("_run_kind").isNull(), F.lit(p_in))
            .when(F.col("_first_run"), first_run)
            .otherwise(standard)
        )

    df = df.select("*", *[track(p).alias(f"_phase_{i}") for i, p in enumerate(PHASES)])

    # exit phase of each chunk for each entry phase, folded over the key's chunks
    index = {p: i for i, p in enumerate(PHASES)}

    def as_index(c: Column) -> Column:
        out = F.lit(0)
        for p, i in index.items():
            out = F.when(c == p, F.lit(i)).otherwise(out)
        return out

    exits = df.groupBy(*KEY, CHUNK).agg(
        F.max_by(F.struct(*[as_index(F.col(f"_phase_{i}")).alias(f"e{i}") for i in range(4)]), lp).alias("_exit")
    )
    folded = exits.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col(CHUNK).alias("chunk"), F.col("_exit").alias("exit")))).alias("_cs")
    ).select(
        *KEY,
        F.inline(
            F.aggregate(
                "_cs",
                F.struct(F.lit(0).alias("p"), F.array().cast("array<struct<chunk:bigint,p_in:int>>").alias("out")),
                lambda acc, c: F.struct(
                    F.element_at(
                        F.array(c["exit"]["e0"], c["exit"]["e1"], c["exit"]["e2"], c["exit"]["e3"]), acc["p"] + 1
                    ).alias("p"),
                    F.array_append(
                        acc["out"], F.struct(c["chunk"].alias("chunk"), acc["p"].alias("p_in"))
                    ).alias("out"),
                ),
            )["out"]
        ),
    ).select(*KEY, F.col("chunk").alias(CHUNK), "p_in")
    df = df.join(folded, [*KEY, CHUNK])
    phase = F.col("_phase_0")
    for i in range(1, 4):
        phase = F.when(F.col("p_in") == i, F.col(f"_phase_{i}")).otherwise(phase)
    entry_phase = F.lit(NORMAL)
    for p, i in index.items():
        entry_phase = F.when(F.col("p_in") == i, F.lit(p)).otherwise(entry_phase)
    df = df.withColumn("phase", phase)
    last_phase = F.coalesce(F.lag("phase").over(local), entry_phase)
    df = df.withColumn("timed_out", F.col("gap") & (last_phase != NORMAL)).withColumn(
        "prev_phase", F.when(F.col("gap"), F.lit(NORMAL)).otherwise(last_phase)
    )
    return df.drop(
        "_kind", "_hot_crit", "_seg_start", "_last_gap", "_last_trig_before", "_last_kind_before",
        "_last_crit_pos", "_last_rec_ok", "_run_start_raw", "_first_run_raw", "_last_trig", "_run_kind_raw",
        "_run_start_pos", "_run_kind", "_first_run", "_last_close_pos", "p_in",
        *[f"_phase_{i}" for i in range(4)],
    )


def _transition_type(prev: Column, new: Column) -> Column:
    return (
        F.when(prev == new, F.lit(None).cast("string"))
        .when((new == CRITICAL) & (prev == NORMAL), OPENED)
        .when(new == CRITICAL, ESCALATED)
        .when(new == WARNING, OPENED)
        .when(new == RECOVERY, RECOVERY_STARTED)
        .when(new == NORMAL, CLOSED)
    )


def event_rows(
    phased: DataFrame,
    config: IncidentConfig = DEFAULT_INCIDENTS,
    as_of: Column | None = None,
) -> DataFrame:
    """Phase changes and timeout closes, one row per event, internal columns.

    A timeout close follows a reading whose phase is not NORMAL when the
    key's next reading comes the timeout or more later, or, with no next
    reading, when ``as_of`` is at least the timeout later (the sweep).
    Each reading yields at most two events (its change, then a timeout),
    generated in place so the key partitioning is kept.
    """
    change = _transition_type(F.col("prev_phase"), F.col("phase"))
    if config.timeout_micros is None:
        timeout = F.lit(False)
        sweep = F.lit(False)
    else:
        micros = F.unix_micros(F.col("timestamp"))
        next_micros = F.col("_next_micros")
        silence_after = next_micros - micros >= F.lit(config.timeout_micros)
        if as_of is None:
            end_sweep = F.lit(False)
        else:
            end_sweep = next_micros.isNull() & (F.unix_micros(as_of) - micros >= F.lit(config.timeout_micros))
        timeout = (F.col("phase") != NORMAL) & F.coalesce(silence_after | end_sweep, F.lit(False))
        sweep = next_micros.isNull()
    events = F.array_compact(
        F.array(
            F.when(
                change.isNotNull(),
                F.struct(change.alias("event_type"), F.lit(0).alias("sub"), F.lit(False).alias("is_timeout"),
                         F.lit(False).alias("is_sweep")),
            ),
            F.when(
                timeout,
                F.struct(F.lit(CLOSED).alias("event_type"), F.lit(1).alias("sub"), F.lit(True).alias("is_timeout"),
                         sweep.alias("is_sweep")),
            ),
        )
    )
    return (
        phased.withColumn("_events", events)
        .filter(F.size("_events") > 0)
        .select("*", F.explode("_events").alias("_e"))
        .select(
            *[c for c in phased.columns],
            F.col("_e.event_type").alias("event_type"),
            F.col("_e.sub").alias("sub"),
            F.col("_e.is_timeout").alias("is_timeout"),
            F.col("_e.is_sweep").alias("is_sweep"),
        )
    )


def annotate_events(events: DataFrame, config: IncidentConfig = DEFAULT_INCIDENTS) -> DataFrame:
    """IDs, severity, threshold, first_seen, episode and notification flag.

    Over one key's events in order: the n-th opening mints
    ``INC-{yyyyMMdd}-{server}-{code}-{n:04d}``; later events carry the latest
    opening's ID and time.  Entering WARNING or CRITICAL sets severity and
    threshold.  An episode runs from leaving NORMAL to the next close; its
    first entry into CRITICAL is the only one that notifies.  All of these
    are running sums, maxima or last values, so they are computed per
    (key, chunk) and completed with the totals of the key's earlier chunks.
    """
    order = Window.partitionBy(*KEY, CHUNK).orderBy("pos", "sub")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    earlier = _chunks().rowsBetween(Window.unboundedPreceding, -1)
    is_open = F.col("event_type") == OPENED
    new_phase = F.when(F.col("is_timeout"), F.lit(NORMAL)).otherwise(F.col("phase"))
    entering = (~F.col("is_timeout")) & F.col("phase").isin(WARNING, CRITICAL) & (F.col("event_type") != RECOVERY_STARTED)
    crit_entry = entering & (F.col("phase") == CRITICAL)
    starts_episode = (~F.col("is_timeout")) & (F.col("prev_phase") == NORMAL)
    sev_set = F.when(entering, F.struct(
        F.when(F.col("phase") == CRITICAL, F.lit(CRITICAL)).otherwise(F.lit(WARNING)).alias("severity"),
        F.when(F.col("phase") == CRITICAL, F.col("critical_threshold"))
        .otherwise(F.col("warning_threshold")).alias("threshold"),
    ))
    # one number per event in key order: chunk, place in chunk, then sub-event
    df = events.select(
        "*",
        (F.col("pos") * 2 + F.col("sub")).alias("_idx"),
        is_open.cast("int").alias("_open"),
        starts_episode.cast("int").alias("_start"),
        sev_set.alias("_sev_set"),
        F.when(is_open, F.col("timestamp")).alias("_open_ts"),
        F.when(starts_episode, F.col("pos") * 2 + F.col("sub")).alias("_start_idx"),
        F.when(crit_entry, F.col("pos") * 2 + F.col("sub")).alias("_crit_idx"),
    )
    # the events of a key stay split by chunk: local running values, plus
    # the totals of the key's earlier chunks from one summary row per chunk
    local = df.select(
        "*",
        F.sum("_open").over(run).alias("_l_opens"),
        F.sum("_start").over(run).alias("_l_starts"),
        F.last("_sev_set", ignorenulls=True).over(run).alias("_l_sev"),
        F.last("_open_ts", ignorenulls=True).over(run).alias("_l_open_ts"),
        F.max("_start_idx").over(run).alias("_l_start_idx"),
        F.max("_crit_idx").over(before).alias("_l_crit_idx"),
    )
    carried = (
        df.groupBy(*KEY, CHUNK)
        .agg(
            F.sum("_open").alias("_t_opens"),
            F.sum("_start").alias("_t_starts"),
            F.max_by("_sev_set", F.when(F.col("_sev_set").isNotNull(), F.col("_idx"))).alias("_t_sev"),
            F.max("_open_ts").alias("_t_open_ts"),
            F.max("_start_idx").alias("_t_start_idx"),
            F.max("_crit_idx").alias("_t_crit_idx"),
        )
        .select(
            *KEY,
            CHUNK,
            F.coalesce(F.sum("_t_opens").over(earlier), F.lit(0)).alias("_c_opens"),
            F.coalesce(F.sum("_t_starts").over(earlier), F.lit(0)).alias("_c_starts"),
            F.last("_t_sev", ignorenulls=True).over(earlier).alias("_c_sev"),
            F.max("_t_open_ts").over(earlier).alias("_c_open_ts"),
            F.max("_t_start_idx").over(earlier).alias("_c_start_idx"),
            F.max("_t_crit_idx").over(earlier).alias("_c_crit_idx"),
        )
    )
    df = local.join(carried, [*KEY, CHUNK]).select(
        "*",
        utc_text(F.col("timestamp")).alias("_ts_text"),
        (F.col("_c_opens") + F.col("_l_opens")).alias("seq"),
        (F.col("_c_starts") + F.col("_l_starts")).alias("episode"),
        F.coalesce(F.col("_l_sev"), F.col("_c_sev")).alias("_sev"),
        F.coalesce(F.col("_l_open_ts"), F.col("_c_open_ts")).alias("_latest_open"),
        F.greatest(F.col("_l_start_idx"), F.col("_c_start_idx")).alias("_episode_start_idx"),
        F.greatest(F.col("_l_crit_idx"), F.col("_c_crit_idx")).alias("_prev_crit_idx"),
    )
    # the latest opening is the seq-th one of the key
    df = df.withColumn(
        "incident_id",
        F.when(
            F.col("_latest_open").isNotNull(),
            F.format_string(
                "INC-%s-%s-%s-%04d",
                utc_date_compact(F.col("_latest_open")),
                F.col("server_id"),
                F.col("code"),
                F.col("seq"),
            ),
        ),
    ).withColumn("first_seen", utc_text(F.col("_latest_open")))
    notify = crit_entry & (
        F.col("_prev_crit_idx").isNull() | (F.col("_prev_crit_idx") < F.col("_episode_start_idx"))
    )
    event_type = F.col("event_type")
    status = (
        F.when(event_type == RECOVERY_STARTED, "RECOVERING")
        .when(event_type == CLOSED, "CLOSED")
        .otherwise("OPEN")
    )
    rack = F.when(F.col("is_timeout"), F.lit(TIMEOUT_RACK)).otherwise(F.col("rack_id"))
    minutes = F.lit(minutes_text(config.timeout_minutes or 0))
    message = (
        F.when(F.col("is_timeout"), timeout_message(F.col("server_id"), F.col("incident_type"), minutes))
        .when(event_type.isin(OPENED, ESCALATED), breach_message(
            F.col("_sev.severity"), F.col("incident_type"), F.col("server_id"), rack,
            F.col("value"), F.col("_sev.threshold"), F.col("unit")))
        .when(event_type == RECOVERY_STARTED, recovery_started_message(
            F.col("incident_type"), F.col("server_id"), rack, F.col("value"),
            F.col("recovery_threshold"), F.col("unit")))
        .otherwise(resolved_message(F.col("incident_type"), F.col("server_id"), rack, F.col("value"), F.col("unit")))
    )
    df = df.drop(
        "_open", "_start", "_sev_set", "_open_ts", "_start_idx", "_crit_idx", "_l_opens", "_l_starts",
        "_l_sev", "_l_open_ts", "_l_start_idx", "_l_crit_idx", "_c_opens", "_c_starts", "_c_sev",
        "_c_open_ts", "_c_start_idx", "_c_crit_idx",
    )
    return df.select(
        "*",
        F.col("_ts_text").alias("last_seen"),
        rack.alias("event_rack_id"),
        F.col("_sev.severity").alias("severity"),
        F.col("_sev.threshold").alias("threshold"),
        status.alias("status"),
        notify.alias("notification_required"),
        message.alias("message"),
        new_phase.alias("phase_after"),
        round_2dp(F.col("value")).alias("current_value"),
    )


def project_events(annotated: DataFrame) -> DataFrame:
    """The 14 public columns of an incident event."""
    return annotated.select(
        "incident_id",
        F.col("_ts_text").alias("timestamp"),
        "server_id",
        F.col("event_rack_id").alias("rack_id"),
        "incident_type",
        "severity",
        "status",
        "event_type",
        "first_seen",
        "last_seen",
        "current_value",
        "threshold",
        "notification_required",
        "message",
    )


def latest_timestamp(valid: DataFrame) -> Column:
    """Scalar subquery: the latest reading time, the default sweep time."""
    return valid.select(F.max("timestamp")).scalar()


def spread(values: DataFrame, chunk_seconds: int | None = CHUNK_SECONDS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal rule values by key and time chunk into as many tasks as their number asks for."""
    rows = values.count()
    if CHUNK not in values.columns:
        values = values.withColumn(CHUNK, _chunk_of(F.col("timestamp"), chunk_seconds))
    return dealt(values, [*KEY, CHUNK], rows, task_rows)


def detection_frames(
    banded: DataFrame,
    config: IncidentConfig = DEFAULT_INCIDENTS,
    as_of: Column | None = None,
    chunk_seconds: int | None = CHUNK_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """(phased rows, annotated events) for banded rule values.

    The counted rows are checkpointed to the shared checkpoint folder: the
    phase windows and the per-chunk exit summary both read them, so neither
    branch repeats the scan or the rule fan-out.  A checkpoint doesn't keep how
    its rows were dealt, so they are dealt again after it.
    """
    if banded.isStreaming:
        counted = confirmation_counts(banded, chunk_seconds)
    else:
        shared_dir(banded.sparkSession)
        counted = spread(confirmation_counts(spread(banded, chunk_seconds), chunk_seconds).checkpoint(eager=True))
    return frames_from_counts(counted, config, as_of)


def frames_from_counts(
    counted: DataFrame, config: IncidentConfig = DEFAULT_INCIDENTS, as_of: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """(phased rows, annotated events) for rows with confirmation counters.

    The counters don't depend on ``config``, so several settings can share them.
    """
    phased = incident_phases(counted, config)
    raw_events = event_rows(phased, config, as_of)
    if not counted.isStreaming:
        # phase changes are few; both branches of the event carries read one copy
        raw_events = raw_events.checkpoint(eager=True)
    events = annotate_events(raw_events, config)
    return phased, events


def detect(
    rule_values: DataFrame,
    config: IncidentConfig = DEFAULT_INCIDENTS,
    as_of: Column | None = None,
    sweep: bool = True,
) -> DataFrame:
    """Incident events (14 columns) for rule values with thresholds.

    ``as_of`` is the sweep time for keys still open at the end; with
    ``sweep=False`` only silences between readings time out, which is what
    a stream emits.
    """
    banded = with_band(rule_values) if "band" not in rule_values.columns else rule_values
    _, events = detection_frames(banded, config, as_of)
    if not sweep:
        events = events.filter(~F.col("is_sweep"))
    return project_events(events)

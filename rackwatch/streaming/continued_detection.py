"""Incident detection on a stream that goes on from the state of a table.

Table detection over the readings so far gives each server's and rule's machine:
phase, counters, number of incidents and last reading.  The stream takes them over
before its first reading, so open incidents keep their ids and confirmation counts
go on.  From then on the state is the stream's own and comes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rackwatch.config import DEFAULT_INCIDENTS, IncidentConfig
from rackwatch.operators.incidents import KEY, NORMAL
from rackwatch.streaming.incident_stream import (
    RAW_EVENT_SCHEMA,
    Emitter,
    advance_all,
    finish_events,
    hours_in_order,
    keyed_readings,
    new_machine,
    timeout,
)

MACHINE = (
    "phase string, crit long, warn long, rec long, opens long, first_us long, severity string, threshold double, "
    "notified boolean, last_us long, last_value double, unit string, recovery double, code string"
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def machines(phased: DataFrame, events: DataFrame) -> DataFrame:
    """Each key's machine after its last reading, from the frames of table detection.

    ``events`` must have no closes by an end-of-input sweep: whether a silence
    goes on is for the stream to tell.
    """
    last = phased.groupBy(*KEY).agg(
        F.max_by(
            F.struct(
                "phase", "crit_count", "warn_count", "rec_count", F.unix_micros("timestamp").alias("last_us"), "value",
                "unit", "recovery_threshold", "code",
            ),
            "pos",
        ).alias("r")
    )
    place = F.struct("pos", "sub")
    latest = events.groupBy(*KEY).agg(
        F.max_by(F.struct("seq", F.unix_micros("_latest_open").alias("first_us"), "severity", "threshold", "episode"), place).alias("e"),
        F.max(F.when(F.col("notification_required"), F.col("episode"))).alias("notified_in"),
    )
    notified = (F.col("r.phase") != NORMAL) & F.coalesce(F.col("notified_in") == F.col("e.episode"), F.lit(False))
    return last.join(latest, list(KEY), "left").select(
        *KEY,
        F.col("r.phase").alias("phase"),
        F.col("r.crit_count").alias("crit"),
        F.col("r.warn_count").alias("warn"),
        F.col("r.rec_count").alias("rec"),
        F.coalesce("e.seq", F.lit(0)).cast("long").alias("opens"),
        F.col("e.first_us").alias("first_us"),
        F.col("e.severity").alias("severity"),
        F.col("e.threshold").alias("threshold"),
        notified.alias("notified"),
        F.col("r.last_us").alias("last_us"),
        F.col("r.value").alias("last_value"),
        F.col("r.unit").alias("unit"),
        F.col("r.recovery_threshold").alias("recovery"),
        F.col("r.code").alias("code"),
    )


class ContinuedDetector(StatefulProcessor):
    """One server's machines in a state map by rule, with a timer for each open incident."""

    def __init__(self, config: IncidentConfig):
        self.config = config

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.machines = handle.getMapState("machines", "incident_type string", MACHINE)
        self.taken_over = handle.getValueState("taken_over", "until_us long")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        rows = initialState.astype(object).where(initialState.notna(), None)
        found = {row["incident_type"]: {name: row[name] for name in new_machine()} for row in rows.to_dict("records")}
        for machine in found.values():  # pandas makes a column with gaps one of floats
            machine["first_us"] = None if machine["first_us"] is None else int(machine["first_us"])
        self.taken_over.update((int(max(m["last_us"] for m in found.values())),))
        self._keep(found, timerValues)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known_until = self.taken_over.get()[0] if self.taken_over.exists() else None
        fresh = (batch if known_until is None else batch[batch["ts_us"] > known_until] for batch in rows)
        found, out = self._machines(), Emitter(key[0])
        yield from advance_all(found, hours_in_order(fresh, self.config), self.config, out)
        self._keep(found, timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        found, out = self._machines(), Emitter(key[0])
        for rule, machine in found.items():
            if machine["phase"] != NORMAL and self._due(machine) <= timerValues.getCurrentWatermarkInMs():
                timeout(machine, rule, out)
                self.machines.updateValue((rule,), tuple(machine.values()))
        yield from out.taken()

    def close(self) -> None:
        pass

    def _machines(self) -> dict[str, dict]:
        return {rule[0]: dict(zip(new_machine(), machine)) for rule, machine in self.machines.iterator()}

    def _due(self, machine: dict) -> int:
        """When silence closes the incident, in milliseconds, rounded up."""
        return -(-(machine["last_us"] + self.config.timeout_micros) // 1000)

    def _keep(self, found: dict[str, dict], timerValues) -> None:
        for rule, machine in found.items():
            self.machines.updateValue((rule,), tuple(machine.values()))
        if self.config.timeout_micros is None:
            return
        for due in list(self.handle.listTimers()):
            self.handle.deleteTimer(due)
        # an incident already overdue waits for the watermark's next move
        soonest = timerValues.getCurrentWatermarkInMs() + 1
        for due in {max(self._due(m), soonest) for m in found.values() if m["phase"] != NORMAL}:
            self.handle.registerTimer(due)


def continue_detection(
    valid: DataFrame, known: DataFrame, config: IncidentConfig = DEFAULT_INCIDENTS, watermark: str = "10 minutes"
) -> DataFrame:
    """Incident events (14 columns) of a stream of valid readings after ``known``.

    ``known`` holds the machines of earlier readings, as :func:`machines` gives
    them.  A server's readings up to its last known one are skipped.  Start the query
    inside :func:`timer_state`.
    """
    raw = keyed_readings(valid, config, watermark).groupBy("server_id").transformWithStateInPandas(
        ContinuedDetector(config), RAW_EVENT_SCHEMA, "Append", "EventTime", initialState=known.groupBy("server_id")
    )
    return finish_events(raw, config)


@contextmanager
def timer_state(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, the store that has timers and maps."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)

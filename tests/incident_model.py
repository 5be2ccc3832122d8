"""A plain row-by-row model of the incident state machine, for tests.

It walks each key's readings in order, exactly as the specification reads,
so it shares no logic with the window-function detector it checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STANDARD = {
    # incident type: (warning, critical, recovery, unit, code)
    "CPU_OVERLOAD": (80.0, 90.0, 75.0, "%", "CPU"),
    "MEMORY_PRESSURE": (80.0, 90.0, 75.0, "%", "MEM"),
    "DISK_SATURATION": (85.0, 95.0, 80.0, "%", "DISK"),
    "OVERHEATING": (38.0, 42.0, 35.0, "°C", "TEMP"),
    "NETWORK_CONGESTION": (750.0, 900.0, 700.0, "Mbps", "NET"),
}


@dataclass
class KeyState:
    phase: str = "NORMAL"
    crit: int = 0
    warn: int = 0
    rec: int = 0
    opens: int = 0
    incident_id: str | None = None
    first_seen: str | None = None
    severity: str | None = None
    threshold: float | None = None
    notified: bool = False
    last_time: float | None = None
    events: list = field(default_factory=list)


def band_of(value, warning, critical, recovery):
    if value >= critical:
        return "critical"
    if value >= warning:
        return "warning"
    if value >= recovery:
        return "neutral"
    return "recovery"


def run_key(
    readings,
    warning,
    critical,
    recovery,
    kc=2,
    kw=2,
    kr=2,
    timeout_seconds=1800.0,
    as_of=None,
):
    """readings: list of (seconds, value).  Returns list of event dicts with
    position (1-based, of the reading), event_type, severity, threshold,
    seq (opening number), notify, timeout flag, and phase after each reading."""
    s = KeyState()
    events = []
    phases = []
    n = len(readings)
    for i, (t, v) in enumerate(readings, start=1):
        timed_out = False
        if s.last_time is not None and timeout_seconds is not None and t - s.last_time >= timeout_seconds:
            if s.phase != "NORMAL":
                timed_out = True
            s.phase = "NORMAL"
            s.notified = False
        s.last_time = t
        b = band_of(v, warning, critical, recovery)
        if b == "critical":
            s.crit += 1
            s.warn += 1
            s.rec = 0
        elif b == "warning":
            s.crit = 0
            s.warn += 1
            s.rec = 0
        elif b == "neutral":
            s.crit = 0
            s.warn = 0
        else:
            s.crit = 0
            s.warn = 0
            s.rec += 1
        ev = None
        if s.crit >= kc:
            if s.phase == "NORMAL":
                s.opens += 1
                s.phase = "CRITICAL"
                s.severity, s.threshold = "CRITICAL", critical
                ev = dict(event_type="INCIDENT_OPENED", seq=s.opens, notify=True)
                s.notified = True
            elif s.phase in ("WARNING", "RECOVERY"):
                s.phase = "CRITICAL"
                s.severity, s.threshold = "CRITICAL", critical
                ev = dict(event_type="INCIDENT_ESCALATED", seq=s.opens, notify=not s.notified)
                s.notified = True
        elif b == "warning" and s.warn >= kw:
            if s.phase in ("NORMAL", "RECOVERY"):
                if s.phase == "NORMAL":
                    s.notified = False
                s.opens += 1
                s.phase = "WARNING"
                s.severity, s.threshold = "WARNING", warning
                ev = dict(event_type="INCIDENT_OPENED", seq=s.opens, notify=False)
        elif b == "recovery":
            if s.phase in ("WARNING", "CRITICAL"):
                s.phase = "RECOVERY"
                ev = dict(event_type="INCIDENT_RECOVERY_STARTED", seq=s.opens, notify=False)
            elif s.phase == "RECOVERY" and s.rec >= kr:
                s.phase = "NORMAL"
                s.notified = False
                ev = dict(event_type="INCIDENT_CLOSED", seq=s.opens, notify=False)
        if ev is not None:
            ev.update(pos=i, severity=s.severity, threshold=s.threshold, timeout=False)
            events.append(ev)
        phases.append((s.phase, timed_out, s.crit, s.warn, s.rec))
        # timeout after this reading
        if timeout_seconds is not None and s.phase != "NORMAL":
            nxt = readings[i][0] if i < n else None
            silent = (nxt is not None and nxt - t >= timeout_seconds) or (
                nxt is None and as_of is not None and as_of - t >= timeout_seconds
            )
            if silent:
                events.append(
                    dict(event_type="INCIDENT_CLOSED", seq=s.opens, notify=False, pos=i,
                         severity=s.severity, threshold=s.threshold, timeout=True, sweep=nxt is None)
                )
    return events, phases

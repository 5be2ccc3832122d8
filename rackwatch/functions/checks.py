"""Validation predicates as Spark column expressions (never NULL)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackwatch.config import HARD_BOUNDS, KEY_COLUMNS, METRICS


def key_ok(name: str) -> Column:
    """A key field is present: timestamp not NULL; IDs neither NULL nor empty.

    No trimming or case rule: a value of spaces passes.
    """
    c = F.col(name)
    if name == "timestamp":
        return c.isNotNull()
    return c.isNotNull() & (c != F.lit(""))


def metric_ok(name: str, bounds: dict[str, tuple[float, float]] = HARD_BOUNDS) -> Column:
    """A metric is present, a number and within its inclusive bounds."""
    lo, hi = bounds[name]
    c = F.col(name)
    return F.coalesce(~F.isnan(c) & c.between(F.lit(lo), F.lit(hi)), F.lit(False))


def keys_ok() -> Column:
    return reduce(lambda a, b: a & b, [key_ok(k) for k in KEY_COLUMNS])


def bounds_ok() -> Column:
    return reduce(lambda a, b: a & b, [metric_ok(m) for m in METRICS])


def is_valid() -> Column:
    """The reading passes the key checks and the bounds checks."""
    return keys_ok() & bounds_ok()


def failed_metrics() -> Column:
    """Names of the metrics that fail their bounds check, in schema order."""
    return F.array_compact(F.array(*[F.when(~metric_ok(m), F.lit(m)) for m in METRICS]))


def failed_checks() -> Column:
    """Names of the key fields and metrics that fail, in schema order."""
    return F.array_compact(
        F.array(
            *[F.when(~key_ok(k), F.lit(k)) for k in KEY_COLUMNS],
            *[F.when(~metric_ok(m), F.lit(m)) for m in METRICS],
        )
    )

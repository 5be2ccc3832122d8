"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"  # ASCII white space, which separates words


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The text's words, split at ASCII white space; NULL gives no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def indices(size: Column) -> Column:
    """0 .. size - 1, and an empty array for size 0 or less."""
    return F.when(size > 0, F.sequence(F.lit(0), size.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def id_ranges(df: DataFrame, id_col: str, ranges: int) -> list[int]:
    """Upper bounds that cut the ids into at most ``ranges`` even ranges.

    The bounds are ids that occur, the last one the largest, so the same
    table always gives the same ranges.  Only these bounds reach the driver.
    NULL ids count as the lowest id.
    """
    key = ordered_id(id_col)
    steps = [(i + 1) / ranges for i in range(ranges)]
    found = df.agg(
        F.percentile_approx(key, steps, 20 * ranges).alias("cuts"), F.max(key).alias("last")
    ).first()
    return [] if found["last"] is None else sorted({*found["cuts"], found["last"]})


def ordered_id(id_col: str) -> Column:
    """The id as a number that sorts NULL first."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))


def range_of(key: Column, bounds: list[int]) -> Column:
    """The index of the range that holds ``key``."""
    return F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound < key))

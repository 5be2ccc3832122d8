"""Per-server time-series operators: ordering, step changes, smoothing,
silences and repeated samples.

Ordering work is partitioned by server and split into time chunks (one hour
by default), so one server that sends a third of all readings is spread
over many tasks instead of one.  A chunk needs only a small summary of the
chunks before it (a row count, the last reading, or the smoothed value at
its end), which is computed from per-chunk aggregates and joined back on
(server_id, chunk), the key the chunk windows are already partitioned by.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rackwatch.config import TELEMETRY_COLUMNS
from rackwatch.session import TASK_ROWS, dealt, written

CHUNK_SECONDS = 3600


def chunk_of(ts: Column, chunk_seconds: int = CHUNK_SECONDS) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(chunk_seconds)).cast("long")


def event_time_order(valid: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """seq = position of each reading among its server's readings by time.

    Position = rank inside its (server, chunk) + number of the server's
    readings in earlier chunks (a running sum over per-chunk counts).
    """
    df = valid.select("server_id", "timestamp", chunk_of(F.col("timestamp"), chunk_seconds).alias("chunk"))
    counts = df.groupBy("server_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "server_id",
        "chunk",
        (
            F.sum("n").over(
                Window.partitionBy("server_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("offset"),
    )
    local = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("server_id", "chunk").orderBy("timestamp"))
    )
    return local.join(offsets, ["server_id", "chunk"]).select(
        "server_id",
        "timestamp",
        (F.coalesce(F.col("offset"), F.lit(0)) + F.col("_rank")).cast("long").alias("seq"),
    )


def _with_previous(valid: DataFrame, cols: list[str], chunk_seconds: int) -> DataFrame:
    """Adds ``prev_<c>`` for each column: the server's previous reading.

    Inside a chunk it is ``lag``; the first reading of a chunk takes the last
    reading of the server's nearest earlier chunk, found from per-chunk
    maxima, so no window spans a whole server.
    """
    df = valid.select("server_id", "timestamp", *cols).withColumn(
        "chunk", chunk_of(F.col("timestamp"), chunk_seconds)
    )
    order = Window.partitionBy("server_id", "chunk").orderBy("timestamp", *cols)
    last_struct = F.struct(F.col("timestamp"), *[F.col(c) for c in cols])
    chunk_last = df.groupBy("server_id", "chunk").agg(F.max(last_struct).alias("_last"))
    carried = chunk_last.select(
        "server_id",
        "chunk",
        F.lag("_last").over(Window.partitionBy("server_id").orderBy("chunk")).alias("_carry"),
    )
    local = df
    for c in ["timestamp", *cols]:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(order))
    local = local.withColumn("_first", F.row_number().over(order) == 1)
    joined = local.join(carried, ["server_id", "chunk"])
    return joined.select(
        "server_id",
        "timestamp",
        *cols,
        *[
            F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in ["timestamp", *cols]
        ],
    )


def step_jumps(
    valid: DataFrame,
    cpu_jump: float = 15.0,
    temperature_jump: float = 5.0,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Consecutive readings of a server whose CPU or temperature jumps sharply."""
    df = _with_previous(valid, ["cpu_utilization", "temperature"], chunk_seconds)
    cpu_delta = F.col("cpu_utilization") - F.col("prev_cpu_utilization")
    temp_delta = F.col("temperature") - F.col("prev_temperature")
    return df.filter(
        F.col("prev_timestamp").isNotNull()
        & ((F.abs(cpu_delta) >= cpu_jump) | (F.abs(temp_delta) >= temperature_jump))
    ).select(
        "server_id",
        "prev_timestamp",
        "timestamp",
        cpu_delta.alias("cpu_delta"),
        temp_delta.alias("temperature_delta"),
    )


def sample_gaps(valid: DataFrame, gap_minutes: float = 30.0, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Silences of ``gap_minutes`` or more between a server's distinct times."""
    distinct_times = valid.select("server_id", "timestamp").distinct()
    df = _with_previous(distinct_times, [], chunk_seconds)
    seconds = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("prev_timestamp"))) / 1e6
    return df.filter(seconds >= gap_minutes * 60).select(
        "server_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        seconds.alias("gap_seconds"),
    )


def disk_forecast(valid: DataFrame, critical: float = 95.0) -> DataFrame:
    """When each server's disk trend reaches the critical level.

    The trend is the least-squares line of disk use over time; servers with
    one reading time have none.  ``days_to_critical`` counts from the server's
    latest reading: 0 if the trend is there already, NULL if it doesn't rise.
    """
    day = F.unix_micros("timestamp") / 86_400_000_000
    trend = valid.groupBy("server_id").agg(
        F.count("*").alias("readings"),
        F.regr_slope("disk_utilization", day).alias("slope"),
        F.avg("disk_utilization").alias("middle"),
        (F.max(day) - F.avg(day)).alias("days"),
        (F.min("timestamp") < F.max("timestamp")).alias("has_trend"),
    )
    slope, level = F.col("slope_per_day"), F.col("level")
    return (
        trend.where("has_trend")
        .select(
            "server_id",
            "readings",
            F.when(F.abs("slope") < 0.0001, 0.0).otherwise(F.col("slope")).alias("slope_per_day"),
            (F.col("middle") + F.col("slope") * F.col("days")).alias("level"),
        )
        .withColumn("days_to_critical", F.when(level >= critical, 0.0).when(slope > 0, (critical - level) / slope))
    )


def duplicate_samples(valid: DataFrame) -> DataFrame:
    """(server_id, timestamp) pairs held by two or more rows, and whether the
    copies are equal in all 13 columns."""
    row = F.struct(*[F.col(c) for c in TELEMETRY_COLUMNS])
    return (
        valid.groupBy("server_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .filter(F.col("copies") >= 2)
        .select(
            "server_id",
            "timestamp",
            "copies",
            F.coalesce(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit(False)).alias("identical"),
        )
    )


_SMOOTH_SCHEMA = T.StructType(
    [
        T.StructField("server_id", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("local", T.DoubleType()),
        T.StructField("k", T.LongType()),
    ]
)


def _chunk_local_smoothing(weight: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["timestamp", "value"], kind="mergesort").reset_index(drop=True)
        # the recurrence started from 0: pandas' unadjusted EWM over [0, x1, x2, ...]
        seeded = pd.concat([pd.Series([0.0]), pdf["value"]], ignore_index=True)
        pdf["local"] = seeded.ewm(alpha=weight, adjust=False).mean().to_numpy()[1:]
        pdf["k"] = range(1, len(pdf) + 1)
        return pdf[["server_id", "chunk", "timestamp", "value", "local", "k"]]

    return run


def smooth_metric(
    valid: DataFrame,
    metric: str = "cpu_utilization",
    weight: float = 0.15,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Exponential smoothing per server: s1 = x1, sk = (1-g)·s(k-1) + g·xk.

    The recurrence is affine, so it splits by chunk: inside a chunk, the
    smoothed value is ``(1-g)^k · s_in + local_k``, where ``local_k`` is the
    recurrence started from 0 and ``s_in`` the value at the end of the
    previous chunk (the first reading for the first chunk).  Chunks run as
    Arrow-batched pandas groups; the per-chunk carries are folded in order
    over a server's chunk summaries, which grow with the time span, not
    with the number of readings.
    """
    decay = 1.0 - weight
    df = valid.select(
        "server_id",
        chunk_of(F.col("timestamp"), chunk_seconds).alias("chunk"),
        "timestamp",
        F.col(metric).alias("value"),
    )
    smoothed = df.groupBy("server_id", "chunk").applyInPandas(_chunk_local_smoothing(weight), _SMOOTH_SCHEMA)
    local = written(smoothed, "smoothed-chunks")
    summary = local.groupBy("server_id", "chunk").agg(
        F.max("k").alias("n"),
        F.max_by("local", "k").alias("end_local"),
        F.min_by("value", F.struct("k")).alias("first_value"),
    )
    per_server = summary.groupBy("server_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "n", "end_local", "first_value"))).alias("chunks")
    )
    # Fold the chunks in order: entry value of each chunk.
    folded = per_server.select(
        "server_id",
        F.aggregate(
            "chunks",
            F.struct(
                F.lit(None).cast("double").alias("s"),
                F.array().cast("array<struct<chunk:bigint,s_in:double>>").alias("out"),
            ),
            lambda acc, c: F.struct(
                (
                    F.pow(F.lit(decay), c["n"]) * F.coalesce(acc["s"], c["first_value"]) + c["end_local"]
                ).alias("s"),
                F.array_append(
                    acc["out"],
                    F.struct(c["chunk"].alias("chunk"), F.coalesce(acc["s"], c["first_value"]).alias("s_in")),
                ).alias("out"),
            ),
        )["out"].alias("entries"),
    ).select("server_id", F.inline("entries"))
    return local.join(folded, ["server_id", "chunk"]).select(
        "server_id",
        "timestamp",
        "value",
        (F.pow(F.lit(decay), F.col("k")) * F.col("s_in") + F.col("local")).alias("smoothed"),
    )


def reading_spans(
    readings: DataFrame,
    silence_minutes: float = 30.0,
    slice_seconds: int = 3600,
    chunk_seconds: int = CHUNK_SECONDS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """The time for which each reading holds, cut into slices of the clock.

    A reading holds until its server's next one, if that comes before
    ``silence_minutes`` are over, and else for no time.  Adds ``slice``, the slice's
    number since 1970, and the bounds ``from_us`` and ``to_us`` of the part in it.
    More readings make more tasks; they are counted first, so they should be a table.
    """
    time = F.unix_micros("timestamp")
    within = Window.partitionBy("server_id", "chunk").orderBy("from_us")
    df = readings.select("*", time.alias("from_us"), chunk_of(F.col("timestamp"), chunk_seconds).alias("chunk"))
    later = df.groupBy("server_id", "chunk").agg(F.min("from_us").alias("first_us"))
    later = later.withColumn("later_us", F.lead("first_us").over(Window.partitionBy("server_id").orderBy("chunk")))
    df = dealt(df, ["server_id", "chunk"], readings.count(), task_rows)
    df = df.join(later.drop("first_us"), ["server_id", "chunk"]).withColumn(
        "to_us", F.coalesce(F.lead("from_us").over(within), "later_us")
    )
    df = df.where((F.col("to_us") > F.col("from_us")) & (F.col("to_us") - F.col("from_us") < silence_minutes * 60_000_000))
    return cut_into_slices(df.drop("chunk", "later_us"), slice_seconds)


def cut_into_slices(spans: DataFrame, slice_seconds: int) -> DataFrame:
    """Spans ``from_us`` to ``to_us`` cut at every multiple of ``slice_seconds``, with the number of the ``slice``."""
    width = slice_seconds * 1_000_000
    numbers = F.sequence(F.floor(F.col("from_us") / width), F.floor((F.col("to_us") - 1) / width))
    start = F.col("slice") * width
    return spans.withColumn("slice", F.explode(numbers)).withColumns(
        {"from_us": F.greatest("from_us", start), "to_us": F.least(F.col("to_us"), start + width)}
    )

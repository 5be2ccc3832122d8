"""Fleet audits: topology, feed coverage, producer shards and topic health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rackwatch.functions import checks
from rackwatch.session import shared_dir
from rackwatch.sources.topic import parse_telemetry, producer_values

def empty_strings() -> Column:
    return F.array().cast("array<string>")


def topology_audit(valid: DataFrame, inventory: DataFrame) -> DataFrame:
    """Servers whose readings name several racks, or a rack other than the
    inventory's (sorted distinct rack lists on both sides)."""
    seen = valid.groupBy("server_id").agg(F.array_sort(F.collect_set("rack_id")).alias("telemetry_racks"))
    listed = inventory.groupBy("server_id").agg(F.array_sort(F.collect_set("rack_id")).alias("inventory_racks"))
    joined = seen.join(listed, "server_id", "left").select(
        "server_id",
        "telemetry_racks",
        F.coalesce(F.col("inventory_racks"), empty_strings()).alias("inventory_racks"),
    )
    multiple = F.size("telemetry_racks") >= 2
    mismatch = (F.size("inventory_racks") > 0) & (F.col("inventory_racks") != F.col("telemetry_racks"))
    return joined.select(
        "*", multiple.alias("multiple_racks"), mismatch.alias("inventory_mismatch")
    ).filter(F.col("multiple_racks") | F.col("inventory_mismatch"))


def coverage_audit(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Servers reported by two or more producer feeds, and expected servers
    (in service in the inventory) reported by no message at all."""
    parsed = parse_telemetry(feed, keep=("headers",)).select(
        "server_id", producer_values(F.col("headers")).alias("_feeds")
    ).filter(F.col("server_id").isNotNull() & (F.col("server_id") != ""))
    per_server = parsed.select("server_id", F.explode_outer("_feeds").alias("feed")).groupBy("server_id").agg(
        F.array_sort(F.collect_set("feed")).alias("feeds")
    )
    multiple = per_server.filter(F.size("feeds") >= 2).select(
        "server_id", F.lit("multiple_feeds").alias("issue"), "feeds"
    )
    expected = inventory.filter(F.col("decommissioned_at").isNull()).select("server_id").distinct()
    reported = per_server.select("server_id")
    missing = expected.join(reported, "server_id", "left_anti").select(
        "server_id", F.lit("not_reported").alias("issue"), empty_strings().alias("feeds")
    )
    return multiple.unionByName(missing)


def shard_ranges(inventory: DataFrame, shards: int = 4, bucket_size: int = 100_000) -> DataFrame:
    """Split the ordered server list into ``shards`` contiguous, balanced shards.

    Servers are the distinct IDs of the form ``SRV<number>``, ordered by number
    then text.  With S servers, q = S div N, r = S mod N: shard k takes q + 1
    servers if k < r, else q.  Servers are ranked inside buckets of server
    numbers and offset by the counts of lower buckets.
    """
    if shards <= 0:
        raise ValueError("shards must be positive")
    servers = (
        inventory.select("server_id")
        .filter(F.col("server_id").rlike(r"^SRV[0-9]+\z"))
        .distinct()
        .select("server_id", F.regexp_extract("server_id", r"^SRV([0-9]+)\z", 1).cast("decimal(38,0)").alias("_n"))
    )
    # global rank = rank inside a bucket of server numbers + the number of
    # servers in lower buckets, so no window orders the whole fleet at once
    servers = servers.withColumn("_bucket", F.floor(F.col("_n") / F.lit(bucket_size)).cast("decimal(38,0)"))
    counts = servers.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_bucket",
        # one row per bucket of numbers: a small table
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    total = counts.select(F.sum("_c")).scalar()
    df = servers.join(offsets, "_bucket").select(
        "server_id",
        "_n",
        (F.row_number().over(Window.partitionBy("_bucket").orderBy("_n", "server_id")) - 1 + F.col("_offset")).alias(
            "_i"
        ),
        total.alias("_s"),
    )
    q = F.floor(F.col("_s") / shards)
    r = F.col("_s") % shards
    big = r * (q + 1)
    shard = F.when(F.col("_i") < big, F.floor(F.col("_i") / (q + 1))).otherwise(
        r + F.floor((F.col("_i") - big) / F.greatest(q, F.lit(1)))
    )
    df = df.withColumn("shard", shard.cast("int"))
    # one row per shard (at most ``shards`` rows), aggregated map-side
    bounds = df.groupBy("shard").agg(
        F.min("_n").cast("long").alias("shard_first"),
        F.max("_n").cast("long").alias("shard_last"),
    )
    return df.join(F.broadcast(bounds), "shard").select(
        "server_id", F.col("_n").cast("long").alias("number"), "shard", "shard_first", "shard_last",
    )


def feed_lag(feed: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per topic partition: volume, messages with a reading time, delivery lag
    (message time minus reading time) and late messages, and producers."""
    messages = feed.withColumnRenamed("timestamp", "arrival_time")
    parsed = parse_telemetry(messages, keep=("partition", "arrival_time", "headers"))
    lag = (F.unix_micros("arrival_time") - F.unix_micros("timestamp")) / 1e6
    df = parsed.select("partition", lag.alias("lag"), producer_values(F.col("headers")).alias("_p"))
    volume = df.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag").alias("timed"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > late_seconds, F.lit(1))).alias("late_messages"),
    )
    producers = (
        df.select("partition", F.explode("_p").alias("producer"))
        .groupBy("partition")
        .agg(F.count_distinct("producer").alias("producers"))
    )
    return volume.join(producers, "partition", "left").select(
        "partition", "messages", "timed", "avg_lag_seconds", "max_lag_seconds", "late_messages",
        F.coalesce(F.col("producers"), F.lit(0)).cast("long").alias("producers"),
    )


def valid_messages(feed: DataFrame) -> DataFrame:
    """Parsed messages passing the key and bounds checks, with their arrival
    order columns ``arrival_time``, ``partition`` and ``offset``.

    The parsed row passes through a one-element array, which keeps Spark from
    moving the checks below the parse and parsing once for each of them.
    """
    messages = feed.withColumnRenamed("timestamp", "arrival_time")
    parsed = parse_telemetry(messages, keep=("partition", "offset", "arrival_time"))
    return parsed.select(F.inline(F.array(F.struct("*")))).filter(checks.is_valid())


def watermark_late_data(feed: DataFrame, delay_minutes: float = 10.0, ranges: int | None = None) -> DataFrame:
    """Valid messages whose reading time is more than ``delay`` behind the
    latest reading time seen earlier in arrival order.

    ``seen_max`` is a running maximum in arrival order (message time, then
    partition, offset).  The messages are range-partitioned on that order into
    ``ranges`` parts (default: the shuffle partition count); Spark samples the
    keys for the bounds, so a burst of arrivals within one minute is spread
    over many parts.  Each message takes the running maximum inside its part
    and the maximum of all earlier parts, a table of one row per part.
    """
    spark = feed.sparkSession
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ("arrival_time", "partition", "offset")
    msgs = valid_messages(feed).select(
        "partition", "offset", "server_id", "arrival_time", F.col("timestamp").alias("reading_time"),
    )
    # parse the topic once; the range bounds are then sampled from this copy
    shared_dir(spark)
    msgs = msgs.checkpoint(eager=True)
    # part index = position of the range in arrival order, written once: the
    # bounds are sampled, so both branches below must read the same copy
    ranged = (
        msgs.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    )
    in_range = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max("reading_time").over(in_range))
    range_max = ranged.groupBy("_range").agg(F.max("reading_time").alias("_rmax"))
    carried = range_max.select(
        "_range",
        # at most ``parts`` rows, so one ordered partition and a broadcast are bounded
        F.max("_rmax").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = local.join(F.broadcast(carried), "_range")
    seen = F.greatest(F.col("_local_max"), F.col("_carry"))
    delay = int(delay_minutes * 60_000_000)
    return joined.select(
        "partition", "offset", "server_id", "reading_time", "arrival_time", seen.alias("seen_max"),
    ).filter(
        F.unix_micros("reading_time") < F.unix_micros("seen_max") - F.lit(delay)
    ).select(
        "partition", "offset", "server_id", "reading_time", "arrival_time", "seen_max",
        ((F.unix_micros("seen_max") - F.unix_micros("reading_time")) / 1e6).alias("lateness_seconds"),
    )


__all__ = [
    "coverage_audit",
    "feed_lag",
    "shard_ranges",
    "topology_audit",
    "valid_messages",
    "watermark_late_data",
]

"""A history table by day that holds every reading once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.config import METRICS, TELEMETRY_COLUMNS, TELEMETRY_SCHEMA
from rackwatch.session import exists, written


def merge_readings(readings: DataFrame, path: str) -> None:
    """Merge valid readings into the history table at ``path``.

    The table is partitioned by the UTC date of the reading and holds one row
    per server and time.  Of differing copies the least one stays, by rack and
    then the metrics, so neither the order of merges nor a repeated merge
    changes the table.  Only the days that ``readings`` touch are read and
    written again; one merge may run at a time.
    """
    spark = readings.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    incoming = written(readings.select(*TELEMETRY_COLUMNS, day.alias("date")), "new-readings")
    if exists(spark, path):
        touched = incoming.select("date").distinct()
        incoming = incoming.unionByName(read_history(spark, path).join(touched, "date", "left_semi"))
    kept = incoming.groupBy("date", "server_id", "timestamp").agg(F.min(F.struct("rack_id", *METRICS)).alias("copy"))
    (
        kept.select("timestamp", "server_id", "copy.*", "date")
        .hint("rebalance", F.col("date"))
        .write.partitionBy("date")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table; a filter on ``date`` reads only those days."""
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in TELEMETRY_SCHEMA.fields]
    return spark.read.schema(", ".join([*columns, "date date"])).parquet(path)

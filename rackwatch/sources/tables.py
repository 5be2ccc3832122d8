"""Readers for the telemetry tables, as batch tables or as file streams.

Each table is one Parquet file ``{root}/{name}.parquet``.  Batch reads go
through ``spark.read`` so column pruning and filter pushdown reach the scan;
stream reads use the file source on the folder with a glob filter, which
replays the table the way a topic or a landing folder would arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rackwatch.config import TELEMETRY_SCHEMA

TELEMETRY_FEED = "telemetry_feed"
TELEMETRY_LANDED = "telemetry_landed"
SERVER_INVENTORY = "server_inventory"
ALERT_RULES = "alert_rules"

# Message layout of the telemetry topic, as the Kafka source delivers it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType(), True),
                        T.StructField("value", T.BinaryType(), True),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("server_id", T.StringType(), True),
        T.StructField("rack_id", T.StringType(), True),
        T.StructField("workload_profile", T.StringType(), True),
        T.StructField("producer_id", T.StringType(), True),
        T.StructField("commissioned_at", T.TimestampType(), True),
        T.StructField("decommissioned_at", T.TimestampType(), True),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("incident_type", T.StringType(), True),
        T.StructField("metric_field", T.StringType(), True),
        T.StructField("warning_threshold", T.DoubleType(), True),
        T.StructField("critical_threshold", T.DoubleType(), True),
        T.StructField("recovery_threshold", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
    ]
)

SCHEMAS = {
    TELEMETRY_FEED: FEED_SCHEMA,
    TELEMETRY_LANDED: TELEMETRY_SCHEMA,
    SERVER_INVENTORY: INVENTORY_SCHEMA,
    ALERT_RULES: RULES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TELEMETRY_LANDED)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TELEMETRY_FEED)


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERVER_INVENTORY)


def read_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ALERT_RULES)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table of the folder ``root`` as a stream.

    The table may be one file or a folder of files; each file that lands in
    the folder later is streamed once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # the brackets make it a pattern, as Spark streams a plain path only if it is a folder
    return reader.parquet(f"{root}/{name}.[p]arquet")


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream every Parquet file that lands in ``folder`` or below.

    Names like ``batch_id=3`` of folders below give no column, so a stream that
    starts on an empty folder has the same columns later.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "server_telemetry",
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to the telemetry topic with Spark's Kafka source.

    Gives the same columns as :data:`FEED_SCHEMA`.  ``failOnDataLoss`` is
    off so that expired offsets do not stop monitoring.  Needs the
    spark-sql-kafka package on the cluster's classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .option("includeHeaders", "true")
        .load()
    )

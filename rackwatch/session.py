"""Session settings the telemetry jobs rely on, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that one task sorts, about; more of them make more tasks.
TASK_ROWS = 250_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Telemetry times are UTC instants; hour and date buckets, and the
    ISO text written into incident events, are defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stream checkpoints, landed tables and lineage cuts go there, so they
    survive the loss of an executor.  A local session without the setting
    gets a fresh temporary folder; a cluster without it is an error,
    because a machine-local folder would not be seen by other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    # spark.checkpoint.dir cannot be set on a running session; later calls
    # find this folder through the context's checkpoint folder
    path = tempfile.mkdtemp(prefix="rackwatch-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/rackwatch/{name}-{uuid.uuid4().hex[:12]}"


def dealt(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal about so many ``rows`` by ``keys`` into as many tasks as their number asks for.

    Windows, groups and joins on the keys keep this partitioning, so what a task
    holds in memory doesn't grow with the table.  Spark's own number of shuffle
    partitions is the least; up to it, nothing is dealt.
    """
    parts = rows // task_rows
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(parts, *keys)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it knows it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store holds ``path``."""
    files, at = _file_system(spark, path)
    return files.exists(at)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it; one that exists stays as it is."""
    files, at = _file_system(spark, path)
    files.mkdirs(at)


def write_whole(df: DataFrame, folder: str) -> None:
    """Write a Parquet folder that appears with all its files at once.

    A folder that exists is complete and stays as it is, so a batch that is
    replayed after a failure changes nothing.  The files are written to a hidden
    folder beside it, which is then renamed; streams never see part of a batch.
    """
    spark = df.sparkSession
    files, at = _file_system(spark, folder)
    if files.exists(at):
        return
    made = f"{folder.rsplit('/', 1)[0]}/_new-{uuid.uuid4().hex[:12]}"
    df.write.parquet(made)
    if not files.rename(_file_system(spark, made)[1], at):
        raise OSError(f"could not rename {made} to {folder}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a Parquet table in the shared folder.

    It cuts the lineage and lets several branches read one result.  Any
    executor can read the table, so losing one loses no work.  The folder
    goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    files, at = _file_system(spark, path)
    files.deleteOnExit(at)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` computed once, as a table that only the steps of this block read.

    The table goes at the end of the block, and so do the shuffle files of
    finished steps, so that a job's steps don't pile up on disk.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    files, at = _file_system(spark, path)
    try:
        df.write.parquet(path)
        free_shuffle_files(spark)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files.delete(at, True)
        free_shuffle_files(spark)


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are written.

    Spark deletes them once the driver's garbage collector finds them unused.
    With little on the driver's heap that comes late, and the shuffles of all
    steps of a job lie on disk at once.  What a step leaves behind has finalizers,
    so it takes a second collection.
    """
    system = spark.sparkContext._jvm.System
    system.gc()
    system.runFinalization()
    system.gc()

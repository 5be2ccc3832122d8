"""Work folders and files of a session."""

import time

from pyspark.sql import functions as F

from rackwatch.session import exists, free_shuffle_files, passing, written


def _shuffle_files(spark):
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    names = set()
    while found.hasNext():
        names.add(found.next().getName())
    return {name for name in names if name.startswith("shuffle_")}


def test_shuffle_files_of_written_steps_go(spark):
    before = _shuffle_files(spark)
    counts = written(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    made = _shuffle_files(spark) - before
    assert made
    written(counts.repartition(3), "dealt")  # the step that ran last may keep its files a little longer
    free_shuffle_files(spark)
    until = time.monotonic() + 10  # Spark deletes them in the background
    while made & _shuffle_files(spark) and time.monotonic() < until:
        time.sleep(0.1)
    assert not made & _shuffle_files(spark)
    assert counts.count() == 7


def test_passing_tables_go_after_their_block(spark):
    with passing(spark.range(5), "numbers") as numbers:
        assert numbers.count() == 5
        (path,) = {file.rsplit("/", 1)[0] for file in numbers.inputFiles()}
        assert exists(spark, path)
    assert not exists(spark, path)

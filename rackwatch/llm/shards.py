"""Contiguous shards of near-equal byte size.

Rows keep their id order.  Byte totals of id ranges give every range its
offset in the whole table; running sums inside the ranges give every row its
own.  Cutting the offsets at equal targets makes the shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.llm.expressions import id_ranges, ordered_id, range_of


def byte_shards(
    docs: DataFrame, size: Column, shards: int = 16, id_col: str = "doc_id", ranges: int | None = None
) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in it).

    ``size`` is a row's weight, at least 1.  A row goes to the shard that holds
    its middle byte, so a shard misses the target by at most half a row at
    either end.  Rows with equal or NULL ids are
    ordered by size; an empty table stays empty.  Columns named ``shard`` or
    ``slot`` are replaced.  The driver sees one total per range and shard.
    """
    spark = docs.sparkSession
    ranges = ranges or min(1024, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = id_ranges(docs, id_col, ranges)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    sized = docs.select(
        range_of(ordered_id(id_col), bounds).alias("range"), ordered_id(id_col).alias("key"), size.cast("long").alias("size"), row.alias("row")
    )
    totals = {r["range"]: r for r in sized.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    n_bytes = [totals[i]["bytes"] if i in totals else 0 for i in range(len(bounds))]
    counts = [totals[i]["n"] if i in totals else 0 for i in range(len(bounds))]
    total = max(sum(n_bytes), 1)

    def offset(values: list[int]) -> Column:
        return F.get(F.lit([0, *accumulate(values)]).cast("array<bigint>"), F.col("range"))

    before = Window.partitionBy("range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumns({
        "start": offset(n_bytes) + F.coalesce(F.sum("size").over(before), F.lit(0)),
        "index": offset(counts) + F.count("size").over(before),
    }).withColumn("shard", F.floor((F.col("start") + F.col("size") / 2) * shards / total).cast("int"))
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("index").alias("first")).collect()}
    firsts = F.lit([first.get(i, 0) for i in range(shards)]).cast("array<bigint>")
    return placed.select("row.*", "shard", (F.col("index") - F.get(firsts, F.col("shard"))).alias("slot"))

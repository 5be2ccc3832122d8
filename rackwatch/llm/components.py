"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.session import written


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    Either the larger neighbours or the smaller ones are linked anew; taking
    turns keeps the number of edges from growing.
    """
    both = edges if smaller_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    if smaller_only:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node.

    ``edges`` has two columns of numbers.  Repeated edges, loops and edges in
    either direction are fine.  Nodes without an edge to another node are left
    out.  Rounds go on until every node points at its component; each is
    written to the shared folder, and only a checksum reaches the driver.
    """
    one, two = edges.columns
    edges = edges.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where("a > b").distinct()
    edges, before = written(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        edges = written(_to_smallest(_to_smallest(edges, False), True), "links")

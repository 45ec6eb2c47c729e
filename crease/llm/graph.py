"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crease.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to,
    for every node of ``edges`` (columns a, b; any order, repeats and loops
    allowed) that isn't itself the smallest of its component.

    Alternates two steps until the edges form stars: every node tells its
    larger neighbours of its smallest one, then its smaller neighbours. The
    rounds grow with the logarithm of the graph's size, and each writes its
    edges to shared storage, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    path, at = scratch_path(spark, "components"), 0
    edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{path}/{at}")
    while True:
        down = spark.read.parquet(f"{path}/{at}")           # each edge once, from larger to smaller
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smaller = F.when(F.col("b") < F.col("a"), F.col("b"))
        # In a star, a node has one smaller neighbour or only larger ones.
        unfinished = both.groupBy("a").agg(F.min(smaller).alias("least"), F.max(smaller).alias("most"), F.max("b").alias("b")).where(
            "least != most or (least < a and b > a)")
        if unfinished.isEmpty():
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select("a", F.col("least").alias("b")))
                  .where("a != b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        at += 1
        smaller.select("e.*").where("a != b").distinct().write.parquet(f"{path}/{at}")

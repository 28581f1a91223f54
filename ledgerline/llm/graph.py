"""Connected components of graphs of any size, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) for all nodes of the edges (a, b).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest of them. The number of
    rounds grows with the logarithm of the longest path. Each step's edges are
    written to the shared work folder, so a lost executor costs one step.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(ordered, "edges"), None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct(), "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
    smallest = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        smallest.select(F.col("b").alias("node"), F.col("b").alias("component")))

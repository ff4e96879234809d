"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) of bigints to (id, component), component being the smallest id of the component.

    Alternates two steps until nothing changes: link all larger neighbours of a node to its
    smallest neighbour, then all smaller ones. Each step is a minimum per node and a join;
    no node's neighbours are ever gathered in one place.
    """
    edges = saved(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "node")
        large = (
            both.join(lowest, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node"))
        edges = saved(
            small.select("a", F.col("low").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a <> b")
            .distinct(),
            "edges",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

"""Connected components of a graph by alternating large-star and small-star steps.

Both steps only group edges by one end and join the result back, so a hub with
any number of neighbours is summed up in parts and its edges can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it (itself included)."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    centre = both.groupBy("high").agg(F.min("low").alias("smallest"))
    centre = centre.select(F.col("high").alias("node"), F.least("high", "smallest").alias("smallest"))
    return both.join(centre, F.col("high") == F.col("node")).where("low > high").selectExpr("low AS high", "smallest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    centre = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(centre, "high").where("low > smallest").selectExpr("low AS high", "smallest AS low")
    return moved.unionByName(centre.withColumnRenamed("smallest", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, as (id, component_id), roots left out.

    `links` has two columns of node ids. The component id is the smallest id in
    the component. Links with a null end and links of a node to itself say nothing.
    No links give an empty table.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        before, edges = state, written(_small_star(_large_star(edges)), "edges")

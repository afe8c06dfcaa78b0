"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``; ``component`` is its smallest id.

    Each step gives a node the smallest component among its neighbours and then follows
    that component's own, so the number of steps grows with the logarithm of a path.
    """
    links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = stored(links.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "components")
    while True:
        beside = (
            links.join(nodes, F.col("b") == F.col("id"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearest"))
        )
        lowered = nodes.join(beside, F.col("id") == F.col("node")).select(
            "id", F.least("component", "nearest").alias("goal"), F.col("component").alias("old")
        )
        above = nodes.select(F.col("id").alias("goal"), F.col("component").alias("goal_component"))
        step = stored(
            lowered.join(above, "goal").select("id", F.least("goal", "goal_component").alias("component"), "old"),
            "components",
        )
        nodes = step.select("id", "component")
        if step.filter("component <> old").isEmpty():
            return nodes

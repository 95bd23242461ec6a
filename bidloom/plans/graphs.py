"""Connected components, computed in a number of iterations logarithmic in path length.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Neither step increases the edge count or collects a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, greatest, least

from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], spread_by="high").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["high"], spread_by="low")
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (node, component) pairs. Each component is labelled by its minimum node, which has no row of its own."""
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = edges.filter("high <> low").distinct()
    while True:
        progress = Observation()
        updated_edges = _small_star(_large_star(edges)).observe(
            progress, count_if("moved").alias("moved")
        )
        edges = materialize(updated_edges.drop("moved"), "edges")
        if not progress.get.get("moved"):
            return edges.selectExpr("high AS node", "low AS component")

"""Recursive Voronoi partitioning under the Jaccard distance (Jacox and Samet, 2008; Silva and Reed, 2012).

A region is split by sampling a few members as pivots and assigning each member to the cell of its nearest pivot.
If x and y are within ``radius`` and y's pivot is q, the triangle inequality puts x at most ``2 * radius`` farther
from q than from its own pivot. Members within that margin are replicated to q's cell, so every linked pair shares
at least one cell. Cells become the next level's regions; all regions at the same depth are split together.

A member is a row (region, size, earlier, node, copies, load, shingles). ``size`` is the region's total ``load``.
``earlier`` lists preceding regions that also contain the node, so a pair is counted only in its first shared region.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    array_position,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from bidloom.sources.scratch import materialize

NODE_COLUMNS = ["node", "copies", "load", "shingles"]

_NUM_PIVOTS = 8

# The last cell has a virtual pivot at this distance from every member. It collects outliers far from all real
# pivots, which would otherwise tie and be replicated to every cell.
_OUTER_CELL_DISTANCE = 0.5

# A split must reduce pairwise comparisons to at most this fraction. This also bounds the recursion depth.
_MAX_SPLIT_RATIO = 0.6

# A member is replicated once per block of its region. Past this block count, the block size grows by up to this
# factor before more blocks are added.
_MANY_BLOCKS, _BLOCK_GROWTH = 32, 4

_ROUNDING_TOLERANCE = 1e-9


def _jaccard_distance(left: Column, right: Column) -> Column:
    return 2 - (size(left) + size(right)) / size(array_union(left, right))


def _assign_cells(distances: Column, radius: float) -> Column:
    """Return the nearest pivot's cell and any lower-indexed cells within the replication margin.

    Replicating in one direction is enough to colocate every linked pair.
    """
    min_distance = array_min(distances)
    max_distance = (
        least(min_distance + 2 * radius, lit(_OUTER_CELL_DISTANCE + radius))
        + _ROUNDING_TOLERANCE
    )
    nearest_cell = (array_position(distances, min_distance) - 1).cast("int")
    return F.filter(
        sequence(lit(0), nearest_cell), lambda cell: distances[cell] <= max_distance
    )


def _with_region_values(
    members: DataFrame, region_values: DataFrame, task_size: int
) -> DataFrame:
    """Join one row per (region, size) to the members, salting the join key to spread large regions across tasks."""
    n_salts = ceil(col("size") / task_size)
    salted_members = members.withColumn("lane", pmod(xxhash64("node"), n_salts))
    replicated_values = region_values.withColumn(
        "lane", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_members.join(replicated_values.drop("size"), ["region", "lane"]).drop(
        "lane"
    )


def _with_cells(members: DataFrame, radius: float, task_size: int) -> DataFrame:
    sample_hash = xxhash64("region", "node")
    pivots = (
        members.groupBy("region", "size", pmod(sample_hash, _NUM_PIVOTS).alias("place"))
        .agg(min_by("shingles", sample_hash).alias("shingles"))
        .groupBy("region", "size")
        .agg(
            sort_array(collect_list(struct("place", "shingles")))["shingles"].alias(
                "pivots"
            )
        )
    )
    distances = transform(
        "pivots", lambda pivot: _jaccard_distance(col("shingles"), pivot)
    )
    return (
        _with_region_values(members, pivots, task_size)
        .withColumn("distances", array_append(distances, _OUTER_CELL_DISTANCE))
        .select(
            *members.columns, _assign_cells(col("distances"), radius).alias("cells")
        )
    )


def _split_regions(members: DataFrame, radius: float, task_size: int) -> DataFrame:
    """Split each region and return the members of the next level.

    A region too tightly clustered to benefit from a split is left unchanged and flagged as ``tight``.
    """
    assignments = materialize(_with_cells(members, radius, task_size), "cells")
    cell_loads = [
        F.sum(array_contains("cells", cell).cast("int") * col("load"))
        for cell in range(_NUM_PIVOTS + 1)
    ]
    skip_split = (
        sum(F.pow(load / col("size"), 2) for load in cell_loads) > _MAX_SPLIT_RATIO
    )
    split_stats = assignments.groupBy("region", "size").agg(
        array(*cell_loads).alias("sizes"), skip_split.alias("tight")
    )
    children_sql = "transform(cells, cell -> named_struct('region', xxhash64(region, cell), 'size', sizes[cell]))"
    return (
        _with_region_values(assignments, split_stats, task_size)
        .withColumn(
            "children", expr(f"if(tight, array(struct(region, size)), {children_sql})")
        )
        .selectExpr(
            *NODE_COLUMNS,
            "tight",
            "earlier",
            "children",
            "posexplode(children) AS (place, child)",
        )
        .selectExpr(
            "child.*",
            "concat(earlier, slice(children.region, 1, place)) AS earlier",
            *NODE_COLUMNS,
            "tight",
        )
        .filter("size > load")
    )


def _tile_oversized_regions(members: DataFrame, task_size: int) -> DataFrame:
    """Split regions larger than ``task_size`` into blocks of half that size, and create one region per block pair."""
    n_blocks = greatest(ceil(2 * col("size") / task_size), lit(2))
    return (
        members.withColumn(
            "blocks",
            greatest(
                least(n_blocks, lit(_MANY_BLOCKS)), ceil(n_blocks / _BLOCK_GROWTH)
            ),
        )
        .withColumn("block", expr("pmod(xxhash64('block', region, node), blocks)"))
        .selectExpr(
            "*",
            "posexplode(array_remove(sequence(0L, blocks - 1), block)) AS (place, other)",
        )
        .selectExpr(
            "xxhash64(region, least(block, other), greatest(block, other)) AS region",
            "if(place = 0, earlier, array_append(earlier, xxhash64('block', region, block))) AS earlier",
            *NODE_COLUMNS,
        )
    )


def build_leaf_regions(
    members: DataFrame, radius: float, leaf_size: int, task_size: int
) -> DataFrame:
    """Split regions into leaves that fit in a task, keeping each pair within ``radius`` together in some leaf."""
    leaves = []
    level = members.withColumn("tight", lit(False))
    is_leaf = col("tight") | (col("size") <= leaf_size)
    while True:
        level = materialize(level, "regions")
        leaves.append(level.filter(is_leaf))
        non_leaf_members = level.filter(~is_leaf).drop("tight")
        if non_leaf_members.isEmpty():
            return _tile_oversized_regions(
                reduce(DataFrame.unionByName, leaves), task_size
            )
        level = _split_regions(non_leaf_members, radius, task_size)

"""Build the root regions for recursive Voronoi partitioning using prefix filtering.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus would tie for
nearly every document and replicate it to every cell. The corpus is therefore first partitioned by prefix filtering,
which loses no matches: a match lacks at most a fixed fraction of a set's shingles, so under any global shingle
order, linked sets share a prefix shingle (Chaudhuri, Ganti and Kaushik, 2006). No pairs are generated here.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
)

from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize

# The two halves of the 128-bit digest that identifies a distinct set.
SET_KEY_COLUMNS = ["set_high", "set_low"]

# Extend probe prefixes by this fraction of the set, so that one common phrase is not enough to make it a candidate.
_EXTRA_PREFIX_FRACTION = Fraction(1, 10)


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Return ``ceil(fraction * count)`` using exact integer arithmetic."""
    return call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )


def probe_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length (number of smallest hashes) that ``filter_candidate_sets`` needs for a set."""
    return min(
        size,
        size - math.ceil(threshold * size) + math.ceil(_EXTRA_PREFIX_FRACTION * size),
    )


def filter_candidate_sets(
    sets: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``sets`` that may have a match.

    The probes of two linked sets share at least as many shingles as the smaller set's extra prefix length.
    A set that shares fewer of its probe shingles with other probes cannot have a match and is dropped.
    """
    unshared_counts = (
        probes.select("set_high", explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_high").alias("set_high"), F.max("set_high").alias("last"))
        .filter("set_high = last")
        .groupBy("set_high")
        .agg(F.count("*").alias("private"))
    )
    # Only half of the digest is shuffled with each shingle, so sets that collide on it can't be safely pruned.
    has_collision = F.count("*").over(Window.partitionBy("set_high")) > 1
    n_shared = col("probe_length") - coalesce("private", lit(0))
    min_shared = _ceil_fraction(
        _EXTRA_PREFIX_FRACTION, _ceil_fraction(threshold, col("n_shingles"))
    )
    flagged_sets = sets.join(unshared_counts, "set_high", "left").withColumn(
        "stays", has_collision | (n_shared >= min_shared)
    )
    return flagged_sets.filter("stays").select(*sets.columns)


def _rare_shingles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, shingle) for the shared shingles in each set's prefix.

    Prefixes are taken in ascending frequency order, so common phrases come last.
    """
    min_overlap = _ceil_fraction(threshold, F.size("shingles").cast("bigint")).alias(
        "overlap"
    )
    occurrences = nodes.select("node", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        occurrences.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    return (
        lookup_join(
            occurrences, shared_shingles, ["shingle"], "inner", spread_by="node"
        )
        .withColumn("place", row_number().over(frequency_window))
        .join(nodes.select("node", min_overlap), "node")
        .filter("place >= overlap")
        .select("node", "shingle")
    )


def assign_root_regions(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, regions) such that any two linked ``nodes`` (node, shingles) share a region.

    Any mapping from rare shingles to regions would be correct. Mapping each shingle to the minimum node id within
    two hops puts a cluster of near-duplicates in one region, without the unbounded chaining of connected components.
    """
    rare_shingles = materialize(_rare_shingles(nodes, threshold), "rare-shingles")
    min_nodes = (
        rare_shingles.groupBy("shingle")
        .agg(F.min("node").alias("leader"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    with_min_node = lookup_join(
        rare_shingles,
        materialize(min_nodes, "leaders"),
        ["shingle"],
        "inner",
        spread_by="node",
    )
    regions = (
        with_min_node.withColumn(
            "least", F.min("leader").over(Window.partitionBy("node"))
        )
        .groupBy("shingle")
        .agg(F.min("least").alias("region"))
    )
    return (
        lookup_join(
            rare_shingles,
            materialize(regions, "roots"),
            ["shingle"],
            "inner",
            spread_by="node",
        )
        .groupBy("node")
        .agg(sort_array(collect_set("region")).alias("regions"))
    )

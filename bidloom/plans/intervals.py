"""Point-in-interval range joins, processed in small blocks of consecutive points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    struct,
)

POINTS_PER_BLOCK = 32

_MAX_TIMESTAMP_MS = (1 << 63) - 1


def merge_contiguous_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. A key's intervals must not be nested.

    Other columns come from the last interval in each merged group. Rows with a null start and end are unchanged.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    merges_with_previous = lag(end_col).over(window) >= col(start_col)
    merges_with_next = lead(start_col).over(window) <= col(end_col)
    return (
        intervals.withColumns(
            {"_continues": merges_with_previous, "_continued": merges_with_next}
        )
        .withColumn(
            start_col, F.max(expr(f"if(_continues, NULL, {start_col})")).over(window)
        )
        .filter("_continued IS NOT TRUE")
        .select(*intervals.columns)
    )


def group_into_blocks(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Collect arrays of ``points`` and of the ``intervals`` containing any of them, per key and block.

    Blocks are assigned by a point's rank within its key, so bursts and outlier timestamps do not increase block size.
    Ranking sorts a key's rows in one task. Callers pass one point per moment, so the time range bounds the sort size.
    """
    # Ranking needs top-level key and time columns. Add times to the structs afterwards to avoid storing them twice.
    point_rows = points.select(
        *keys,
        col(time_col).alias("start"),
        col(time_col).alias("end"),
        struct(*points.drop(*keys, time_col).columns).alias("point"),
    )
    interval_rows = intervals.select(
        *keys,
        col("valid_from_ms").alias("start"),
        coalesce("valid_to_ms", lit(_MAX_TIMESTAMP_MS)).alias("end"),
        struct(*intervals.drop(*keys, "valid_from_ms", "valid_to_ms").columns).alias(
            "span"
        ),
    )
    point = col("point").withField(time_col, col("start"))
    valid_to = nullif("end", lit(_MAX_TIMESTAMP_MS))
    interval = (
        col("span")
        .withField("valid_from_ms", col("start"))
        .withField("valid_to_ms", valid_to)
    )

    def count_points_before(boundary_col: str) -> Column:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(boundary_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return count("point").over(preceding_window)

    return (
        point_rows.unionByName(interval_rows, allowMissingColumns=True)
        .dropna(subset=list(keys))
        .withColumns(
            {
                "first": count_points_before("start"),
                "last": count_points_before("end") - isnull("point").cast("int"),
            }
        )
        .filter("first <= last")
        .withColumns({"point": point, "span": interval})
        .withColumn(
            "block",
            expr(
                f"explode(sequence(first div {POINTS_PER_BLOCK}, last div {POINTS_PER_BLOCK}))"
            ),
        )
        .repartition(*keys, "block")
        .groupBy(*keys, "block")
        .agg(
            collect_list("point").alias("points"),
            collect_list("span").alias("intervals"),
        )
    )


def aggregate_valid_at(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *aggregates: Column,
    where: str = "true",
) -> DataFrame:
    """For each distinct point, aggregate its key's intervals [valid_from_ms, valid_to_ms) that contain ``time_col``.

    A null ``valid_to_ms`` is open-ended. ``where`` filters the matches, and unmatched points are dropped.
    Each interval is replicated to the blocks it overlaps, which distributes a hot key's comparisons across
    many tasks and compares each point only with nearby intervals.
    """
    non_key_cols = [name for name in points.columns if name not in keys]
    return (
        group_into_blocks(points, intervals, keys, time_col)
        .select(*keys, "block", "points", inline("intervals"))
        .withColumn("point", explode("points"))
        .withColumns({name: col("point")[name] for name in non_key_cols})
        .filter(
            f"valid_from_ms <= {time_col} AND (valid_to_ms IS NULL OR {time_col} < valid_to_ms) AND ({where})"
        )
        .groupBy(*points.columns, "block")
        .agg(*aggregates)
        .drop("block")
    )

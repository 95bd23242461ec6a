"""Running aggregates that avoid sorting all rows of a key or table in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from bidloom.plans.tasks import repartition_by_row_count
from bidloom.sources.scratch import materialize

Aggregate = Callable[[Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    row_count: int | None = None,
    **columns: tuple[Aggregate, Column],
) -> DataFrame:
    """Add a column for each ``name=(aggregate, value)`` over the key's preceding rows; null for the first row.

    ``block`` splits a key's rows into blocks of bounded size and must be non-decreasing along ``order_by``.
    Each block is sorted independently and starts with a seed row that aggregates all preceding blocks, so
    the aggregates must be mergeable: ``F.sum``, ``F.min`` or ``F.max``. Null keys form their own group.
    Pass an approximate ``row_count`` to bound the number of rows sorted per task.
    """
    with_inputs = df.select(
        "*",
        block.alias("_block"),
        *(value.alias(f"_{name}") for name, (_, value) in columns.items()),
    )
    agg_exprs = {
        name: aggregate(col(f"_{name}")) for name, (aggregate, _) in columns.items()
    }

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        with_inputs.groupBy(*keys, "_block")
        .agg(*(expr.alias(f"_{name}") for name, expr in agg_exprs.items()))
        .select(
            *keys,
            "_block",
            (count("*").over(preceding_blocks) > 0).alias("_seed"),
            *(
                expr.over(preceding_blocks).alias(f"_{name}")
                for name, expr in agg_exprs.items()
            ),
        )
        .filter("_seed")
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_last("_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_row_count(
            with_inputs.unionByName(seeds, allowMissingColumns=True),
            row_count,
            *keys,
            "_block",
        )
        .select(
            *df.columns,
            "_seed",
            *(
                expr.over(preceding_rows).alias(name)
                for name, expr in agg_exprs.items()
            ),
        )
        .filter("_seed IS NULL")
        .drop("_seed")
    )


def with_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: tuple[Aggregate, Column],
) -> DataFrame:
    """Apply ``with_running_aggregates`` over balanced range partitions, for keys whose rows may share one timestamp.

    ``order_by`` must uniquely identify a row within a key.
    """
    # Range boundaries are resampled on every evaluation, so materialize the rows to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    return with_running_aggregates(
        partitioned, keys, order_by, col("_range"), **columns
    ).drop("_range")


def with_global_running_aggregates(
    df: DataFrame, order_by: Sequence[str], **columns: tuple[Aggregate, Column]
) -> DataFrame:
    """Apply ``with_running_aggregates_by_range`` over the whole table, with no grouping keys."""
    return with_running_aggregates_by_range(df, [], order_by, **columns)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, distributing large keys across multiple tasks."""
    with_counts = with_running_aggregates_by_range(
        df, keys, order_by, **{output_col: (F.sum, lit(1))}
    )
    return with_counts.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add the per-key sum of ``value_col`` over (time_col - window_size, time_col]. Times must be unique per key.

    Time is split into blocks of ``window_size``, so each window is a prefix of the row's block plus a
    suffix of the previous block. Both are running sums, which keeps the cost linear regardless of row
    density and avoids subtracting large totals. Pass an approximate ``row_count`` to bound the number
    of rows sorted per task.
    """
    offset = pmod(time_col, lit(window_size))
    replicated = df.select(
        "*", offset.alias("_offset"), explode(lit([False, True])).alias("_own")
    ).withColumn("_block", F.expr(f"{time_col} - _offset + if(_own, 0, {window_size})"))
    replicated = repartition_by_row_count(
        replicated, row_count and 2 * row_count, *keys, "_block"
    )
    block_window = Window.partitionBy(*keys, "_block")
    frame = (Window.unboundedPreceding, Window.currentRow)
    prefix_sum = F.sum(when(col("_own"), col(value_col))).over(
        block_window.orderBy("_offset", "_own").rowsBetween(*frame)
    )
    suffix_sum = F.sum(when(~col("_own"), col(value_col))).over(
        block_window.orderBy(desc("_offset"), desc("_own")).rowsBetween(*frame)
    )
    return (
        replicated.withColumn(output_col, prefix_sum + coalesce(suffix_sum, lit(0)))
        .filter("_own")
        .select(*df.columns, output_col)
    )

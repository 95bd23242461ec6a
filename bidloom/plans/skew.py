"""Salted joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from bidloom.plans.sizing import (
    estimate_input_bytes,
    get_shuffle_partitions,
    is_broadcastable,
)
from bidloom.settings import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from bidloom.sources.scratch import materialize

# The hot key list takes 12 bytes per key. Keys beyond this limit have too small a share of the rows to matter.
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_SALT_BUCKET = 200


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling, and return each one's hash and the number of salt buckets it needs."""
    rows_per_bucket = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
    num_buckets = least(
        ceil(count("*") / (fraction * rows_per_bucket)),
        lit(4 * get_shuffle_partitions(df)),
    )
    hot_keys = (
        df.select(xxhash64(*keys).alias("_key_hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("_key_hash")
        .agg(num_buckets.cast("int").alias("_lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_lanes"))
        .limit(_MAX_HOT_KEYS)
    )
    # Materialize so both sides of the join see the same hot keys, even when tasks are retried.
    return materialize(hot_keys, "hot-keys")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str = "record_id",
    condition: str | None = None,
) -> DataFrame:
    """Equi-join ``df`` with a ``lookup_df`` that has few rows per key, salting hot keys.

    Uses a plain join if the input is small or the lookup is within Spark's broadcast threshold. Otherwise,
    each hot key's rows are salted by a hash of ``spread_by`` and its lookup rows are replicated to every
    salt bucket. The result matches a plain inner, left, left semi or left anti join. Semi and anti joins
    also accept an additional ``condition``.
    """
    keys = list(keys)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if condition is None:
            return left.join(right, on, how)
        key_conditions = [f"{key} = _other_{key}" for key in on]
        renamed_right = right.withColumnsRenamed({key: f"_other_{key}" for key in on})
        return left.join(
            renamed_right, expr(" AND ".join([*key_conditions, f"({condition})"])), how
        )

    if estimate_input_bytes(df) <= SMALL_INPUT_BYTES.of(
        df.sparkSession
    ) or is_broadcastable(lookup_df):
        return join(df, lookup_df, keys)
    hot_keys = broadcast(_estimate_hot_keys(df, keys))

    def with_bucket_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_key_hash", xxhash64(*keys))
            .join(hot_keys, "_key_hash", "left")
            .fillna({"_lanes": 1})
        )

    salt = pmod(xxhash64(spread_by), "_lanes").cast("int").alias("_lane")
    all_salts = explode(expr("sequence(0, _lanes - 1)")).alias("_lane")
    salted_df = with_bucket_count(df).select(*df.columns, salt)
    replicated_lookup_df = with_bucket_count(lookup_df).select(
        *lookup_df.columns, all_salts
    )
    return join(salted_df, replicated_lookup_df, [*keys, "_lane"]).drop("_lane")

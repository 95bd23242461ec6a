"""Mix sources to target weights by Poisson resampling.

Each source has a repetition rate: its target size divided by its actual size. The number of copies of each
document is Poisson-distributed with that mean, which covers both downsampling and upsampling. The count is
derived from a hash of the document, never from its position, so no source needs to be sorted or collected
and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from bidloom.llm.rows import input_row_struct, deterministic_uniform
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize

# A document's copies are generated in runs of at most this length, which can be spread across tasks.
_MAX_RUN_LENGTH = 256

# The tail probability beyond this many standard deviations is below the resolution of a 52-bit uniform sample.
_TAIL_STDDEVS = 9


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability reaches ``probability`` (inverse CDF).

    Only counts within the tail cutoffs are scanned, with masses computed relative to the first.
    This avoids ``exp(-mean)``, which underflows to zero for means above 745.
    """
    half_width = _TAIL_STDDEVS * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count + 1, ceil(mean + half_width) + _TAIL_STDDEVS)

    def make_state(
        mass: Column, total: Column, quantile: Column, target: Column
    ) -> Column:
        return struct(
            mass.alias("mass"),
            total.alias("total"),
            quantile.alias("answer"),
            target.alias("goal"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        quantile = when(acc["total"] < acc["goal"], count).otherwise(acc["answer"])
        return make_state(mass, acc["total"] + mass, quantile, acc["goal"])

    def accumulate_mass(target: Column) -> Column:
        return aggregate(
            counts, make_state(lit(1.0), lit(1.0), min_count, target), update_state
        )

    return accumulate_mass(probability * accumulate_mass(lit(0.0))["total"])["answer"]


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's ``size``, its ``target_share`` of the mix and the mean repetition ``rate`` to reach it.

    A document's size is its UTF-8 byte length plus one for a separator, so null and empty texts count too.
    ``weights`` need not sum to one; omitted sources get zero weight, and weights for absent sources are
    ignored. The default weight is ``size ** exponent``: 1 keeps the natural proportions and 0 weights
    all sources equally. The expected output size is ``epochs`` times the input size.
    """
    if epochs < 0 or any(not weight >= 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        by_name = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(by_name)).cast("array<string>"), lit(list(by_name.values()))
        )
        fallback_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            0.0
        )
        weight = coalesce(try_element_at(weight_map, "source"), fallback_weight)
    sizes = docs.groupBy("source").agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("size")
    )
    sources = materialize(sizes.withColumn("weight", weight), "sources")
    total_size, total_weight = sources.select(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Poisson-resample documents according to ``rates`` (source, rate) and shuffle the result globally.

    Adds ``copy`` (zero-based), the source's ``rate`` and ``shuffle_key``, by which the result is sorted across
    partitions. Null is a valid source, and sources without a rate are dropped. Sampling depends on ``seed``,
    ``doc_id`` and ``text``, including nulls, so duplicate rows get the same number of copies.
    """
    source_key = struct("source").alias("source_key")
    row_seed = xxhash64(lit(seed), "doc_id", "text").alias("seed")
    seeded = docs.select(
        input_row_struct("copy", "rate", "shuffle_key"), source_key, row_seed
    )
    with_rates = lookup_join(
        seeded,
        rates.select(source_key, "rate"),
        ["source_key"],
        "inner",
        spread_by="seed",
    )
    runs = with_rates.withColumn(
        "copies", poisson_quantile(col("rate"), deterministic_uniform(col("seed")))
    ).select(
        "row",
        "rate",
        "seed",
        "copies",
        explode(sequence(lit(0), "copies", lit(_MAX_RUN_LENGTH))).alias("first"),
    )
    if not rates.filter(col("rate") > _MAX_RUN_LENGTH).isEmpty():
        runs = runs.repartition("seed", "first")
    copy_indices = expr(
        f"if(first < copies, sequence(first, least(first + {_MAX_RUN_LENGTH}, copies) - 1), NULL)"
    )
    return (
        runs.select("*", explode(copy_indices).alias("copy"))
        .select("row.*", "copy", "rate", xxhash64("seed", "copy").alias("shuffle_key"))
        .orderBy("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the ``repetition_rates`` for ``weights``. Empty input or all-zero weights yield no rows."""
    return resample_documents(
        docs,
        repetition_rates(docs, weights, exponent=exponent, epochs=epochs),
        seed=seed,
    )

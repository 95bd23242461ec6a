"""Helpers for passing input rows through an operator while preserving any extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from bidloom.settings import ConfigLimit
from bidloom.sources.scratch import materialize

# Maximum number of row keys (about 20 bytes each) to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_KEYS = ConfigLimit("spark.bidloom.llm.broadcastKeys", 1_000_000)


def input_row_struct(*output_cols: str) -> Column:
    """Wrap the input columns in a ``row`` struct to avoid name collisions, dropping those that the operator adds."""
    row = struct("*")
    return (row.dropFields(*output_cols) if output_cols else row).alias("row")


def deterministic_uniform(*seed_cols: Column) -> Column:
    """Return a uniform value in (0, 1) that depends only on the seed columns, so it is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*seed_cols), 12) + 0.5) / float(1 << 52)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast the materialized ``keys`` if they are within the limit, to avoid shuffling the wide side of a join."""
    return (
        broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS.of(keys.sparkSession)
        else keys
    )


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash the text. Together with ``doc_id``, this identifies a row up to exact duplicates."""
    return xxhash64("text").alias("text_hash")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated documents marked as kept in ``decisions`` (doc_id, text_hash, kept; one per input row)."""
    dropped_or_duplicate_keys = materialize(
        decisions.groupBy(struct("doc_id", "text_hash").alias("identity"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter("NOT kept OR repeats > 1"),
        "exceptions",
    )
    keyed_docs = docs.select(
        input_row_struct(), struct(document_id(), text_hash()).alias("identity")
    )
    kept_docs = keyed_docs.join(
        broadcast_if_small(dropped_or_duplicate_keys), "identity", "left_anti"
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "identity", "left_semi"
        )
        kept_docs = kept_docs.unionByName(duplicate_docs.dropDuplicates(["identity"]))
    return kept_docs.select("row.*")

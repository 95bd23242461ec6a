"""Deduplication of logs with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def deduplicate_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and ``columns``, keeping one row per record.

    Duplicates are identical in every column. Projecting first keeps the scan and shuffle narrow, and
    duplicates within a partition are removed before the shuffle.
    """
    return df.select("record_id", *columns).distinct()


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the span key (``trace_id``, ``span_id``) and ``columns``, keeping one row per span."""
    return spans.select("trace_id", "span_id", *columns).distinct()


def deduplicate_within_partitions(
    stream: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream within each Arrow batch, without a shuffle.

    Unlike batch ``distinct``, streaming ``dropDuplicates`` does no partial aggregation before its shuffle,
    so it would send every copy of a heavily duplicated record to the same task.
    """
    keys = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)

"""Arrow batch utilities. Batches are sliced by byte size to limit task memory usage on long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    # Python workers are reused across stages and would otherwise retain Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    docs: DataFrame, transform: Callable[[pa.RecordBatch], Mapping], ddl: str
) -> DataFrame:
    """Apply ``transform`` to slices of ``docs``. Columns in ``ddl`` that it doesn't return are passed through."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                chunk = batch[row_slice]
                columns = {
                    **dict(zip(chunk.schema.names, chunk.columns)),
                    **transform(chunk),
                }
                yield pa.record_batch(
                    [columns[name] for name in schema.names], schema=schema
                )

    return docs.mapInArrow(process_partition, ddl)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_texts(
    texts: pa.Array, find_split_points: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the byte positions returned by ``find_split_points``, without copying them.

    Returns the non-empty parts and their offsets: text ``i`` consists of ``parts[offsets[i] : offsets[i + 1]]``.
    """
    data, bounds = utf8_bytes(texts)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[find_split_points(data)] = is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    parts = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return parts, np.searchsorted(split_points, bounds)


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flattened list column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``, which hashes integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

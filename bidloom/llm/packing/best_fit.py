"""Bounded-space online best-fit bin packing (Csirik and Johnson, 2001).

A bounded number of bins (sequences) is open at a time. Each piece goes to the fullest open bin that can hold it.
If none can, a new bin is opened, and the fullest is closed when needed to stay within the limit. Pieces are randomly
partitioned into lanes of bounded size and each lane is packed independently, so large sources and heavily
duplicated documents do not cause task skew.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from bidloom.llm.rows import input_row_struct
from bidloom.sources.scratch import materialize

_WAVES_PER_LANE = 8


class OpenBins:
    """Open bins indexed by free space. Bit ``n`` of the bitset is set while an open bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity, self._limit = capacity, max_open
        self._bitset = 0
        self._by_free: defaultdict[int, list[int]] = defaultdict(list)
        self.open = 0
        self.used = 0

    def _least_free(self, needed: int) -> int | None:
        candidates = self._bitset >> needed
        return (
            needed + (candidates & -candidates).bit_length() - 1 if candidates else None
        )

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop()

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset in it."""
        free_space = self._least_free(length)
        if free_space is None:
            free_space, bin_id = self._capacity, self.used
            self.used += 1
        else:
            bin_id = self._take(free_space)
        if remaining := free_space - length:
            if self.open == self._limit:
                self._take(self._least_free(1))
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free_space


def pack_pieces(
    pieces: DataFrame, *, capacity: int, open_bins: int = 2048
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0. Reads only ``length``.

    Each lane is processed in batches (waves) of about ``open_bins`` pieces, longest first, so bins partly filled by
    long pieces are still open for the short ones. Ties keep their input order, and duplicate rows are packed
    independently. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    input_order = monotonically_increasing_id().alias("arrival")
    staged = materialize(
        pieces.select(input_row_struct("sequence_id", "offset"), "length", input_order),
        "pieces",
    )
    num_pieces, num_valid = staged.select(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    num_lanes = num_pieces // (open_bins * _WAVES_PER_LANE) + 1
    num_waves = num_pieces // (open_bins * num_lanes) + 1

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.sort_by(
            [("wave", "ascending"), ("length", "descending"), ("arrival", "ascending")]
        )
        bin_ids, offsets = zip(
            *map(OpenBins(capacity, open_bins).place, lane["length"].to_pylist())
        )
        return pa.table(
            {
                "row": lane["row"],
                "sequence_id": pc.add(bin_ids, key[0].as_py() << 32),
                "offset": offsets,
            }
        )

    return (
        staged.withColumn("lane", pmod(xxhash64("arrival"), num_lanes))
        .withColumn("wave", pmod(xxhash64("arrival", "lane"), num_waves))
        .groupBy("lane")
        .applyInArrow(
            pack_lane,
            f"{staged.select('row').schema.toDDL()}, sequence_id bigint, offset bigint",
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and ``length``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )

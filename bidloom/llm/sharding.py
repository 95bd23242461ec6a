"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is derived from a hash of the row's key
and the child's name, and the highest score is selected (CRUSH "straw2"; Weil et al., 2006). Children are thus
selected in proportion to their weights, and no score depends on a sibling: when a weight changes, rows move only
into, out of or within the subtrees that contain it. Placement needs neither an assignment table nor a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    ln,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from bidloom.llm.rows import input_row_struct, deterministic_uniform
from bidloom.plans.running import with_running_aggregates
from bidloom.plans.sizing import get_shuffle_partitions
from bidloom.sources.outputs import publish

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def uniform_topology(
    num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Build a topology of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region increases
    the region's weight, so rows also move to its other shards, but never to another region.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    if not levels:
        return []
    get_name = attrgetter(levels[0])
    groups = [
        (name, list(members))
        for name, members in groupby(sorted(shards, key=get_name), get_name)
    ]
    return [
        {
            "name": str(name),
            "weight": math.fsum(shard.weight for shard in members),
            "children": _build_subtrees(members, levels[1:]),
        }
        for name, members in groups
    ]


def _topology_tree(topology: Sequence[Shard]) -> Column:
    if len({shard.number for shard in topology}) < len(topology):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in topology) or not any(
        shard.weight for shard in topology
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    schema = "array<string>"
    for _ in _TOPOLOGY_LEVELS:
        schema = f"array<struct<name string, weight double, children {schema}>>"
    return from_json(
        lit(
            json.dumps(
                _build_subtrees(
                    [shard for shard in topology if shard.weight], _TOPOLOGY_LEVELS
                )
            )
        ),
        schema,
    )


def shard_placement(topology: Sequence[Shard], key: Column, seed: int = 0) -> Column:
    """Return the (region, rack, shard) struct for a key. Null is a valid key; zero-weight shards receive no rows."""

    def select_child(children: Column, level: str) -> Column:
        def score_child(child: Column) -> Column:
            score = (
                ln(deterministic_uniform(lit(seed), lit(level), child["name"], key))
                / child["weight"]
            )
            return struct(score.alias("length"), child.alias("child"))

        return array_max(transform(children, score_child))["child"]

    region = select_child(_topology_tree(topology), "region")
    rack = select_child(region["children"], "rack")
    shard = select_child(rack["children"], "shard")["name"].cast("int")
    return struct(
        region["name"].alias("region"), rack["name"].alias("rack"), shard.alias("shard")
    )


def assign_shards(
    df: DataFrame,
    topology: Sequence[Shard],
    *,
    row_id: str = "doc_id",
    key: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``region``, ``rack``, ``shard`` and ``slot`` (a contiguous zero-based index within the shard).

    The shard is determined by ``key``, which defaults to ``row_id``. Slots are ordered by a hash of the id, so a shard
    is read in shuffled order. They are numbered across many hash ranges per shard, so no task sorts a whole shard or a
    hot key. Null is a valid key. Rows with equal ids get adjacent slots, and rows with a null id are ordered by a hash
    of their content. Empty input yields no rows.
    """
    assigned = df.select(
        input_row_struct("region", "rack", "shard", "slot"),
        shard_placement(topology, col(key or row_id), seed).alias("place"),
        xxhash64(
            lit(seed), row_id, when(isnull(row_id), struct("*").cast("string"))
        ).alias("draw"),
    ).select("row", "place.*", "draw")
    hash_range = shiftright("draw", 64 - get_shuffle_partitions(df).bit_length())
    return with_running_aggregates(
        assigned, ["shard"], ["draw"], hash_range, slot=(F.sum, lit(1))
    ).select("row.*", "region", "rack", "shard", coalesce("slot", lit(0)).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Publish the output of ``assign_shards`` partitioned by shard, with file names that sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return publish(ordered, path, partition_by=["shard"])

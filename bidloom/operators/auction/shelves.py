"""An offer index that lets a slot join to all of its candidates in a single row.

Offers are grouped by banner size, sorted by descending bid and stored as one ``offer_NAME`` array per
column, with an inverted index from attribute values to positions. Candidate sets are then small arrays
of positions, so an auction needs neither a row per candidate nor a shuffle. A size with too many offers
is split into pages. Each page is pre-aggregated per slot, and only those partial aggregates are shuffled.

Functions and methods that return a string return a SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, first

from bidloom.plans.sizing import estimate_input_bytes
from bidloom.plans.skew import lookup_join
from bidloom.settings import (
    BROADCAST_INVENTORY_BYTES,
    OFFERS_PER_PAGE,
    TINY_INVENTORY_BYTES,
)

# Map lookups in Spark are linear scans, so each index is hash-bucketed into an array of small maps.
_NUM_BUCKETS = 32
_BUCKET_EXPR = f"(hash(value) & {_NUM_BUCKETS - 1})"


def referenced_offer_columns(template: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def render_offer_template(template: str, position: str = "at") -> str:
    """Replace each ``{name}`` in the template with that column of the offer at ``position``."""
    return template.format_map(
        {
            name: f"offer_{name}[{position}]"
            for name in referenced_offer_columns(template)
        }
    )


def _build_index_expr(attribute: str) -> str:
    entry = (
        f"struct(value, filter(initial, at -> string(offer_{attribute}[at]) = value))"
    )
    bucket_values = f"filter(CAST(values_of_{attribute} AS array<string>), value -> {_BUCKET_EXPR} = bucket)"
    bucket_map = f"map_from_entries(transform({bucket_values}, value -> {entry}))"
    return f"transform(sequence(0, {_NUM_BUCKETS - 1}), bucket -> {bucket_map})"


def look_up_positions(attribute: str, values: str) -> str:
    """Return an expression for the positions of offers whose indexed ``attribute`` is in the array ``values``."""
    lookup_expr = f"coalesce(index_of_{attribute}[{_BUCKET_EXPR}][value], array())"
    return f"coalesce(flatten(transform(CAST({values} AS array<string>), value -> {lookup_expr})), array())"


class PageAggregate(NamedTuple):
    """A two-phase aggregate per slot: ``on_page`` is evaluated per page, and ``merge`` combines the results (``{}``)."""

    on_page: str
    merge: str = "max({})"


def count(positions: str) -> PageAggregate:
    return PageAggregate(f"coalesce(array_size({positions}), 0)", "int(sum({}))")


def top_bid(positions: str) -> PageAggregate:
    return PageAggregate(f"get(offer_bid_price, get({positions}, 0))")


def collect_descending(values: str) -> PageAggregate:
    """Return an aggregate that collects an array's elements across all pages in descending order."""
    return PageAggregate(
        f"sort_array({values}, false)", "sort_array(flatten(collect_list({})), false)"
    )


class OfferIndex:
    """Holds the given offer ``columns``, grouped by ``keys`` and indexed on ``index_columns``."""

    def __init__(
        self,
        offers: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        index_columns: Sequence[str],
    ) -> None:
        self._keys = list(keys)
        index_columns = list(dict.fromkeys(index_columns))
        columns = list(dict.fromkeys(["bid_price", *columns, *index_columns]))
        offer_struct = f"struct({', '.join(columns)})"
        self.paged, self.broadcast = False, True
        page_expr = "0"

        spark = offers.sparkSession
        if estimate_input_bytes(offers) > TINY_INVENTORY_BYTES.of(spark):
            group_stats = offers.groupBy(*keys).agg(
                F.expr(f"ceil(count(*) / {OFFERS_PER_PAGE.of(spark)}) AS pages"),
                F.expr(f"sum(octet_length(to_json({offer_struct}))) AS bytes"),
            )
            max_pages, total_bytes = group_stats.agg(
                F.max("pages"), F.sum("bytes")
            ).first()
            self.paged = (max_pages or 1) > 1
            self.broadcast = (total_bytes or 0) <= BROADCAST_INVENTORY_BYTES.of(spark)
            if self.paged:
                offers = lookup_join(
                    offers, group_stats.drop("bytes"), keys, spread_by="creative_id"
                )
                page_expr = "pmod(xxhash64(creative_id), pages)"

        self._pages = (
            offers.groupBy(*keys, F.expr(f"{page_expr} AS page"))
            .agg(F.expr(f"sort_array(collect_list({offer_struct}), false) AS offers"))
            .selectExpr(
                *keys,
                "page",
                "sequence(0, size(offers) - 1) AS initial",
                *(f"offers.{name} AS offer_{name}" for name in columns),
                *(
                    f"array_distinct(array_compact(offers.{name})) AS values_of_{name}"
                    for name in index_columns
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{_build_index_expr(name)} AS index_of_{name}"
                    for name in index_columns
                ),
            )
        )

    def attach(self, slots: DataFrame) -> DataFrame:
        """Left join slots to offer pages, one row per slot and page. Page columns are null for a size without offers."""
        if self.broadcast:
            return slots.join(broadcast(self._pages), self._keys, "left")
        return lookup_join(slots, self._pages, self._keys)

    def per_slot(
        self, pages: DataFrame, slot_columns: Sequence[str], **aggregates: PageAggregate
    ) -> DataFrame:
        """Reduce the output of ``attach`` to one row per slot, with ``slot_columns`` and the given aggregates."""
        partials = pages.selectExpr(
            *slot_columns,
            *(f"{expr} AS {name}" for name, (expr, _) in aggregates.items()),
        )
        if not self.paged:
            return partials
        passthrough_aggs = [
            first(name).alias(name) for name in slot_columns if name != "record_id"
        ]
        merge_aggs = [
            F.expr(merge.format(name)).alias(name)
            for name, (_, merge) in aggregates.items()
        ]
        return (
            partials.groupBy("record_id")
            .agg(*passthrough_aggs, *merge_aggs)
            .select(*partials.columns)
        )

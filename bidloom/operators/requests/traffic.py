"""Traffic aggregation, identity resolution and skewed feed generation for bid requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, lit

from bidloom.functions.draws import uniform_index, zipf_rank
from bidloom.operators.requests.slots import slot_size
from bidloom.plans.graphs import connected_components
from bidloom.plans.skew import lookup_join

# The load profile of a skewed feed.
FEED_USERS = 100_000
FEED_EXPONENT = 1.07
FEED_SIZES = ((300, 250), (728, 90), (160, 600), (300, 600))
FEED_SLOTS = 50

CUBE_DIMENSIONS = ("country", "devicetype", "slot_size")


def _cube_with_distinct_count(facts: DataFrame, distinct_col: str) -> DataFrame:
    """Build a cube of request and floor totals, with the distinct count of ``distinct_col`` as ``different``.

    Rows are pre-aggregated and partitioned by value before being expanded to the eight grouping sets.
    Spark's built-in cube expands first, so it would shuffle every distinct value eight times.
    """
    grouping_bits = {
        name: 1 << index for index, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    totals = [F.sum(name).alias(name) for name in ("requests", "floors")]
    return (
        facts.groupBy(distinct_col, *CUBE_DIMENSIONS)
        .agg(*totals)
        .repartition(distinct_col)
        .withColumn(
            "rolled_up", expr(f"explode(sequence(0, {sum(grouping_bits.values())}))")
        )
        .withColumns(
            {
                name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in grouping_bits.items()
            }
        )
        .groupBy(distinct_col, "rolled_up", *CUBE_DIMENSIONS)
        .agg(*totals)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*totals, count("*").alias("different"))
    )


def build_traffic_cube(slots: DataFrame) -> DataFrame:
    """Compute requests, distinct request IDs, distinct users and mean floor for every subset of the three dimensions.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension: 4, 2 and 1 in dimension order.
    """
    facts = slots.withColumn("slot_size", slot_size()).selectExpr(
        "*",
        "device.geo.country",
        "device.devicetype",
        "1 AS requests",
        "greatest(bidfloor, 0D) AS floors",
    )
    group_keys = ["rolled_up", *CUBE_DIMENSIONS]
    user_cube = _cube_with_distinct_count(facts, "user_id").selectExpr(
        "*", "different AS users", "floors / requests AS avg_floor"
    )
    request_id_cube = _cube_with_distinct_count(facts, "request_id").selectExpr(
        *group_keys, "different AS request_ids"
    )
    return (
        user_cube.unionByName(request_id_cube, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("requests", "request_ids", "users", "avg_floor")
            )
        )
    )


def resolve_identity_groups(bid_requests: DataFrame) -> DataFrame:
    """Group user IDs and buyer IDs into connected components, linking IDs that appear in the same request."""
    id_pairs = bid_requests.selectExpr(
        "'user:' || nullif(usr.id, '') AS user_node",
        "'buyer:' || nullif(usr.buyeruid, '') AS buyer_node",
    ).distinct()
    nodes = (
        id_pairs.selectExpr("explode(array(user_node, buyer_node)) AS node")
        .dropna()
        .distinct()
    )
    components = connected_components(id_pairs.dropna(), "user_node", "buyer_node")
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = nodes.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS group_id"
    )
    return lookup_join(members, group_sizes, ["group_id"], spread_by="node").selectExpr(
        "substring_index(node, ':', 1) AS id_kind",
        "substr(node, instr(node, ':') + 1) AS id_value",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def generate_skewed_feed(
    bid_requests: DataFrame,
    seed: int = 42,
    num_users: int = FEED_USERS,
    exponent: float = FEED_EXPONENT,
) -> DataFrame:
    """Assign each request a Zipf-distributed user and a uniformly distributed size and slot."""
    user_seed, size_seed, slot_seed = (
        f"{seed:d}, '{name}', record_id" for name in ("user", "size", "slot")
    )
    size = lit([list(size) for size in FEED_SIZES])[
        uniform_index(len(FEED_SIZES), size_seed)
    ]
    return bid_requests.select(
        "record_id",
        "ts_millis",
        format_string("user-%06d", zipf_rank(num_users, exponent, user_seed) - 1).alias(
            "user_id"
        ),
        size[0].alias("banner_w"),
        size[1].alias("banner_h"),
        format_string("slot-%03d", uniform_index(FEED_SLOTS, slot_seed) + 1).alias(
            "slot_id"
        ),
    )

"""Cluster near-duplicates: deduplicate shingle sets, join them within Voronoi regions and find connected components."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from bidloom.llm.batches import map_text_batches
from bidloom.llm.jaccard.leaves import LINKS_SCHEMA, join_region
from bidloom.llm.jaccard.roots import (
    SET_KEY_COLUMNS,
    probe_length,
    assign_root_regions,
    filter_candidate_sets,
)
from bidloom.llm.jaccard.voronoi import NODE_COLUMNS, build_leaf_regions
from bidloom.llm.rows import (
    broadcast_if_small,
    document_id,
    filter_kept_documents,
    text_hash,
)
from bidloom.llm.shingles import shingle_set, word_hashes
from bidloom.plans.graphs import connected_components
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize, scratch_scope

# A set adds one extra unit of load to its region per this many shingles, which bounds task memory.
_SHINGLES_PER_LOAD = 4096

_DIGEST_SCHEMA = "set_high bigint, set_low bigint"


def _shingle_texts(texts: pa.Array, width: int) -> dict:
    sets = [shingle_set(words, width) for words in word_hashes(texts)]
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    return {"shingles": sets, "set_high": digests[0::2], "set_low": digests[1::2]}


def _summarize_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the size, digest and probe prefix (smallest hashes) of each row's shingle set.

    Full sets are materialized later, and only for candidates that may have a match.
    """

    def summarize(batch: pa.RecordBatch) -> dict:
        columns = _shingle_texts(batch["text"], width)
        probes = [
            shingles[: probe_length(len(shingles), threshold)]
            for shingles in columns["shingles"]
        ]
        set_sizes = list(map(len, columns["shingles"]))
        probe_lengths = list(map(len, probes))
        return {
            **columns,
            "n_shingles": set_sizes,
            "probe": probes,
            "probe_length": probe_lengths,
        }

    schema = f"doc_id bigint, text_hash bigint, n_shingles bigint, {_DIGEST_SCHEMA}, probe array<bigint>, probe_length bigint"
    return map_text_batches(docs, summarize, schema)


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    return (
        summaries.filter("n_shingles > 0")
        .groupBy(*SET_KEY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min(xxhash64("doc_id", "text_hash")).alias("example"),
            *(F.min(column).alias(column) for column in ("n_shingles", "probe_length")),
        )
    )


def _build_nodes(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Build one node per set, recomputing its shingles from a representative document."""
    representatives = docs.withColumn("example", xxhash64("doc_id", "text_hash")).join(
        broadcast_if_small(
            sets.select("example", "node", "copies", col("set_high").alias("expected"))
        ),
        "example",
    )
    schema = "node bigint, copies bigint, shingles array<bigint>, expected bigint, set_high bigint"
    return (
        map_text_batches(
            representatives, lambda batch: _shingle_texts(batch["text"], width), schema
        )
        .filter("set_high = expected")
        .dropDuplicates(["node"])
        .withColumn("load", expr(f"1 + size(shingles) div {_SHINGLES_PER_LOAD}"))
        .select(*NODE_COLUMNS)
    )


def _root_region_members(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    assignments = materialize(
        assign_root_regions(nodes, threshold)
        .join(nodes.select("node", "load"), "node")
        .selectExpr("*", "posexplode(regions) AS (place, region)")
        .selectExpr("node", "load", "region", "slice(regions, 1, place) AS earlier"),
        "places",
    )
    region_sizes = materialize(
        assignments.groupBy("region").agg(F.sum("load").alias("size")), "sizes"
    )
    assignments_with_size = lookup_join(
        assignments, region_sizes, ["region"], "inner", spread_by="node"
    )
    return assignments_with_size.drop("load").join(nodes, "node")


def _linked_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each matched set's component id (minimum ``doc_id``) and count of linked documents from other sets."""
    linked = materialize(
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(links, "node", "root"), "node", "left")
        .join(sets, "node")
        .select(
            *SET_KEY_COLUMNS,
            "links",
            "first_id",
            coalesce("component", "node").alias("component"),
        ),
        "linked",
    )
    component_ids = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "names",
    )
    return lookup_join(
        linked, component_ids, ["component"], spread_by="set_low"
    ).select(*SET_KEY_COLUMNS, "component_id", "links")


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    leaf_size: int = 32,
    task_size: int = 256,
) -> DataFrame:
    """Cluster similar documents, returning doc_id, n_shingles, component_id, n_links and text_hash per input row.

    Each document is represented by the set of 64-bit hashes of all its ``width``-word shingles; a shorter text
    yields one shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, with no false
    negatives. ``n_links`` is the number of linked rows, and ``component_id`` is the minimum ``doc_id`` in the
    connected component. Null or blank texts have no links. Every row is a separate document: duplicate rows link to
    each other, and null ids are ignored when choosing a component id. Other columns are not read.

    Regions are split until they have at most ``leaf_size`` members or stop shrinking, and a task joins one to four
    times ``task_size`` members at once. Neither setting affects the result. Exact duplicates add no comparisons, but
    counting the links among n distinct, mutually similar texts takes O(n^2) comparisons, distributed across tasks.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold must be in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(document_id(), text_hash(), "text")
    # Probes and shingles make up nearly all intermediate data, so release each as soon as it is no longer needed.
    with scratch_scope(docs.sparkSession) as materialize_output:
        probes = materialize(
            _summarize_shingle_sets(docs, width, exact_threshold), "probes"
        )
        summaries = materialize_output(probes.drop("probe"), "summaries")
        candidate_sets = filter_candidate_sets(
            _distinct_sets(summaries), probes, exact_threshold
        )
        candidates = materialize_output(
            candidate_sets.withColumn("node", monotonically_increasing_id()),
            "candidates",
        )
    with scratch_scope(docs.sparkSession) as materialize_output:
        nodes = materialize(_build_nodes(docs, candidates, width), "nodes")
        leaves = build_leaf_regions(
            _root_region_members(nodes, exact_threshold),
            float(1 - exact_threshold),
            leaf_size,
            task_size,
        )
        # Range partitioning balances rows across tasks; hash partitioning could put several large regions in one.
        by_region = leaves.repartitionByRange("region").groupBy("region")
        links = materialize_output(
            by_region.applyInArrow(
                lambda region: join_region(region, exact_threshold), LINKS_SCHEMA
            ),
            "links",
        )

    groups = _distinct_sets(summaries).join(
        _linked_sets(candidates, links), SET_KEY_COLUMNS, "left"
    )
    groups = groups.selectExpr(
        *SET_KEY_COLUMNS,
        "coalesce(component_id, first_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    groups = materialize(groups.filter("n_links > 0"), "groups")
    return lookup_join(
        summaries, groups, SET_KEY_COLUMNS, spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "text_hash",
    )


def drop_near_copies(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping one row, with all columns, for the lowest-id document in each component.

    Texts without words have no links and are kept, as are distinct texts that share a component's lowest id.
    """
    components = jaccard_components(docs, width=width, threshold=threshold)
    return filter_kept_documents(
        docs, components.withColumn("kept", expr("doc_id <=> component_id"))
    )

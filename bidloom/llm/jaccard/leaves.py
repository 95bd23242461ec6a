"""Exact similarity join within one region of bounded size. Emits one row per linked node rather than per pair."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINKS_SCHEMA = "node bigint, root bigint, links bigint"

_MATRIX_CELLS = 4 << 20


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    _, element_ids, counts = np.unique(
        pc.list_flatten(sets).to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = pc.list_parent_indices(sets).to_numpy()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    chunk_size = _MATRIX_CELLS // len(sets)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def join_region(region: pa.Table, threshold: Fraction) -> pa.Table:
    """Self-join a region by Jaccard similarity and return (node, root, links) for each linked node.

    ``root`` is the minimum node id in the local connected component. ``links`` counts the linked documents,
    excluding pairs that share an earlier region.
    """
    region = region.sort_by("node")
    nodes = region["node"].to_numpy()
    sizes = pc.list_value_length(region["shingles"]).to_numpy()
    overlaps = _intersection_sizes(region["shingles"])
    adjacency = threshold.denominator * overlaps >= threshold.numerator * (
        np.add.outer(sizes, sizes) - overlaps
    )
    adjacency &= _intersection_sizes(region["earlier"]) == 0
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ region["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes,
            "root": nodes[_component_labels(adjacency)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)

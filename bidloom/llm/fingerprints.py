"""Document fingerprints that retain every shingle hash below a fixed fraction of the hash range.

All sketches sample the same part of the range (FracMinHash; Irber et al., 2022), so a sketch grows with its
text and the sketch of a union is the union of the sketches. Unlike fixed-size sketches, they can detect a short
text inside a very long one. A short or repetitive text would have few or no hashes in the sampled range, so it
gets a higher hash limit, and two sketches are compared up to the lower of their limits.

A sketch is a sorted ``array<bigint>``: every hash up to its limit, followed by the limit itself. It is empty only
if the text has no words. Sketches are comparable only if built with the same ``width`` and ``seed``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from bidloom.plans.skew import lookup_join

_HEX_DIGITS = 15
_HASH_BITS = 4 * _HEX_DIGITS
_MAX_HASH = (1 << _HASH_BITS) - 1

# With this many hashes, a Jaccard similarity estimate has a standard error of at most 1/16.
MIN_HASHES = 64


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return transform(array(value), func)[0]


def _hash_limit(fraction: float) -> Column:
    return lit(int(fraction * (1 << _HASH_BITS)) - 1).cast("bigint")


def _limit(sketch_col: Column) -> Column:
    return coalesce(try_element_at(sketch_col, lit(-1)), lit(_MAX_HASH))


def _hashes_up_to(sketch_col: Column, limit: Column) -> Column:
    """Return the sketch's hashes up to and including ``limit``."""
    hashes = _bind_once(
        sketch_col,
        lambda values: F.slice(values, 1, greatest(size(values) - 1, lit(0))),
    )
    return _bind_once(
        limit, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
    )


def _sample_hashes(
    hashes: Column, target_limit: Column, source_limit: Column
) -> Column:
    """Build a sketch at ``target_limit``, raising the limit if needed to retain ``MIN_HASHES`` hashes.

    ``hashes`` must be complete up to ``source_limit``.
    """

    def build_sketch(values: Column) -> Column:
        def ensure_min_hashes(sampled: Column) -> Column:
            fallback = _bind_once(
                sort_array(array_distinct(values)), build_bottom_k_sketch
            )
            scaled = array_append(
                sort_array(sampled), least(target_limit, source_limit)
            )
            return (
                when(size(sampled) > MIN_HASHES, scaled)
                .when(size(values) > 0, fallback)
                .otherwise(values)
            )

        return _bind_once(
            array_distinct(F.filter(values, lambda value: value <= target_limit)),
            ensure_min_hashes,
        )

    def build_bottom_k_sketch(sorted_hashes: Column) -> Column:
        return array_append(
            F.slice(sorted_hashes, 1, MIN_HASHES),
            coalesce(get(sorted_hashes, MIN_HASHES) - 1, source_limit),
        )

    return _bind_once(hashes, build_sketch)


def sketch(
    text: Column, *, width: int = 5, fraction: float = 0.125, seed: int = 0
) -> Column:
    """Build a sketch of the full text from shingles of ``width`` lowercased words.

    A text with fewer words yields one shingle. The smallest ``MIN_HASHES`` hashes are kept regardless of
    ``fraction``, so a text with at most that many distinct shingles is represented exactly. Null or blank text
    yields an empty sketch. Identical texts yield identical sketches.
    """
    if width < 1 or not 0 < fraction <= 1:
        raise ValueError("width must be positive and fraction must be in (0, 1]")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (get(words, start + offset) for offset in range(width))
            return shiftrightunsigned(xxhash64(lit(seed), *shingle), 64 - _HASH_BITS)

        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return _sample_hashes(
        _bind_once(words, hash_shingles), _hash_limit(fraction), lit(_MAX_HASH)
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the union of two sketches at the lower limit. Use ``downsample_sketch`` to reduce a raised limit."""
    hashes = sort_array(
        array_union(
            _hashes_up_to(left, _limit(right)), _hashes_up_to(right, _limit(left))
        )
    )
    limit = least(_limit(left), _limit(right))
    return _bind_once(
        hashes,
        lambda values: when(size(values) > 0, array_append(values, limit)).otherwise(
            values
        ),
    )


def downsample_sketch(sketch_col: Column, fraction: float) -> Column:
    """Downsample a sketch as if it had been built with the smaller ``fraction``."""
    return _sample_hashes(
        _hashes_up_to(sketch_col, lit(_MAX_HASH)),
        _hash_limit(fraction),
        _limit(sketch_col),
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also appear in ``reference``.

    Returns null if ``query`` has no hash within the limit of ``reference``, since no estimate is possible.
    """
    query_hashes = _hashes_up_to(query, _limit(reference))
    ref_hashes = _hashes_up_to(reference, _limit(query))
    return _bind_once(
        query_hashes,
        lambda values: try_divide(
            size(array_intersect(values, ref_hashes)), size(values)
        ),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Exact if both sketches retain every shingle; two empty sketches return 1."""
    left_hashes = _hashes_up_to(left, _limit(right))
    right_hashes = _hashes_up_to(right, _limit(left))
    total = size(left_hashes) + size(right_hashes)
    estimate = _bind_once(
        size(array_intersect(left_hashes, right_hashes)),
        lambda overlap: try_divide(overlap, total - overlap),
    )
    return when(size(left) + size(right) == 0, 1.0).otherwise(estimate)


def serialize_sketch(sketch_col: Column) -> Column:
    """Serialize a sketch to a string, using 15 hexadecimal digits for each hash and for the limit."""
    return array_join(
        transform(sketch_col, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a string produced by ``serialize_sketch`` back into a sketch."""
    hex_values = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_values, lambda value: conv(value, 16, 10).cast("bigint"))


def containment_in_collection(docs: DataFrame, collection: DataFrame) -> DataFrame:
    """Return (doc_id, containment) for each ``sketch`` in ``docs`` against the merged sketches of ``collection``.

    The merged sketch is a DataFrame with one row per hash, so the collection can be arbitrarily large. Rows with
    the same ``doc_id``, including null, are also merged. As in ``merge_sketches`` and ``containment``, the lowest
    limit applies, and the result is null for a sketch that is null or has no hash within that limit.
    """
    limit = _limit(col("sketch"))
    sketch_hashes = _hashes_up_to(col("sketch"), lit(_MAX_HASH))
    collection_hashes = collection.select(
        explode(sketch_hashes).alias("hash"), lit(True).alias("found")
    ).distinct()
    # Wrap the id in a struct to make the join key null-safe.
    doc_key = struct("doc_id").alias("doc")
    collection_limit = lit(collection.agg(F.min(limit)).first()[0])
    doc_limits = docs.groupBy(doc_key).agg(
        least(F.min(limit), collection_limit).alias("top")
    )
    doc_hashes = (
        lookup_join(
            docs.select("doc_id", doc_key, explode_outer(sketch_hashes).alias("hash")),
            doc_limits,
            ["doc"],
            spread_by="hash",
        )
        .selectExpr("doc_id", "if(hash <= top, hash, NULL) AS hash")
        .distinct()
    )
    return (
        lookup_join(doc_hashes, collection_hashes, ["hash"], spread_by="doc_id")
        .groupBy("doc_id")
        .agg(try_divide(count("found"), count("hash")).alias("containment"))
    )

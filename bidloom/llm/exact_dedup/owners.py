"""Select the owner (canonical row) of each distinct text.

Each scan task first deduplicates map-side in a trie, so even a very frequent text is shuffled only about once
per task. The entries are then partitioned by length and content hash, and each partition's trie resolves its
owners. Hashes are used only for partitioning; keys are compared byte for byte. A trie that exceeds its memory
limit spills whole subtrees to shared storage, and these are repartitioned in another pass.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    struct,
    xxhash64,
)

from bidloom.llm.batches import SLICE_BYTES, arrow_schema
from bidloom.llm.exact_dedup.trie import Entry, OwnerTrie
from bidloom.llm.rows import document_id, filter_kept_documents, text_hash
from bidloom.plans.sizing import get_shuffle_partitions
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize

# Once an entry is settled (its owner is final), ``key`` is null and ``text_sha256`` holds the key's digest.
_ENTRY_SCHEMA = "key binary, priority bigint, doc_id bigint, text_hash bigint, copies bigint, text_sha256 string"
_RANK_COLUMNS = ("priority", "doc_id", "text_hash")


def without_white_space(text: Column | str) -> Column:
    """Build a deduplication key that ignores ASCII whitespace."""
    # Most whitespace is spaces, which a literal replace removes faster than a regex.
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]", "")


def _read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        numeric_columns = (
            batch[name].to_pylist() for name in (*_RANK_COLUMNS, "copies")
        )
        for key, priority, doc_id, hash_value, copies in zip(
            batch["key"], *numeric_columns
        ):
            yield Entry(
                key.as_py(), (priority, doc_id is None, doc_id, hash_value), copies
            )


def _entry_to_row(entry: Entry, settled: bool = False) -> tuple:
    priority, _, doc_id, hash_value = entry.rank
    key, digest = (
        (None, hashlib.sha256(entry.key).hexdigest()) if settled else (entry.key, None)
    )
    return key, priority, doc_id, hash_value, entry.copies, digest


def _merge_entries(
    entries: Iterable[Entry], trie_bytes: int, settle: bool
) -> Iterator[tuple]:
    trie = OwnerTrie()
    for entry in entries:
        if not trie.insert(entry):
            yield _entry_to_row(entry)
        yield from map(_entry_to_row, trie.shrink(trie_bytes, close=settle))
    yield from map(partial(_entry_to_row, settled=settle), trie)


def _merge_within_partitions(
    entries: DataFrame, trie_bytes: int, settle: bool
) -> DataFrame:
    """Merge duplicate keys within each partition. ``settle`` finalizes owners and requires input partitioned by key."""
    schema = arrow_schema(_ENTRY_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in _merge_entries(_read_entries(batches), trie_bytes, settle):
            rows.append(row)
            buffered_bytes += len(row[0] or row[-1] or "")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return entries.mapInArrow(merge_partition, _ENTRY_SCHEMA)


def _resolve_owners(entries: DataFrame, trie_bytes: int) -> DataFrame:
    pending = _merge_within_partitions(entries, trie_bytes, settle=False)
    num_partitions = get_shuffle_partitions(entries)
    resolved = []
    for attempt in itertools.count():
        repartitioned = pending.repartition(
            num_partitions, length("key"), xxhash64(lit(attempt), "key")
        )
        merged = materialize(
            _merge_within_partitions(repartitioned, trie_bytes, settle=True), "owners"
        )
        resolved.append(merged.filter("key IS NULL"))
        pending = merged.filter("key IS NOT NULL")
        spilled_bytes = pending.select(F.sum(length("key"))).first()[0]
        if spilled_bytes is None:
            return reduce(DataFrame.unionByName, resolved)
        num_partitions = max(2 * num_partitions, 4 * spilled_bytes // trie_bytes)


def find_copies(
    docs: DataFrame,
    key: Column | str = "text",
    priority: Column | None = None,
    *,
    trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Find exact duplicates and flag the row to keep in each group.

    Returns doc_id, text_hash, keep_id, group_size, kept and text_sha256 (the key's digest) for each input row.

    Rows are grouped by the ``key`` string, with null treated as empty. The owner is the row with the lowest
    ``priority`` (an integer; null is treated as 0), with ties broken by lowest ``doc_id`` (nulls last). Exactly one
    row per group is kept, even if the owner row is itself duplicated. Other columns are not read. Each task holds
    at most ``trie_bytes`` of keys, or a single oversized key; this limit never affects the result.
    """
    keyed = docs.select(
        coalesce(key, lit("")).cast("binary").alias("key"),
        coalesce(lit(priority), lit(0)).cast("bigint").alias("priority"),
        document_id(),
        text_hash(),
    )
    duplicate_groups = (
        _resolve_owners(keyed.withColumn("copies", lit(1)), trie_bytes)
        .filter("copies > 1")
        .select("text_sha256", struct(*_RANK_COLUMNS).alias("owner"), "copies")
    )
    row_id = monotonically_increasing_id().alias("row")
    members = materialize(
        keyed.select(sha2("key", 256).alias("text_sha256"), *_RANK_COLUMNS, row_id),
        "members",
    )
    members = members.withColumn("rank", struct(*_RANK_COLUMNS))
    rank_ties = members.groupBy("rank").agg(
        F.min("row").alias("first_row"), count("*").alias("rows")
    )
    rank_ties = materialize(rank_ties.filter("rows > 1"), "repeats")
    with_owners = lookup_join(
        members, duplicate_groups, ["text_sha256"], spread_by="row"
    )
    return lookup_join(with_owners, rank_ties, ["rank"], spread_by="row").selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(owner, rank).doc_id AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "owner IS NULL OR (owner = rank AND row = coalesce(first_row, row)) AS kept",
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame, key: Column | str = "text", priority: Column | None = None
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_copies`` keeps with all their columns."""
    return filter_kept_documents(docs, find_copies(docs, key, priority))

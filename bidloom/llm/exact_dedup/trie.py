"""A Patricia trie that finds the owner (canonical row) of each distinct byte string within one task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Approximate memory overhead per key; an insert adds up to two nodes.
_NODE_BYTES = 600


class Entry(NamedTuple):
    """A key with its row count (``copies``) and the minimum ``rank`` of those rows, which identifies the owner."""

    key: bytes
    rank: tuple
    copies: int


class _Node:
    """A trie node.

    ``label`` is the edge from the parent, and ``weight`` is the estimated size in bytes of the subtree's keys.
    Terminal nodes have nonzero ``copies``.
    """

    __slots__ = ("children", "closed", "copies", "label", "rank", "weight")

    def __init__(self, label: bytes, weight: int = 0, closed: bool = False) -> None:
        self.label = label
        self.weight = weight
        self.closed = closed
        self.children: dict[int, _Node] = {}
        self.rank: tuple = ()
        self.copies = 0

    def fork(self, suffix: bytes) -> _Node:
        """Split the edge after its common prefix with ``suffix``, and return the new parent node."""
        length = min(len(self.label), len(suffix))
        mismatches = np.frombuffer(self.label, np.uint8, length) != np.frombuffer(
            suffix, np.uint8, length
        )
        prefix_length = int(mismatches.argmax()) if mismatches.any() else length
        parent = _Node(self.label[:prefix_length], self.weight)
        self.label = self.label[prefix_length:]
        parent.children[self.label[0]] = self
        return parent

    def entries(self, prefix: bytes) -> Iterator[Entry]:
        stack = [(prefix, self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.copies:
                yield Entry(key, node.rank, node.copies)
            stack.extend((key, child) for child in node.children.values())


class OwnerTrie:
    def __init__(self) -> None:
        self._root = _Node(b"")

    def __iter__(self) -> Iterator[Entry]:
        return self._root.entries(b"")

    def insert(self, entry: Entry) -> bool:
        """Insert the entry, merging it if the key exists. Return False if the key belongs to a closed subtree."""
        key, offset, path = entry.key, 0, [self._root]
        while offset < len(key):
            children = path[-1].children
            child = children.get(key[offset])
            if child is None:
                child = children[key[offset]] = _Node(key[offset:])
            elif child.closed:
                return False
            elif not key.startswith(child.label, offset):
                child = children[key[offset]] = child.fork(key[offset:])
            path.append(child)
            offset += len(child.label)
        terminal = path[-1]
        if not terminal.copies:
            terminal.rank = entry.rank
            for node in path:
                node.weight += len(key) + _NODE_BYTES
        terminal.rank = min(terminal.rank, entry.rank)
        terminal.copies += entry.copies
        return True

    def shrink(self, max_bytes: int, close: bool) -> Iterator[Entry]:
        """Evict whole subtrees, largest first, until the trie fits in ``max_bytes`` or holds a single key.

        Yields the evicted entries. With ``close``, later inserts into these subtrees are rejected, so a key's
        rows are never split between the trie and the spilled output.
        """
        while self._root.weight > max_bytes:
            path = [self._root]
            while path[-1].weight == self._root.weight and path[-1].children:
                path.append(
                    max(path[-1].children.values(), key=lambda child: child.weight)
                )
            subtree = path.pop()
            if not 0 < subtree.weight < self._root.weight:
                return
            for node in path:
                node.weight -= subtree.weight
            path[-1].children[subtree.label[0]] = _Node(subtree.label[:1], closed=close)
            yield from subtree.entries(b"".join(node.label for node in path))

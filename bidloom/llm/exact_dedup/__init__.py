"""Exact deduplication: whole texts are compared byte for byte in compressed radix tries."""

from bidloom.llm.exact_dedup.owners import drop_copies, find_copies, without_white_space

__all__ = ["drop_copies", "find_copies", "without_white_space"]

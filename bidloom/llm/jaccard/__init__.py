"""An exact self-join of documents by the Jaccard similarity of their word shingles."""

from bidloom.llm.jaccard.join import drop_near_copies, jaccard_components

__all__ = ["drop_near_copies", "jaccard_components"]

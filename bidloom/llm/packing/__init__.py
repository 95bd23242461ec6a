"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from bidloom.llm.packing.best_fit import assemble_sequences, pack_pieces
from bidloom.llm.packing.pieces import cut_pieces

__all__ = ["assemble_sequences", "cut_pieces", "pack_pieces"]

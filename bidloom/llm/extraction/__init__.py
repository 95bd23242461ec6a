"""Main text extraction from web pages using composite text density."""

from bidloom.llm.extraction.density import extract_main_text

__all__ = ["extract_main_text"]

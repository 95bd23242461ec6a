"""Advertising logic implemented as DataFrame transformations."""

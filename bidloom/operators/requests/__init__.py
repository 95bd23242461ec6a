"""Decode, flatten and profile bid requests."""

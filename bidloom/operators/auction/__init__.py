"""Auction execution, replay and diagnostic reports."""

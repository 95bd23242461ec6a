"""Scraped metrics and trace spans of the serving fleet."""

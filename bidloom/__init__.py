"""Banner auctions, frequency state and delivery analytics on Apache Spark."""

__version__ = "0.1.0"

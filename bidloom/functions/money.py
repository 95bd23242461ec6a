"""Revenue calculations. Prices are CPM (cost per thousand impressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def revenue(price: Column | str) -> Column:
    """Aggregate CPM prices into total revenue, or 0 if there are no impressions."""
    return coalesce(F.sum(price) / 1_000, lit(0.0))

"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Spark pushes a filter on a regular column below the projection, duplicating the column's
    entire expression. Filters on a generator's output are not pushed down.
    """
    return explode_outer(array(value))

"""Helpers that control when expensive expressions are evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Project the columns through a generator to block predicate pushdown.

    The optimizer pushes a filter below a projection by inlining the projected expressions. This re-evaluates parsing
    and geometry expressions, and the cost multiplies with each step. Filters on a generator's output stay above it.
    """
    return F.inline(F.array(F.struct(*columns)))

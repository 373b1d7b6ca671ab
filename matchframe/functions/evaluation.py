"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Return ``value`` wrapped in a generator, for a new column that is later filtered on or reused.

    Predicate pushdown inlines a projected expression into the filter, so a parsed column would be
    parsed again for every reference. The optimizer never inlines expressions from a generator.
    """
    return F.explode(F.array(value))

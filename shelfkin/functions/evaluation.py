"""Helpers to prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive column only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does
    not inline through a generator, so this wraps the column in a generator that yields a single row.
    """
    return F.explode_outer(F.array(column))

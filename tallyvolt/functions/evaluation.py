"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, however many downstream filters and columns use it.

    Predicate pushdown inlines projected expressions into the filter, which would reparse each
    document for every condition. Spark does not push a filter below the generator that produces
    its input, and exploding a single-element array leaves the rows unchanged.
    """
    return explode(array(expression))

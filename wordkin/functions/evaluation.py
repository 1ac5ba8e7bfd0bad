"""Helpers for controlling expression evaluation and numeric precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` exactly once per row. Select the result as a top-level column.

    The optimizer inlines a regular column's expression into every filter on it, including filters
    inferred from a later ``explode``, and prunes it if unused. Wrapping the expression in a
    generator prevents both.
    """
    return F.explode(F.array(value))


def fast_round(value: Column | str, decimals: int) -> Column:
    """Round a double to ``decimals`` places so that floating-point error does not break ties.

    This avoids Spark's ``round``, which converts every value through a decimal string.
    """
    scale = 10.0**decimals
    return F.rint((F.col(value) if isinstance(value, str) else value) * scale) / scale

"""Expressions for dense vectors stored as arrays of doubles.

Spark's higher-order array functions are avoided where possible because they are interpreted and
disable whole-stage code generation for the enclosing operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"


def _is_valid_vector_sql(vector: str, dimensions: int) -> str:
    # NaN sorts above infinity, and array_contains returns null if there are nulls and no match.
    return f"""coalesce(
        size({vector}) = {dimensions}
        AND array_max({vector}) < double('Infinity')
        AND NOT array_contains({vector}, double('-Infinity')), false)"""


def is_valid_vector(vector: str, dimensions: int) -> Column:
    """Return whether a vector has exactly ``dimensions`` coordinates, all non-null and finite."""
    return F.expr(_is_valid_vector_sql(vector, dimensions))


def status(vector: str, dimensions: int) -> Column:
    """Return ``valid`` or the vector's first validation failure."""
    return F.expr(f"""
        CASE WHEN {_is_valid_vector_sql(vector, dimensions)} THEN '{VALID}'
             WHEN {vector} IS NULL THEN 'missing'
             WHEN size({vector}) != {dimensions} THEN 'wrong_length'
             WHEN get(sort_array({vector}), 0) IS NULL THEN 'null_coordinate'
             ELSE 'not_finite' END
    """)


def squared_distance(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between two vectors, or null if either is null."""
    squares = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return F.expr(f"aggregate({squares}, 0D, (total, square) -> total + square)")


def array_sql(template: str, dimensions: int) -> str:
    """Build a SQL array by substituting each dimension index for ``{dim}`` in ``template``."""
    return f"array({', '.join(template.format(dim=dim) for dim in range(dimensions))})"


def array_per_dimension(template: str, dimensions: int) -> Column:
    """Return :func:`array_sql` as a column.

    ``array_per_dimension("sum(vector[{dim}])", 3)`` sums vectors in a regular hash aggregate.
    """
    return F.expr(array_sql(template, dimensions))


def uniform_hash(*columns: str | int) -> Column:
    """Hash the arguments to a deterministic pseudorandom number in the open interval (0, 1).

    Unlike ``rand``, a row's value is stable across repartitioning and task retries.
    """
    hash_sql = f"xxhash64({', '.join(map(str, columns))})"
    return F.expr(f"(shiftrightunsigned({hash_sql}, 12) + 0.5D) / {2**52}D")

"""Dimensionality reduction of a symmetric sparse matrix by randomized subspace iteration.

Implements algorithm 4.4 of Halko, Martinsson and Tropp (2011). The basis has one row per item and
stays distributed; only its small Gram matrix is collected. MLlib's SVD would collect the whole basis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.vectors import array_per_dimension
from wordkin.operators.arrays import sum_arrays, to_matrix, to_vectors
from wordkin.operators.lookup import Lookup
from wordkin.operators.semantics.matrix import context_matrix, multiply
from wordkin.operators.words.index import WordIndex
from wordkin.runtime.scratch import checkpoint_by_key

OVERSAMPLING = 2
MAX_STEPS = 30

# Convergence tolerance on the relative gain in captured sum of squares per iteration.
MIN_GAIN = 0.005

# Eigenvalues below this fraction of the largest are treated as rounding noise.
NOISE_FLOOR = 1e-10


def _principal_axes(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of the vectors' Gram matrix, largest first."""

    def iter_gram_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        matrices = (to_matrix(batch["vector"]) for batch in batches)
        return ((matrix.T @ matrix).ravel() for matrix in matrices if len(matrix))

    gram = sum_arrays(rows.select("vector"), iter_gram_matrices, width * width).reshape(
        width, width
    )
    eigenvalues, axes = np.linalg.eigh(gram)
    above_noise = eigenvalues > NOISE_FLOOR * eigenvalues[-1]
    return (
        np.where(above_noise, eigenvalues, 0.0)[::-1],
        np.where(above_noise, axes, 0.0)[:, ::-1],
    )


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def matmul(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors) @ matrix)

    return matmul("vector").alias("vector")


def project(entries: DataFrame, names: Lookup, dimensions: int) -> DataFrame:
    """Project the rows of a symmetric matrix onto its top principal axes, as ``(item, vector)``.

    The random initial basis is hashed from ``names``, a ``(feature, name)`` table, so it does not
    depend on id assignment. Coordinates beyond the rank of the matrix are 0.
    """
    width = OVERSAMPLING * dimensions
    matrix = checkpoint_by_key(entries.select("item", "feature", "weight"), "item")
    features = matrix.groupBy("feature").agg(F.expr("count(*) AS n_entries"))
    random_vector = array_per_dimension(
        f"xxhash64(name, {{dim}}) / {2**63}D", width
    ).alias("vector")
    initial_basis = names.join(features, "feature").select(
        "feature", random_vector, "n_entries"
    )
    basis = Lookup.of(initial_basis, load="n_entries").select("feature", "vector")

    energy = 0.0
    for step in range(MAX_STEPS):
        projected = Lookup.of(multiply(matrix, basis, width), load="n_entries")
        eigenvalues, axes = _principal_axes(projected.table, width)
        # Skip the first convergence check because the initial basis is not orthonormal.
        if step > 0:
            previous_energy = energy
            energy = eigenvalues[:dimensions].sum()
            if energy - previous_energy <= MIN_GAIN * energy:
                return projected.table.select(
                    "item", _multiply_by_matrix(axes[:, :dimensions])
                )
        whitening_matrix = axes / np.sqrt(np.where(eigenvalues > 0, eigenvalues, 1.0))
        basis = projected.select(
            "item AS feature", _multiply_by_matrix(whitening_matrix)
        )
    raise RuntimeError(f"the directions did not settle within {MAX_STEPS} steps")


def word_vectors(index: WordIndex, dimensions: int) -> DataFrame:
    """Return ``(word, vector)`` with each context vector reduced to ``dimensions`` coordinates."""
    names = index.vocabulary.select("word_id AS feature", "word AS name")
    projected = project(context_matrix(index), names, dimensions)
    words = index.vocabulary.select("word_id AS item", "word")
    return words.join(projected, "item").select("word", "vector")

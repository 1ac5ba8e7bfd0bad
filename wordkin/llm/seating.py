"""Deterministic sampling for the Pitman-Yor Chinese restaurant process.

Each sample depends only on a hashed key, so any task can reproduce it. Seating arrangements
therefore need not be stored and are stable across task retries.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np

from wordkin.llm.batches import splitmix64

# Table counts are sampled exactly up to this many customers, then from a normal approximation.
MAX_EXACT_CUSTOMERS = 64
# Lower bound on exponents, because exp() is slow when it underflows.
NEGLIGIBLE_LOG = -60


def sample_uniform(keys: np.ndarray, stream: int = 0) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1), independently across keys and streams."""
    return ((splitmix64(keys + np.uint64(stream)) >> 12) + 0.5) / 2.0**52


def sample_normal(keys: np.ndarray) -> np.ndarray:
    angles = (2 * np.pi * sample_uniform(keys, 2)).astype(np.float32)
    return np.sqrt(-2 * np.log(sample_uniform(keys, 1))) * np.cos(angles)


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates with scale 1 (Marsaglia and Tsang, 2000)."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    for attempt in count(1):
        mode = shapes[pending] + 2 / 3
        attempt_keys = splitmix64(keys[pending] + np.uint64(attempt))
        normal = sample_normal(attempt_keys)
        root = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-100)
        cube = root * root * root
        accepted = np.log(sample_uniform(attempt_keys)) < normal**2 / 2 + mode * (
            1 - cube + np.log(cube)
        )
        samples[pending], pending = mode * cube, pending[~accepted]
        if not len(pending):
            return np.maximum(samples * sample_uniform(keys) ** (1 / shapes), 1e-100)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute the log generalized Stirling numbers.

    Entry ``[c, t]`` is the log of the total weight of all ways to seat c customers at t tables.
    """
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, max_customers):
        table[c + 1, 1 : c + 1] = table[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        table[c + 1, 2 : c + 2] = np.logaddexp(
            table[c + 1, 2 : c + 2], table[c, 1 : c + 1]
        )
    return table


def _sample_table_counts_exact(
    stirling: np.ndarray, new_table_weight: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample exactly for dishes with equal customer counts, given their log Stirling numbers."""
    weights = np.outer(
        np.arange(len(stirling), dtype=np.float32),
        np.log(new_table_weight).astype(np.float32),
    )
    weights += stirling[:, None].astype(np.float32)
    weights -= weights.max(axis=0)
    np.exp(np.maximum(weights, NEGLIGIBLE_LOG, out=weights), out=weights)
    for prev_row, row in pairwise(weights):
        row += prev_row
    return 1 + np.count_nonzero(weights < sample_uniform(keys) * weights[-1], axis=0)


def _sample_table_counts_approx(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample from a normal approximation using the saddle-point moments of the Stirling series."""
    log_ratio = np.log(customers / new_table_weight)
    log_odds = np.maximum(log_ratio, log_ratio / (1 - discount))
    # Only the last Newton iteration needs double precision.
    for dtype in (np.float32, np.float32, np.float32, np.float64):
        log_odds = log_odds.astype(dtype)
        odds = np.exp(np.maximum(-np.abs(log_odds), NEGLIGIBLE_LOG))
        softplus = np.maximum(log_odds, 0) + np.log(1 + odds)
        sigmoid = np.where(log_odds > 0, 1, odds) / (1 + odds)
        step = (log_odds - discount * softplus - log_ratio.astype(dtype)) / (
            1 - discount * sigmoid
        )
        log_odds = log_odds - step
        softplus = softplus - sigmoid * step
    mean = -new_table_weight * np.expm1(-discount * softplus) / discount
    variance = mean - customers * (1 - sigmoid) / (1 - discount * sigmoid)
    samples = mean + sigmoid + np.sqrt(np.maximum(variance, 0)) * sample_normal(keys)
    return np.clip(np.rint(samples), 1, customers)


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Resample the number of tables occupied by each dish's customers.

    For c customers, t tables have the weight ``Stirling(c, t) * new_table_weight ** t``.
    """
    tables = np.minimum(customers, 1)
    stirling = log_stirling(MAX_EXACT_CUSTOMERS, discount)
    to_sample = np.flatnonzero(customers > 1)
    buckets = np.minimum(customers[to_sample], MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    offsets = np.bincount(buckets, minlength=MAX_EXACT_CUSTOMERS + 2).cumsum()[2:-1]
    *by_size, large_dishes = np.split(
        to_sample[np.argsort(buckets, kind="stable")], offsets
    )
    for size, dishes in enumerate(by_size, 2):
        tables[dishes] = _sample_table_counts_exact(
            stirling[size, 1 : size + 1], new_table_weight[dishes], keys[dishes]
        )
    tables[large_dishes] = _sample_table_counts_approx(
        customers[large_dishes],
        new_table_weight[large_dishes],
        discount,
        keys[large_dishes],
    )
    return tables

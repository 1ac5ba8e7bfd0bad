"""Word pair counting using the stripes pattern, with map-side aggregation before the shuffle.

Each task pre-aggregates its stripes in chunks, which combines duplicate pairs and removes the skew
they cause. Partial counts are bucketed by ``id_a``, and each bucket is aggregated independently.
They are shuffled sorted and compressed, because one row per pair would be many times larger.

Larger chunks combine more duplicates. A chunk is therefore stored as nested stripes, which need
one id per word rather than per pair, and is expanded only a few buckets at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordkin.operators.arrays import split_by_cost, find_runs
from wordkin.runtime.session import estimate_task_count

# These limits bound per-task memory usage before and after the shuffle.
IDS_PER_CHUNK = 4_000_000
PAIRS_PER_PORTION = 500_000
PAIRS_PER_CHUNK = 4_000_000
PAIRS_PER_BUCKET = 6_000_000

PARTIALS = "bucket int, n_pairs bigint, counts binary"


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: Callable[[pa.RecordBatch], int], limit: int
) -> Iterator[pa.Table]:
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += size(batch)
        if buffer_size >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer_size:
        yield pa.Table.from_batches(buffer)


def _unnest_stripes(chunk: pa.Table) -> Iterator[pa.Table]:
    """Expand a chunk into flat stripes, yielding them in batches grouped by bucket.

    Each input row has ``ids`` (the stripe key, then its partners), their ``buckets`` and ``nested``.
    """
    id_lists = chunk["ids"].combine_chunks()
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    row_indices = np.repeat(np.arange(len(id_lists), dtype=np.int32), np.diff(offsets))
    is_stripe_key = chunk["nested"].to_numpy()[row_indices]
    is_stripe_key[offsets[:-1]] = True
    n_partners = is_stripe_key * (
        offsets[row_indices + 1] - np.arange(1, len(ids) + 1, dtype=np.int32)
    )
    buckets = pc.list_flatten(chunk["buckets"]).to_numpy()
    group_table = chunk.drop_columns(["ids", "buckets", "nested"])

    def build_stripes(positions: np.ndarray) -> pa.Table:
        lengths = n_partners[positions]
        starts = np.concatenate([[0], lengths.cumsum()])
        partners = ids[
            np.repeat(positions + 1 - starts[:-1], lengths) + np.arange(starts[-1])
        ]
        group_values = {
            name: group_table[name].take(row_indices[positions])
            for name in group_table.column_names
        }
        partner_lists = pa.ListArray.from_arrays(starts, partners)
        return pa.table(
            {
                "bucket": buckets[positions],
                "id_a": ids[positions],
                **group_values,
                "partners": partner_lists,
            }
        )

    for bucket_range in split_by_cost(
        np.bincount(buckets, n_partners), PAIRS_PER_PORTION
    ):
        positions = np.flatnonzero(
            (bucket_range.start <= buckets)
            & (buckets < bucket_range.stop)
            & (n_partners > 0)
        )
        # Sort by stripe key before splitting oversized buckets so duplicate pairs still combine.
        positions = positions[np.argsort(ids[positions])]
        for batch_slice in split_by_cost(n_partners[positions], 2 * PAIRS_PER_PORTION):
            yield build_stripes(positions[batch_slice])


def _compress(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their counts.

    The deltas are small, so their high-order bytes are nearly all zero and compress well.
    """
    values = np.vstack([np.diff(keys, prepend=0), counts]).ravel()
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(data: bytes, n_pairs: int, keys: list[str]) -> pa.Table:
    n_columns = len(keys) + 1
    raw = np.frombuffer(pa.decompress(data, 8 * n_columns * n_pairs, "zstd"), np.uint8)
    values = raw.reshape(8, -1).T.copy().view(np.int64).reshape(n_columns, n_pairs)
    np.cumsum(values[:-1], axis=1, out=values[:-1])
    return pa.table(list(values), [*keys, "n_ab"])


def _partial_counts(stripes: pa.Table) -> pa.RecordBatch:
    """Aggregate stripes into one ``(bucket, n_pairs, counts)`` row per bucket.

    The first input column must be ``bucket`` and the last must be ``partners``.
    """
    stripe_keys = np.stack([column.to_numpy() for column in stripes.columns[:-1]])
    order = np.lexsort(stripe_keys[::-1])
    is_first = np.concatenate([[True], np.diff(stripe_keys[:, order]).any(axis=0)])
    stripe_keys = stripe_keys[:, order[is_first]]
    key_indices = np.empty_like(order)
    key_indices[order] = is_first.cumsum() - 1

    partners = stripes["partners"].combine_chunks()
    ids = pc.unique(partners.flatten()).sort()
    pairs = np.repeat(key_indices * len(ids), partners.value_lengths())
    pairs += pc.index_in(partners.flatten(), ids).to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)

    records, ids = [], ids.to_numpy()
    for bucket_slice in find_runs(stripe_keys[0]):
        pair_slice = slice(
            *np.searchsorted(
                pairs, [bucket_slice.start * len(ids), bucket_slice.stop * len(ids)]
            )
        )
        key_idx, partner_idx = np.divmod(pairs[pair_slice], len(ids))
        data = _compress(
            np.vstack([stripe_keys[1:, key_idx], ids[partner_idx]]), counts[pair_slice]
        )
        records.append(
            {
                "bucket": stripe_keys[0, bucket_slice.start],
                "n_pairs": len(key_idx),
                "counts": data,
            }
        )
    return _to_partial_counts_batch(records)


def _to_partial_counts_batch(found: list[dict]) -> pa.RecordBatch:
    schema = pa.schema(
        {"bucket": pa.int32(), "n_pairs": pa.int64(), "counts": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(found, schema)


def count_stripes(stripes: DataFrame, n_occurrences: int, min_count: int) -> DataFrame:
    """Count each id in ``partners`` as ``id_b``, grouped by ``id_a`` and any other bigint columns.

    For ``nested`` stripes, pairs among the partners are also counted. Pairs whose count ``n_ab``
    is below ``min_count`` are dropped. ``n_occurrences`` is an upper bound on the total number of
    pairs across all stripes. Stripes must not be empty.
    """
    group_cols = [
        name for name in stripes.columns if name not in ("id_a", "partners", "nested")
    ]
    keys = ["id_a", *group_cols, "id_b"]
    n_tasks = estimate_task_count(stripes.sparkSession, n_occurrences, PAIRS_PER_BUCKET)
    n_buckets = max(n_tasks, math.ceil(n_occurrences / PAIRS_PER_BUCKET))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            batches, lambda batch: len(batch["ids"].flatten()), IDS_PER_CHUNK
        ):
            yield from map(_partial_counts, _unnest_stripes(chunk))

    id_lists = stripes.selectExpr(
        *group_cols, "nested", "concat(array(id_a), partners) AS ids"
    )
    id_lists = id_lists.selectExpr(
        "*", f"transform(ids, id -> pmod(hash(id), {n_buckets})) AS buckets"
    )
    return _add_up(
        id_lists.mapInArrow(pre_aggregate, PARTIALS), keys, n_tasks, min_count
    )


def sum_counts(counts: DataFrame, keys: list[str], n_tasks: int) -> DataFrame:
    """Sum the positive counts in ``n_ab``, grouped by the non-null bigint columns ``keys``.

    Rows with equal keys must have the same int ``bucket``, and a bucket's sums must fit in memory.
    """

    def compress_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, len, PAIRS_PER_PORTION):
            sorted_chunk = chunk.sort_by(
                [(name, "ascending") for name in ("bucket", *keys)]
            )
            buckets, *ids, n_ab = (column.to_numpy() for column in sorted_chunk.columns)
            records = []
            for bucket_slice in find_runs(buckets):
                data = _compress(
                    np.vstack([column[bucket_slice] for column in ids]),
                    n_ab[bucket_slice],
                )
                n_pairs = bucket_slice.stop - bucket_slice.start
                records.append(
                    {
                        "bucket": buckets[bucket_slice.start],
                        "n_pairs": n_pairs,
                        "counts": data,
                    }
                )
            yield _to_partial_counts_batch(records)

    partials_df = counts.select("bucket", *keys, "n_ab").mapInArrow(
        compress_by_bucket, PARTIALS
    )
    return _add_up(partials_df, keys, n_tasks, min_count=1)


def _add_up(
    partials_df: DataFrame, keys: list[str], n_tasks: int, min_count: int
) -> DataFrame:
    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        tables = []
        for chunk_slice in split_by_cost(
            partials["n_pairs"].to_numpy(), PAIRS_PER_CHUNK
        ):
            for partial in partials[chunk_slice].to_pylist():
                tables.append(_decompress(partial["counts"], partial["n_pairs"], keys))
            groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
            sums = groups.aggregate([("n_ab", "sum")]).select([*keys, "n_ab_sum"])
            tables = [sums.rename_columns([*keys, "n_ab"])]
        return tables[0].filter(pc.greater_equal(tables[0]["n_ab"], min_count))

    return (
        partials_df.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            merge_partial_counts,
            ", ".join(f"{name} bigint" for name in (*keys, "n_ab")),
        )
    )
